"""Exact, order-independent money sums.

Summing doubles gives results that depend on the order rows meet in a shuffle, so the
same plan run twice can differ in the last bits; ties between households (deciles, Lorenz
positions) could then change between runs.  Line values are instead summed as whole
ten-thousandths of a dollar in a 64-bit integer, which is exact for prices with up to four
decimals, associative, and stays inside whole-stage codegen.  Results are returned as
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10_000


def to_units(amount: Column) -> Column:
    return F.round(amount * F.lit(float(MONEY_SCALE))).cast("long")


def from_units(units: Column) -> Column:
    return (units.cast("double") / F.lit(float(MONEY_SCALE))).cast("double")


def money_sum(amount: Column) -> Column:
    """Exact sum of a money column, as double; 0-row groups give NULL like ``sum``."""
    return from_units(F.sum(to_units(amount)))


def money_sum_units(amount: Column) -> Column:
    """Exact sum kept in units (bigint), for further exact arithmetic."""
    return F.sum(to_units(amount))

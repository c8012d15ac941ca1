"""Small numeric expressions: safe ratios, log ratios, rounding, clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def log_ratio(a: Column, b: Column) -> Column:
    """ln(a + 1) - ln(b + 1)."""
    return F.log1p(a.cast("double")) - F.log1p(b.cast("double"))


def round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero (Spark ``round`` is HALF_UP on the decimal value)."""
    return F.round(x.cast("double"), digits).cast("double")


def clip(x: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(x, lo), hi)


def sign_text(x: Column) -> Column:
    return F.when(x > 0, F.lit("+")).when(x < 0, F.lit("−")).otherwise(F.lit("0"))

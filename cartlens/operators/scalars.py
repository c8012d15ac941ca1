"""Attach the values of a one-row aggregate (a total, a count, a few percentiles) to every
row of another table.

The aggregate runs as its own job and its single row comes back as typed literals, so the
plan of the main table stays a plain projection: no join, and nothing that could grow
with the data is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_columns(one_row: DataFrame) -> list[Column]:
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("expected an aggregate of at most one row")
    r = rows[0] if rows else None
    return [F.lit(None if r is None else r[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields]


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row aggregate added as constants."""
    cols = [c for o in one_rows for c in scalar_columns(o)]
    return df.select("*", *cols)

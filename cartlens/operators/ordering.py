"""Global positions without a single-partition window.

Deciles, Lorenz points, Gini, equal-count bins, exact percentiles and exact AUC all need
each row's position in one total order.  ``row_number()`` over an unpartitioned window
moves every row to one task.  Here Spark partitions the rows by range of the order, each
row is stored with the number of its range, rows and optional sums are counted per range,
and ``row_number`` / running sums inside a range are moved on by the ranges before it.
The plan is the same for every number of rows.

Ordering is lexicographic over the key columns, each ascending or descending.  The key
must be a total order (add the entity id last); key columns must not be NULL.  An
optional *group* prefix ranks within groups in the same pass: group columns become the
leading key columns and positions restart at 1 in every group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.materialize import fan_out

#: Groups of at most so many rows are ranked whole for their percentiles.
RANKED_WHOLE = 10_000
#: In larger ones, the share of rows that is ranked on either side of a percentile.  The sketch that
#: finds them errs by a fifth of it.
MARGIN, SKETCH_ACCURACY = 0.001, 5000


def with_positions(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    groups: Sequence[str] = (),
    sums: Sequence[str] = (),
    position_col: str = "position",
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` in ``order`` (restarting per ``groups``) and, for each
    column ``c`` in ``sums``, ``cum_c`` = running sum of ``c`` up to and including the row.

    Spark chooses the number of ranges unless ``n_ranges`` is given.
    """
    keys = [F.col(n).asc() if ascending else F.col(n).desc() for n, ascending in order]
    by_range = [*([n_ranges] if n_ranges else []), *groups, *keys]
    # Stored, so that a task that runs again cannot put a row in another range.
    ranged = fan_out(df.repartitionByRange(*by_range).withColumn("_range", F.spark_partition_id()))

    # One row per range and group that meet: at most as many as ranges and groups together.
    part = ["_range", *groups]
    counted = ranged.groupBy(*part).agg(F.count("*").alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select(
        *part,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before{c}") for c in ["_n", *[f"_s_{c}" for c in sums]]],
    )

    inside = Window.partitionBy(*part).orderBy(*keys)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.select("*", F.row_number().over(inside).alias("_rn"), *[F.sum(c).over(so_far).alias(f"_cs_{c}") for c in sums])
    return ranked.join(offsets, part).select(
        *df.columns,
        (F.col("_rn") + F.col("_before_n")).cast("long").alias(position_col),
        *[(F.col(f"_cs_{c}") + F.col(f"_before_s_{c}")).alias(f"cum_{c}") for c in sums],
    )


def equal_groups(position: Column, n: Column, k: int) -> Column:
    """NTILE-style group 1..k of a 1-based position among n rows: the first (n mod k)
    groups hold ceil(n/k) rows, the rest floor(n/k); with n < k, one row per group."""
    p0 = position - F.lit(1)
    big = F.ceil(n / F.lit(k)).cast("long")
    small = F.floor(n / F.lit(k)).cast("long")
    r = n % F.lit(k)
    in_big = p0 < r * big
    return (
        F.when(in_big, F.floor(p0 / big) + F.lit(1))
        .otherwise(r + F.floor((p0 - r * big) / small) + F.lit(1))
        .cast("long")
    )


def remainder_last_bins(position: Column, n: Column, k: int) -> Column:
    """Bin 1..k of a 1-based position: bins of floor(n/k) rows, the last bin takes the rest."""
    base = F.floor(n / F.lit(k)).cast("long")
    return (F.least(F.floor((position - F.lit(1)) / base), F.lit(k - 1)) + F.lit(1)).cast("long")


def exact_percentiles(df: DataFrame, value: str, quantiles: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """Percentiles by linear interpolation between order statistics (position q*(n-1) in
    the ascending list, as numpy's default), per group, without sorting or collecting a group.

    A sketch of each group says between which two values a percentile must lie.  Rows below
    them are only counted, and the few between them are ranked.

    Returns ``groups..., q, value`` with one row per (group, q)."""
    base = df.select(*groups, F.col(value).cast("double").alias("_v"))
    ends = [end for q in quantiles for end in (max(q - MARGIN, 0.0), min(q + MARGIN, 1.0))]
    sketch = F.percentile_approx("_v", ends, SKETCH_ACCURACY)
    sizes = fan_out(base.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_ends")))

    def bound(end: int, open_end: bool) -> Column:
        return F.when((F.col("_n") > RANKED_WHOLE) & F.lit(not open_end), F.get("_ends", F.lit(end)))

    asked = [
        F.struct(F.lit(float(q)).alias("q"), bound(2 * i, q <= MARGIN).alias("_from"), bound(2 * i + 1, q >= 1 - MARGIN).alias("_to"))
        for i, q in enumerate(quantiles)
    ]
    want = sizes.select(*groups, "_n", F.explode(F.array(*asked)).alias("_w")).select(*groups, "_n", "_w.*")
    near = base.join(F.broadcast(want.drop("_n")), list(groups)) if groups else base.crossJoin(F.broadcast(want.drop("_n")))
    near = near.where("_to IS NULL OR _v IS NULL OR _v <= _to")
    # NULL stands for all rows below; equal values are counted before they are shuffled
    ranked = F.when(F.col("_from").isNull() | (F.col("_v") >= F.col("_from")), F.col("_v")).alias("_v")
    counted = near.groupBy(*groups, "q", ranked).agg(F.count(F.lit(1)).alias("_c"))
    so_far = Window.partitionBy(*groups, "q").orderBy(F.col("_v").asc_nulls_first())
    last = counted.withColumn("_last", F.sum("_c").over(so_far))

    pos = F.col("q") * (F.col("_n") - F.lit(1))
    placed = last.join(F.broadcast(want.select(*groups, "q", pos.alias("_pos"))), [*groups, "q"])

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_last")) & (position >= F.col("_last") - F.col("_c")), F.col("_v")))

    found = placed.groupBy(*groups, "q", "_pos").agg(at(F.floor("_pos")).alias("_vlo"), at(F.ceil("_pos")).alias("_vhi"))
    share = F.col("_pos") - F.floor("_pos")
    return found.select(*groups, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * share).alias("value"))

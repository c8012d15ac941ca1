"""Household bootstrap intervals without copying rows.

Two exact-in-distribution shortcuts keep resampling cost independent of the number of
households wherever the statistic allows it, and a keyed-weight scheme covers the rest:

* **cell counts** — when a statistic depends on the households only through how many fall
  in a few cells (top decile × member, new cohort × buyer), drawing n households with
  replacement puts a multinomial number of draws in each cell.  The replicates are drawn
  from the cell counts of each group, one small group per task.
* **centered Poisson weights** — a total over a resample is
  ``n * mean + sum_h w_h * (x_h - mean)`` with ``w_h ~ Poisson(1)`` drawn from a hash of
  (seed, replicate, household): same mean and variance as drawing n households.  Each task
  adds its rows to one vector of replicate sums per group, so no row is copied.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.hashing import poisson1_weights

#: Rows whose weights in all replicates are held at a time.
WEIGHED_ROWS = 1024


def replicate_ids(n_replicates: int):
    """Column expanding each row into replicates 0 .. n_replicates-1."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_replicates - 1)))


def _group_seed(seed: int, key: Sequence) -> list[int]:
    return [seed] + [zlib.crc32(str(k).encode("utf-8")) for k in key]


def cell_count_ci(
    cells: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str],
    statistic: Callable[[np.ndarray], np.ndarray],
    names: tuple[str, str],
    n_replicates: int,
    seed: int,
    quantiles: tuple[float, float] = (2.5, 97.5),
) -> DataFrame:
    """Percentile interval of ``statistic`` over multinomial resamples of cell counts.

    ``cells`` has one row per group (``keys``) with the household count of each cell
    (``counts``, which partition all n households).  ``statistic`` maps a replicates ×
    cells array of draws to one value per replicate; NaN or infinite values mark replicates
    where it is undefined, which are skipped."""
    key_fields = [f for f in cells.schema.fields if f.name in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField(names[0], T.DoubleType()), T.StructField(names[1], T.DoubleType())]
    )
    keys = list(keys)
    counts = list(counts)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.itertuples(index=False):
            r = rec._asdict()
            c = np.array([float(r[k] or 0) for k in counts])
            n = int(c.sum())
            lo = hi = None
            if n > 0:
                rng = np.random.default_rng(_group_seed(seed, [r[k] for k in keys]))
                draws = rng.multinomial(n, c / n, size=n_replicates).astype(float)
                with np.errstate(divide="ignore", invalid="ignore"):
                    stat = np.asarray(statistic(draws), dtype=float)
                stat = stat[np.isfinite(stat)]
                if stat.size:
                    lo, hi = (float(v) for v in np.percentile(stat, list(quantiles)))
            out.append(tuple(r[k] for k in keys) + (lo, hi))
        return pd.DataFrame(out, columns=[*keys, *names])

    return cells.select(*keys, *counts).groupBy(*keys).applyInPandas(run, schema)


def replicate_sums(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], n_replicates: int, seed: int, household: str = "household_id"
) -> DataFrame:
    """Per group (``keys``) and replicate ``b``: the sum of each column of ``values``, every
    row counted as often as its household is drawn in that replicate, and ``draws``, the
    number of rows drawn.

    Each task keeps one vector of sums per group and adds its rows to it, so no row is copied
    and what is shuffled does not grow with the number of households.  The number of groups
    must be small."""
    keys, values = list(keys), list(values)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([*[f"`{k}` {types[k]}" for k in keys], "b int", "draws double", *[f"`{v}` double" for v in values]])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for first in range(0, len(batch), WEIGHED_ROWS):
                part = batch.iloc[first : first + WEIGHED_ROWS].reset_index(drop=True)
                weights = poisson1_weights(part["_h"].to_numpy(), n_replicates)
                x = np.column_stack([np.ones(len(part)), part[values].to_numpy(dtype=float)])
                for key, at in part.groupby(keys, dropna=False).indices.items():
                    key = tuple(None if pd.isna(k) else k for k in (key if isinstance(key, tuple) else (key,)))
                    totals[key] = totals.get(key, 0.0) + x[at].T @ weights[at]
        for key, sums in totals.items():
            out = pd.DataFrame({"b": np.arange(n_replicates, dtype=np.int32), **dict(zip(["draws", *values], sums, strict=True))})
            for place, (name, value) in enumerate(zip(keys, key, strict=True)):
                out.insert(place, name, pd.Series([value] * n_replicates, dtype=object))
            yield out

    hashed = rows.select(*keys, *[F.col(v).cast("double").alias(v) for v in values], F.xxhash64(F.lit(seed), household).alias("_h"))
    return hashed.mapInPandas(partial, schema).groupBy(*keys, "b").agg(*[F.sum(c).alias(c) for c in ["draws", *values]])


def centered_total_ci(
    members: DataFrame,
    keys: Sequence[str],
    value: str,
    n_replicates: int,
    seed: int,
    names: tuple[str, str] = ("ci_lower", "ci_upper"),
    household: str = "household_id",
) -> DataFrame:
    """Percentile interval of each group's total of ``value`` when its n member households
    are drawn with replacement (centered Poisson bootstrap, see the module notes)."""
    keys = list(keys)
    stats = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"))
    sums = replicate_sums(members, keys, [value], n_replicates, seed, household)
    totals = sums.join(stats, keys).withColumn("_t", F.col("_n") * F.col("_mean") + F.col(value) - F.col("_mean") * F.col("draws"))
    return totals.groupBy(*keys).agg(F.percentile("_t", 0.025).alias(names[0]), F.percentile("_t", 0.975).alias(names[1]))

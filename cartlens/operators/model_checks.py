"""Checks of the drop-off model that refit it many times: resampled coefficient and AUC
intervals, shuffled-label leakage test, feature ablation and the recency-only baseline.

All refits of one check run together.  For features left out the model table is expanded to one
row per (variant, household), and each Newton iteration is a single grouped aggregate of gradients
and Hessians per variant.  For resamples and label permutations no row is copied: a row carries its
weights or labels in all of them, and each task adds its rows to one set of sums per variant.
Only the per-variant coefficient vectors (variants × terms numbers, bounded by the
variant count) travel to and from the driver; no variant is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.hashing import poisson1_of_hashes, uniform01
from cartlens.operators.materialize import fan_out
from cartlens.operators.model import auc_by_group, require_converged, sigmoid
from cartlens.operators.resampling import WEIGHED_ROWS, replicate_ids
from cartlens.params import MODEL_FEATURES

#: Steps of probability in which a resample's scores are counted.
SCORE_STEPS = 2048

# expected direction of each feature's effect on drop-off ('?' = no prior)
EXPECTED_SIGNS = {
    "gmv_trailing_12m": "−",
    "gmv_trailing_24m_lag12m": "−",
    "gmv_trend": "−",
    "line_items_trailing_12m": "−",
    "aov_trailing_12m": "?",
    "recency_days": "+",
    "n_distinct_categories_trailing_12m": "−",
    "aov_slope": "?",
}


def _predictor(features) -> F.Column:
    expr = F.col("_b0")
    for i, f in enumerate(features, start=1):
        expr = expr + F.col(f"_b{i}") * F.col(f"z_{f}")
    return expr


def _beta_frame(spark, group: str, ids: np.ndarray, beta: np.ndarray) -> DataFrame:
    k = beta.shape[1]
    pdf = pd.DataFrame({group: ids, **{f"_b{i}": beta[:, i] for i in range(k)}})
    return spark.createDataFrame(pdf)


def _newton(
    beta: np.ndarray,
    sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    inverse_regularisation: float,
    max_iter: int,
    tol: float,
) -> np.ndarray:
    """Coefficients (variants × terms) that minimise each variant's penalised loss; ``sums``
    gives the gradients and Hessians of the loss alone."""
    lam = np.full(beta.shape[1], 1.0 / inverse_regularisation)
    lam[0] = 0.0
    for _ in range(max_iter):
        g, h = sums(beta)
        step = np.linalg.solve(h + np.diag(lam + 1e-12), (g + lam * beta)[:, :, None])[:, :, 0]
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            return beta
    require_converged(step)
    return beta


def fit_logistic_variants(
    frame: DataFrame,
    group: str,
    features=MODEL_FEATURES,
    label: str = "is_dropoff_q3",
    weight: str | None = None,
    inverse_regularisation: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-8,
    init=None,
) -> pd.DataFrame:
    """Coefficients of one L2 logistic fit per value of ``group`` (intercept unpenalised).

    ``frame`` holds ``group``, the ``z_`` feature columns, the label and an optional row
    weight.  A feature column set to 0 in a variant is left out of that variant's model:
    with the penalty its coefficient stays exactly 0.  ``init`` (intercept first) starts
    every variant from the same coefficients, e.g. the full-data fit for resamples, which
    saves Newton steps; the optimum does not depend on it."""
    spark = frame.sparkSession
    ids = np.array(sorted(r[0] for r in frame.select(group).distinct().collect()))
    k = len(features) + 1
    beta = np.zeros((len(ids), k)) if init is None else np.tile(np.asarray(init, dtype=float), (len(ids), 1))
    pos = {v: i for i, v in enumerate(ids.tolist())}
    xs = [F.lit(1.0)] + [F.col(f"z_{f}") for f in features]
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y = F.col(label).cast("double")

    def sums_of(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        betas = F.broadcast(_beta_frame(spark, group, ids, beta))
        j = frame.join(betas, group)
        p = sigmoid(_predictor(features))
        fr = j.select(group, *[x.alias(f"_x{i}") for i, x in enumerate(xs)], p.alias("_p"), y.alias("_y"), w.alias("_w"))
        r = (F.col("_p") - F.col("_y")) * F.col("_w")
        c = F.col("_p") * (F.lit(1.0) - F.col("_p")) * F.col("_w")
        aggs = [F.sum(r * F.col(f"_x{i}")).alias(f"g{i}") for i in range(k)]
        aggs += [F.sum(c * F.col(f"_x{i}") * F.col(f"_x{m}")).alias(f"h{i}_{m}") for i in range(k) for m in range(i, k)]
        # one row per variant, read through Arrow into arrays
        sums = fr.groupBy(group).agg(*aggs).toPandas()
        v = np.array([pos[x] for x in sums[group].tolist()], dtype=int)
        g = np.zeros((len(ids), k))
        h = np.zeros((len(ids), k, k))
        g[v] = sums[[f"g{i}" for i in range(k)]].fillna(0.0).to_numpy(dtype=float)
        for i in range(k):
            for m in range(i, k):
                col = sums[f"h{i}_{m}"].fillna(0.0).to_numpy(dtype=float)
                h[v, i, m] = col
                h[v, m, i] = col
        return g, h

    beta = _newton(beta, sums_of, inverse_regularisation, max_iter, tol)
    out = pd.DataFrame(beta, columns=["intercept", *features])
    out.insert(0, group, ids)
    return out


def score_variants(frame: DataFrame, group: str, betas: pd.DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """``frame`` with ``_prob`` from its variant's coefficients."""
    k = len(features) + 1
    arr = betas[["intercept", *features]].to_numpy()
    bf = F.broadcast(_beta_frame(frame.sparkSession, group, betas[group].to_numpy(), arr))
    assert arr.shape[1] == k
    return frame.join(bf, group).withColumn("_prob", sigmoid(_predictor(features)))


def auc_variants(scored: DataFrame, group: str, label: str = "is_dropoff_q3", weight: str | None = None) -> pd.DataFrame:
    """Weighted ROC AUC (ties half) per variant, as a small pandas table."""
    a = auc_by_group(scored, prob="_prob", label=label, groups=[group], weight=weight)
    return a.select(group, "auc").toPandas()


# ---------------------------------------------------------------- resamples


def resampled_rows(scaled: DataFrame, n_replicates: int, seed: int, features=MODEL_FEATURES, label: str = "is_dropoff_q3") -> DataFrame:
    """Scaled features, label and for every replicate a hash of the household, from which its
    Poisson(1) weight follows.  The rows are few but each is weighed many times, so they are dealt
    over all cores."""
    z = [F.col(f"z_{f}").cast("double").alias(f"z_{f}") for f in features]
    rows = scaled.select("household_id", *z, F.col(label).cast("double").alias("_y"))
    rows = fan_out(rows.repartition(scaled.sparkSession.sparkContext.defaultParallelism))
    replicates = F.sequence(F.lit(0), F.lit(n_replicates - 1))
    hashes = F.transform(replicates, lambda b: F.xxhash64(F.lit(seed), b, F.col("household_id")))
    return rows.withColumn("_h", hashes).drop("household_id")


def _with_draws(rows: DataFrame) -> DataFrame:
    """`resampled_rows` with ``_w``, one byte for the weight in each replicate, instead of hashes."""
    kept = [field for field in rows.schema.fields if field.name != "_h"]
    names = [field.name for field in kept]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), WEIGHED_ROWS):
                part = batch.iloc[first : first + WEIGHED_ROWS]
                weights = poisson1_of_hashes(np.stack(part["_h"])).astype(np.uint8)
                yield part[names].assign(_w=[w.tobytes() for w in weights])

    return rows.mapInPandas(draw, T.StructType([*kept, T.StructField("_w", T.BinaryType())]))


def _some_rows(batches: Iterator[pd.DataFrame], beta: np.ndarray, packed: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Some rows at a time: terms, labels, and by variant their probabilities and the bytes of ``packed``."""
    for batch in batches:
        for first in range(0, len(batch), WEIGHED_ROWS):
            part = batch.iloc[first : first + WEIGHED_ROWS]
            x = np.column_stack([np.ones(len(part)), part.drop(columns=["_y", packed], errors="ignore").to_numpy(dtype=float)])
            p = 1.0 / (1.0 + np.exp(-(x @ beta.T)))
            each = np.frombuffer(b"".join(part[packed]), dtype=np.uint8).reshape(p.shape).astype(float)
            yield x, part["_y"].to_numpy() if "_y" in part else None, p, each


def _weighed(batches: Iterator[pd.DataFrame], beta: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Some rows at a time: terms, labels, and by replicate their probabilities and weights."""
    return _some_rows(batches, beta, "_w")


def _fit_side_by_side(
    rows: DataFrame,
    parts: Callable[[Iterator[pd.DataFrame], np.ndarray], Iterator[tuple[np.ndarray, ...]]],
    start: np.ndarray,
    inverse_regularisation: float,
    max_iter: int,
    tol: float,
) -> np.ndarray:
    """Coefficients (variants × terms) of fits that share their rows, from those of ``start``.
    ``parts`` gives some rows at a time: terms, and by variant what each row adds to the
    gradient and to the Hessian of the loss, but for its terms."""
    n, k = start.shape
    upper = np.triu_indices(k)
    names = [f"s{i}" for i in range(k + len(upper[0]))]

    def sums_of(beta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(names), n))
            for x, slope, curve in parts(batches, beta):
                sums[:k] += x.T @ slope
                sums[k:] += (x[:, upper[0]] * x[:, upper[1]]).T @ curve
            out = pd.DataFrame(sums.T, columns=names)
            out.insert(0, "variant", np.arange(n))
            yield out

        found = rows.mapInPandas(partial, ", ".join(["variant long", *[f"{c} double" for c in names]]))
        # one row per variant
        sums = found.groupBy("variant").agg(*[F.sum(c).alias(c) for c in names]).toPandas().sort_values("variant")[names].to_numpy()
        h = np.zeros((n, k, k))
        h[:, upper[0], upper[1]] = h[:, upper[1], upper[0]] = sums[:, k:]
        return sums[:, :k], h

    return _newton(start, sums_of, inverse_regularisation, max_iter, tol)


def fit_resamples(
    rows: DataFrame,
    n_replicates: int,
    init: np.ndarray,
    features=MODEL_FEATURES,
    inverse_regularisation: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-8,
) -> pd.DataFrame:
    """Coefficients of one L2 logistic fit per replicate ``replicate`` of `resampled_rows`, each started
    from ``init`` (intercept first)."""

    def parts(batches: Iterator[pd.DataFrame], beta: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for x, y, p, w in _weighed(batches, beta):
            yield x, (p - y[:, None]) * w, p * (1.0 - p) * w

    # hashing a household for every replicate costs more than a Newton step, so it is done once
    drawn = fan_out(_with_draws(rows))
    start = np.tile(np.asarray(init, dtype=float), (n_replicates, 1))
    out = pd.DataFrame(_fit_side_by_side(drawn, parts, start, inverse_regularisation, max_iter, tol), columns=["intercept", *features])
    out.insert(0, "replicate", np.arange(n_replicates))
    return out


def auc_resamples(rows: DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
    """ROC AUC of each replicate's own fit (`fit_resamples`) on its own draws, NaN with one class.

    Draws are counted by steps of probability, and pairs within a step count as ties.  Inside so
    small a step the scores hardly tell the classes apart, so this moves an AUC far less than
    resampling does, and what a task holds and sends does not grow with the number of rows.
    """
    beta = fits.drop(columns="replicate").to_numpy()
    size = len(beta) * SCORE_STEPS

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = np.zeros((2, size))
        for _, y, p, w in _weighed(batches, beta):
            step = np.minimum((p * SCORE_STEPS).astype(np.int64), SCORE_STEPS - 1) + np.arange(len(beta)) * SCORE_STEPS
            for label in (0, 1):
                draws[label] += np.bincount(step[y == label].ravel(), w[y == label].ravel(), size)
        negative, positive = draws.astype(np.int64).reshape(2, len(beta), SCORE_STEPS)
        yield pd.DataFrame({"replicate": np.arange(len(beta)), "negative": list(negative), "positive": list(positive)})

    def area(parts: pd.DataFrame) -> pd.DataFrame:
        negative, positive = (np.sum(np.stack(parts[c]), axis=0, dtype=float) for c in ["negative", "positive"])
        pairs = negative.sum() * positive.sum()
        won = positive @ (np.cumsum(negative) - 0.5 * negative)
        return pd.DataFrame({"replicate": parts["replicate"].iloc[:1], "auc": [won / pairs if pairs else np.nan]})

    parts = _with_draws(rows).mapInPandas(counted, "replicate long, negative array<long>, positive array<long>")
    return parts.groupBy("replicate").applyInPandas(area, "replicate long, auc double").toPandas()


# ---------------------------------------------------------------- expansions


def permuted_rows(scaled: DataFrame, n_permutations: int, seed: int, features=MODEL_FEATURES) -> DataFrame:
    """Scaled rows with ``_labels``, one byte for the label in each label permutation.  A permutation
    of the labels is a uniformly random choice of which households carry the positives: within
    each permutation households are ordered by a keyed hash and the first ``n_pos`` get label 1.

    Where the positives end is known but for chance, so only the households near that place are
    ranked, and every row then finds its labels by itself."""
    n, n_pos = scaled.agg(F.count("*"), F.count_if(F.col("is_dropoff_q3") == 1)).first()
    rows = scaled.select("household_id", *[f"z_{f}" for f in features])

    def drawn(perm: F.Column) -> F.Column:
        return F.struct(uniform01(F.lit(seed), perm, F.col("household_id")).alias("u"), F.col("household_id").alias("id"))

    # 16 standard deviations of the number of hashes below a value
    share, margin = n_pos / max(n, 1), 8 / max(n, 1) ** 0.5
    u = F.col("_d.u")
    draws = rows.select(replicate_ids(n_permutations).alias("perm"), "household_id").select("perm", drawn(F.col("perm")).alias("_d"))
    below = draws.groupBy("perm").agg(F.count_if(u < share - margin).alias("_below"))
    near = draws.where((u >= share - margin) & (u <= share + margin))
    place = F.row_number().over(Window.partitionBy("perm").orderBy("_d"))
    last = near.withColumn("_rn", place).join(F.broadcast(below), "perm").where(F.col("_rn") + F.col("_below") == n_pos)
    ends = {r["perm"]: r["_d"] for r in last.collect()}  # one row per permutation
    if n_pos and len(ends) < n_permutations:
        raise RuntimeError("the hashes of households are not spread evenly")

    def label(perm: int) -> F.Column:
        end = ends.get(perm)
        if end is None:
            return F.lit(False)
        d = uniform01(F.lit(seed), F.lit(perm), F.col("household_id"))
        return (d < end["u"]) | ((d == end["u"]) & (F.col("household_id") <= end["id"]))

    labels = F.concat(*[F.when(label(perm), F.lit(b"\x01")).otherwise(F.lit(b"\x00")) for perm in range(n_permutations)])
    return rows.withColumn("_labels", labels)


def fit_permutations(
    rows: DataFrame, n_permutations: int, features=MODEL_FEATURES, inverse_regularisation: float = 1.0, max_iter: int = 50, tol: float = 1e-8
) -> pd.DataFrame:
    """Coefficients of one L2 logistic fit per label permutation ``perm`` of `permuted_rows`."""

    def parts(batches: Iterator[pd.DataFrame], beta: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for x, _, p, labels in _some_rows(batches, beta, "_labels"):
            yield x, p - labels, p * (1.0 - p)

    start = np.zeros((n_permutations, len(features) + 1))
    table = rows.select(*[F.col(f"z_{f}").cast("double") for f in features], "_labels")
    out = pd.DataFrame(_fit_side_by_side(table, parts, start, inverse_regularisation, max_iter, tol), columns=["intercept", *features])
    out.insert(0, "perm", np.arange(n_permutations))
    return out


def each_permutation(rows: DataFrame, n_permutations: int) -> DataFrame:
    """`permuted_rows` × label permutations ``perm``, with the label as is_dropoff_q3."""
    label = F.expr("cast(substring(_labels, perm + 1, 1) = X'01' as int)").alias("is_dropoff_q3")
    placed = rows.withColumn("perm", replicate_ids(n_permutations))
    return placed.select(*[c for c in rows.columns if c != "_labels"], "perm", label)


def permuted_frame(scaled: DataFrame, n_permutations: int, seed: int, features=MODEL_FEATURES) -> DataFrame:
    """Scaled rows × label permutations (see `permuted_rows`)."""
    return each_permutation(permuted_rows(scaled, n_permutations, seed, features), n_permutations)


def masked_frame(scaled: DataFrame, variants: dict[str, list[str]], features=MODEL_FEATURES) -> DataFrame:
    """Scaled rows × named feature subsets; features outside a subset are set to 0."""
    names = list(variants)
    j = scaled.select(
        "household_id",
        *[f"z_{f}" for f in features],
        "is_dropoff_q3",
        F.explode(F.array(*[F.lit(n) for n in names])).alias("variant"),
    )
    cols = []
    for f in features:
        keep = [n for n in names if f in variants[n]]
        z = F.when(F.col("variant").isin(*keep), F.col(f"z_{f}")).otherwise(F.lit(0.0)) if keep else F.lit(0.0)
        cols.append(z.alias(f"z_{f}"))
    return j.select("household_id", "variant", *cols, "is_dropoff_q3")


# ---------------------------------------------------------------- reports


def coefficient_intervals(beta_full, boot: pd.DataFrame, features=MODEL_FEATURES) -> pd.DataFrame:
    """The fitted slopes with the middle 95% of their resampled values, and whether each has
    the sign that is expected of it."""
    names = list(features)
    out = pd.DataFrame({"feature": names, "coefficient": np.asarray(beta_full, dtype=float)[1:]})
    bounds = boot[names].quantile([0.025, 0.975]).to_numpy()
    out["ci_lower"], out["ci_upper"] = bounds
    out["actual_sign"] = np.array(["\u2212", "0", "+"])[np.sign(out["coefficient"]).astype(int) + 1]
    out["expected_sign"] = [EXPECTED_SIGNS.get(name, "?") for name in names]
    out["sign_consistent"] = out["expected_sign"].isin(["?"]) | (out["expected_sign"] == out["actual_sign"])
    out["ci_crosses_zero"] = (bounds[0] <= 0) & (bounds[1] >= 0)
    return out


COEFFICIENT_INTERVALS_SCHEMA = (
    "feature string, coefficient double, ci_lower double, ci_upper double, actual_sign string, "
    "expected_sign string, sign_consistent boolean, ci_crosses_zero boolean"
)


def ablation_role(drop: float) -> str:
    if drop > 0.02:
        return "dominant"
    if drop < 0.002:
        return "redundant"
    return "supporting"

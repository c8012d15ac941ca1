"""Drop-off propensity model: scaling, L2 logistic fit, scores and score metrics.

The fit is Newton's method on the penalised log loss.  Each iteration is one pass over
the model table in which every partition reduces its rows to a gradient and a Hessian;
only those per-partition sums and the 9x9 system reach the driver.  Scores are
a closed-form column from literal coefficients, keyed by household, never by position.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numeric import safe_div
from cartlens.operators.materialize import fan_out
from cartlens.operators.ordering import exact_percentiles, remainder_last_bins, with_positions
from cartlens.params import MODEL_FEATURES
from cartlens.operators.scalars import with_scalars


class ScalingError(AssertionError):
    pass


# ---------------------------------------------------------------- scaling


def scaling_table(model: DataFrame, features=MODEL_FEATURES, lo_q: float = 0.01, hi_q: float = 0.99, groups=()) -> DataFrame:
    """Per feature, and per value of ``groups``: winsorizing caps (exact percentiles), mean and
    population std of the capped values.  Small and reusable for scoring new data."""
    keys = [*groups, "feature"]
    long = model.select(
        *groups,
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("r"),
    ).select(*groups, "r.feature", "r.value")
    caps = exact_percentiles(long, "value", [lo_q, hi_q], groups=keys)
    caps = caps.groupBy(*keys).agg(
        F.max(F.when(F.col("q") == lo_q, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q") == hi_q, F.col("value"))).alias("hi"),
    )
    w = F.least(F.greatest(F.col("value"), F.col("lo")), F.col("hi"))
    mom = long.join(F.broadcast(caps), on=keys, how="inner").groupBy(*keys, "lo", "hi").agg(
        F.avg(w).alias("mean"), F.stddev_pop(w).alias("std")
    )
    return mom.select(*keys, "lo", "hi", "mean", "std")


def apply_scaling(model: DataFrame, scaling: list[dict], features=MODEL_FEATURES, keep=("is_dropoff_q3",)) -> DataFrame:
    """z = (clip(x, lo, hi) - mean) / std, with std replaced by 1 when below 1e-12."""
    by = {r["feature"]: r for r in scaling}
    cols = []
    for f in features:
        r = by[f]
        std = r["std"] if r["std"] is not None and r["std"] >= 1e-12 else 1.0
        x = F.col(f).cast("double")
        w = F.least(F.greatest(x, F.lit(float(r["lo"]))), F.lit(float(r["hi"])))
        cols.append(((w - F.lit(float(r["mean"]))) / F.lit(float(std))).alias(f"z_{f}"))
    return model.select("household_id", *cols, *keep)


def assert_bounded(scaled: DataFrame, features=MODEL_FEATURES, limit: float = 6.0) -> None:
    row = scaled.agg(F.max(F.greatest(*[F.abs(F.col(f"z_{f}")) for f in features]))).collect()[0][0]
    if row is not None and row >= limit:
        raise ScalingError(f"a scaled feature reaches |z| = {row:.3f} (limit {limit})")


# ---------------------------------------------------------------- fit


def linear_predictor(beta, features) -> F.Column:
    expr = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        expr = expr + F.lit(float(b)) * F.col(f"z_{f}")
    return expr


def sigmoid(s: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


def _newton_sums(scaled: DataFrame, beta: np.ndarray, features, label: str, weight: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the weighted log loss at ``beta``, summed over all rows.

    Every partition reduces its rows to one gradient vector and one Hessian matrix with
    numpy (Arrow batches in, one small row out), so only partitions x k(k+1) numbers
    reach the driver.  The coefficients travel in the function's closure, not as literals
    in the plan: the plan, and so its generated code, is the same at every step."""
    k = len(features) + 1
    zcols = [f"z_{f}" for f in features]
    b = np.asarray(beta, dtype=float).copy()

    def partial(batches):
        g = np.zeros(k)
        h = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in zcols])
            y = pdf["_y"].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-(x @ b)))
            g += x.T @ ((p - y) * w)
            h += (x * (p * (1.0 - p) * w)[:, None]).T @ x
        if seen:
            yield pd.DataFrame({"g": [g.tolist()], "h": [h.ravel().tolist()]})

    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    frame = scaled.select(*zcols, F.col(label).cast("double").alias("_y"), w.alias("_w"))
    rows = frame.mapInPandas(partial, "g array<double>, h array<double>").collect()
    g = np.zeros(k)
    h = np.zeros((k, k))
    for r in rows:
        g += np.asarray(r["g"], dtype=float)
        h += np.asarray(r["h"], dtype=float).reshape(k, k)
    return g, h


def require_converged(last_step: np.ndarray) -> None:
    """Fail when the last allowed Newton step still moved a coefficient noticeably."""
    if not np.max(np.abs(last_step)) < 1e-6:
        raise RuntimeError(f"the fit did not converge; its last step was {np.max(np.abs(last_step)):.3g}")


def fit_logistic(
    scaled: DataFrame,
    features=MODEL_FEATURES,
    label: str = "is_dropoff_q3",
    inverse_regularisation: float = 1.0,
    weight: str | None = None,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> np.ndarray:
    """Coefficients (intercept first) minimising sum(w * logloss) + 0.5/C * |b|^2 over the
    slopes (intercept unpenalised), by Newton's method with distributed sums."""
    k = len(features) + 1
    lam = np.full(k, 1.0 / inverse_regularisation)
    lam[0] = 0.0
    beta = np.zeros(k)
    for _ in range(max_iter):
        g, h = _newton_sums(scaled, beta, features, label, weight)
        g = g + lam * beta
        h = h + np.diag(lam)
        step = np.linalg.solve(h + 1e-12 * np.eye(k), g)
        beta = beta - step
        if np.max(np.abs(step)) < tol:
            break
    else:
        require_converged(step)
    return beta


def coefficient_frame(spark, beta, features=MODEL_FEATURES) -> DataFrame:
    rows = [("intercept", float(beta[0]))] + [(f, float(b)) for f, b in zip(features, beta[1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def coefficients_from_frame(coefs: DataFrame, features=MODEL_FEATURES) -> np.ndarray:
    by = {r["term"]: r["coefficient"] for r in coefs.collect()}
    return np.array([by["intercept"]] + [by.get(f, 0.0) for f in features])


def score(scaled: DataFrame, beta, features=MODEL_FEATURES, label: str = "is_dropoff_q3") -> DataFrame:
    p = sigmoid(linear_predictor(beta, features))
    return scaled.select(
        "household_id",
        p.alias("prob_dropoff_q3"),
        (F.lit(1.0) - p).alias("prob_active_q3"),
        F.col(label).cast("long").alias("is_dropoff_q3"),
    )


# ---------------------------------------------------------------- metrics


def brier_score(scores: DataFrame, prob: str = "prob_dropoff_q3", label: str = "is_dropoff_q3", gate: float = 0.9) -> DataFrame:
    a = scores.agg(
        F.avg(F.pow(F.col(prob) - F.col(label), 2)).alias("brier"),
        F.avg(F.col(label).cast("double")).alias("prevalence"),
    )
    ns = F.col("prevalence") * (F.lit(1.0) - F.col("prevalence"))
    return a.select(
        "brier",
        "prevalence",
        ns.alias("no_skill"),
        (F.lit(1.0) - safe_div(F.col("brier"), ns)).alias("skill_gain"),
        (F.col("brier") <= F.lit(gate) * ns).alias("passes"),
    )


def _score_counts(scores: DataFrame, prob: str, label: str, groups=(), weight: str | None = None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1)
    return scores.groupBy(*groups, F.col(prob).alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(F.lit(0))).alias("_pos"),
        F.sum(F.when(F.col(label) == 0, w).otherwise(F.lit(0))).alias("_neg"),
    )


def auc_by_group(
    scores: DataFrame,
    prob: str = "prob_dropoff_q3",
    label: str = "is_dropoff_q3",
    groups=(),
    weight: str | None = None,
) -> DataFrame:
    """Exact ROC AUC with ties counted half, per group: distinct scores are ranked once
    (distributed), the negatives below each score come from a running sum.  With
    ``weight`` each row counts that many times (a resampled household)."""
    # distinct scores per group, read several times by the ranking: materialised once
    counts = fan_out(_score_counts(scores, prob, label, groups, weight))
    ranked = with_positions(counts, order=[("_s", True)], groups=list(groups), sums=["_neg"])
    below = F.col("cum__neg") - F.col("_neg")
    agg = ranked.groupBy(*groups).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("_neg"))).alias("_u"),
    )
    return agg.select(
        *groups,
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
        F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
        .alias("auc"),
    )


def auc_score(scores: DataFrame, prob: str = "prob_dropoff_q3", label: str = "is_dropoff_q3") -> DataFrame:
    spark = scores.sparkSession
    a = auc_by_group(scores.withColumn("_g", F.lit(0)), prob, label, groups=["_g"])
    one = spark.createDataFrame([(0,)], "_g int")
    return one.join(a, on="_g", how="left").select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        "auc",
    )


def roc_points(scores: DataFrame, prob: str = "prob_dropoff_q3", label: str = "is_dropoff_q3") -> DataFrame:
    """One point per distinct threshold, descending, after the (NULL, 0, 0) origin."""
    spark = scores.sparkSession
    counts = _score_counts(scores, prob, label)
    ranked = with_positions(counts, order=[("_s", False)], sums=["_pos", "_neg"])
    tot = counts.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    pts = with_scalars(ranked, tot).select(
        F.col("position").cast("long").alias("point_index"),
        F.col("_s").alias("threshold"),
        safe_div(F.col("cum__neg"), F.col("N")).alias("fpr"),
        safe_div(F.col("cum__pos"), F.col("P")).alias("tpr"),
    )
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point_index long, threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def calibration_table(scores: DataFrame, n_bins: int = 10, tolerance: float = 0.05, prob: str = "prob_dropoff_q3", label: str = "is_dropoff_q3") -> DataFrame:
    n = scores.count()
    if n < n_bins:
        raise ValueError(f"calibration needs at least {n_bins} households, got {n}")
    ranked = with_positions(scores.select("household_id", prob, label), order=[(prob, True), ("household_id", True)])
    binned = ranked.withColumn("bin", remainder_last_bins(F.col("position"), F.lit(n), n_bins))
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(prob).alias("mean_predicted_p"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
    dev = F.abs(F.col("mean_predicted_p") - F.col("observed_rate"))
    return agg.select(
        F.col("bin").cast("long"),
        F.col("n").cast("long"),
        "mean_predicted_p",
        "observed_rate",
        dev.alias("abs_dev"),
        (dev <= F.lit(tolerance)).alias("within_tolerance"),
    )


# Fixed coefficient set used to check scoring apart from fitting.
FIXED_INTERCEPT = -2.0
FIXED_COEFFICIENTS = {
    "recency_days": 1.5,
    "gmv_trailing_12m": -0.8,
    "line_items_trailing_12m": -0.3,
    "gmv_trend": -0.2,
}


def fixed_beta(features=MODEL_FEATURES) -> np.ndarray:
    return np.array([FIXED_INTERCEPT] + [FIXED_COEFFICIENTS.get(f, 0.0) for f in features])


def score_fixed(scaled: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    p = sigmoid(linear_predictor(fixed_beta(features), features))
    return scaled.select("household_id", p.alias("score"), F.col("is_dropoff_q3").cast("long"))


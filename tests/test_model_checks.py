"""Batched refits equal single fits: weights as row copies, masked features as a smaller
model, and permuted labels keep the class sizes.  Rows are made up for the test."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cartlens.functions.hashing import poisson1_of_hashes, poisson1_thresholds, uniform01
from cartlens.operators import model as MD
from cartlens.operators import model_checks as MC

FEATS = ("a", "b", "c")


def _table(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(n, 3))
    p = 1 / (1 + np.exp(-(0.3 + 1.2 * z[:, 0] - 0.8 * z[:, 1])))
    y = (rng.random(n) < p).astype(int)
    pdf = pd.DataFrame({"household_id": [f"h{i:04d}" for i in range(n)], "z_a": z[:, 0], "z_b": z[:, 1], "z_c": z[:, 2], "is_dropoff_q3": y})
    return spark.createDataFrame(pdf), pdf


def test_weighted_variant_equals_fit_on_copied_rows(spark):
    df, pdf = _table(spark)
    w = np.random.default_rng(5).poisson(1.0, size=len(pdf))
    pdf = pdf.assign(_w=w, rep=0)
    frame = spark.createDataFrame(pdf[pdf._w > 0])
    got = MC.fit_logistic_variants(frame, "rep", features=FEATS, weight="_w").iloc[0]
    copies = pdf.loc[pdf.index.repeat(pdf._w)].drop(columns=["_w", "rep"])
    ref = MD.fit_logistic(spark.createDataFrame(copies), features=FEATS)
    np.testing.assert_allclose(got[["intercept", *FEATS]].to_numpy(dtype=float), ref, atol=1e-7)


def test_resamples_equal_fits_on_weighted_rows_and_copy_no_row(spark):
    df, pdf = _table(spark)
    rows = MC.resampled_rows(df, 6, 4, features=FEATS)
    assert rows.count() == len(pdf)
    fits = MC.fit_resamples(rows, 6, np.zeros(4), features=FEATS)
    aucs = MC.auc_resamples(rows, fits).set_index("replicate")["auc"]
    kept = rows.toPandas()
    x, y = np.column_stack([np.ones(len(kept)), kept[["z_a", "z_b", "z_c"]]]), kept["_y"].to_numpy()
    weights = poisson1_of_hashes(np.stack(kept["_h"]))
    for b in range(6):
        beta = _numpy_fit(x, y, weights[:, b])
        np.testing.assert_allclose(fits.loc[b, ["intercept", *FEATS]].to_numpy(dtype=float), beta, atol=1e-7)
        s, w = x @ beta, weights[:, b]
        pairs = np.outer(w * y, w * (1 - y))
        exact = (pairs * ((s[:, None] > s) + 0.5 * (s[:, None] == s))).sum() / pairs.sum()
        assert abs(aucs[b] - exact) < 1e-3


def test_households_are_hashed_once_for_all_steps_of_a_fit(spark):
    df, pdf = _table(spark)
    hashed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            hashed.add(len(batch))
            yield batch

    rows = MC.resampled_rows(df, 6, 4, features=FEATS)
    MC.fit_resamples(rows.mapInPandas(counted, rows.schema), 6, np.zeros(4), features=FEATS)
    assert len(pdf) <= hashed.value <= 2 * len(pdf)  # storing the rows may read them twice


def test_draws_from_hashes_follow_the_thresholds():
    steps = np.concatenate([np.array(poisson1_thresholds()), np.arange(4097) / 4096])
    bits = (steps * (1 << 53)).astype(np.int64)[:, None] + np.arange(-2, 3)
    bits = bits[(bits >= 0) & (bits < 1 << 53)]
    expected = np.searchsorted(poisson1_thresholds(), bits / float(1 << 53), side="right")
    np.testing.assert_array_equal(poisson1_of_hashes(bits), expected)


def test_masked_variant_equals_smaller_model(spark):
    df, _ = _table(spark)
    frame = MC.masked_frame(df, {"ab": ["a", "b"], "all": list(FEATS)}, features=FEATS)
    got = MC.fit_logistic_variants(frame, "variant", features=FEATS).set_index("variant")
    ref_small = MD.fit_logistic(df, features=("a", "b"))
    ref_all = MD.fit_logistic(df, features=FEATS)
    np.testing.assert_allclose(got.loc["ab", ["intercept", "a", "b"]].to_numpy(dtype=float), ref_small, atol=1e-7)
    assert got.loc["ab", "c"] == 0.0
    np.testing.assert_allclose(got.loc["all", ["intercept", *FEATS]].to_numpy(dtype=float), ref_all, atol=1e-7)


def test_permutations_keep_class_sizes_and_differ(spark):
    df, pdf = _table(spark)
    perm = MC.permuted_frame(df, 5, 9, features=FEATS)
    sizes = perm.groupBy("perm").agg(F.sum("is_dropoff_q3").alias("pos"), F.count(F.lit(1)).alias("n")).collect()
    assert len(sizes) == 5
    assert all(r["pos"] == int(pdf.is_dropoff_q3.sum()) and r["n"] == len(pdf) for r in sizes)
    labels = perm.groupBy("perm").agg(F.sort_array(F.collect_list(F.when(F.col("is_dropoff_q3") == 1, F.col("household_id")))).alias("ids")).collect()
    assert len({tuple(r["ids"]) for r in labels}) == 5


def test_permuted_labels_are_found_and_fitted_without_copying_rows(spark):
    df, pdf = _table(spark)
    rows = MC.permuted_rows(df, 5, 9, features=FEATS)
    assert rows.count() == len(pdf)
    drawn = df.select("household_id", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("perm"))
    drawn = drawn.withColumn("u", uniform01(F.lit(9), F.col("perm"), F.col("household_id"))).toPandas().sort_values(["u", "household_id"])
    n_pos = int(pdf.is_dropoff_q3.sum())
    first = {(r.perm, r.household_id) for _, g in drawn.groupby("perm") for r in g.head(n_pos).itertuples()}
    copied = MC.each_permutation(rows, 5)
    assert {(r["perm"], r["household_id"]) for r in copied.where("is_dropoff_q3 = 1").collect()} == first
    together = MC.fit_permutations(rows, 5, features=FEATS)
    apart = MC.fit_logistic_variants(copied, "perm", features=FEATS)
    np.testing.assert_allclose(together.to_numpy(dtype=float), apart.to_numpy(dtype=float), atol=1e-9)


def test_weighted_auc_equals_auc_on_copies(spark):
    rows = [("h1", 0.9, 1, 2), ("h2", 0.8, 0, 1), ("h3", 0.8, 1, 1), ("h4", 0.1, 0, 3), ("h5", 0.5, 1, 1)]
    df = spark.createDataFrame(rows, "household_id string, _prob double, is_dropoff_q3 int, _w int").withColumn("g", F.lit(0))
    got = MD.auc_by_group(df, prob="_prob", groups=["g"], weight="_w").first()["auc"]
    pos = [(s) for _, s, y, w in rows for _ in range(w) if y == 1]
    neg = [(s) for _, s, y, w in rows for _ in range(w) if y == 0]
    ref = np.mean([1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg])
    assert abs(got - ref) < 1e-12


def _numpy_fit(x, y, w, lam_slopes=1.0, iters=50):
    k = x.shape[1]
    lam = np.full(k, lam_slopes)
    lam[0] = 0.0
    b = np.zeros(k)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ ((p - y) * w) + lam * b
        h = (x * (p * (1 - p) * w)[:, None]).T @ x + np.diag(lam)
        b = b - np.linalg.solve(h, g)
    return b


def test_fit_matches_direct_newton_with_empty_partitions_and_zero_weights(spark):
    _, pdf = _table(spark, n=40, seed=11)
    # made-up weights: one row weighted out entirely, one counted three times
    w = np.ones(len(pdf))
    w[0] = 0.0
    w[1] = 3.0
    pdf = pdf.assign(_w=w)
    # more partitions than rows leaves some partitions empty
    df = spark.createDataFrame(pdf).repartition(64)
    got = MD.fit_logistic(df, features=FEATS, weight="_w")
    x = np.column_stack([np.ones(len(pdf)), pdf[["z_a", "z_b", "z_c"]].to_numpy()])
    ref = _numpy_fit(x, pdf.is_dropoff_q3.to_numpy(dtype=float), w)
    np.testing.assert_allclose(got, ref, atol=1e-9)

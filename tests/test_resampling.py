"""Resampled intervals agree with a brute-force household bootstrap.

The households are small made-up rows built here; the brute force draws n households
with replacement B times in numpy and recomputes the statistic from the drawn rows.
"""

import numpy as np
import pandas as pd

from cartlens.operators.resampling import cell_count_ci, centered_total_ci

B = 4000


def _close(lo, hi, lo_ref, hi_ref, frac=0.10):
    width = hi_ref - lo_ref
    assert abs(lo - lo_ref) <= frac * width, (lo, lo_ref, width)
    assert abs(hi - hi_ref) <= frac * width, (hi, hi_ref, width)


def test_cell_counts_match_household_resampling(spark):
    rng = np.random.default_rng(7)
    n = 600
    is_new = rng.random(n) < 0.35
    buys = rng.random(n) < np.where(is_new, 0.30, 0.45)
    cells = [int((is_new & buys).sum()), int((is_new & ~buys).sum()), int((~is_new & buys).sum()), int((~is_new & ~buys).sum())]
    df = spark.createDataFrame([("cat", *cells)], "k string, c0 long, c1 long, c2 long, c3 long")

    def lift(d):
        return (d[:, 0] / (d[:, 0] + d[:, 1])) / (d[:, 2] / (d[:, 2] + d[:, 3]))

    got = cell_count_ci(df, ["k"], ["c0", "c1", "c2", "c3"], lift, ("lo", "hi"), B, 42).first()
    idx = rng.integers(0, n, size=(B, n))
    nw, bu = is_new[idx], buys[idx]
    ref = ((nw & bu).sum(1) / nw.sum(1)) / ((~nw & bu).sum(1) / (~nw).sum(1))
    lo_ref, hi_ref = np.percentile(ref, [2.5, 97.5])
    _close(got["lo"], got["hi"], lo_ref, hi_ref)


def test_centered_total_matches_household_resampling(spark):
    rng = np.random.default_rng(11)
    n = 400
    # skewed positive amounts, like dollars at risk
    x = rng.lognormal(2.0, 1.2, size=n)
    pdf = pd.DataFrame({"household_id": [f"h{i:05d}" for i in range(n)], "seg": "s", "x": x})
    got = centered_total_ci(spark.createDataFrame(pdf), ["seg"], "x", B, 42, ("lo", "hi")).first()
    ref = x[rng.integers(0, n, size=(B, n))].sum(1)
    lo_ref, hi_ref = np.percentile(ref, [2.5, 97.5])
    _close(got["lo"], got["hi"], lo_ref, hi_ref)


def test_undefined_replicates_are_skipped(spark):
    # one member household in a panel of 50: many resamples hold no member
    df = spark.createDataFrame([("a", 1, 0, 0, 49)], "k string, c0 long, c1 long, c2 long, c3 long")

    def share(d):
        m = d[:, 0] + d[:, 2]
        return np.where(m > 0, d[:, 0] / m, np.nan)

    got = cell_count_ci(df, ["k"], ["c0", "c1", "c2", "c3"], share, ("lo", "hi"), 500, 1).first()
    assert got["lo"] == 1.0 and got["hi"] == 1.0

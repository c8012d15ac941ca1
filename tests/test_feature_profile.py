"""The one-pass approximate feature profile agrees with the exact one: equal shares and
maxima, and percentiles within the stated rank error.  Rows are made up for the test,
with many zeros, negative values and repeated values."""

import numpy as np
import pandas as pd
import pytest

from cartlens.operators import features as FT
from cartlens.params import MODEL_FEATURES


def _derived(spark, n=400, seed=2):
    rng = np.random.default_rng(seed)
    cols = {"household_id": [f"h{i:04d}" for i in range(n)]}
    for j, f in enumerate(MODEL_FEATURES):
        v = rng.integers(-5, 40, size=n).astype(float) * (j + 1)
        v[rng.random(n) < 0.3] = 0.0
        cols[f] = v
    return spark.createDataFrame(pd.DataFrame(cols)), cols


@pytest.mark.parametrize("n", [7, 115, 400])
def test_approx_profile_matches_exact_within_rank_error(spark, n):
    df, cols = _derived(spark, n)
    exact = {r["feature"]: r for r in FT.feature_profile(df).collect()}
    approx = {r["feature"]: r for r in FT.feature_profile(df, approx=True, accuracy=10_000).collect()}
    assert set(exact) == set(approx) == set(MODEL_FEATURES)
    for f in MODEL_FEATURES:
        e, a = exact[f], approx[f]
        assert a["pct_zero"] == e["pct_zero"] and a["pct_le_zero"] == e["pct_le_zero"]
        assert a["max_value"] == e["max_value"]
        # between the exact percentiles one thousandth below and above
        for name, q in (("median", 0.5), ("p95", 0.95), ("p99", 0.99)):
            lo, hi = np.quantile(cols[f], [q - 0.001, q + 0.001])
            assert lo - 1e-9 <= a[name] <= hi + 1e-9, (f, name, a[name], lo, hi)

"""Distributed positions and running sums equal a plain sort, over one range and many.
Rows are made up for the test: repeated values, negative and zero amounts, and a group
with a single row."""

import numpy as np
import pandas as pd
import pytest

from cartlens.operators.ordering import exact_percentiles, with_positions


def _rows(n=500, seed=7):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "household_id": [f"h{i:05d}" for i in range(n)],
            "grp": rng.integers(0, 4, size=n),
            # few distinct values, so the id decides most ties
            "v": rng.integers(-3, 6, size=n).astype(float),
            "amt": rng.integers(-2, 50, size=n),
        }
    )
    single = pd.DataFrame({"household_id": ["z00000"], "grp": [9], "v": [1.0], "amt": [4]})
    return pd.concat([pdf, single], ignore_index=True)


def _expected(pdf, groups):
    keys = [*groups, "v", "household_id"]
    asc = [True] * len(groups) + [False, True]
    s = pdf.sort_values(keys, ascending=asc).copy()
    if groups:
        s["position"] = s.groupby(groups).cumcount() + 1
        s["cum_amt"] = s.groupby(groups)["amt"].cumsum()
    else:
        s["position"] = np.arange(1, len(s) + 1)
        s["cum_amt"] = s["amt"].cumsum()
    return s.set_index("household_id")[["position", "cum_amt"]].sort_index()


@pytest.mark.parametrize("n_ranges", [None, 1, 150])
@pytest.mark.parametrize("groups", [[], ["grp"]])
def test_positions_and_running_sums_match_a_sort(spark, n_ranges, groups):
    pdf = _rows()
    df = spark.createDataFrame(pdf).repartition(5)
    got = with_positions(
        df, order=[("v", False), ("household_id", True)], groups=groups, sums=["amt"], n_ranges=n_ranges
    )
    g = got.select("household_id", "position", "cum_amt").toPandas().set_index("household_id").sort_index()
    exp = _expected(pdf, groups)
    assert (g["position"].to_numpy() == exp["position"].to_numpy()).all()
    assert (g["cum_amt"].to_numpy() == exp["cum_amt"].to_numpy()).all()


def test_percentiles_of_large_and_small_groups_equal_numpy(spark):
    rng = np.random.default_rng(5)
    # continuous values, values with many ties, and groups of five rows and one
    groups = {
        "wide": rng.normal(size=30_000),
        "tied": rng.integers(0, 3, size=25_000).astype(float),
        "small": np.array([4.0, -1.0, 2.5, 2.5, 9.0]),
        "single": np.array([7.0]),
    }
    pdf = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in groups.items()])
    qs = [0.0, 0.01, 0.5, 0.9, 0.99, 1.0]
    df = spark.createDataFrame(pdf).repartition(7)
    found = {(r["g"], r["q"]): r["value"] for r in exact_percentiles(df, "v", qs, groups=["g"]).collect()}
    assert found == pytest.approx({(g, q): np.quantile(v, q) for g, v in groups.items() for q in qs}, rel=1e-12)
    whole = {r["q"]: r["value"] for r in exact_percentiles(df, "v", qs).collect()}
    assert whole == pytest.approx({q: np.quantile(pdf["v"], q) for q in qs}, rel=1e-12)

"""Multi-step builds: the value layer is replaced on a rerun and refuses a missing input;
the dashboard writes one CSV file per extract with the same rows as the query."""

import glob
import os
import tempfile

import pytest

from cartlens import jobs


def test_layer_build_rerun_and_missing_input(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cartlens-layers-")
    first = {r.step: r.n_rows for r in jobs.build_layer_tables(spark, sf0001, out).collect()}
    second = {r.step: r.n_rows for r in jobs.build_layer_tables(spark, sf0001, out).collect()}
    assert first == second and list(first) == [
        "household_value", "household_deciles", "decile_contribution", "household_features", "dropoff_outcome"
    ]
    assert spark.read.parquet(os.path.join(out, "household_value")).count() == first["household_value"]
    with pytest.raises(FileNotFoundError):
        jobs.build_layer_tables(spark, tempfile.mkdtemp(prefix="cartlens-empty-"), out)


def test_dashboard_extracts_are_single_csv_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cartlens-dash-")
    got = {r.extract: r.n_rows for r in jobs.dashboard_extracts_build(spark, sf0001, out).collect()}
    assert len(got) == 6
    for name, n in got.items():
        files = glob.glob(os.path.join(out, "extracts", name, "part-*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == n + 1
        assert getattr(jobs, name)(spark, sf0001).count() == n

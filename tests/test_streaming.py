"""The streamed ingest and upsert end equal to the batch jobs over the same rows, across
a restart.  Purchase rows are made up for the test, including a repeated row, a late row
and invalid rows."""

import datetime as dt
import os
import tempfile

import pytest
from cartlens.sources import purchases as P
from cartlens.streaming import history as SH
from cartlens.streaming import ingest as SI

T0 = dt.datetime(2022, 1, 1)
ROWS = [
    ("R_a", "1/2/22", 2.5, 2, "t", "PET_FOOD", "B000000001", "CA", T0),
    ("R_a", "1/2/22", 2.5, 2, "t", "PET_FOOD", "B000000001", "CA", T0),
    ("R_b", "6/30/22", 10.0, 1, None, None, None, None, T0 + dt.timedelta(days=1)),
    ("R_c", "13/45/21", 1.0, 1, "t", "X", None, "NY", T0 + dt.timedelta(days=2)),
    ("R_b", "7/1/22", 3.0, 0, "t", "X", None, "NY", T0 + dt.timedelta(days=3)),
    ("R_a", "3/3/21", 4.0, 3, "t", "BOOK", None, "WA", T0 + dt.timedelta(days=200)),
    ("R_d", "12/31/22", 7.0, 1, "t", "BOOK", None, "WA", T0 + dt.timedelta(days=400)),
    ("R_d", "1/1/23", 9.0, 1, "t", "BOOK", None, "WA", T0 + dt.timedelta(days=401)),
]


def _land(spark, landing, rows, i):
    spark.createDataFrame(rows, P.PURCHASES_SCHEMA).write.parquet(os.path.join(landing, f"arrival={i:04d}"))


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_ingest_matches_batch_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="cartlens-stream-")
    paths = SI.IngestPaths(f"{root}/landing", f"{root}/lines", f"{root}/q", f"{root}/ck")
    for i, chunk in enumerate([ROWS[:3], ROWS[3:6], ROWS[6:]]):
        _land(spark, paths.source, chunk, i)
        SI.run_ingest_once(spark, paths)
    SI.run_ingest_once(spark, paths)  # a restart with nothing new adds nothing
    raw = spark.createDataFrame(ROWS, P.PURCHASES_SCHEMA)
    assert _multiset(SI.read_ingested_lines(spark, paths.lines)) == _multiset(P.valid_lines(raw))
    assert spark.read.parquet(paths.quarantine).count() == P.rejected_lines(raw).count() == 2


def test_a_stream_run_writes_with_several_open_files(spark, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    start = SI.start_ingest

    class Noted:
        def __init__(self, query):
            self.query = query

        def awaitTermination(self):
            self.query.awaitTermination()
            seen.append(spark.conf.get(name))

        def exception(self):
            return self.query.exception()

    monkeypatch.setattr(SI, "start_ingest", lambda *a, **k: [Noted(q) for q in start(*a, **k)])
    before = spark.conf.get(name)
    paths = SI.IngestPaths(*[str(tmp_path / part) for part in ("landing", "lines", "q", "ck")])
    _land(spark, paths.source, ROWS, 0)
    SI.run_ingest_once(spark, paths)
    assert seen == ["16", "16"] and spark.conf.get(name) == before


@pytest.mark.parametrize("cuts", [[2, 4], [1, 2, 3, 7], []])
def test_arrival_history_does_not_depend_on_the_cuts(spark, cuts):
    root = tempfile.mkdtemp(prefix="cartlens-history-")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ROWS)])):
        _land(spark, f"{root}/landing", ROWS[a:b], i)
        SH.run_history_once(spark, f"{root}/landing", f"{root}/arrivals", f"{root}/ck")
    SH.run_history_once(spark, f"{root}/landing", f"{root}/arrivals", f"{root}/ck")
    # day after the first, rows, merged lines, households inserted and updated
    expected = [(0, 2, 2, 1, 0), (1, 1, 1, 1, 0), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0), (200, 1, 1, 0, 1), (400, 1, 1, 1, 0), (401, 1, 0, 0, 0)]
    got = [((r[0] - T0.date()).days, *r[1:]) for r in SH.arrival_history(spark, f"{root}/arrivals").collect()]
    assert sorted(got) == expected

"""Audits on small rows built here (dates made up for the test, odd forms included)."""

import datetime as dt

from cartlens.operators import audits as AU

DATES = ["12/4/18", "1/31/22", "2/30/21", " 3/1/20", "13/45/21", "2021-05-03", "5/3/2021", None, "", "x", "07/04/19"]


def test_date_probe_counts_each_form(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "order_date string")
    got = {r["format"]: r for r in AU.date_format_probe(df).collect()}
    assert got["M/D/YY"]["n_rows"] == len(DATES)
    assert got["M/D/YY"]["n_parsed"] == 3
    assert got["M/D/YY"]["min_date"] == dt.date(2018, 12, 4)
    assert got["M/D/YYYY"]["n_parsed"] == 1
    assert got["YYYY-MM-DD"]["n_parsed"] == 1
    assert AU.best_date_format(AU.date_format_probe(df)).count() == 0


def test_sample_is_stable_and_a_sub_multiset(spark):
    rows = [(i % 37, f"t{i % 11}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b string")
    s1 = sorted(tuple(r) for r in AU.deterministic_sample(df.repartition(3), 100, 42).collect())
    s2 = sorted(tuple(r) for r in AU.deterministic_sample(df.repartition(17), 100, 42).collect())
    assert s1 == s2 and len(s1) == 100
    from collections import Counter

    have, took = Counter(rows), Counter(s1)
    assert all(took[k] <= have[k] for k in took)
    assert len(AU.deterministic_sample(df.limit(10), 100, 42).collect()) == 10


def test_compare_tables_finds_mismatches(spark):
    left = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("c", 3, 3.0)], "k string, n long, x double")
    right = spark.createDataFrame([("a", 1, 1.0 + 1e-12), ("b", 5, 2.0), ("d", 4, 4.0)], "k string, n long, x double")
    got = {r["column_name"]: r for r in AU.compare_tables(left, right, ["k"]).collect()}
    assert got["n"]["n_mismatch"] == 1 and got["x"]["n_mismatch"] == 0
    assert got["n"]["n_only_left"] == 1 and got["n"]["n_only_right"] == 1 and not got["x"]["ok"]


def test_best_form_is_the_first_that_reaches_the_rate(spark):
    # every text is both a valid M/D/YYYY date and, read as M/D/YY, not a date at all;
    # one odd row keeps the YYYY form just above the rate
    texts = [f"{m}/{d}/2021" for m in range(1, 13) for d in (1, 15)] + ["x"]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    best = AU.best_date_format(AU.date_format_probe(df), min_rate=0.9).collect()
    assert [r["format"] for r in best] == ["M/D/YYYY"]
    assert best[0]["min_date"] == dt.date(2021, 1, 1) and best[0]["max_date"] == dt.date(2021, 12, 15)
    # when two forms qualify, the earlier candidate wins
    both = spark.createDataFrame([("1/2/21",)] * 5, "order_date string")
    assert [r["format"] for r in AU.best_date_format(AU.date_format_probe(both), min_rate=0.0).collect()] == ["M/D/YY"]

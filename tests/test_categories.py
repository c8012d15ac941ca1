"""Keyword rules resolve by order, and the sketched rollup stays within its error bound.
Labels and rules in the first test are made up for it."""

from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators.categories import rule_expression

RULES = [
    {"rule_id": 1, "priority": 10, "match_kind": "exact", "pattern": "PRINT_BOOK", "super_category": "Books"},
    {"rule_id": 2, "priority": 20, "match_kind": "contains", "pattern": "NOTEBOOK", "super_category": "Office"},
    {"rule_id": 3, "priority": 30, "match_kind": "contains", "pattern": "BOOK", "super_category": "Books"},
    {"rule_id": 4, "priority": 40, "match_kind": "contains", "pattern": "pet", "super_category": "Pet"},
    {"rule_id": 5, "priority": 99, "match_kind": "contains", "pattern": "", "super_category": "Other"},
]


def test_first_matching_rule_wins(spark):
    labels = ["PRINT_BOOK", "SPIRAL_NOTEBOOK", "BOOK_COVER", "PET_FOOD", "carpet", " PRINT_BOOK", "X"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = dict(
        df.select("label", rule_expression(RULES, F.col("label"), "rule_id").cast("long").alias("r")).collect()
    )
    assert got == {
        "PRINT_BOOK": 1,
        "SPIRAL_NOTEBOOK": 2,
        "BOOK_COVER": 3,
        "PET_FOOD": 5,
        "carpet": 4,
        " PRINT_BOOK": 3,
        "X": 5,
    }


def test_sketched_rollup_within_five_percent(spark, sf001):
    exact = {(r.super_category, r.year): r for r in jobs.category_year_rollup(spark, sf001).collect()}
    approx = jobs.category_year_rollup_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.super_category, r.year)]
        assert r.n_tx == e.n_tx and abs(r.total_gmv - e.total_gmv) < 1e-6
        assert abs(r.n_households - e.n_households) <= 0.05 * e.n_households
        assert abs(r.gmv_per_household - r.total_gmv / r.n_households) < 1e-9


def test_gateway_interval_brackets_point(spark, sf0001):
    for r in jobs.gateway_lift_ci(spark, sf0001).collect():
        if r.gateway_lift is not None and r.lift_ci_low is not None:
            assert r.lift_ci_low <= r.gateway_lift * 1.05 and r.lift_ci_high >= r.gateway_lift * 0.95

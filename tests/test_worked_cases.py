"""Cases worked out by hand: decile shares, NULL comparisons, long rule lists."""

import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators.audits import compare_tables, identity_checks
from cartlens.operators.categories import rule_expression
from cartlens.sources import purchases as P


def test_decile_contribution_of_ten_households(spark, tmp_path):
    # household i spends 10 * i dollars in one line, so each decile holds one household
    made = [(f"R_{i:02d}", "1/5/22", 10.0 * i, 1, "a", "A", "B0", "CA", None) for i in range(1, 11)]
    spark.createDataFrame(made, P.PURCHASES_SCHEMA).write.parquet(str(tmp_path / "purchases.parquet"))
    rows = {r["decile"]: r for r in jobs.decile_contribution(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert all(r["user_count"] == 1 for r in rows.values())
    assert rows[1]["decile_gmv"] == 100.0 and rows[10]["decile_gmv"] == 10.0
    assert rows[1]["pct_of_total_gmv"] == pytest.approx(100 / 550)
    assert rows[2]["cumulative_pct"] == pytest.approx(190 / 550)
    assert rows[10]["cumulative_pct"] == pytest.approx(1.0)


def test_null_against_a_number_is_a_mismatch(spark):
    left = spark.createDataFrame([(1, None), (2, 2.0), (3, None)], "id int, x double")
    right = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "id int, x double")
    row = compare_tables(left, right, ["id"]).first()
    assert row["n_mismatch"] == 1 and not row["ok"]


def test_identity_checks_without_log_shares(spark):
    metrics = ["line_items_per_user", "dollars_per_line_item", "gmv_per_user"]
    driver = spark.createDataFrame(
        [(m, 1.0, 1.0, None) for m in metrics], "metric string, top_decile_value double, bottom50_value double, log_share double"
    )
    shares = spark.createDataFrame([(0.4,), (0.6,)], "pct_of_total_gmv double")
    dropped = spark.createDataFrame([(3,)], "n_dropoff long")
    assert all(r["ok"] for r in identity_checks(driver, shares, dropped, dropped).collect())


def test_the_first_of_three_thousand_rules_decides(spark):
    rules = [{"rule_id": i, "match_kind": "exact", "pattern": f"L{i}", "super_category": f"s{i}"} for i in range(2998)]
    rules += [
        {"rule_id": 2998, "match_kind": "contains", "pattern": "L", "super_category": "with L"},
        {"rule_id": 2999, "match_kind": "contains", "pattern": "", "super_category": "rest"},
    ]
    labels = spark.createDataFrame([("L0",), ("L2997",), ("XL",), ("q",)], "label string")
    found = labels.select(rule_expression(rules, F.col("label"), "super_category")).collect()
    assert [r[0] for r in found] == ["s0", "s2997", "with L", "rest"]

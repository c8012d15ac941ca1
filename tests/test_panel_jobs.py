"""Jobs over whole panels, checked on rows made up for the tests and on the smallest tables."""

import datetime as dt
import glob
import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators import audits as AU
from cartlens.operators import backtest as BT
from cartlens.operators import categories as CT
from cartlens.operators import retention as RT
from cartlens.params import PanelParams
from cartlens.sources import purchases as P
from cartlens.sources.files import CSV_FORM, read_csv_table

NOW = dt.datetime(2022, 5, 1, 10, 30, 0, 123456)


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", " ", " edge ", 'a "quoted" one', '"', "a,b", "two\nlines", "cr\r\nlf", "\r", "\\", 'back\\"slash', "é中🙂", "NULL", "#x"]
    made = [("R_a", "1/2/22", 0.1 + i, 2**40 + i, t, t, t, t, NOW) for i, t in enumerate(texts)]
    made.append((None,) * 9)
    raw = spark.createDataFrame(made, P.PURCHASES_SCHEMA)
    raw.write.options(**CSV_FORM).csv(str(tmp_path / "p"))
    assert sorted(read_csv_table(spark, str(tmp_path / "p"), P.PURCHASES_SCHEMA).collect(), key=repr) == sorted(raw.collect(), key=repr)


def test_files_are_ingested_with_their_categories(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        ",".join(P.PURCHASES_SCHEMA.names) + '\nR_a,1/2/22,2.5,2,"a, ""b""",PET,,CA,2022-01-03T00:00:00.000000\n'
        "R_a,1/2/22,2.5,2,x,pet,,CA,2022-01-03T00:00:00.000000\nR_b,x,1,1,,PET,,,2022-01-03T00:00:00.000000\n"
        "R_b,1/3/22,1,1,,,,,2022-01-03T00:00:00.000000\n"
    )
    (tmp_path / "s.csv").write_text("response_id,q_demos_age,q_demos_hispanic,q_demos_race,q_demos_education,q_demos_income,"
                                    "q_demos_gender,q_demos_state,q_shop_accounts,q_shop_hh_size,q_shop_freq,q_life_changes\n"
                                    'R_a,1,2,"x,y",,5,6,7,8,0123,10,11\n')
    (tmp_path / "m.json").write_text(json.dumps({"raw_to_super": {"PET": "Pet"}, "other": [1]}, indent=1))
    paths = [str(tmp_path / n) for n in ("p.csv", "s.csv", "m.json", "out")]
    lines = jobs.ingest_source_files(spark, *paths)
    assert sorted((r["household_id"], r["line_value"], r["title"] or "", r["super_category"]) for r in lines.collect()) == [
        ("R_a", 5.0, 'a, "b"', "Pet"), ("R_a", 5.0, "x", "Other / Unknown"), ("R_b", 1.0, "", "Other / Unknown")
    ]
    assert [r["reason"] for r in spark.read.parquet(f"{paths[3]}/rejected_lines").collect()] == ["bad_date"]
    survey = spark.read.parquet(f"{paths[3]}/survey").first()
    assert survey["race_multi"] == "x,y" and survey["hh_size"] == "0123" and survey["education"] is None


def test_full_run_stores_tables_that_equal_the_queries(spark, sf0001, tmp_path):
    out = str(tmp_path / "run")
    first = jobs.panel_full_run(spark, sf0001, out).collect()
    tables = {r["table_name"]: r for r in first}
    assert len(tables) == 22 and [r["layer"] for r in first] == sorted(r["layer"] for r in first)
    assert tables["purchases_ingest"]["n_rows"] + tables["rejected_lines"]["n_rows"] == spark.read.parquet(f"{sf0001}/purchases.parquet").count()
    for name in ("household_deciles", "dropoff_outcome", "derived_features", "cohort_gateway"):
        alone, kept = getattr(jobs, name)(spark, sf0001), spark.read.parquet(f"{out}/{name}")
        assert alone.exceptAll(kept).isEmpty() and kept.exceptAll(alone).isEmpty(), name
    kept = {r["household_id"]: r["dollar_at_risk"] for r in spark.read.parquet(f"{out}/revenue_at_risk").collect()}
    alone = {r["household_id"]: r["dollar_at_risk"] for r in jobs.revenue_at_risk(spark, sf0001).collect()}
    assert kept == pytest.approx(alone)
    assert len(glob.glob(f"{out}/lorenz_extract/*.csv")) == 1
    assert jobs.panel_full_run(spark, sf0001, out).collect() == first
    with pytest.raises(FileNotFoundError):
        jobs.panel_full_run(spark, str(tmp_path / "nothing"), out)


def _purchases(n_households=60, seed=3):
    rng, start = random.Random(seed), dt.date(2019, 1, 1)
    rows = []
    for h in range(n_households):
        last = rng.randint(200, 1500)
        for _ in range(rng.randint(1, 40)):
            day = start + dt.timedelta(days=rng.randint(0, last))
            rows.append((f"R_{h}", f"{day.month}/{day.day}/{day:%y}", float(rng.randint(1, 50)), rng.choice([1, 1, 2, 0]), "t", rng.choice("ABC"), None, None, NOW))
    return rows


def test_later_purchases_do_not_change_the_scores_of_a_cutoff(spark):
    rows = _purchases()
    cutoff = dt.date(2022, 4, 1)

    def rated(made):
        raw = spark.createDataFrame(made, P.PURCHASES_SCHEMA)
        return {r["cutoff"]: r for r in BT.walk_forward(P.classify(raw)).collect()}

    before = rated(rows)
    assert len(before) == 11 and min(before) == dt.date(2020, 4, 1) and max(before) == dt.date(2022, 10, 1)
    # a household that is new, and one that was silent, buy a lot later on
    after = rated([*rows, *[(h, "4/1/22", 900.0, 3, "t", "Z", None, None, NOW) for h in ("R_new", "R_1")]])
    for day, row in before.items():
        if day < cutoff:
            assert {k: v for k, v in row.asDict().items() if k != "realised_rar"} == pytest.approx(
                {k: v for k, v in after[day].asDict().items() if k != "realised_rar"}
            )
    assert after[cutoff]["predicted_rar"] == pytest.approx(before[cutoff]["predicted_rar"])
    assert after[cutoff]["n_households"] == before[cutoff]["n_households"]


def test_months_are_moved_once_for_all_cutoffs(spark):
    schema = "household_id string, month date, n long, u long, last_day date, labels array<string>"
    months = spark.createDataFrame([("R_1", dt.date(2021, 3, 1), 1, 500, dt.date(2021, 3, 9), ["A"])], schema)
    tables = BT.model_tables(months, [dt.date(2021, 7, 1), dt.date(2021, 10, 1)])
    assert tables._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r["run"] for r in tables.orderBy("run").collect()] == [0, 1]


def test_backtest_without_drop_offs_has_no_model(spark):
    months = [f"{m}/2/{y}" for y in range(19, 23) for m in range(1, 13)]
    rows = [(h, d, 5.0, 1, "t", "A", None, None, NOW) for h in ("R_1", "R_2") for d in months]
    found = BT.walk_forward(P.classify(spark.createDataFrame(rows, P.PURCHASES_SCHEMA))).collect()
    assert all(r["n_households"] == 2 and r["n_dropoff"] == 0 and r["auc"] is r["predicted_rar"] is None and r["realised_rar"] == 0 for r in found)


def test_reactivation_equals_a_loop_over_households_and_quarters(spark):
    rows = _purchases(seed=9)
    lines = P.valid_lines(spark.createDataFrame(rows, P.PURCHASES_SCHEMA))
    bought = {}
    for r in lines.where("order_date < '2023-01-01'").collect():
        bought.setdefault(r["household_id"], set()).add((r["order_date"].year - 2018) * 4 + (r["order_date"].month - 1) // 3)
    expected = {}
    for quarters in bought.values():
        for q in range(1, 20):
            if any(p < q for p in quarters):
                row = expected.setdefault(q - 1 - max(p for p in quarters if p < q), [0, 0, 0, 0])
                row[0] += 1
                row[1] += q in quarters
                if q <= 16:
                    row[2] += 1
                    row[3] += any(q <= p < q + 4 for p in quarters)
    found = RT.reactivation_curve(lines.unionByName(lines)).collect()
    assert {r["silent_quarters"]: [r["n_observations"], r["n_returned"], r["n_year_observations"], r["n_year_returned"]] for r in found} == expected


def test_scale_interval_matches_drawing_households(spark):
    rng = np.random.default_rng(4)
    spent = np.where(rng.random(300) < 0.4, rng.gamma(1.0, 80.0, 300).round(2), 0.0)
    ids = [f"R_{i}" for i in range(300)]
    made = [("Pet", h, 2022, float(v)) for h, v in zip(ids, spent) if v > 0] + [("Toys", ids[0], 2018, 5.0)]
    lines = spark.createDataFrame(made, "super_category string, household_id string, year long, line_value double")
    growth = spark.createDataFrame([("Pet", 1.0, 1.0), ("Toys", 0.0, None)], "super_category string, scale_2022_gmv double, per_hh_scale_2022 double")
    found = {r["super_category"]: r for r in CT.scale_ci(lines, spark.createDataFrame([(i,) for i in ids], "household_id string"), growth, PanelParams()).collect()}
    drawn = spent[rng.integers(0, 300, size=(20_000, 300))]
    totals = drawn.sum(axis=1)
    for values, name in ((totals, "scale_ci"), (totals / (drawn > 0).sum(axis=1), "per_hh_ci")):
        low, high = np.percentile(values, [[0.5, 4.5], [95.5, 99.5]])
        assert low[0] <= found["Pet"][f"{name}_low"] <= low[1] and high[0] <= found["Pet"][f"{name}_high"] <= high[1]
    assert (found["Toys"]["scale_ci_low"], found["Toys"]["scale_ci_high"], found["Toys"]["per_hh_ci_low"]) == (0.0, 0.0, None)


def test_digests_are_those_of_the_bytes(spark, tmp_path):
    made = {"a.csv": b"x\ny\n", "b c.csv": b"x\ny", "empty.csv": b"", "large.csv": b"0123456789abcde\n" * 1_200_000, "_hidden": b"x"}
    for name, data in made.items():
        (tmp_path / name).write_bytes(data)
    found = {r["file_name"]: tuple(r)[2:] for r in AU.file_digests(spark, {"t": str(tmp_path)}).collect()}
    lines = {"a.csv": 2, "b c.csv": 2, "empty.csv": 0, "large.csv": 1_200_000}
    assert found == {n: (len(made[n]), hashlib.sha256(made[n]).hexdigest(), k) for n, k in lines.items()}


def test_delivery_is_compared_with_the_documented_figures(spark):
    raw = spark.createDataFrame([("R_a", -2.0, 3), ("R_a", 10.0, 1), ("r_a", None, 1)], "household_id string, unit_price double, quantity long")
    facts = tuple(AU.ExpectedFact(n, e, lo, hi, o) for n, e, lo, hi, o in
                  [("purchase_rows", 4, 3, 5, False), ("households", 2, 2, 2, False), ("respondents", 1, 1, 1, False), ("total_gmv", 5, 4, 6, True)])
    found = {r["fact"]: (r["actual"], r["deviation"], r["ok"]) for r in AU.delivery_check(raw, raw.where(F.lit(False)), facts).collect()}
    assert found == {"purchase_rows": (3.0, 0.25, True), "households": (2.0, 0.0, True), "respondents": (0.0, 1.0, False), "total_gmv": (4.0, 0.2, False)}


def test_identities_of_a_panel_without_a_bottom_group(spark, tmp_path):
    made = [(f"R_{i}", "1/5/22", 10.0 * i, 1, "a", "A", "B0", "CA", NOW) for i in range(1, 6)]
    spark.createDataFrame(made, P.PURCHASES_SCHEMA).write.parquet(str(tmp_path / "purchases.parquet"))
    found = {r["check_name"]: r["ok"] for r in jobs.identity_checks(spark, str(tmp_path)).collect()}
    assert found["driver_product"] and found["driver_product_bottom"] is None

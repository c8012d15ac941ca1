"""Revenue at risk: expected next-quarter value times drop-off probability, rolled up by
decile and by survey segment, with distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numeric import round_half_away, safe_div
from cartlens.operators.ordering import exact_percentiles
from cartlens.operators.resampling import centered_total_ci
from cartlens.operators.segments import segment_members, top_and_bottom
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.operators.scalars import with_scalars

RAR_COLUMNS = ["household_id", "prob_dropoff_q3", "prob_active_q3", "expected_q3_gmv", "dollar_at_risk", "decile"]
SEGMENT_RISK_COLUMNS = ["dimension", "value", "n_households", "rar_total", "rar_per_household", "rar_share", "rar_panel_share"]


def revenue_at_risk(scores: DataFrame, features: DataFrame, deciles: DataFrame, quarters_per_year: int = 4) -> DataFrame:
    """Per household: expected quarter value (trailing year / 4) and the part at risk."""
    j = scores.join(features.select("household_id", "gmv_trailing_12m"), "household_id", "inner").join(
        deciles.select("household_id", "decile"), "household_id", "inner"
    )
    expected = F.col("gmv_trailing_12m") / F.lit(float(quarters_per_year))
    return j.select(
        "household_id",
        "prob_dropoff_q3",
        "prob_active_q3",
        expected.alias("expected_q3_gmv"),
        (F.col("prob_dropoff_q3") * expected).alias("dollar_at_risk"),
        F.col("decile").cast("long"),
    )


def decile_risk(rar: DataFrame) -> DataFrame:
    per = rar.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum("dollar_at_risk").alias("rar_total"),
        F.sum("expected_q3_gmv").alias("expected_total"),
        F.avg("prob_dropoff_q3").alias("mean_prob_dropoff"),
    )
    tot = rar.agg(F.sum("dollar_at_risk").alias("_panel"))
    return with_scalars(per, tot).select(
        F.col("decile").cast("long"),
        F.col("n_households").cast("long"),
        "rar_total",
        F.when(F.col("_panel") == 0, F.lit(None).cast("double")).otherwise(F.col("rar_total") / F.col("_panel")).alias("rar_share_of_panel"),
        "expected_total",
        "mean_prob_dropoff",
    )


def risk_amplification(contribution: DataFrame, drisk: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per decile (and for the mid band as decile NULL): risk share over value share."""
    j = contribution.select("decile", F.col("pct_of_total_gmv").alias("gmv_share")).join(
        drisk.select("decile", F.col("rar_share_of_panel").alias("rar_share")), on="decile", how="full_outer"
    )
    band = j.filter(F.col("decile").isin(*params.mid_groups)).agg(
        F.sum("gmv_share").alias("gmv_share"), F.sum("rar_share").alias("rar_share")
    ).select(F.lit(None).cast("long").alias("decile"), "gmv_share", "rar_share")
    both = j.select("decile", "gmv_share", "rar_share").unionByName(band)
    return both.select(
        F.col("decile").cast("long"),
        "gmv_share",
        "rar_share",
        F.when(F.col("gmv_share") == 0, F.lit(None).cast("double")).otherwise(F.col("rar_share") / F.col("gmv_share")).alias("amplification"),
    )


def risk_members(rar: DataFrame, segmented: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Long form of segment memberships carrying each household's risk and expectation."""
    base = segmented.drop("decile").join(
        rar.select("household_id", "decile", "dollar_at_risk", "expected_q3_gmv"), "household_id", "inner"
    )
    return segment_members(base, params, keep=("dollar_at_risk", "expected_q3_gmv"), include_decile=True)


def segment_risk(members: DataFrame, rar: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    per = members.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum("dollar_at_risk").alias("rar_total"),
        F.sum("expected_q3_gmv").alias("_exp"),
    )
    tot = rar.agg(F.sum("dollar_at_risk").alias("_panel"))
    return (
        with_scalars(per.filter(F.col("n_households") >= params.min_support), tot)
        .select(
            "dimension",
            "value",
            F.col("n_households").cast("long"),
            "rar_total",
            (F.col("rar_total") / F.col("n_households")).alias("rar_per_household"),
            F.when(F.col("_exp") == 0, F.lit(0.0)).otherwise(F.col("rar_total") / F.col("_exp")).alias("rar_share"),
            F.when(F.col("_panel") == 0, F.lit(None).cast("double")).otherwise(F.col("rar_total") / F.col("_panel")).alias("rar_panel_share"),
        )
    )


def top_risk_segments(seg: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    s = seg.filter(F.col("dimension") != "decile")
    by_dollars = top_and_bottom(s, "rar_total", 10, 0, sides=("by_dollars", "_"), side_col="list").filter(F.col("list") == "by_dollars")
    by_share = top_and_bottom(
        s.filter(F.col("n_households") >= params.min_support_share), "rar_share", 5, 0, sides=("by_share", "_"), side_col="list"
    ).filter(F.col("list") == "by_share")
    return by_dollars.unionByName(by_share).select("list", "rank", "dimension", "value", "n_households", "rar_total", "rar_share")


def risk_profile(rar: DataFrame, actual_q3: DataFrame) -> DataFrame:
    """Distribution of dollars at risk and its ratio to expected and actual quarter value.

    ``actual_q3`` is one row with ``actual_q3_gmv``."""
    pct = exact_percentiles(rar, "dollar_at_risk", [0.5, 0.9, 0.99])
    p = pct.agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_rar"),
        F.max(F.when(F.col("q") == 0.9, F.col("value"))).alias("p90_rar"),
        F.max(F.when(F.col("q") == 0.99, F.col("value"))).alias("p99_rar"),
    )
    a = rar.agg(
        F.sum("dollar_at_risk").alias("panel_rar"),
        F.avg("dollar_at_risk").alias("mean_rar"),
        F.max("dollar_at_risk").alias("max_rar"),
        safe_div(F.count_if(F.col("dollar_at_risk") == 0), F.count(F.lit(1))).alias("zero_share"),
        F.sum("expected_q3_gmv").alias("_exp"),
    )
    j = with_scalars(a, p, actual_q3)
    return j.select(
        "panel_rar",
        "mean_rar",
        "median_rar",
        "p90_rar",
        "p99_rar",
        "max_rar",
        "zero_share",
        safe_div(F.col("panel_rar"), F.col("_exp")).alias("rar_over_expected"),
        "actual_q3_gmv",
        safe_div(F.col("panel_rar"), F.col("actual_q3_gmv")).alias("rar_over_actual"),
    )


def actual_quarter_value(lines: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    from cartlens.functions.money import from_units, to_units

    d = F.col("order_date")
    q = lines.filter((d >= F.lit(params.cutoff_date)) & (d < F.lit(params.outcome_end)))
    q = q.join(value.select("household_id"), "household_id", "left_semi")
    return q.agg(F.coalesce(from_units(F.sum(to_units(F.col("line_value")))), F.lit(0.0)).alias("actual_q3_gmv"))


def independence_check(rar: DataFrame) -> DataFrame:
    a = rar.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prob_dropoff_q3").alias("mp"),
        F.avg("expected_q3_gmv").alias("me"),
        F.stddev_pop("prob_dropoff_q3").alias("sp"),
        F.stddev_pop("expected_q3_gmv").alias("se"),
        F.corr("prob_dropoff_q3", "expected_q3_gmv").alias("r"),
        F.sum("dollar_at_risk").alias("actual_rar"),
    )
    baseline = F.col("n") * F.col("mp") * F.col("me")
    return a.select(
        F.when((F.col("sp") == 0) | (F.col("se") == 0), F.lit(None).cast("double")).otherwise(F.col("r")).alias("pearson_r"),
        baseline.alias("baseline_rar"),
        "actual_rar",
        safe_div(F.col("actual_rar"), baseline).alias("actual_over_baseline"),
    )


def risk_decile_extract(drisk: DataFrame) -> DataFrame:
    tot = drisk.agg(F.sum("rar_total").alias("_panel"))
    dollars = round_half_away(F.col("rar_total"), 2)
    return with_scalars(drisk, tot).select(
        "decile",
        dollars.alias("rar_dollars"),
        round_half_away(F.lit(100.0) * safe_div(dollars, F.col("_panel")), 2).alias("panel_share_pct"),
        round_half_away(F.lit(100.0) * F.col("mean_prob_dropoff"), 2).alias("mean_prob_dropoff_pct"),
        "n_households",
    )


def risk_segment_extract(seg: DataFrame) -> DataFrame:
    return seg.select(
        F.concat_ws(": ", F.col("dimension"), F.col("value")).alias("label"),
        "dimension",
        "value",
        "n_households",
        round_half_away(F.col("rar_total"), 2).alias("rar_dollars"),
        round_half_away(F.col("rar_per_household"), 2).alias("rar_per_household"),
        round_half_away(F.lit(100.0) * F.col("rar_share"), 2).alias("rar_share_pct"),
    )


def segment_risk_ci(members: DataFrame, seg: DataFrame, params: PanelParams = DEFAULT_PARAMS, n_replicates: int | None = None) -> DataFrame:
    """Segment risk rows with a 95% interval of the segment's total revenue at risk when its
    households are resampled; the lower bound is floored at zero."""
    ci = centered_total_ci(
        members.join(seg.select("dimension", "value"), ["dimension", "value"], "left_semi"),
        ["dimension", "value"],
        "dollar_at_risk",
        n_replicates or params.n_replicates,
        params.seed,
    )
    return seg.join(ci, ["dimension", "value"], "left").select(
        "dimension",
        "value",
        "n_households",
        "rar_total",
        "rar_per_household",
        "rar_share",
        F.greatest(F.col("ci_lower"), F.lit(0.0)).alias("ci_lower"),
        "ci_upper",
    )

"""Category layer: raw labels rolled up to super categories, yearly value by category,
scale × growth allocation, new-cohort gateway penetration and the crosswalk from
categories to value deciles and revenue at risk.

Raw labels are many and dirty but the map and the rule list are small fixed tables, so
labels are resolved with a broadcast lookup (size checked) or with one compiled CASE
expression: no line-level shuffle is spent on the taxonomy.  Everything per category is
first reduced per (category, household) — a household contributes at most one row per
category however many lines it has — so the household holding a large share of all lines
is collapsed map-side before any shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import round_half_away, safe_div
from cartlens.operators.materialize import fan_out
from cartlens.operators.resampling import cell_count_ci, replicate_sums
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import VALID_LINES_SQL
from cartlens.sources.taxonomy import map_lookup

ROLLUP_COLUMNS = ["super_category", "year", "n_tx", "total_gmv", "n_households", "gmv_per_household"]

# names of the coverage buckets, in report order
COVERAGE_BUCKETS = ["mapped", "mapped_unknown", "unmapped", "null_category"]


# ---------------------------------------------------------------- label resolution


def categorised_lines(lines: DataFrame, category_map: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Capped lines with ``super_category`` (exact-label lookup; a NULL label or a label
    without a map row goes to the unknown bucket) and the order ``year``."""
    capped = lines.filter(F.col("order_date") < F.lit(params.cap_date))
    lookup = map_lookup(category_map)
    j = capped.join(lookup, capped["category"] == lookup["raw_category"], "left")
    return j.select(
        "household_id",
        "order_date",
        F.year("order_date").cast("long").alias("year"),
        "line_value",
        "category",
        F.coalesce(F.col("super_category"), F.lit(params.unknown_category)).alias("super_category"),
        F.col("raw_category").isNotNull().alias("_in_map"),
    )


def map_coverage(lines: DataFrame, category_map: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Capped value per coverage bucket; all four buckets are reported, empty ones as 0."""
    capped = lines.filter(F.col("order_date") < F.lit(params.cap_date))
    lookup = map_lookup(category_map)
    j = capped.join(lookup, capped["category"] == lookup["raw_category"], "left")
    bucket = (
        F.when(F.col("category").isNull(), F.lit("null_category"))
        .when(F.col("raw_category").isNull(), F.lit("unmapped"))
        .when(F.col("super_category") == F.lit(params.unknown_category), F.lit("mapped_unknown"))
        .otherwise(F.lit("mapped"))
    )
    # per (bucket, label) first: labels are few, so the distinct count needs no line shuffle
    per_label = j.groupBy(bucket.alias("bucket"), F.col("category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_units(F.col("line_value"))).alias("u")
    )
    per = per_label.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.sum("u").alias("u"), F.count("category").alias("n_labels")
    )
    spark = lines.sparkSession
    all_buckets = spark.createDataFrame([(b, i) for i, b in enumerate(COVERAGE_BUCKETS)], "bucket string, _o int")
    out = all_buckets.join(per, "bucket", "left")
    w_all = Window.partitionBy(F.lit(0))  # four rows
    return out.select(
        "bucket",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_lines"),
        from_units(F.coalesce(F.col("u"), F.lit(0))).alias("gmv"),
        safe_div(F.coalesce(F.col("u"), F.lit(0)), F.sum(F.coalesce(F.col("u"), F.lit(0))).over(w_all)).alias(
            "gmv_share"
        ),
        F.coalesce(F.col("n_labels"), F.lit(0)).cast("long").alias("n_labels"),
    )


def rule_expression(rules: list[dict], label: Column, field: str) -> Column:
    """First matching rule's ``field`` for ``label``, as one CASE chain in rule order.

    ``exact`` compares the whole label, ``contains`` looks for the pattern anywhere; both
    are case-sensitive and untrimmed, and an empty pattern matches every label."""
    expr = None
    for r in rules:
        pat = r["pattern"] if r["pattern"] is not None else ""
        if r["match_kind"] == "exact":
            cond = label == F.lit(pat)
        elif r["match_kind"] == "contains":
            cond = F.lit(True) if pat == "" else F.instr(label, F.lit(pat)) > 0
        else:
            raise ValueError(f"unknown match_kind {r['match_kind']!r} in rule {r['rule_id']}")
        # all branches stand side by side: nested ones exhaust the stack on long lists
        expr = (F if expr is None else expr).when(cond, F.lit(r[field]))
    return F.lit(None) if expr is None else expr


def rule_map(raw_purchases: DataFrame, rules: list[dict], category_map: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw label with its first matching rule and the map's answer."""
    labels = raw_purchases.select(F.col("category").alias("raw_category")).filter(
        F.col("raw_category").isNotNull()
    ).distinct()
    lookup = map_lookup(category_map).withColumnRenamed("super_category", "map_super_category")
    ruled = labels.select(
        "raw_category",
        rule_expression(rules, F.col("raw_category"), "rule_id").cast("long").alias("rule_id"),
        rule_expression(rules, F.col("raw_category"), "super_category").cast("string").alias("rule_super_category"),
    )
    j = ruled.join(lookup, "raw_category", "left")
    return j.select(
        "raw_category",
        "rule_id",
        "rule_super_category",
        "map_super_category",
        (
            F.col("rule_super_category").isNotNull()
            & F.col("map_super_category").isNotNull()
            & (F.col("rule_super_category") == F.col("map_super_category"))
        ).alias("agrees"),
    )


# ---------------------------------------------------------------- yearly rollups


def category_household_year(cat_lines: DataFrame) -> DataFrame:
    """One row per (super_category, year, household): lines and value in exact units."""
    return cat_lines.groupBy("super_category", "year", "household_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_units(F.col("line_value"))).alias("u")
    )


def year_rollup(cat_lines: DataFrame) -> DataFrame:
    """Lines, value and buying households per (super_category, year), exact."""
    per = category_household_year(cat_lines).groupBy("super_category", "year").agg(
        F.sum("n").alias("n_tx"), F.sum("u").alias("u"), F.count(F.lit(1)).alias("n_households")
    )
    return per.select(
        "super_category",
        F.col("year").cast("long"),
        F.col("n_tx").cast("long"),
        from_units(F.col("u")).alias("total_gmv"),
        F.col("n_households").cast("long"),
        safe_div(from_units(F.col("u")), F.col("n_households")).alias("gmv_per_household"),
    )


def year_rollup_approx(cat_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Same table in one aggregation: exact lines and value, households from a HyperLogLog++
    sketch (relative standard deviation ``rsd``), so no (category, year, household) rows are
    shuffled at all."""
    per = cat_lines.groupBy("super_category", "year").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.sum(to_units(F.col("line_value"))).alias("u"),
        F.approx_count_distinct("household_id", rsd).alias("n_households"),
    )
    return per.select(
        "super_category",
        F.col("year").cast("long"),
        F.col("n_tx").cast("long"),
        from_units(F.col("u")).alias("total_gmv"),
        F.col("n_households").cast("long"),
        safe_div(from_units(F.col("u")), F.col("n_households")).alias("gmv_per_household"),
    )


def year_pivot(rollup: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Value per super category in columns ``gmv_<year>`` for the analysed years, 0 if none."""
    years = params.years
    p = rollup.groupBy("super_category").pivot("year", years).agg(F.sum("total_gmv"))
    return p.select(
        "super_category",
        *[F.coalesce(F.col(str(y)), F.lit(0.0)).cast("double").alias(f"gmv_{y}") for y in years],
    )


def scale_growth(pivot: DataFrame, rollup: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Scale of the last year, compound growth over the span, growth since the base year,
    year-to-year volatility and value per buying household of the last year."""
    first, last, base = params.first_year, params.last_year, params.growth_base_year
    g = {y: F.col(f"gmv_{y}") for y in params.years}
    k = float(len(params.years))
    mean = sum(g.values()) / F.lit(k)
    var = sum((c - mean) * (c - mean) for c in g.values()) / F.lit(k)
    hh_last = rollup.filter(F.col("year") == F.lit(last)).select(
        "super_category", F.col("n_households").alias("_hh")
    )
    j = pivot.join(hh_last, "super_category", "left")
    n_hh = F.coalesce(F.col("_hh"), F.lit(0)).cast("long")
    return j.select(
        "super_category",
        g[last].alias("scale_2022_gmv"),
        F.when(g[first] != 0, F.pow(g[last] / g[first], F.lit(1.0 / params.growth_years)) - F.lit(1.0)).alias(
            "cagr_4y"
        ),
        F.when(g[base] != 0, (g[last] - g[base]) / g[base]).alias("growth_2020"),
        F.when(mean != 0, F.sqrt(var) / mean).alias("volatility_cv"),
        n_hh.alias("n_households_2022"),
        F.when(n_hh != 0, g[last] / n_hh.cast("double")).alias("per_hh_scale_2022"),
    )


def quadrant(sg: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Scale × growth quadrant of each analysed category around the category medians."""
    analysed = sg.filter((F.col("super_category") != F.lit(params.unknown_category)) & F.col("cagr_4y").isNotNull())
    # one row per super category: a bounded table, so a single window is a handful of rows
    w = Window.partitionBy(F.lit(0))
    m = analysed.select(
        "super_category",
        "scale_2022_gmv",
        "cagr_4y",
        F.percentile(F.col("scale_2022_gmv"), 0.5).over(w).alias("median_scale"),
        F.percentile(F.col("cagr_4y"), 0.5).over(w).alias("median_cagr"),
    )
    s, c, ms, mc = F.col("scale_2022_gmv"), F.col("cagr_4y"), F.col("median_scale"), F.col("median_cagr")
    q = (
        F.when((F.abs(s - ms) < F.lit(1.0)) | (F.abs(c - mc) < F.lit(1e-9)), F.lit("Boundary"))
        .when((s > ms) & (c > mc), F.lit("INVEST"))
        .when((s < ms) & (c > mc), F.lit("BET-small"))
        .when((s > ms) & (c < mc), F.lit("MAINTAIN"))
        .otherwise(F.lit("HARVEST"))
    )
    return m.withColumn("quadrant", q)


def allocation_extract(quad: DataFrame, sg: DataFrame) -> DataFrame:
    """Dashboard rows of the allocation panel: rounded dollars and growth in percent."""
    j = quad.join(sg.select("super_category", "n_households_2022"), "super_category", "left")
    return j.select(
        "super_category",
        round_half_away(F.col("scale_2022_gmv"), 0).alias("scale_2022_gmv"),
        round_half_away(F.lit(100.0) * F.col("cagr_4y"), 1).alias("cagr_pct"),
        F.col("n_households_2022").cast("long").alias("n_households"),
        "quadrant",
        round_half_away(F.col("median_scale"), 0).alias("median_scale"),
        round_half_away(F.lit(100.0) * F.col("median_cagr"), 1).alias("median_cagr_pct"),
    )


def subcategory_growth(cat_lines: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per raw label with a line in the first or last year: value in both, buyers in the last,
    compound growth, and its part in the growth of its super category, ranked by gained value.

    Lines are reduced to (label, household) first, so buyers are counted without a distinct."""
    first, last = params.first_year, params.last_year
    u = to_units(F.col("line_value"))
    in_first, in_last = F.col("year") == F.lit(first), F.col("year") == F.lit(last)
    per = cat_lines.where(in_first | in_last).groupBy("super_category", F.col("category").alias("raw_category"), "household_id").agg(
        F.sum(F.when(in_first, u).otherwise(0)).alias("u0"), F.sum(F.when(in_last, u).otherwise(0)).alias("u1"),
        F.max(in_last.cast("int")).alias("buys"),
    )
    labels = per.groupBy("super_category", "raw_category").agg(F.sum("u0").alias("u0"), F.sum("u1").alias("u1"), F.sum("buys").alias("buyers"))
    # a window holds the labels of one super category, never lines
    whole = Window.partitionBy("super_category")
    gained = F.col("u1") - F.col("u0")
    order = whole.orderBy(F.round(gained / 100).desc(), F.col("raw_category").asc_nulls_last())
    return labels.select(
        "super_category",
        "raw_category",
        from_units(F.col("u0")).alias("gmv_2018"),
        from_units(F.col("u1")).alias("gmv_2022"),
        F.col("buyers").cast("long").alias("n_households_2022"),
        (F.pow(safe_div(F.col("u1"), F.col("u0")), F.lit(1.0 / params.growth_years)) - 1).alias("cagr_4y"),
        safe_div(gained, F.sum("u0").over(whole)).alias("growth_contribution"),
        F.row_number().over(order).cast("long").alias("growth_rank"),
    )


def loyalty_depth(cat_lines: DataFrame, deciles: DataFrame) -> DataFrame:
    """Per super category and value decile: buyers, their share of the decile's households, and
    how often and for how much they buy.  A day counts once however many lines it has."""
    days = cat_lines.groupBy("super_category", "household_id", "order_date").agg(F.sum(to_units(F.col("line_value"))).alias("u"))
    buyers = days.groupBy("super_category", "household_id").agg(F.count("*").alias("days"), F.sum("u").alias("u"))
    placed = buyers.join(deciles.select("household_id", "decile"), "household_id")
    per = placed.groupBy("super_category", "decile").agg(
        F.count("*").alias("n_buyers"), F.sum("days").alias("days"), F.count_if(F.col("days") > 1).alias("repeat"), F.sum("u").alias("u")
    )
    n = F.col("n_buyers")
    return per.join(deciles.groupBy("decile").agg(F.count("*").alias("households")), "decile").select(
        "super_category",
        F.col("decile").cast("long").alias("decile"),
        "n_buyers",
        (n / F.col("households")).alias("buyer_share"),
        (F.col("days") / n).alias("purchase_days_per_buyer"),
        (F.col("repeat") / n).alias("repeat_buyer_share"),
        (from_units(F.col("u")) / n).alias("gmv_per_buyer"),
    )


# ---------------------------------------------------------------- buyers, crosswalk, gateway


def category_buyers(cat_lines: DataFrame) -> DataFrame:
    """One row per (super_category, buying household) with its capped value in units."""
    return cat_lines.groupBy("super_category", "household_id").agg(F.sum(to_units(F.col("line_value"))).alias("u"))


def layer_crosswalk(buyers: DataFrame, rar: DataFrame, n_panel: int, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per category: value shares of the top, bottom and middle deciles, breadth, and the
    revenue at risk of its buyers (each buyer counted once per category)."""
    hh = rar.select("household_id", "decile", "dollar_at_risk")
    j = buyers.join(hh, "household_id", "left")
    mid = F.col("decile").isin(*params.mid_groups)
    per = j.groupBy("super_category").agg(
        F.sum("u").alias("u"),
        F.sum(F.when(F.col("decile") == F.lit(params.top_group), F.col("u")).otherwise(F.lit(0))).alias("u1"),
        F.sum(F.when(F.col("decile") == F.lit(params.n_groups), F.col("u")).otherwise(F.lit(0))).alias("u10"),
        F.sum(F.when(mid, F.col("u")).otherwise(F.lit(0))).alias("umid"),
        F.count(F.lit(1)).alias("n_buyers"),
        F.sum(F.coalesce(F.col("dollar_at_risk"), F.lit(0.0))).alias("rar"),
        F.sum(F.when(mid, F.col("dollar_at_risk")).otherwise(F.lit(0.0))).alias("rar_mid"),
    )
    return per.select(
        "super_category",
        safe_div(F.col("u1"), F.col("u")).alias("d1_gmv_share"),
        safe_div(F.col("u10"), F.col("u")).alias("d10_gmv_share"),
        safe_div(F.col("umid"), F.col("u")).alias("mid_decile_gmv_share"),
        safe_div(F.col("rar_mid"), F.col("rar")).alias("mid_decile_rar_share"),
        safe_div(F.col("n_buyers"), F.lit(n_panel)).alias("household_breadth"),
        F.col("rar").alias("total_category_rar"),
    )


def cohort_flags(value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Panel households with ``is_new``: first purchase on or after the new-cohort date."""
    return value.select("household_id", (F.col("first_purchase_date") >= F.lit(params.new_cohort_date)).alias("is_new"))


def gateway_cells(buyers: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per category the four household counts every gateway figure derives from: new and
    established buyers, and new and established cohort sizes."""
    flags = cohort_flags(value, params)
    sizes = flags.agg(
        F.count_if(F.col("is_new")).alias("n_new"), F.count_if(~F.col("is_new")).alias("n_est")
    ).first()
    per = (
        buyers.select("super_category", "household_id")
        .join(flags, "household_id", "inner")
        .groupBy("super_category")
        .agg(F.count_if(F.col("is_new")).alias("new_buyers"), F.count_if(~F.col("is_new")).alias("est_buyers"))
    )
    return per.select(
        "*", F.lit(int(sizes["n_new"] or 0)).alias("n_new"), F.lit(int(sizes["n_est"] or 0)).alias("n_est")
    )


def cohort_gateway(cells: DataFrame) -> DataFrame:
    new_pen = safe_div(F.col("new_buyers"), F.col("n_new"))
    est_pen = safe_div(F.col("est_buyers"), F.col("n_est"))
    return cells.select(
        "super_category",
        F.col("new_buyers").cast("long").alias("new_cohort_buyers"),
        F.col("est_buyers").cast("long").alias("established_cohort_buyers"),
        new_pen.alias("new_penetration"),
        est_pen.alias("established_penetration"),
        F.try_divide(new_pen, est_pen).alias("gateway_lift"),
    )


def gateway_by_join_year(buyers: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per category and joining year: penetration among the households whose first
    purchase fell in that calendar year, against the fixed baseline of established
    households (first purchase before the new-cohort date), and their ratio.

    Shows whether the categories that recruit households shift from one joining year to
    the next.  Buyers are reduced to per-category counts by joining year in one grouped
    aggregate (a column per year of the panel), so a category without buyers in a year
    still gets its zero; cohort sizes are one global aggregate."""
    years = params.years
    flags = value.select(
        "household_id",
        F.year("first_purchase_date").alias("join_year"),
        (F.col("first_purchase_date") >= F.lit(params.new_cohort_date)).alias("is_new"),
    )
    sizes = flags.agg(
        *[F.count_if(F.col("join_year") == F.lit(y)).alias(f"n_{y}") for y in years],
        F.count_if(~F.col("is_new")).alias("n_est"),
    ).first()
    per = (
        buyers.select("super_category", "household_id")
        .join(flags, "household_id", "inner")
        .groupBy("super_category")
        .agg(
            *[F.count_if(F.col("join_year") == F.lit(y)).alias(f"b_{y}") for y in years],
            F.count_if(~F.col("is_new")).alias("est_buyers"),
        )
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(y).cast("int").alias("join_year"),
                    F.lit(int(sizes[f"n_{y}"] or 0)).cast("long").alias("n"),
                    F.col(f"b_{y}").cast("long").alias("b"),
                )
                for y in years
            ]
        )
    ).alias("c")
    long = per.select("super_category", "est_buyers", cells)
    n_est = F.lit(int(sizes["n_est"] or 0)).cast("long")
    pen = safe_div(F.col("c.b"), F.col("c.n"))
    est_pen = safe_div(F.col("est_buyers"), n_est)
    return long.select(
        "super_category",
        F.col("c.join_year").alias("join_year"),
        F.col("c.n").alias("cohort_households"),
        F.col("c.b").alias("cohort_buyers"),
        pen.alias("cohort_penetration"),
        est_pen.alias("established_penetration"),
        F.try_divide(pen, est_pen).alias("gateway_lift"),
    )


def adoption_tiers(gateway: DataFrame, params: PanelParams = DEFAULT_PARAMS, tier_size: int = 4) -> DataFrame:
    """Rank analysed categories by gateway lift (ties by name) and cut fixed-size tiers."""
    g = gateway.filter(
        (F.col("super_category") != F.lit(params.unknown_category)) & F.col("gateway_lift").isNotNull()
    )
    # one row per super category: a bounded table
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("gateway_lift").desc(), F.col("super_category").asc())
    r = g.select("super_category", "gateway_lift", F.row_number().over(w).cast("long").alias("lift_rank"))
    tier = (
        F.when(F.col("lift_rank") <= tier_size, F.lit("fast-adoption"))
        .when(F.col("lift_rank") <= 2 * tier_size, F.lit("neutral"))
        .otherwise(F.lit("loyalty"))
    )
    return r.withColumn("tier", tier)


def category_master(sg, crosswalk, gateway, quad, tiers) -> DataFrame:
    j = (
        sg.select("super_category", "scale_2022_gmv", "cagr_4y", "volatility_cv", "per_hh_scale_2022")
        .join(crosswalk.select("super_category", "d1_gmv_share", "mid_decile_rar_share", "household_breadth"), "super_category")
        .join(gateway.select("super_category", "gateway_lift"), "super_category")
        .join(quad.select("super_category", "quadrant"), "super_category")
        .join(tiers.select("super_category", "tier"), "super_category")
    )
    return j.select(
        "super_category",
        "scale_2022_gmv",
        "cagr_4y",
        "volatility_cv",
        "per_hh_scale_2022",
        "d1_gmv_share",
        "mid_decile_rar_share",
        "household_breadth",
        "gateway_lift",
        "quadrant",
        "tier",
    )


def allocation_crosstab(quad: DataFrame, tiers: DataFrame) -> DataFrame:
    j = quad.select("super_category", "quadrant").join(tiers.select("super_category", "tier"), "super_category")
    return j.groupBy("quadrant", "tier").agg(
        F.count(F.lit(1)).cast("long").alias("n_categories"),
        F.sort_array(F.collect_list("super_category")).alias("categories"),
    )


# ---------------------------------------------------------------- resampled intervals


def growth_ci(
    cat_lines: DataFrame,
    sg: DataFrame,
    params: PanelParams = DEFAULT_PARAMS,
    n_replicates: int | None = None,
) -> DataFrame:
    """Household-resampled 95% interval of each category's compound growth.

    In each replicate a household counts as often as it is drawn (Poisson(1), the same for all
    its categories).  The draws enter both years alike, so their number cancels out."""
    first, last = params.first_year, params.last_year
    u = to_units(F.col("line_value"))
    per = (
        cat_lines.filter(F.col("year").isin(first, last))
        .groupBy("super_category", "household_id")
        .agg(*[F.sum(F.when(F.col("year") == F.lit(y), u).otherwise(F.lit(0))).alias(n) for y, n in ((first, "g0"), (last, "g1"))])
    )
    sums = replicate_sums(per, ["super_category"], ["g0", "g1"], n_replicates or params.n_replicates, params.seed)
    cagr = F.when(F.col("g0") != 0, F.pow(F.col("g1") / F.col("g0"), F.lit(1.0 / params.growth_years)) - F.lit(1.0))
    ci = sums.groupBy("super_category").agg(
        F.percentile(cagr, 0.025).alias("cagr_ci_low"), F.percentile(cagr, 0.975).alias("cagr_ci_high")
    )
    return sg.select("super_category", "cagr_4y").join(ci, "super_category", "left")


def scale_ci(
    cat_lines: DataFrame, value: DataFrame, sg: DataFrame, params: PanelParams = DEFAULT_PARAMS, n_replicates: int | None = None
) -> DataFrame:
    """Household-resampled 95% intervals of each category's last-year value, and of that value
    per household that bought the category in that year.

    A replicate's value is scaled to the size of the panel, as the number of households drawn
    varies.  Replicates in which no buyer is drawn count as 0 for the value and are left out
    of the value per household; a category that nobody bought has the interval 0 to 0."""
    b_count = n_replicates or params.n_replicates
    per = (
        cat_lines.filter(F.col("year") == F.lit(params.last_year))
        .groupBy("super_category", "household_id")
        .agg(F.sum(to_units(F.col("line_value"))).alias("u"))
    )
    panel = value.select(F.lit(None).cast("string").alias("super_category"), "household_id", F.lit(0).cast("long").alias("u"))
    sums = fan_out(replicate_sums(per.unionByName(panel), ["super_category"], ["u"], b_count, params.seed))
    drawn = sums.where("super_category IS NULL").select("b", (F.lit(value.count()) / F.col("draws")).alias("scale"))
    # a replicate without a buyer has no row of its own in a task, so it is filled up with 0
    every = sg.select("super_category").crossJoin(F.broadcast(drawn))
    rep = every.join(sums, ["super_category", "b"], "left").na.fill(0.0, ["u", "draws"])
    total, each = from_units(F.col("u")) * F.col("scale"), safe_div(from_units(F.col("u")), F.col("draws"))
    each = F.when(F.col("draws") > 0, each)
    ci = rep.groupBy("super_category").agg(
        *[F.percentile(x, q).alias(f"{n}_{end}") for x, n in ((total, "scale_ci"), (each, "per_hh_ci")) for q, end in ((0.025, "low"), (0.975, "high"))]
    )
    return sg.join(ci, "super_category", "left").select(
        "super_category", "scale_2022_gmv", "scale_ci_low", "scale_ci_high", "per_hh_scale_2022", "per_hh_ci_low", "per_hh_ci_high"
    )


def _lift(draws: np.ndarray) -> np.ndarray:
    # cells: new buyer, new non-buyer, established buyer, established non-buyer
    new_pen = draws[:, 0] / (draws[:, 0] + draws[:, 1])
    est_pen = draws[:, 2] / (draws[:, 2] + draws[:, 3])
    return new_pen / est_pen


def gateway_lift_ci(cells: DataFrame, params: PanelParams = DEFAULT_PARAMS, n_replicates: int | None = None) -> DataFrame:
    """Household-resampled 95% interval of each category's gateway lift.

    The lift depends on the households only through four counts per category (cohort ×
    buyer), so replicates are multinomial draws of those counts: exact household
    resampling at a cost that does not grow with the number of households."""
    c = cells.select(
        "super_category",
        F.col("new_buyers").alias("c0"),
        (F.col("n_new") - F.col("new_buyers")).alias("c1"),
        F.col("est_buyers").alias("c2"),
        (F.col("n_est") - F.col("est_buyers")).alias("c3"),
    )
    ci = cell_count_ci(
        c, ["super_category"], ["c0", "c1", "c2", "c3"], _lift, ("lift_ci_low", "lift_ci_high"),
        n_replicates or params.n_replicates, params.seed,
    )
    gw = cohort_gateway(cells).select("super_category", "gateway_lift")
    return gw.join(ci, "super_category", "left")


# ---------------------------------------------------------------- reference SQL

CATEGORY_LINES_SQL = VALID_LINES_SQL + """
, cat_lines as (
  select l.household_id, l.order_date, year(l.order_date)::bigint as year, l.line_value, l.category,
    coalesce(m.super_category, 'Other / Unknown') as super_category
  from capped_lines l left join category_map m on l.category = m.raw_category
)
"""

CATEGORY_MAP_COVERAGE_SQL = VALID_LINES_SQL + """
, b as (
  select l.*, case when l.category is null then 'null_category'
                   when m.raw_category is null then 'unmapped'
                   when m.super_category = 'Other / Unknown' then 'mapped_unknown'
                   else 'mapped' end as bucket
  from capped_lines l left join category_map m on l.category = m.raw_category
), per as (
  select bucket, count(*) as n, sum(line_value) as gmv, count(distinct category) as nl from b group by bucket
), names as (
  select * from (values ('mapped'), ('mapped_unknown'), ('unmapped'), ('null_category')) t(bucket)
)
select names.bucket, coalesce(n, 0)::bigint as n_lines, coalesce(gmv, 0)::double as gmv,
  coalesce(gmv, 0) / (select sum(line_value) from capped_lines) as gmv_share,
  coalesce(nl, 0)::bigint as n_labels
from names left join per using (bucket)
"""

CATEGORY_RULE_MAP_SQL = """
with labels as (select distinct category as raw_category from purchases where category is not null),
hits as (
  select l.raw_category, r.rule_id, r.super_category,
    row_number() over (partition by l.raw_category order by r.priority, r.rule_id) as rn
  from labels l join category_rules r
    on (r.match_kind = 'exact' and l.raw_category = r.pattern)
    or (r.match_kind = 'contains' and (r.pattern = '' or strpos(l.raw_category, r.pattern) > 0))
)
select l.raw_category, h.rule_id::bigint as rule_id, h.super_category as rule_super_category,
  m.super_category as map_super_category,
  coalesce(h.super_category = m.super_category, false) as agrees
from labels l left join (select * from hits where rn = 1) h using (raw_category)
left join category_map m on m.raw_category = l.raw_category
"""

CATEGORY_YEAR_ROLLUP_SQL = CATEGORY_LINES_SQL + """
select super_category, year, count(*)::bigint as n_tx, sum(line_value) as total_gmv,
  count(distinct household_id)::bigint as n_households,
  sum(line_value) / count(distinct household_id) as gmv_per_household
from cat_lines group by super_category, year
"""

CATEGORY_YEAR_PIVOT_SQL = """
with r as ({rollup})
select super_category,
  coalesce(sum(case when year = 2018 then total_gmv end), 0)::double as gmv_2018,
  coalesce(sum(case when year = 2019 then total_gmv end), 0)::double as gmv_2019,
  coalesce(sum(case when year = 2020 then total_gmv end), 0)::double as gmv_2020,
  coalesce(sum(case when year = 2021 then total_gmv end), 0)::double as gmv_2021,
  coalesce(sum(case when year = 2022 then total_gmv end), 0)::double as gmv_2022
from r group by super_category
""".replace("{rollup}", CATEGORY_YEAR_ROLLUP_SQL)

CATEGORY_SCALE_GROWTH_SQL = """
with r as ({rollup}), p as ({pivot})
select p.super_category, gmv_2022 as scale_2022_gmv,
  case when gmv_2018 <> 0 then pow(gmv_2022 / gmv_2018, 0.25) - 1 end as cagr_4y,
  case when gmv_2020 <> 0 then (gmv_2022 - gmv_2020) / gmv_2020 end as growth_2020,
  case when (gmv_2018 + gmv_2019 + gmv_2020 + gmv_2021 + gmv_2022) <> 0 then
    sqrt(((gmv_2018 - m) ^ 2 + (gmv_2019 - m) ^ 2 + (gmv_2020 - m) ^ 2 + (gmv_2021 - m) ^ 2 + (gmv_2022 - m) ^ 2) / 5) / m
  end as volatility_cv,
  coalesce(r.n_households, 0)::bigint as n_households_2022,
  case when coalesce(r.n_households, 0) <> 0 then gmv_2022 / r.n_households end as per_hh_scale_2022
from (select *, (gmv_2018 + gmv_2019 + gmv_2020 + gmv_2021 + gmv_2022) / 5 as m from p) p
left join r on r.super_category = p.super_category and r.year = 2022
""".replace("{rollup}", CATEGORY_YEAR_ROLLUP_SQL).replace("{pivot}", CATEGORY_YEAR_PIVOT_SQL)

CATEGORY_QUADRANT_SQL = """
with sg as ({sg}), a as (
  select * from sg where super_category <> 'Other / Unknown' and cagr_4y is not null
), m as (select median(scale_2022_gmv) as median_scale, median(cagr_4y) as median_cagr from a)
select super_category, scale_2022_gmv, cagr_4y, median_scale, median_cagr,
  case when abs(scale_2022_gmv - median_scale) < 1.0 or abs(cagr_4y - median_cagr) < 1e-9 then 'Boundary'
       when scale_2022_gmv > median_scale and cagr_4y > median_cagr then 'INVEST'
       when scale_2022_gmv < median_scale and cagr_4y > median_cagr then 'BET-small'
       when scale_2022_gmv > median_scale and cagr_4y < median_cagr then 'MAINTAIN'
       else 'HARVEST' end as quadrant
from a, m
""".replace("{sg}", CATEGORY_SCALE_GROWTH_SQL)

ALLOCATION_EXTRACT_SQL = """
with q as ({q}), sg as ({sg})
select q.super_category, round(q.scale_2022_gmv, 0) as scale_2022_gmv, round(100 * q.cagr_4y, 1) as cagr_pct,
  sg.n_households_2022 as n_households, quadrant, round(median_scale, 0) as median_scale,
  round(100 * median_cagr, 1) as median_cagr_pct
from q join sg using (super_category)
""".replace("{q}", CATEGORY_QUADRANT_SQL).replace("{sg}", CATEGORY_SCALE_GROWTH_SQL)

COHORT_GATEWAY_SQL = CATEGORY_LINES_SQL + """
, hv as (select household_id, min(order_date) >= date '2020-01-01' as is_new from capped_lines group by household_id)
, sizes as (select count(*) filter (where is_new) as n_new, count(*) filter (where not is_new) as n_est from hv)
, buyers as (select distinct super_category, household_id from cat_lines)
, per as (
  select super_category, count(*) filter (where is_new) as nb, count(*) filter (where not is_new) as eb
  from buyers join hv using (household_id) group by super_category
)
select super_category, nb::bigint as new_cohort_buyers, eb::bigint as established_cohort_buyers,
  case when n_new > 0 then nb / n_new end as new_penetration,
  case when n_est > 0 then eb / n_est end as established_penetration,
  case when n_new > 0 and n_est > 0 and eb > 0 then (nb / n_new) / (eb / n_est) end as gateway_lift
from per, sizes
"""

GATEWAY_BY_JOIN_YEAR_SQL = CATEGORY_LINES_SQL + """
, hv as (
  select household_id, year(min(order_date)) as join_year, min(order_date) >= date '2020-01-01' as is_new
  from capped_lines group by household_id
)
, years as (select unnest(range(2018, 2023)) as join_year)
, sizes as (
  select y.join_year, (select count(*) from hv where hv.join_year = y.join_year) as n,
    (select count(*) from hv where not is_new) as n_est
  from years y
)
, buyers as (select distinct super_category, household_id from cat_lines)
, cats as (select distinct super_category from buyers join hv using (household_id))
, est as (
  select super_category, count(*) filter (where not is_new) as eb
  from buyers join hv using (household_id) group by super_category
)
, per as (
  select c.super_category, s.join_year, s.n, s.n_est, e.eb,
    (select count(*) from buyers b join hv using (household_id)
      where b.super_category = c.super_category and hv.join_year = s.join_year) as nb
  from cats c cross join sizes s join est e on e.super_category = c.super_category
)
select super_category, join_year::int as join_year, n::bigint as cohort_households, nb::bigint as cohort_buyers,
  case when n > 0 then nb / n end as cohort_penetration,
  case when n_est > 0 then eb / n_est end as established_penetration,
  case when n > 0 and n_est > 0 and eb > 0 then (nb / n) / (eb / n_est) end as gateway_lift
from per
"""

ADOPTION_TIERS_SQL = """
with g as ({g}), r as (
  select super_category, gateway_lift,
    row_number() over (order by gateway_lift desc, super_category)::bigint as lift_rank
  from g where super_category <> 'Other / Unknown' and gateway_lift is not null
)
select *, case when lift_rank <= 4 then 'fast-adoption' when lift_rank <= 8 then 'neutral' else 'loyalty' end as tier
from r
""".replace("{g}", COHORT_GATEWAY_SQL)

ALLOCATION_CROSSTAB_SQL = """
with q as ({q}), t as ({t})
select quadrant, tier, count(*)::bigint as n_categories, list_sort(list(super_category)) as categories
from q join t using (super_category) group by quadrant, tier
""".replace("{q}", CATEGORY_QUADRANT_SQL).replace("{t}", ADOPTION_TIERS_SQL)

SUBCATEGORY_GROWTH_SQL = VALID_LINES_SQL + """
, l as (
  select coalesce(super_category, 'Other / Unknown') as s, category as r, household_id, line_value, year(order_date) as y
  from capped_lines left join category_map on category = raw_category
), g as (
  select s, r, coalesce(sum(line_value) filter (y = 2018), 0) as a, coalesce(sum(line_value) filter (y = 2022), 0) as b,
    count(distinct household_id) filter (y = 2022) as n
  from l where y in (2018, 2022) group by s, r
)
select s as super_category, r as raw_category, a as gmv_2018, b as gmv_2022, n as n_households_2022,
  case when a > 0 then pow(b / a, 0.25) - 1 end as cagr_4y, (b - a) / nullif(sum(a) over (partition by s), 0) as growth_contribution,
  row_number() over (partition by s order by round(b - a, 2) desc, r nulls last) as growth_rank
from g
"""

CATEGORY_LOYALTY_DEPTH_SQL = VALID_LINES_SQL + """
, h as (
  select household_id, ntile(10) over (order by round(sum(line_value) filter (order_date < date '2022-07-01'), 4) desc nulls last,
    household_id)::bigint as decile
  from capped_lines group by household_id
), b as (
  select coalesce(super_category, 'Other / Unknown') as s, household_id, count(distinct order_date) as days, sum(line_value) as v
  from capped_lines left join category_map on category = raw_category group by all
)
select s as super_category, decile, count(*) as n_buyers,
  count(*) / (select count(*) from h x where x.decile = h.decile) as buyer_share,
  sum(days) / count(*) as purchase_days_per_buyer, count(*) filter (days > 1) / count(*) as repeat_buyer_share,
  sum(v) / count(*) as gmv_per_buyer
from b join h using (household_id) group by s, decile
"""

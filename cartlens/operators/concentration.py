"""Concentration of household value: Lorenz curve, Gini, yearly trend, driver split and
the sensitivity of the top share to extreme households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import round_half_away, safe_div
from cartlens.operators.materialize import fan_out
from cartlens.operators.ordering import exact_percentiles, with_positions
from cartlens.operators.household import (
    HOUSEHOLD_DECILES_SQL,
    HOUSEHOLD_VALUE_SQL,
)
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import VALID_LINES_SQL
from cartlens.operators.scalars import with_scalars

LORENZ_SCHEMA = T.StructType(
    [
        T.StructField("point_index", T.LongType()),
        T.StructField("cum_population_share", T.DoubleType()),
        T.StructField("cum_gmv_share", T.DoubleType()),
    ]
)


def lorenz_points(value: DataFrame) -> DataFrame:
    """Cumulative value share of the poorest i households, i = 0..n."""
    spark = value.sparkSession
    n = value.count()
    if n == 0:
        return spark.createDataFrame([(0, 0.0, 0.0), (1, 1.0, 1.0)], LORENZ_SCHEMA)
    units = value.select("household_id", to_units(F.col("total_gmv")).alias("u"))
    ranked = with_positions(
        units, order=[("u", True), ("household_id", True)], sums=["u"],
    )
    total = units.agg(F.sum("u").alias("_S"))
    pts = with_scalars(ranked, total).select(
        F.col("position").cast("long").alias("point_index"),
        (F.col("position") / F.lit(float(n))).alias("cum_population_share"),
        F.when(F.col("_S") == 0, F.col("position") / F.lit(float(n)))
        .otherwise(F.col("cum_u") / F.col("_S"))
        .cast("double")
        .alias("cum_gmv_share"),
    )
    origin = spark.createDataFrame([(0, 0.0, 0.0)], LORENZ_SCHEMA)
    return origin.unionByName(pts)


def lorenz_extract(points: DataFrame, n: int, steps: int = 100) -> DataFrame:
    """The curve at steps+1 evenly spaced population points, in percent."""
    spark = points.sparkSession
    if n < 1:
        raise ValueError("lorenz_extract needs at least one household")
    grid = spark.createDataFrame([(k, (k * n) // steps) for k in range(steps + 1)], "step long, point_index long")
    return (
        points.join(F.broadcast(grid), on="point_index", how="inner")
        .select(
            F.col("step").cast("long"),
            round_half_away(F.lit(100.0) * F.col("point_index") / F.lit(float(n)), 4).alias("cum_population_pct"),
            round_half_away(F.lit(100.0) * F.col("cum_gmv_share"), 4).alias("cum_gmv_pct"),
            round_half_away(F.lit(100.0) * F.col("point_index") / F.lit(float(n)), 4).alias("equality_pct"),
        )
    )


def _gini_terms(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: n, sum x and the Gini from sum(i * x): (2 sum(i x) - (n + 1) S) / (n S)."""
    agg = ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("u").alias("_S"),
        F.sum(F.col("position").cast("double") * F.col("u").cast("double")).alias("_A"),
    )
    gini = F.when((F.col("_n") == 0) | (F.col("_S") == 0), F.lit(0.0)).otherwise(
        (F.lit(2.0) * F.col("_A") - (F.col("_n") + F.lit(1)).cast("double") * F.col("_S").cast("double"))
        / (F.col("_n").cast("double") * F.col("_S").cast("double"))
    )
    return agg.select(*groups, F.col("_n").cast("long").alias("n"), from_units(F.col("_S")).alias("total"), gini.alias("gini"))


def gini(value: DataFrame) -> DataFrame:
    """Gini coefficient of capped household value; 0 for an empty or all-zero panel."""
    units = value.select("household_id", to_units(F.col("total_gmv")).alias("u"))
    ranked = with_positions(units, order=[("u", True), ("household_id", True)])
    spark = value.sparkSession
    terms = _gini_terms(ranked.withColumn("_k", F.lit(0)), ["_k"])
    empty = spark.createDataFrame([(0,)], "_k int")
    out = empty.join(terms, on="_k", how="left")
    return out.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_households"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total_gmv"),
        F.coalesce(F.col("gini"), F.lit(0.0)).alias("gini"),
    )


def gini_by_year(lines: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per calendar year: active households (value > 0), their value and its Gini."""
    capped = lines.filter(
        (F.col("order_date") < F.lit(params.cap_date))
        & (F.year("order_date") >= params.first_year)
        & (F.year("order_date") <= params.last_year)
    )
    per = capped.groupBy(F.year("order_date").cast("long").alias("year"), "household_id").agg(
        F.sum(to_units(F.col("line_value"))).alias("u")
    )
    # the (year, household) table is read by the ranking several times: materialise it once
    per = fan_out(per)
    years = per.select("year").distinct()
    active = per.filter(F.col("u") > 0)
    ranked = with_positions(
        active, order=[("u", True), ("household_id", True)], groups=["year"]
    )
    terms = _gini_terms(ranked, ["year"])
    return years.join(terms, on="year", how="left").select(
        "year",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_active_users"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total_gmv"),
        F.coalesce(F.col("gini"), F.lit(0.0)).alias("gini"),
    )


def trend_change(by_year: DataFrame, materiality: float = 0.03) -> DataFrame:
    """Range, materiality flag, first-to-last change and ratio of a yearly Gini series."""
    agg = by_year.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("gini", "year").alias("gini_first"),
        F.max_by("gini", "year").alias("gini_last"),
        F.max("gini").alias("gini_max"),
        F.min("gini").alias("gini_min"),
        F.min_by("year", F.struct(-F.col("gini"), F.col("year"))).alias("year_of_max"),
    )
    return agg.select(
        F.col("first_year").cast("long"),
        F.col("last_year").cast("long"),
        "gini_first",
        "gini_last",
        (F.col("gini_last") - F.col("gini_first")).alias("change"),
        safe_div(F.col("gini_last"), F.col("gini_first")).alias("ratio"),
        "gini_max",
        "gini_min",
        F.col("year_of_max").cast("long"),
        (F.col("gini_max") - F.col("gini_min")).alias("gini_range"),
        ((F.col("gini_max") - F.col("gini_min")) >= F.lit(materiality)).alias("material"),
    )


def driver_split(deciles: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Split the top group's value lead over the bottom groups into lines per household
    (frequency) and value per line (basket); log shares of the two add to 1."""
    top = F.col("decile") == params.top_group
    bottom = F.col("decile").isin(*params.bottom_groups)
    u = to_units(F.col("total_gmv"))
    a = deciles.agg(
        F.count_if(top).alias("tU"),
        F.sum(F.when(top, F.col("n_line_items")).otherwise(0)).alias("tL"),
        F.sum(F.when(top, u).otherwise(0)).alias("tG"),
        F.count_if(bottom).alias("bU"),
        F.sum(F.when(bottom, F.col("n_line_items")).otherwise(0)).alias("bL"),
        F.sum(F.when(bottom, u).otherwise(0)).alias("bG"),
    )

    def g(c):
        return from_units(F.coalesce(F.col(c), F.lit(0)))

    m = a.select(
        safe_div(F.col("tL"), F.col("tU")).alias("t_lpu"),
        safe_div(g("tG"), F.col("tL")).alias("t_dpl"),
        safe_div(g("tG"), F.col("tU")).alias("t_gpu"),
        safe_div(F.col("bL"), F.col("bU")).alias("b_lpu"),
        safe_div(g("bG"), F.col("bL")).alias("b_dpl"),
        safe_div(g("bG"), F.col("bU")).alias("b_gpu"),
    )
    long = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("line_items_per_user").alias("metric"), F.col("t_lpu").alias("t"), F.col("b_lpu").alias("b"), F.lit(0).alias("o")),
                F.struct(F.lit("dollars_per_line_item").alias("metric"), F.col("t_dpl").alias("t"), F.col("b_dpl").alias("b"), F.lit(1).alias("o")),
                F.struct(F.lit("gmv_per_user").alias("metric"), F.col("t_gpu").alias("t"), F.col("b_gpu").alias("b"), F.lit(2).alias("o")),
            )
        ).alias("r"),
        safe_div(F.col("t_gpu"), F.col("b_gpu")).alias("gratio"),
    )
    ratio = safe_div(F.col("r.t"), F.col("r.b"))
    lg = F.ln(F.col("gratio"))
    return long.select(
        F.col("r.metric").alias("metric"),
        F.col("r.t").alias("top_decile_value"),
        F.col("r.b").alias("bottom50_value"),
        ratio.alias("ratio"),
        F.when((F.col("gratio") == 1.0) | F.col("gratio").isNull(), F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.ln(ratio), lg))
        .alias("log_share"),
    )


def winsorized_sensitivity(deciles: DataFrame, params: PanelParams = DEFAULT_PARAMS, q: float = 0.99) -> DataFrame:
    """Top-group share before and after capping household value at its q-th percentile."""
    p = exact_percentiles(deciles, "total_gmv", [q]).select(
        F.col("value").alias("p99_value")
    )
    top = F.col("decile") == params.top_group
    x = F.col("total_gmv")
    capped = F.least(x, F.col("p99_value"))
    a = with_scalars(deciles, p).agg(
        F.first("p99_value").alias("p99_value"),
        F.count_if(x > F.col("p99_value")).alias("n_capped"),
        F.sum(F.when(top, x).otherwise(0.0)).alias("_t"),
        F.sum(x).alias("_all"),
        F.sum(F.when(top, capped).otherwise(0.0)).alias("_tc"),
        F.sum(capped).alias("_allc"),
    )
    return a.select(
        "p99_value",
        F.col("n_capped").cast("long"),
        safe_div(F.col("_t"), F.col("_all")).alias("top_share_raw"),
        safe_div(F.col("_tc"), F.col("_allc")).alias("top_share_capped"),
        (safe_div(F.col("_tc"), F.col("_allc")) - safe_div(F.col("_t"), F.col("_all"))).alias("share_change"),
    )


def decile_extract(contribution: DataFrame) -> DataFrame:
    return contribution.select(
        "decile",
        "user_count",
        round_half_away(F.lit(100.0) * F.col("pct_of_total_gmv"), 2).alias("gmv_pct"),
        round_half_away(F.lit(100.0) * F.col("cumulative_pct"), 2).alias("cumulative_gmv_pct"),
    )


# ---------------------------------------------------------------- reference SQL

LORENZ_POINTS_SQL = """
with hv as ({hv}), r as (
  select row_number() over (order by total_gmv, household_id) as i, total_gmv as x,
    sum(total_gmv) over (order by total_gmv, household_id rows unbounded preceding) as cx,
    count(*) over () as n, sum(total_gmv) over () as s
  from hv
)
select 0::bigint as point_index, 0.0::double as cum_population_share, 0.0::double as cum_gmv_share
union all
select i::bigint, i / n, case when s = 0 then i / n else cx / s end from r
""".replace("{hv}", HOUSEHOLD_VALUE_SQL)

LORENZ_EXTRACT_SQL = """
with lp as ({lp}), n as (select max(point_index) as n from lp), g as (
  select k::bigint as step, floor(k * n / 100)::bigint as i, n from range(0, 101) t(k), n
)
select step, round(100.0 * i / n, 4) as cum_population_pct, round(100.0 * cum_gmv_share, 4) as cum_gmv_pct,
  round(100.0 * i / n, 4) as equality_pct
from g join lp on lp.point_index = g.i
""".replace("{lp}", LORENZ_POINTS_SQL)

GINI_SQL = """
with hv as ({hv}), r as (
  select row_number() over (order by total_gmv, household_id) as i, total_gmv as x, count(*) over () as n from hv
)
select count(*)::bigint as n_households, coalesce(sum(x), 0) as total_gmv,
  coalesce(case when sum(x) = 0 then 0 else sum((2 * i - n - 1) * x) / (count(*) * sum(x)) end, 0) as gini
from r
""".replace("{hv}", HOUSEHOLD_VALUE_SQL)

GINI_BY_YEAR_SQL = VALID_LINES_SQL + """
, per as (
  select year(order_date)::bigint as year, household_id, sum(line_value) as v
  from capped_lines where year(order_date) between 2018 and 2022 group by 1, 2
), act as (
  select year, v, row_number() over (partition by year order by v, household_id) as i,
    count(*) over (partition by year) as n
  from per where v > 0
), g as (
  select year, count(*)::bigint as n_active_users, sum(v) as total_gmv,
    case when sum(v) = 0 then 0 else sum((2 * i - n - 1) * v) / (count(*) * sum(v)) end as gini
  from act group by year
)
select y.year, coalesce(n_active_users, 0)::bigint as n_active_users, coalesce(total_gmv, 0) as total_gmv,
  coalesce(gini, 0) as gini
from (select distinct year from per) y left join g using (year)
"""

DECILE_EXTRACT_SQL = """
with d as ({d})
select top.decile, count(distinct household_id) filter (d.decile = top.decile) as user_count,
  round(100 * sum(total_gmv) filter (d.decile = top.decile) / (select sum(total_gmv) from d), 2) as gmv_pct,
  round(100 * sum(total_gmv) / (select sum(total_gmv) from d), 2) as cumulative_gmv_pct
from d join (select distinct decile from d) top on d.decile <= top.decile
group by top.decile
""".replace("{d}", HOUSEHOLD_DECILES_SQL)

DRIVER_SPLIT_SQL = """
with d as ({d}), a as (
  select
    count(*) filter (where decile = 1) as tu, sum(n_line_items) filter (where decile = 1) as tl,
    sum(total_gmv) filter (where decile = 1) as tg,
    count(*) filter (where decile between 6 and 10) as bu,
    sum(n_line_items) filter (where decile between 6 and 10) as bl,
    sum(total_gmv) filter (where decile between 6 and 10) as bg
  from d
), m as (
  select 'line_items_per_user' as metric, tl / tu as t, bl / bu as b, (tg / tu) / (bg / bu) as gr from a
  union all select 'dollars_per_line_item', tg / tl, bg / bl, (tg / tu) / (bg / bu) from a
  union all select 'gmv_per_user', tg / tu, bg / bu, (tg / tu) / (bg / bu) from a
)
select metric, t as top_decile_value, b as bottom50_value, t / b as ratio,
  case when gr = 1 then null else ln(t / b) / ln(gr) end as log_share
from m
""".replace("{d}", HOUSEHOLD_DECILES_SQL)

WINSORIZED_SENSITIVITY_SQL = """
with d as ({d}), p as (select quantile_cont(total_gmv, 0.99) as p99 from d)
select p99 as p99_value, count(*) filter (where total_gmv > p99)::bigint as n_capped,
  sum(total_gmv) filter (where decile = 1) / sum(total_gmv) as top_share_raw,
  sum(least(total_gmv, p99)) filter (where decile = 1) / sum(least(total_gmv, p99)) as top_share_capped,
  sum(least(total_gmv, p99)) filter (where decile = 1) / sum(least(total_gmv, p99))
    - sum(total_gmv) filter (where decile = 1) / sum(total_gmv) as share_change
from d, p group by p99
""".replace("{d}", HOUSEHOLD_DECILES_SQL)

TREND_CHANGE_SQL = """
with g as ({g})
select min(year)::bigint as first_year, max(year)::bigint as last_year,
  arg_min(gini, year) as gini_first, arg_max(gini, year) as gini_last,
  arg_max(gini, year) - arg_min(gini, year) as change,
  case when arg_min(gini, year) = 0 then null else arg_max(gini, year) / arg_min(gini, year) end as ratio,
  max(gini) as gini_max, min(gini) as gini_min,
  (select min(year) from g g2 where g2.gini = (select max(gini) from g))::bigint as year_of_max,
  max(gini) - min(gini) as gini_range, max(gini) - min(gini) >= 0.03 as material
from g
""".replace("{g}", GINI_BY_YEAR_SQL)

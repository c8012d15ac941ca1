"""As-of features, the outcome label and the model table.

Every feature reads one input: the valid lines strictly before the feature cutoff.  The
trailing and lagged windows are conditional aggregates of a single grouped pass, not
separate scans.  The outcome is the only step that reads lines on or after the cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import log_ratio, safe_div
from cartlens.operators.ordering import exact_percentiles
from cartlens.params import DEFAULT_PARAMS, MODEL_FEATURES, PanelParams
from cartlens.sources.purchases import VALID_LINES_SQL
from cartlens.operators.scalars import with_scalars

FEATURE_COLUMNS = [
    "household_id",
    "gmv_trailing_12m",
    "line_items_trailing_12m",
    "aov_trailing_12m",
    "n_distinct_categories_trailing_12m",
    "gmv_trailing_24m_lag12m",
    "last_order_date",
]
DERIVED_COLUMNS = [
    "household_id",
    "gmv_trailing_12m",
    "line_items_trailing_12m",
    "aov_trailing_12m",
    "n_distinct_categories_trailing_12m",
    "gmv_trailing_24m_lag12m",
    "gmv_trend",
    "recency_days",
    "aov_slope",
]


class LeakError(AssertionError):
    pass


def pre_cutoff_lines(lines: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """The one filtered input every feature reads."""
    return lines.filter(F.col("order_date") < F.lit(params.cutoff_date))


def household_features(lines: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Trailing-year value, lines, average line value and distinct categories; lagged-year
    value; last order date. Panel households without pre-cutoff lines get zeros."""
    pre = pre_cutoff_lines(lines, params)
    d = F.col("order_date")
    trailing = (d >= F.lit(params.trailing_start)) & (d < F.lit(params.cutoff_date))
    lagged = (d >= F.lit(params.lag_start)) & (d < F.lit(params.trailing_start))
    u = to_units(F.col("line_value"))
    agg = pre.groupBy("household_id").agg(
        F.sum(F.when(trailing, u).otherwise(0)).alias("_u12"),
        F.count_if(trailing).alias("_n12"),
        F.count_distinct(F.when(trailing, F.col("category"))).alias("_c12"),
        F.sum(F.when(lagged, u).otherwise(0)).alias("_ulag"),
        F.max("order_date").alias("last_order_date"),
    )
    out = value.select("household_id").join(agg, on="household_id", how="left")
    g12 = from_units(F.coalesce(F.col("_u12"), F.lit(0)))
    n12 = F.coalesce(F.col("_n12"), F.lit(0)).cast("long")
    return out.select(
        "household_id",
        g12.alias("gmv_trailing_12m"),
        n12.alias("line_items_trailing_12m"),
        F.when(n12 > 0, g12 / n12).otherwise(F.lit(0.0)).alias("aov_trailing_12m"),
        F.coalesce(F.col("_c12"), F.lit(0)).cast("long").alias("n_distinct_categories_trailing_12m"),
        from_units(F.coalesce(F.col("_ulag"), F.lit(0))).alias("gmv_trailing_24m_lag12m"),
        "last_order_date",
    )


def assert_before_cutoff(features: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> None:
    latest = features.agg(F.max("last_order_date")).collect()[0][0]
    if latest is not None and latest >= params.cutoff_date:
        raise LeakError(f"feature table reads a line dated {latest}, on or after the cutoff")


def monthly_line_value(lines: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Lines, value and average line value per household and calendar month before the cutoff."""
    pre = pre_cutoff_lines(lines, params)
    agg = pre.groupBy("household_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(to_units(F.col("line_value"))).alias("_u")
    )
    return agg.select(
        "household_id",
        "month",
        F.col("n_lines").cast("long"),
        from_units(F.col("_u")).alias("month_gmv"),
        safe_div(from_units(F.col("_u")), F.col("n_lines")).alias("monthly_aov"),
    )


def kept_months(monthly: DataFrame, keys: Sequence[str] = ("household_id",), lo_q: float = 0.05, hi_q: float = 0.95, min_points: int = 3) -> DataFrame:
    """``monthly`` with ``_kept``, whether a month's average lies inside the [5th, 95th] percentile
    band of its household (``keys``), and ``_x``, the number of kept months before it.  No month
    is kept when there are fewer than three; months without an average are passed over.

    Groups are one household's months (tens of rows, even for the busiest household), so
    the exact ``percentile`` and the per-household windows are bounded."""
    w = Window.partitionBy(*keys)
    w_run = w.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    banded = monthly.withColumns(
        {
            "_n": F.count("monthly_aov").over(w),
            "_lo": F.percentile("monthly_aov", F.lit(lo_q)).over(w),
            "_hi": F.percentile("monthly_aov", F.lit(hi_q)).over(w),
        }
    )
    kept = (F.col("_n") >= min_points) & F.col("monthly_aov").between(F.col("_lo"), F.col("_hi"))
    flagged = banded.withColumn("_kept", kept).drop("_n", "_lo", "_hi")
    return flagged.withColumn("_x", F.sum(F.col("_kept").cast("long")).over(w_run) - F.lit(1))


def slope_of_kept(min_points: int = 3) -> Column:
    """Aggregate of `kept_months`: their least-squares slope, 0 when fewer than three are kept."""
    kept = F.col("_kept")
    slope = F.regr_slope(F.when(kept, F.col("monthly_aov")), F.when(kept, F.col("_x").cast("double")))
    return F.when(F.count_if(kept) < min_points, F.lit(0.0)).otherwise(F.coalesce(slope, F.lit(0.0)))


def aov_slope(monthly: DataFrame, value: DataFrame) -> DataFrame:
    """Least-squares slope of monthly average line value after trimming months outside the
    household's [5th, 95th] percentile band; 0 when fewer than three months remain.

    One pass over the monthly table, all of it partitioned by household."""
    fit = kept_months(monthly.select("household_id", "month", "monthly_aov")).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("n_months"), slope_of_kept().alias("aov_slope")
    )
    return value.select("household_id").join(fit, "household_id", "left").select(
        "household_id", F.coalesce("n_months", F.lit(0)).cast("long").alias("n_months"), F.coalesce("aov_slope", F.lit(0.0)).alias("aov_slope")
    )


def derived_features(features: DataFrame, slopes: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """The eight model features: window features, value trend, capped recency, AOV slope."""
    j = features.join(slopes.select("household_id", "aov_slope"), on="household_id", how="left")
    recency = F.coalesce(
        F.least(F.datediff(F.lit(params.as_of_date), F.col("last_order_date")), F.lit(params.recency_cap_days)),
        F.lit(params.recency_cap_days),
    ).cast("long")
    return j.select(
        "household_id",
        "gmv_trailing_12m",
        "line_items_trailing_12m",
        "aov_trailing_12m",
        "n_distinct_categories_trailing_12m",
        "gmv_trailing_24m_lag12m",
        log_ratio(F.col("gmv_trailing_12m"), F.col("gmv_trailing_24m_lag12m")).alias("gmv_trend"),
        recency.alias("recency_days"),
        F.coalesce(F.col("aov_slope"), F.lit(0.0)).alias("aov_slope"),
    )


def assert_no_nulls(df: DataFrame, what: str) -> None:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).collect()[0]
    bad = {c: row[c] for c in df.columns if row[c]}
    if bad:
        raise ValueError(f"{what} has NULLs: {bad}")


def outcome_rows(classified: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Raw rows whose strict order date lies in the outcome window (price and quantity
    are not checked here)."""
    d = F.col("_parsed_date")
    return classified.filter((d >= F.lit(params.cutoff_date)) & (d < F.lit(params.outcome_end))).select(
        "household_id", d.alias("order_date")
    )


def dropoff_outcome(classified: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """1 for panel households with no order in the outcome window, else 0."""
    active = outcome_rows(classified, params).groupBy("household_id").agg(F.lit(True).alias("_active"))
    return value.select("household_id").join(active, on="household_id", how="left").select(
        "household_id", F.when(F.col("_active"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("is_dropoff_q3")
    )


def modeling_table(derived: DataFrame, outcome: DataFrame) -> DataFrame:
    return derived.join(outcome, on="household_id", how="inner").select(*DERIVED_COLUMNS, "is_dropoff_q3")


def label_prevalence(outcome: DataFrame) -> DataFrame:
    a = outcome.agg(F.count(F.lit(1)).alias("n"), F.sum("is_dropoff_q3").alias("d"))
    return a.select(
        F.col("n").cast("long").alias("n_households"),
        F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("n_dropoff"),
        (F.col("n") - F.coalesce(F.col("d"), F.lit(0))).cast("long").alias("n_active"),
        safe_div(F.col("d"), F.col("n")).alias("prevalence"),
    )


def dormancy_split(model: DataFrame) -> DataFrame:
    """Drop-off rate of households silent in the trailing year versus those that bought."""
    spark = model.sparkSession
    seg = F.when(F.col("gmv_trailing_12m") == 0, F.lit("dormant")).otherwise(F.lit("active"))
    per = model.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_dropoff_q3").alias("d")
    )
    both = spark.createDataFrame([("dormant",), ("active",)], "segment string")
    total = model.agg(F.sum("is_dropoff_q3").alias("_all"))
    j = with_scalars(both.join(per, on="segment", how="left"), total)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    d = F.coalesce(F.col("d"), F.lit(0)).cast("long")
    return j.select(
        "segment",
        n.alias("n_households"),
        d.alias("n_dropoff"),
        safe_div(d, n).alias("dropoff_rate"),
        safe_div(d, F.col("_all")).alias("share_of_dropoffs"),
    )


def stacked_features(derived: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Long form (feature, value, household_id) of the model features as doubles."""
    return derived.select(
        "household_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("r"),
    ).select("r.feature", "r.value", "household_id")


def feature_profile(derived: DataFrame, approx: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Per feature: share = 0, share <= 0, median, p95, p99 and maximum.

    Exact percentiles come from one distributed ranking of all features at once (feature as
    group prefix); the approximate form is a single ``percentile_approx`` pass with a rank
    error of at most 1/accuracy (``derived`` is counted first, so it should be stored)."""
    long = stacked_features(derived)
    basic_aggs = [
        safe_div(F.count_if(F.col("value") == 0), F.count(F.lit(1))).alias("pct_zero"),
        safe_div(F.count_if(F.col("value") <= 0), F.count(F.lit(1))).alias("pct_le_zero"),
        F.max("value").alias("max_value"),
    ]
    qs = [0.5, 0.95, 0.99]
    if approx:
        # One aggregate over the features.  A sketch returns values that occur, so the two
        # neighbours of each position are asked for and interpolated.
        n = derived.count()
        places = [q * (n - 1) for q in qs]
        ranks = [min(n, math.floor(p) + 1 + up) for p in places for up in (0, 1)]
        shares = [(r - 0.5) / n for r in ranks] if n else [0.5] * 6
        pa = long.groupBy("feature").agg(*basic_aggs, F.percentile_approx("value", shares, accuracy).alias("_p"))

        def between(i: int):
            low, high = F.col("_p")[2 * i], F.col("_p")[2 * i + 1]
            return low + (high - low) * F.lit(places[i] - math.floor(places[i]))

        return pa.select(
            "feature",
            "pct_zero",
            "pct_le_zero",
            *[between(i).alias(name) for i, name in enumerate(["median", "p95", "p99"])],
            "max_value",
        )
    basic = long.groupBy("feature").agg(*basic_aggs)
    ex = exact_percentiles(long, "value", qs, groups=["feature"])
    pct = ex.groupBy("feature").agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n) for q, n in zip(qs, ["median", "p95", "p99"])]
    )
    return basic.join(pct, on="feature", how="inner").select(
        "feature", "pct_zero", "pct_le_zero", "median", "p95", "p99", "max_value"
    )


def leak_check(features: DataFrame, active_rows: DataFrame, value: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """One row proving features end before the cutoff and the outcome uses only the window."""
    spark = features.sparkSession
    f = features.agg(F.max("last_order_date").alias("max_feature_date"))
    o = active_rows.join(value.select("household_id"), on="household_id", how="left_semi").agg(
        F.min("order_date").alias("min_outcome_date"), F.max("order_date").alias("max_outcome_date")
    )
    cutoff = F.lit(params.cutoff_date)
    features_ok = F.coalesce(F.col("max_feature_date") < cutoff, F.lit(True))
    outcome_ok = F.when(F.col("min_outcome_date").isNull(), F.lit(True)).otherwise(
        (F.col("min_outcome_date") >= cutoff) & (F.col("max_outcome_date") < F.lit(params.outcome_end))
    )
    return with_scalars(f, o).select(
        cutoff.alias("cutoff"),
        "max_feature_date",
        features_ok.alias("features_ok"),
        "min_outcome_date",
        "max_outcome_date",
        outcome_ok.alias("outcome_ok"),
        (features_ok & outcome_ok).alias("ok"),
    )


# ---------------------------------------------------------------- reference SQL

_FEATURE_CTES = VALID_LINES_SQL + """
, hv as (select household_id from capped_lines group by 1),
pre as (select * from valid_lines where order_date < date '2022-07-01'),
hf as (
  select household_id,
    coalesce(sum(line_value) filter (age = 0), 0) as gmv_trailing_12m,
    count(*) filter (age = 0) as line_items_trailing_12m,
    coalesce(avg(line_value) filter (age = 0), 0) as aov_trailing_12m,
    count(distinct category) filter (age = 0) as n_distinct_categories_trailing_12m,
    coalesce(sum(line_value) filter (age = 1), 0) as gmv_trailing_24m_lag12m,
    max(order_date) as last_order_date
  from hv left join (
    -- whole years between a line and the last day before the cutoff
    select *, date_sub('year', order_date, date '2022-06-30') as age from pre
  ) using (household_id)
  group by household_id
), m as (
  select household_id, date_trunc('month', order_date)::date as month, count(*)::bigint as n_lines,
    sum(line_value) as month_gmv, sum(line_value) / count(*) as monthly_aov
  from pre group by 1, 2
), q as (
  select household_id, count(*) as n, quantile_cont(monthly_aov, 0.05) as lo, quantile_cont(monthly_aov, 0.95) as hi
  from m group by 1
), k as (
  select m.household_id, m.monthly_aov,
    row_number() over (partition by m.household_id order by m.month) - 1 as x
  from m join q using (household_id) where q.n >= 3 and m.monthly_aov between q.lo and q.hi
), s as (select household_id, count(*) as nk, regr_slope(monthly_aov, x) as b from k group by 1),
sl as (
  select hv.household_id, coalesce(q.n, 0)::bigint as n_months,
    case when coalesce(q.n, 0) < 3 or coalesce(s.nk, 0) < 3 then 0.0 else coalesce(s.b, 0.0) end as aov_slope
  from hv left join q using (household_id) left join s using (household_id)
), df as (
  select hf.household_id, gmv_trailing_12m, line_items_trailing_12m, aov_trailing_12m,
    n_distinct_categories_trailing_12m, gmv_trailing_24m_lag12m,
    ln(gmv_trailing_12m + 1) - ln(gmv_trailing_24m_lag12m + 1) as gmv_trend,
    coalesce(least(date_diff('day', last_order_date, date '2022-06-30'), 365), 365)::bigint as recency_days,
    sl.aov_slope
  from hf join sl using (household_id)
), act as (
  select c.household_id, c.order_date from classified c
  where c.order_date >= date '2022-07-01' and c.order_date < date '2022-10-01'
), oc as (
  select hv.household_id,
    case when hv.household_id in (select household_id from act) then 0 else 1 end::bigint as is_dropoff_q3
  from hv
), mt as (select df.*, oc.is_dropoff_q3 from df join oc using (household_id))
"""

HOUSEHOLD_FEATURES_SQL = _FEATURE_CTES + "select * from hf"
MONTHLY_LINE_VALUE_SQL = _FEATURE_CTES + "select * from m"
AOV_SLOPE_SQL = _FEATURE_CTES + "select * from sl"
DERIVED_FEATURES_SQL = _FEATURE_CTES + "select * from df"
DROPOFF_OUTCOME_SQL = _FEATURE_CTES + "select * from oc"
MODELING_TABLE_SQL = _FEATURE_CTES + "select * from mt"
LABEL_PREVALENCE_SQL = _FEATURE_CTES + """
select count(*)::bigint as n_households, coalesce(sum(is_dropoff_q3), 0)::bigint as n_dropoff,
  (count(*) - coalesce(sum(is_dropoff_q3), 0))::bigint as n_active,
  sum(is_dropoff_q3) / nullif(count(*), 0) as prevalence
from oc
"""
DORMANCY_SPLIT_SQL = _FEATURE_CTES + """
, seg as (select * from (values ('dormant'), ('active')) v(segment)),
per as (
  select case when gmv_trailing_12m = 0 then 'dormant' else 'active' end as segment,
    count(*) as n, sum(is_dropoff_q3) as d
  from mt group by 1
)
select seg.segment, coalesce(n, 0)::bigint as n_households, coalesce(d, 0)::bigint as n_dropoff,
  d / nullif(n, 0) as dropoff_rate, d / nullif((select sum(is_dropoff_q3) from mt), 0) as share_of_dropoffs
from seg left join per using (segment)
"""
FEATURE_PROFILE_SQL = _FEATURE_CTES + """
, long as (
  unpivot (select gmv_trailing_12m::double as gmv_trailing_12m, line_items_trailing_12m::double as line_items_trailing_12m,
      aov_trailing_12m::double as aov_trailing_12m,
      n_distinct_categories_trailing_12m::double as n_distinct_categories_trailing_12m,
      gmv_trailing_24m_lag12m::double as gmv_trailing_24m_lag12m, gmv_trend::double as gmv_trend,
      recency_days::double as recency_days, aov_slope::double as aov_slope from df)
  on columns(*) into name feature value value
)
select feature, avg(case when value = 0 then 1.0 else 0.0 end) as pct_zero,
  avg(case when value <= 0 then 1.0 else 0.0 end) as pct_le_zero,
  quantile_cont(value, 0.5) as median, quantile_cont(value, 0.95) as p95, quantile_cont(value, 0.99) as p99,
  max(value) as max_value
from long group by feature
"""
LEAK_CHECK_SQL = _FEATURE_CTES + """
, f as (select max(last_order_date) as mx from hf),
o as (select min(order_date) as mn, max(order_date) as mx from act where household_id in (select household_id from hv))
select date '2022-07-01' as cutoff, f.mx as max_feature_date,
  coalesce(f.mx < date '2022-07-01', true) as features_ok, o.mn as min_outcome_date, o.mx as max_outcome_date,
  case when o.mn is null then true else o.mn >= date '2022-07-01' and o.mx < date '2022-10-01' end as outcome_ok,
  coalesce(f.mx < date '2022-07-01', true)
    and case when o.mn is null then true else o.mn >= date '2022-07-01' and o.mx < date '2022-10-01' end as ok
from f, o
"""

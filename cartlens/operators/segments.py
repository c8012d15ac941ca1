"""Survey segments of the panel: attach answers, multi-select flags, state grouping, value
counts, over-index of the top decile, and the null audit.

Segments of all dimensions are computed in one pass: households are unpivoted into
(dimension, value) memberships and grouped once, which is GROUPING SETS in substance,
instead of one filter-and-count job per answer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import round_half_away, safe_div
from cartlens.operators.household import HOUSEHOLD_DECILES_SQL, HOUSEHOLD_VALUE_SQL
from cartlens.operators.resampling import cell_count_ci
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.survey import ATTRIBUTES, SURVEY_INGEST_SQL
from cartlens.operators.scalars import with_scalars

# Multi-select race answer: flag column and the exact base answer text it matches.
RACE_TOKENS = [
    ("is_white", "White or Caucasian"),
    ("is_asian", "Asian"),
    ("is_black", "Black or African American"),
    ("is_amerindian", "American Indian/Native American or Alaska Native"),
    ("is_pacific_islander", "Native Hawaiian or Other Pacific Islander"),
    ("is_other_race", "Other"),
]
# race flag column -> segment value text
RACE_VALUES = {flag: flag[3:] for flag, _ in RACE_TOKENS}

# dimensions segmented by their plain value (state is segmented by its grouped value)
SEGMENT_DIMENSIONS = ["age", "income", "gender", "education", "order_freq", "hh_size", "state"]

DEMOGRAPHIC_COLUMNS = [
    "household_id",
    "total_gmv",
    "n_line_items",
    "avg_order_value",
    "decile",
    *ATTRIBUTES,
]


class PanelSizeError(ValueError):
    pass


def household_demographics(deciles: DataFrame, attributes: DataFrame, check: bool = True) -> DataFrame:
    """Every panel household with its decile and survey answers (NULL when unmatched).

    ``attributes`` must have a unique ``household_id`` (see ``survey_attributes``), so the
    left join cannot add rows; ``check`` also counts both sides to prove it."""
    out = deciles.select("household_id", "total_gmv", "n_line_items", "avg_order_value", "decile").join(
        attributes, on="household_id", how="left"
    ).select(*DEMOGRAPHIC_COLUMNS)
    if check:
        n_panel, n_out = deciles.count(), out.count()
        if n_panel != n_out:
            raise PanelSizeError(f"demographics have {n_out} rows for {n_panel} panel households")
    return out


def multi_select_flag(col: Column, token: str) -> Column:
    """True iff one comma-separated piece equals ``token`` exactly; NULL answer -> false."""
    return F.coalesce(F.array_contains(F.split(col, ","), F.lit(token)), F.lit(False))


def race_flag_columns() -> list[Column]:
    return [multi_select_flag(F.col("race_multi"), tok).alias(flag) for flag, tok in RACE_TOKENS]


def race_flags(demographics: DataFrame) -> DataFrame:
    return demographics.select("household_id", *race_flag_columns())


def top_states(demographics: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent non-NULL states of panel households, ties by name."""
    return (
        demographics.filter(F.col("state").isNotNull())
        .groupBy("state")
        .count()
        .orderBy(F.col("count").desc(), F.col("state").asc())
        .limit(top_n)
        .select("state", F.lit(True).alias("_top"))
    )


def with_state_grouped(demographics: DataFrame, top_n: int = 10, other: str = "Other states") -> DataFrame:
    """Adds ``state_grouped``: the state if among the top ``top_n``, NULL if NULL, else
    ``other``.  The kept list is at most ``top_n`` rows by construction, so it is broadcast."""
    top = top_states(demographics, top_n)
    return demographics.join(F.broadcast(top), on="state", how="left").withColumn(
        "state_grouped",
        F.when(F.col("state").isNull(), F.lit(None).cast("string"))
        .when(F.col("_top"), F.col("state"))
        .otherwise(F.lit(other)),
    ).drop("_top")


def state_grouping(demographics: DataFrame, top_n: int = 10, other: str = "Other states") -> DataFrame:
    return with_state_grouped(demographics, top_n, other).select("household_id", "state", "state_grouped")


def with_segment_columns(demographics: DataFrame) -> DataFrame:
    """Demographics plus the six race flags and the grouped state, in one pass."""
    return with_state_grouped(demographics).select("*", *race_flag_columns())


def attribute_value_counts(demographics: DataFrame) -> DataFrame:
    """Households per (attribute, answer), NULL answers as their own row, with shares."""
    long = demographics.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("value")) for a in ATTRIBUTES])
        ).alias("m")
    ).select("m.dimension", "m.value")
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n_households"))
    n = demographics.agg(F.count(F.lit(1)).alias("_n"))
    return with_scalars(counts, n).select(
        "dimension",
        "value",
        F.col("n_households").cast("long"),
        safe_div(F.col("n_households"), F.col("_n")).alias("share"),
    )


def segment_members(
    segmented: DataFrame,
    params: PanelParams = DEFAULT_PARAMS,
    keep: tuple[str, ...] = (),
    include_decile: bool = False,
) -> DataFrame:
    """Long form: one row per (household, dimension, value) membership.

    ``segmented`` comes from ``with_segment_columns``.  Plain dimensions contribute their
    non-NULL answer except the sentinel; state uses its grouped value; race contributes one
    row per true flag; optionally the decile is a dimension too.  ``keep`` columns are
    carried along."""
    pieces = []
    if include_decile:
        pieces.append(F.struct(F.lit("decile").alias("dimension"), F.col("decile").cast("string").alias("value")))
    for dim in SEGMENT_DIMENSIONS:
        src = F.col("state_grouped") if dim == "state" else F.col(dim)
        pieces.append(
            F.when(
                src.isNotNull() & (src != F.lit(params.sentinel)),
                F.struct(F.lit(dim).alias("dimension"), src.alias("value")),
            )
        )
    for flag, value in RACE_VALUES.items():
        pieces.append(F.when(F.col(flag), F.struct(F.lit("race").alias("dimension"), F.lit(value).alias("value"))))
    exploded = segmented.select(
        "household_id", "decile", *keep, F.explode(F.filter(F.array(*pieces), lambda x: x.isNotNull())).alias("m")
    )
    return exploded.select("household_id", "decile", *keep, "m.dimension", "m.value")


def overindex_points(members: DataFrame, demographics: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of each segment among top-group households versus among all households."""
    top = F.col("decile") == params.top_group
    seg = members.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("sample_n"), F.count_if(top).alias("_top_members")
    )
    sizes = demographics.agg(F.count(F.lit(1)).alias("_n"), F.count_if(top).alias("_n_top"))
    pct_top = safe_div(F.col("_top_members"), F.col("_n_top"))
    pct_all = safe_div(F.col("sample_n"), F.col("_n"))
    return (
        with_scalars(seg.filter(F.col("sample_n") >= params.min_support), sizes)
        .select(
            "dimension",
            "value",
            pct_top.alias("pct_in_top10"),
            pct_all.alias("pct_in_sample"),
            F.col("sample_n").cast("long"),
            (safe_div(pct_top, pct_all) - F.lit(1.0)).alias("overindex_ratio"),
            F.col("_top_members").cast("long").alias("top_members"),
            F.col("_n").cast("long").alias("n_panel"),
            F.col("_n_top").cast("long").alias("n_top"),
        )
    )


def top_and_bottom(points: DataFrame, metric: str, n_top: int, n_bottom: int, sides=("top", "bottom"), side_col="side") -> DataFrame:
    """The ``n_top`` highest and ``n_bottom`` lowest rows by ``metric`` (ties by dimension,
    value), ranked 1..k within each side.  ``points`` holds one row per segment, a table
    bounded by the number of survey answers."""
    w_hi = Window.partitionBy(F.lit(0)).orderBy(F.col(metric).desc(), "dimension", "value")
    w_lo = Window.partitionBy(F.lit(0)).orderBy(F.col(metric).asc(), "dimension", "value")
    ranked = points.filter(F.col(metric).isNotNull()).withColumn("_hi", F.row_number().over(w_hi)).withColumn(
        "_lo", F.row_number().over(w_lo)
    )
    hi = ranked.filter(F.col("_hi") <= n_top).select(F.lit(sides[0]).alias(side_col), F.col("_hi").cast("long").alias("rank"), "*")
    lo = ranked.filter(F.col("_lo") <= n_bottom).select(F.lit(sides[1]).alias(side_col), F.col("_lo").cast("long").alias("rank"), "*")
    return hi.unionByName(lo).drop("_hi", "_lo")


def top_overindexed(points: DataFrame) -> DataFrame:
    return top_and_bottom(points, "overindex_ratio", 10, 5).select(
        "side", "rank", "dimension", "value", "overindex_ratio", "sample_n"
    )


def null_audit(demographics: DataFrame) -> DataFrame:
    """NULL count per column of the demographics table; ok when none."""
    cols = demographics.columns
    a = demographics.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)]
    )
    long = a.select(
        "_n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("n_null")) for i, c in enumerate(cols)])).alias("r"),
    )
    return long.select(
        "r.column_name",
        F.col("_n").cast("long").alias("n_rows"),
        F.col("r.n_null").cast("long").alias("n_null"),
        (F.col("r.n_null") == 0).alias("ok"),
    )


def survey_match_audit(value: DataFrame, attributes: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """How panel households and survey respondents match each other (exact id text)."""
    panel = value.select("household_id").withColumn("_p", F.lit(True))
    resp = attributes.select("household_id").withColumn("_r", F.lit(True))
    buyers = raw_purchases.select("household_id").distinct().withColumn("_b", F.lit(True))
    a = panel.join(resp, on="household_id", how="full_outer").join(buyers, on="household_id", how="full_outer")
    return a.agg(
        F.count_if(F.col("_p")).cast("long").alias("n_panel"),
        F.count_if(F.col("_p") & F.col("_r")).cast("long").alias("n_panel_with_survey"),
        F.count_if(F.col("_p") & F.col("_r").isNull()).cast("long").alias("n_panel_without_survey"),
        F.count_if(F.col("_r")).cast("long").alias("n_respondents"),
        F.count_if(F.col("_r") & F.col("_b").isNull()).cast("long").alias("n_respondents_without_purchases"),
    )


OVERINDEX_COLUMNS = ["dimension", "value", "pct_in_top10", "pct_in_sample", "sample_n", "overindex_ratio"]


# ---------------------------------------------------------------- reference SQL

HOUSEHOLD_DEMOGRAPHICS_SQL = """
with d as ({d}), s as ({s})
select d.household_id, total_gmv, n_line_items, avg_order_value, decile, age, income, gender,
  education, state, order_freq, hh_size, race_multi
from d left join s on s.household_id = d.household_id
""".replace("{d}", HOUSEHOLD_DECILES_SQL).replace("{s}", SURVEY_INGEST_SQL)

RACE_FLAGS_SQL = """
with hd as ({hd})
select household_id,
  coalesce(list_contains(string_split(race_multi, ','), 'White or Caucasian'), false) as is_white,
  coalesce(list_contains(string_split(race_multi, ','), 'Asian'), false) as is_asian,
  coalesce(list_contains(string_split(race_multi, ','), 'Black or African American'), false) as is_black,
  coalesce(list_contains(string_split(race_multi, ','), 'American Indian/Native American or Alaska Native'), false) as is_amerindian,
  coalesce(list_contains(string_split(race_multi, ','), 'Native Hawaiian or Other Pacific Islander'), false) as is_pacific_islander,
  coalesce(list_contains(string_split(race_multi, ','), 'Other'), false) as is_other_race
from hd
""".replace("{hd}", HOUSEHOLD_DEMOGRAPHICS_SQL)

STATE_GROUPING_SQL = """
with hd as ({hd}), top as (
  select state from hd where state is not null group by state order by count(*) desc, state limit 10
)
select household_id, state,
  case when state is null then null when state in (select state from top) then state else 'Other states' end as state_grouped
from hd
""".replace("{hd}", HOUSEHOLD_DEMOGRAPHICS_SQL)

ATTRIBUTE_VALUE_COUNTS_SQL = """
with hd as ({hd}), long as (
  select 'age' as dimension, age as value from hd union all
  select 'income', income from hd union all select 'gender', gender from hd union all
  select 'education', education from hd union all select 'state', state from hd union all
  select 'order_freq', order_freq from hd union all select 'hh_size', hh_size from hd union all
  select 'race_multi', race_multi from hd
)
select dimension, value, count(*)::bigint as n_households, count(*) / (select count(*) from hd) as share
from long group by dimension, value
""".replace("{hd}", HOUSEHOLD_DEMOGRAPHICS_SQL)

_MEMBERS_SQL = """
with hd as ({hd}), rf as ({rf}), sg as ({sg}), b as (
  select hd.*, rf.* exclude (household_id), sg.state_grouped
  from hd join rf using (household_id) join sg using (household_id)
), members as (
  select household_id, decile, 'age' as dimension, age as value from b where age is not null and age <> 'Prefer not to say'
  union all select household_id, decile, 'income', income from b where income is not null and income <> 'Prefer not to say'
  union all select household_id, decile, 'gender', gender from b where gender is not null and gender <> 'Prefer not to say'
  union all select household_id, decile, 'education', education from b where education is not null and education <> 'Prefer not to say'
  union all select household_id, decile, 'order_freq', order_freq from b where order_freq is not null and order_freq <> 'Prefer not to say'
  union all select household_id, decile, 'hh_size', hh_size from b where hh_size is not null and hh_size <> 'Prefer not to say'
  union all select household_id, decile, 'state', state_grouped from b where state_grouped is not null and state_grouped <> 'Prefer not to say'
  union all select household_id, decile, 'race', 'white' from b where is_white
  union all select household_id, decile, 'race', 'asian' from b where is_asian
  union all select household_id, decile, 'race', 'black' from b where is_black
  union all select household_id, decile, 'race', 'amerindian' from b where is_amerindian
  union all select household_id, decile, 'race', 'pacific_islander' from b where is_pacific_islander
  union all select household_id, decile, 'race', 'other_race' from b where is_other_race
)
""".replace("{hd}", HOUSEHOLD_DEMOGRAPHICS_SQL).replace("{rf}", RACE_FLAGS_SQL).replace("{sg}", STATE_GROUPING_SQL)

OVERINDEX_POINTS_SQL = _MEMBERS_SQL + """
, n as (select count(*) as n, count(*) filter (where decile = 1) as n_top from hd)
select dimension, value,
  (count(*) filter (where decile = 1)) / n_top as pct_in_top10,
  count(*) / n as pct_in_sample, count(*)::bigint as sample_n,
  ((count(*) filter (where decile = 1)) / n_top) / (count(*) / n) - 1 as overindex_ratio
from members, n group by dimension, value, n, n_top having count(*) >= 30
"""

TOP_OVERINDEXED_SQL = """
with p as ({p})
select * from (
  select 'top' as side, row_number() over (order by overindex_ratio desc, dimension, value)::bigint as rank,
    dimension, value, overindex_ratio, sample_n from p
) where rank <= 10
union all
select * from (
  select 'bottom' as side, row_number() over (order by overindex_ratio asc, dimension, value)::bigint as rank,
    dimension, value, overindex_ratio, sample_n from p
) where rank <= 5
""".replace("{p}", OVERINDEX_POINTS_SQL)

NULL_AUDIT_SQL = """
with hd as ({hd})
select column_name, n_rows, n_null, n_null = 0 as ok from (
  unpivot (
    select count(*)::bigint as n_rows,
      count(*) filter (where household_id is null)::bigint as household_id,
      count(*) filter (where total_gmv is null)::bigint as total_gmv,
      count(*) filter (where n_line_items is null)::bigint as n_line_items,
      count(*) filter (where avg_order_value is null)::bigint as avg_order_value,
      count(*) filter (where decile is null)::bigint as decile,
      count(*) filter (where age is null)::bigint as age,
      count(*) filter (where income is null)::bigint as income,
      count(*) filter (where gender is null)::bigint as gender,
      count(*) filter (where education is null)::bigint as education,
      count(*) filter (where state is null)::bigint as state,
      count(*) filter (where order_freq is null)::bigint as order_freq,
      count(*) filter (where hh_size is null)::bigint as hh_size,
      count(*) filter (where race_multi is null)::bigint as race_multi
    from hd
  ) on columns(* exclude (n_rows)) into name column_name value n_null
)
""".replace("{hd}", HOUSEHOLD_DEMOGRAPHICS_SQL)

SURVEY_MATCH_AUDIT_SQL = """
with hv as ({hv})
select (select count(*) from hv)::bigint as n_panel,
  (select count(*) from hv where household_id in (select response_id from respondents))::bigint as n_panel_with_survey,
  (select count(*) from hv where household_id not in (select response_id from respondents))::bigint as n_panel_without_survey,
  (select count(*) from respondents)::bigint as n_respondents,
  (select count(*) from respondents where response_id not in (select household_id from purchases))::bigint as n_respondents_without_purchases
""".replace("{hv}", HOUSEHOLD_VALUE_SQL)


# ---------------------------------------------------------------- resampled intervals


def _overindex_draws(draws: np.ndarray) -> np.ndarray:
    # cells: top member, top non-member, other member, other non-member
    n = draws.sum(axis=1)
    top = draws[:, 0] + draws[:, 1]
    members = draws[:, 0] + draws[:, 2]
    pct_top = np.divide(draws[:, 0], top, out=np.zeros_like(top), where=top > 0)
    ratio = pct_top / (members / n) - 1.0
    ratio[members == 0] = np.nan
    return ratio


def overindex_ci(points: DataFrame, params: PanelParams = DEFAULT_PARAMS, n_replicates: int | None = None) -> DataFrame:
    """Household-resampled 95% interval of each over-index ratio with significance flags.

    A segment's ratio depends on the households only through four counts (top decile ×
    member), so each replicate is a multinomial draw of those counts: exact household
    resampling whose cost does not grow with the panel."""
    cells = points.select(
        "dimension",
        "value",
        F.col("top_members").alias("c0"),
        (F.col("n_top") - F.col("top_members")).alias("c1"),
        (F.col("sample_n") - F.col("top_members")).alias("c2"),
        (F.col("n_panel") - F.col("n_top") - F.col("sample_n") + F.col("top_members")).alias("c3"),
    )
    ci = cell_count_ci(
        cells, ["dimension", "value"], ["c0", "c1", "c2", "c3"], _overindex_draws, ("ci_lower", "ci_upper"),
        n_replicates or params.n_replicates, params.seed,
    )
    sig = ~((F.col("ci_lower") <= 0) & (F.col("ci_upper") >= 0))
    return points.select(*OVERINDEX_COLUMNS).join(ci, ["dimension", "value"], "left").select(
        *OVERINDEX_COLUMNS, "ci_lower", "ci_upper", sig.alias("significant"), sig.alias("included_in_report")
    )


def overindex_extract(ci: DataFrame) -> DataFrame:
    """Dashboard rows of the over-index table: labels and percent values."""
    def pct(c: str) -> Column:
        return round_half_away(F.lit(100.0) * F.col(c), 1)

    return ci.select(
        F.concat_ws(": ", F.col("dimension"), F.col("value")).alias("label"),
        "dimension",
        "value",
        pct("overindex_ratio").alias("over_index_pct"),
        pct("ci_lower").alias("ci_low_pct"),
        pct("ci_upper").alias("ci_high_pct"),
        pct("pct_in_top10").alias("pct_in_top10"),
        pct("pct_in_sample").alias("pct_in_sample"),
        "significant",
        "included_in_report",
    )

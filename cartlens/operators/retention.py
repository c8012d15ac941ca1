"""Whether silent households come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numeric import safe_div
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import VALID_LINES_SQL


def reactivation_curve(lines: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per number of whole quarters without a line: household quarters observed after such a
    silence, and how many of them saw a line in the quarter itself, or within a year.

    A household is reduced to one bit per quarter of the analysed years, and households with
    the same bits are counted together before their quarters are looked at."""
    quarters = 4 * len(params.years)
    if quarters > 62:
        raise ValueError("more than 15 years do not fit into one bit set")
    day = F.col("order_date")
    quarter = (F.year(day) - params.first_year) * 4 + F.quarter(day) - 1
    placed = lines.where(day < F.lit(params.cap_date)).select("household_id", quarter.alias("q"))
    bought = placed.where(F.col("q").between(0, quarters - 1)).groupBy("household_id").agg(F.expr("bit_or(shiftleft(1L, q))").alias("bits"))
    patterns = bought.groupBy("bits").agg(F.count("*").alias("n"))
    seen = patterns.select("bits", "n", F.explode(F.sequence(F.lit(1), F.lit(quarters - 1))).alias("q"))
    past = F.col("bits").bitwiseAND(F.expr("shiftleft(1L, q) - 1"))
    after = F.expr("shiftright(bits, q)")
    # the number of binary digits is the place of the last quarter with a line
    seen = seen.where(past > 0).select(
        (F.col("q") - F.length(F.bin(past))).cast("long").alias("silent_quarters"),
        "n",
        (after.bitwiseAND(F.lit(1)) > 0).alias("now"),
        (after.bitwiseAND(F.lit(15)) > 0).alias("in_year"),
        (F.col("q") <= quarters - 4).alias("whole_year"),
    )

    def counted(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    per = seen.groupBy("silent_quarters").agg(
        F.sum("n").alias("n_observations"),
        counted(F.col("now")).alias("n_returned"),
        counted(F.col("whole_year")).alias("n_year_observations"),
        counted(F.col("whole_year") & F.col("in_year")).alias("n_year_returned"),
    )
    return per.select(
        "silent_quarters",
        "n_observations",
        "n_returned",
        safe_div(F.col("n_returned"), F.col("n_observations")).alias("return_rate"),
        "n_year_observations",
        "n_year_returned",
        safe_div(F.col("n_year_returned"), F.col("n_year_observations")).alias("year_return_rate"),
    )


REACTIVATION_CURVE_SQL = VALID_LINES_SQL + """
, bought as (
  select distinct household_id, (year(order_date) - 2018) * 4 + quarter(order_date) - 1 as q
  from capped_lines where order_date >= date '2018-01-01'
), seen as (
  select h.household_id, t.q, max(b.q) filter (b.q < t.q) as last, bool_or(b.q = t.q) as now,
    bool_or(b.q between t.q and t.q + 3) as in_year
  from (select distinct household_id from bought) h, range(1, 20) t(q), bought b
  where b.household_id = h.household_id group by all
)
select (q - 1 - last)::bigint as silent_quarters, count(*) as n_observations, count(*) filter (now) as n_returned,
  count(*) filter (now) / count(*) as return_rate, count(*) filter (q <= 16) as n_year_observations,
  count(*) filter (q <= 16 and in_year) as n_year_returned,
  count(*) filter (q <= 16 and in_year) / nullif(count(*) filter (q <= 16), 0) as year_return_rate
from seen where last is not null group by 1
"""

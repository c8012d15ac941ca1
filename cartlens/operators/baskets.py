"""What one order holds: sizes and prices by household value, and categories bought together.

Lines come from the order feed, which may export a line twice: rows equal in every column
count once.  A line counts under the same date, price and quantity rules as a purchase line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.money import from_units, to_units
from cartlens.operators.ordering import equal_groups, with_positions
from cartlens.operators.scalars import with_scalars
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import classify
from cartlens.sources.taxonomy import map_lookup


def valid_order_lines(raw: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows of the feed that count as lines of the panel, repeats included."""
    return classify(raw).where(F.col("_reason").isNull() & (F.col("_parsed_date") < F.lit(params.cap_date))).select(*raw.columns)


def basket_profile(raw: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Per value decile of the households that order (1 = highest): how often they order, what
    an order holds, and what a line and an order cost.

    Lines are reduced to orders, orders to households, and those to deciles, so a household
    with many orders is added up before it is moved."""
    lines = valid_order_lines(raw, params).distinct()
    units = to_units(F.col("unit_price") * F.col("quantity"))
    orders = lines.groupBy("household_id", "order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum(units).alias("u")
    )
    households = orders.groupBy("household_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("lines") == 1).alias("single"),
        *[F.sum(c).alias(c) for c in ("lines", "units", "u")],
    )
    ranked = with_positions(households.withColumn("cents", F.round(F.col("u") / 100)), order=[("cents", False), ("household_id", True)])
    n = F.lit(ranked.count())
    per = ranked.groupBy(equal_groups(F.col("position"), n, params.n_groups).alias("decile")).agg(
        F.count("*").alias("n_households"), *[F.sum(c).alias(c) for c in ("orders", "single", "lines", "units", "u")]
    )
    value = from_units(F.col("u"))
    return per.select(
        "decile",
        "n_households",
        F.col("orders").alias("n_orders"),
        (F.col("orders") / F.col("n_households")).alias("orders_per_household"),
        (F.col("lines") / F.col("orders")).alias("lines_per_order"),
        (F.col("units") / F.col("orders")).alias("units_per_order"),
        (value / F.col("lines")).alias("value_per_line"),
        (value / F.col("orders")).alias("value_per_order"),
        (F.col("single") / F.col("orders")).alias("single_line_share"),
    )


def basket_affinity(raw: DataFrame, category_map: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """Pairs of super categories that one order holds together, with support, confidence both
    ways and lift.

    Orders are first counted by the set of categories they hold.  There are few such sets, so
    pairs are made from them and never from lines."""
    lines = valid_order_lines(raw, params)
    mapped = lines.join(map_lookup(category_map), F.col("category") == F.col("raw_category"), "left")
    name = F.coalesce("super_category", F.lit(params.unknown_category))
    orders = mapped.groupBy("household_id", "order_id").agg(F.array_sort(F.collect_set(name)).alias("held"))
    sets = orders.groupBy("held").agg(F.count("*").alias("n"))
    known = sets.withColumn("held", F.array_remove("held", params.unknown_category))
    single = known.select(F.explode("held").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("orders"))
    first = known.select("held", "n", F.explode("held").alias("category_a"))
    pairs = first.select("category_a", F.explode(F.filter("held", lambda c: c > F.col("category_a"))).alias("category_b"), "n")
    both = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("n_orders_both"))
    for end in ("a", "b"):
        both = both.join(single.withColumnsRenamed({"category": f"category_{end}", "orders": f"n_orders_{end}"}), f"category_{end}")
    every = with_scalars(both, sets.agg(F.sum("n").alias("n_all")))
    a, b, together = (F.col(f"n_orders_{c}") for c in ("a", "b", "both"))
    return every.select(
        "category_a",
        "category_b",
        "n_orders_a",
        "n_orders_b",
        "n_orders_both",
        (together / F.col("n_all")).alias("support"),
        (together / a).alias("confidence_a_to_b"),
        (together / b).alias("confidence_b_to_a"),
        (together.cast("double") * F.col("n_all") / (a.cast("double") * b)).alias("lift"),
    )


_ORDER_LINES_SQL = r"""
with dated as (
  select distinct *, case when regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
    then try_strptime(order_date, '%m/%d/%y')::date end as day
  from order_lines
), lines as (
  select * from dated where day < date '2023-01-01' and unit_price > 0 and quantity > 0
)
"""

BASKET_PROFILE_SQL = _ORDER_LINES_SQL + """
, orders as (
  select household_id, order_id, count(*) as lines, sum(quantity) as units, sum(unit_price * quantity) as value
  from lines group by all
), households as (
  select household_id, count(*) as orders, count(*) filter (lines = 1) as single, sum(lines) as lines,
    sum(units) as units, sum(value) as value
  from orders group by all
), ranked as (
  select *, ntile(10) over (order by round(value, 2) desc, household_id) as decile from households
)
select decile::bigint as decile, count(*) as n_households, sum(orders)::bigint as n_orders,
  sum(orders) / count(*) as orders_per_household, sum(lines) / sum(orders) as lines_per_order,
  sum(units) / sum(orders) as units_per_order, sum(value) / sum(lines) as value_per_line,
  sum(value) / sum(orders) as value_per_order, sum(single) / sum(orders) as single_line_share
from ranked group by decile
"""

BASKET_AFFINITY_SQL = _ORDER_LINES_SQL + """
, held as (
  select distinct household_id, order_id, coalesce(super_category, 'Other / Unknown') as c
  from lines left join category_map on category = raw_category
), every as (select count(*) as n from (select distinct household_id, order_id from held)),
single as (select c, count(*) as n from held group by c),
pairs as (
  select x.c as a, y.c as b, count(*) as n
  from held x join held y using (household_id, order_id)
  where x.c < y.c and x.c <> 'Other / Unknown' and y.c <> 'Other / Unknown' group by all
)
select a as category_a, b as category_b, sa.n as n_orders_a, sb.n as n_orders_b, pairs.n as n_orders_both,
  pairs.n / every.n as support, pairs.n / sa.n as confidence_a_to_b, pairs.n / sb.n as confidence_b_to_a,
  pairs.n * every.n / (sa.n * sb.n) as lift
from pairs join single sa on a = sa.c join single sb on b = sb.c, every
"""

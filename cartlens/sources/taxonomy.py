"""Category taxonomy inputs: the raw-to-super category map and the ordered keyword rules.

Both are small, fixed-size configuration tables.  They are read with explicit schemas,
checked for repeated keys, and only broadcast or compiled into an expression after their
row count has been checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORY_MAP_SCHEMA = T.StructType(
    [
        T.StructField("raw_category", T.StringType()),
        T.StructField("super_category", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

CATEGORY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("match_kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("super_category", T.StringType()),
    ]
)

# a lookup table above this many rows is joined with a shuffle instead of broadcast
MAX_BROADCAST_ROWS = 2_000_000


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATEGORY_MAP_SCHEMA).parquet(path)


def read_category_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATEGORY_RULES_SCHEMA).parquet(path)


def assert_unique_key(df: DataFrame, key: str, what: str) -> int:
    """Row count of ``df``; raises when a value of ``key`` occurs twice."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(key)).alias("d")).first()
    n, d = int(stats["n"]), int(stats["d"])
    if n != d:
        raise ValueError(f"{what}: {key} repeats ({n} rows, {d} distinct values)")
    return n


def map_lookup(category_map: DataFrame) -> DataFrame:
    """``(raw_category, super_category)`` with a unique key, broadcast when its checked size
    allows it."""
    n = assert_unique_key(category_map, "raw_category", "category_map")
    lookup = category_map.select("raw_category", "super_category")
    return F.broadcast(lookup) if n <= MAX_BROADCAST_ROWS else lookup


def ordered_rules(category_rules: DataFrame) -> list[dict]:
    """Rules in the order they are tried: priority, then rule id."""
    assert_unique_key(category_rules, "rule_id", "category_rules")
    rows = category_rules.orderBy("priority", "rule_id").collect()
    return [r.asDict() for r in rows]

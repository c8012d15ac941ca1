"""Purchase lines: explicit-schema read, strict guards, valid lines and the quarantine.

A raw purchases row is *valid* when its order date is a strict ``M/D/YY`` calendar date
(year 20YY), and unit price and quantity are both present and positive.  Valid rows become
lines with a parsed ``order_date`` and ``line_value = unit_price * quantity``; every other
row goes to the quarantine with the first rule it fails.  Repeated rows are kept as often
as they occur: there is no cart id, so identical rows cannot be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.dates import MDY2, parse_strict
from cartlens.params import DEFAULT_COLUMNS, LineColumns
from cartlens.operators.scalars import with_scalars
from cartlens.sinks import several_open_files

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("household_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("ship_state", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("household_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_code", T.StringType()),
    ]
)

LINE_COLUMNS = [
    "household_id",
    "order_date",
    "unit_price",
    "quantity",
    "line_value",
    "category",
    "title",
    "product_code",
    "ship_state",
    "received_at",
]

REJECT_COLUMNS = ["household_id", "order_date", "unit_price", "quantity", "received_at", "reason"]


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Raw purchases with the explicit schema (no inference)."""
    return spark.read.schema(PURCHASES_SCHEMA).parquet(path)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the order feed with the explicit schema."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(path)


def classify(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_parsed_date`` and ``_reason`` (NULL for valid rows)."""
    return raw.withColumn("_parsed_date", parse_strict(F.col("order_date"), MDY2)).withColumn(
        "_reason",
        F.when(F.col("_parsed_date").isNull(), F.lit("bad_date"))
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), F.lit("bad_price"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity")),
    )


def _lines_from_classified(c: DataFrame) -> DataFrame:
    return c.filter(F.col("_reason").isNull()).select(
        "household_id",
        F.col("_parsed_date").alias("order_date"),
        "unit_price",
        "quantity",
        (F.col("unit_price") * F.col("quantity")).alias("line_value"),
        "category",
        "title",
        "product_code",
        "ship_state",
        "received_at",
    )


def _rejects_from_classified(c: DataFrame) -> DataFrame:
    return c.filter(F.col("_reason").isNotNull()).select(
        "household_id",
        "order_date",
        "unit_price",
        "quantity",
        "received_at",
        F.col("_reason").alias("reason"),
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """One row per valid raw row, with parsed date and line value.

    The price, quantity and non-NULL date conditions are stated on the raw columns first,
    so they reach the Parquet scan and skip row groups; the strict date rule follows."""
    pre = raw.filter(
        F.col("order_date").isNotNull() & (F.col("unit_price") > 0) & (F.col("quantity") > 0)
    )
    return _lines_from_classified(classify(pre))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """One row per invalid raw row with its first failing rule."""
    return _rejects_from_classified(classify(raw))


def canonical_lines(lines: DataFrame, cols: LineColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rename a line table's (entity, date, amount, category) columns to the names the
    operators use; other columns are dropped so scans read only what is needed."""
    return lines.select(
        F.col(cols.entity).alias("household_id"),
        F.col(cols.date).cast("date").alias("order_date"),
        F.col(cols.amount).cast("double").alias("line_value"),
        F.col(cols.category).alias("category"),
    )


def capped_lines(lines: DataFrame, cap_date) -> DataFrame:
    """Lines strictly before the cap date: the panel's lines."""
    return lines.filter(F.col("order_date") < F.lit(cap_date))


def write_ingest(
    raw: DataFrame,
    lines_path: str,
    quarantine_path: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Write valid lines partitioned by order year and the quarantine; return the counts.

    The classification is evaluated once per output; both writes read the raw scan, which
    is a pure function of the files, so the two outputs always partition the input.
    """
    c = classify(raw)
    lines = _lines_from_classified(c).withColumn("order_year", F.year("order_date"))
    with several_open_files(raw.sparkSession):
        (
            lines.write.mode(mode)
            .option("compression", "zstd")
            .partitionBy("order_year")
            .parquet(lines_path)
        )
    _rejects_from_classified(c).write.mode(mode).option("compression", "zstd").parquet(
        quarantine_path
    )
    spark = raw.sparkSession
    n_read = raw.groupBy().count().withColumnRenamed("count", "n_read")
    n_valid = spark.read.parquet(lines_path).groupBy().count().withColumnRenamed("count", "n_valid")
    n_rej = (
        spark.read.parquet(quarantine_path).groupBy().count().withColumnRenamed("count", "n_rejected")
    )
    return with_scalars(n_read, n_valid, n_rej)


def read_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """Stored valid lines (partitioned by ``order_year``, so date filters prune folders)."""
    return spark.read.parquet(lines_path)


# DuckDB statement of the valid-line rule, used by the reference SQL of every query that
# reads lines.  ``purchases`` is the raw table registered as a view.
VALID_LINES_SQL = r"""
with _parts as (
  select *,
    coalesce(regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'), false) as _wf
  from purchases
), _num as (
  select *,
    case when _wf then cast(split_part(order_date, '/', 1) as integer) end as _m,
    case when _wf then cast(split_part(order_date, '/', 2) as integer) end as _d,
    case when _wf then 2000 + cast(split_part(order_date, '/', 3) as integer) end as _y
  from _parts
), _dated as (
  select *,
    case when _m between 1 and 12 and _d between 1 and 31
          and _d <= day(last_day(make_date(_y, greatest(least(_m, 12), 1), 1)))
         then make_date(_y, greatest(least(_m, 12), 1), 1) + (_d - 1) * interval 1 day
    end::date as _od
  from _num
), classified as (
  select household_id, order_date as order_date_text, _od as order_date, unit_price, quantity,
    title, category, product_code, ship_state, received_at,
    case when _od is null then 'bad_date'
         when unit_price is null or unit_price <= 0 then 'bad_price'
         when quantity is null or quantity <= 0 then 'bad_quantity' end as reason
  from _dated
), valid_lines as (
  select household_id, order_date, unit_price, quantity, unit_price * quantity as line_value,
    category, title, product_code, ship_state, received_at
  from classified where reason is null
), capped_lines as (
  select * from valid_lines where order_date < date '2023-01-01'
)
"""

PURCHASES_INGEST_SQL = VALID_LINES_SQL + "select * from valid_lines"

REJECTED_LINES_SQL = (
    VALID_LINES_SQL
    + """select household_id, order_date_text as order_date, unit_price, quantity, received_at, reason
from classified where reason is not null"""
)

"""What each day of the purchase stream did to the household value table.

Every batch of the stream is reduced to one row per household and day of arrival and stored
under its batch number, so a batch that runs again after a crash replaces itself.  Which
households a day inserted or updated follows from all stored rows, so it does not depend on
how the stream was cut into batches or when it was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import VALID_LINES_SQL, classify
from cartlens.streaming.ingest import purchases_stream


def _store(path: str, params: PanelParams):
    def store(batch: DataFrame, batch_id: int) -> None:
        merged = F.col("_reason").isNull() & (F.col("_parsed_date") < F.lit(params.cap_date))
        days = classify(batch).groupBy(F.to_date("received_at").alias("batch_date"), "household_id").agg(
            F.count("*").alias("n_rows"), F.count_if(merged).alias("n_merged_lines")
        )
        days.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return store


def run_history_once(spark: SparkSession, source: str, path: str, checkpoint: str, params: PanelParams = DEFAULT_PARAMS) -> None:
    """Read what has landed in ``source`` since the last run, and stop."""
    writer = purchases_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(_store(path, params)).trigger(availableNow=True).start()
    query.awaitTermination()


def arrival_history(spark: SparkSession, path: str) -> DataFrame:
    """Per UTC day of arrival: rows received, lines merged into the value table, and households
    inserted (their first merged line came that day) or updated (an earlier day had one)."""
    counts = [F.sum(c).alias(c) for c in ("n_rows", "n_merged_lines")]
    days = spark.read.parquet(path).groupBy("batch_date", "household_id").agg(*counts)
    merged = F.col("n_merged_lines") > 0
    # a household has one row per day, however many lines it has
    first = F.min(F.when(merged, F.col("batch_date"))).over(Window.partitionBy("household_id"))
    known = days.withColumn("first_day", first)
    return known.groupBy("batch_date").agg(
        *counts,
        F.count_if(merged & (F.col("batch_date") == F.col("first_day"))).alias("n_inserted"),
        F.count_if(merged & (F.col("batch_date") > F.col("first_day"))).alias("n_updated"),
    )


ARRIVAL_HISTORY_SQL = VALID_LINES_SQL + """
, rows_in as (
  select received_at::date as d, household_id, reason is null and order_date < date '2023-01-01' as merged from classified
), firsts as (select household_id, min(d) as first_day from rows_in where merged group by 1)
select d as batch_date, count(*) as n_rows, count(*) filter (merged) as n_merged_lines,
  count(distinct household_id) filter (merged and d = first_day) as n_inserted,
  count(distinct household_id) filter (merged and d > first_day) as n_updated
from rows_in left join firsts using (household_id) group by d
"""

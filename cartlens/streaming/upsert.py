"""Per-household value kept current from a stream of purchase lines.

The running aggregate of each household (exact value units, pre-cutoff units, line count,
first and last date) lives in Structured Streaming's state store, checkpointed with the
offsets, so a restart resumes from the last committed batch and never counts a line
twice.  Each batch emits only the households it changed (update mode), already carrying
their full totals.  A batch writes a new version of the table, in which these rows replace
the households' earlier ones.  A version counts once its write has been committed, so a
crash midway leaves the last one as it was, and the batch is simply written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import safe_div
from cartlens.params import DEFAULT_PARAMS, PanelParams
from cartlens.sources.purchases import _lines_from_classified, classify
from cartlens.streaming.ingest import purchases_stream

STATE_COLUMNS = ["household_id", "_u", "_pre", "n_line_items", "first_purchase_date", "last_purchase_date"]


def running_household_value(raw_stream: DataFrame, params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    lines = _lines_from_classified(classify(raw_stream)).filter(F.col("order_date") < F.lit(params.cap_date))
    units = to_units(F.col("line_value"))
    return lines.groupBy("household_id").agg(
        F.sum(units).alias("_u"),
        F.sum(F.when(F.col("order_date") < F.lit(params.cutoff_date), units).otherwise(F.lit(0))).alias("_pre"),
        F.count(F.lit(1)).alias("n_line_items"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Batch ids whose version of the table was written completely, in order."""
    root = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    done = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, "version=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in done)


def merge_batch(table_path: str):
    """foreachBatch function writing the version of ``table_path`` that a batch leads to."""

    def merge(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        merged = updated.select(*STATE_COLUMNS)
        earlier = [v for v in committed_versions(spark, table_path) if v < batch_id]
        if earlier:
            merged = merged.checkpoint(eager=True)  # read twice below
            old = spark.read.parquet(f"{table_path}/version={earlier[-1]}")
            merged = merged.unionByName(old.join(merged, "household_id", "left_anti"))
        merged.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    return merge


def start_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    params: PanelParams = DEFAULT_PARAMS,
    available_now: bool = True,
) -> StreamingQuery:
    agg = running_household_value(purchases_stream(spark, source), params)
    w = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_batch(table_path))
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_upsert_once(spark: SparkSession, source: str, table_path: str, checkpoint: str, params: PanelParams = DEFAULT_PARAMS) -> None:
    q = start_upsert(spark, source, table_path, checkpoint, params, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_household_value(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of the stored table in the columns of the batch household value."""
    t = spark.read.parquet(f"{table_path}/version={committed_versions(spark, table_path)[-1]}")
    return t.select(
        "household_id",
        from_units(F.col("_u")).alias("total_gmv"),
        from_units(F.col("_pre")).alias("pre_cutoff_gmv"),
        F.col("n_line_items").cast("long"),
        "first_purchase_date",
        "last_purchase_date",
        safe_div(from_units(F.col("_u")), F.col("n_line_items")).alias("avg_order_value"),
    )



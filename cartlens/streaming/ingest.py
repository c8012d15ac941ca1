"""Purchase lines ingested as a stream, with the same rules as the batch ingest.

Raw purchase files land in a folder in arrival order.  Two streaming queries read that
folder: one appends valid lines (partitioned by order year) and one appends rejected rows
with their reason.  Both use Spark's file sink, whose commit log in the output folder and
offset log in the checkpoint make each input file land exactly once however often the
queries stop and restart; readers of the output see only committed files.  Nothing is
dropped for lateness: no watermark is set, a line is valid or not by its own content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.sinks import several_open_files
from cartlens.sources.purchases import PURCHASES_SCHEMA, _lines_from_classified, _rejects_from_classified, classify


@dataclass(frozen=True)
class IngestPaths:
    source: str
    lines: str
    quarantine: str
    checkpoint: str


def purchases_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw purchases arriving as Parquet files in ``source``, with the explicit schema."""
    r = spark.readStream.schema(PURCHASES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source)


def start_ingest(
    spark: SparkSession,
    paths: IngestPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the line and quarantine queries; with ``available_now`` they process what has
    landed and stop, otherwise they keep running on new files."""
    raw = purchases_stream(spark, paths.source, max_files_per_trigger)
    classified = classify(raw)
    lines = _lines_from_classified(classified).withColumn("order_year", F.year("order_date"))
    rejects = _rejects_from_classified(classified)
    queries = []
    for name, df, out, parts in (
        ("lines", lines, paths.lines, ["order_year"]),
        ("quarantine", rejects, paths.quarantine, []),
    ):
        w = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{paths.checkpoint.rstrip('/')}/{name}")
        )
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start(out))
    return queries


def run_ingest_once(spark: SparkSession, paths: IngestPaths) -> None:
    """Process every file landed so far, then stop (a batch-style run of the stream)."""
    # the file sink reads the setting whenever it writes a batch
    with several_open_files(spark):
        for q in start_ingest(spark, paths, available_now=True):
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def read_ingested_lines(spark: SparkSession, lines_path: str) -> DataFrame:
    """Committed valid lines, in the columns of the batch ingest."""
    return spark.read.parquet(lines_path).drop("order_year")

"""Writers for stored tables and dashboard extracts.

Tables are Parquet, replaced as a whole on each run.  Dashboard extracts are small
aggregate tables written as one CSV file with a header row; only such bounded tables are
coalesced to a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Files of a partitioned table that one task keeps open; it sorts only the rows of further folders.
OPEN_FILES = 16


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Within it, a task that writes a partitioned table keeps one file open for each folder
    instead of first sorting all its rows, full width, by folder in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table at ``path`` and continue from the written table."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_extract(df: DataFrame, path: str) -> int:
    """Write a small aggregate table as a single CSV file with header; returns its rows."""
    df = df.cache()
    n = df.count()
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    df.unpersist()
    return n


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)

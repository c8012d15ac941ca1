"""Small helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import checkpoint_root, scratch_path

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the cluster's shared checkpoint folder and go on from there, so that
    an executor lost later costs a read and not a new computation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def as_table(df: DataFrame) -> DataFrame:
    """``df`` written as a table below the shared checkpoint folder and read again.  Unlike a
    checkpoint the result brings along nothing but its files, so that Spark knows its size and
    plans of many steps stay small.  Its shuffle files are deleted once the table is written."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "documents")
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

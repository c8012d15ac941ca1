"""Exact deduplication by sorting contents.

Texts without their white space are range-partitioned by sampled splitters and sorted, which
puts equal ones next to each other; a group ends where a whole text differs from the one
before it.  The splitters see a short opening and a hash of each text, so what the driver
samples stays small however long the texts are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.frames import cut, whole_text

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A text with more than this share of all rows is sorted in several parts, which are then
#: reconciled.  At most 1 / HOT_SHARE texts can exceed it.
HOT_SHARE = 1e-3


def without_white_space(text: Column) -> Column:
    return reduce(lambda c, white: F.replace(c, F.lit(white), F.lit("")), WHITE_SPACE, text)


def equal_texts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256 (of the text without
    white space).

    Of equal texts the row with most characters stays, then the one of least doc_id, null ids
    last.  Null texts count as empty.  If rows repeat the id that stays, one of them is kept.
    """
    text = whole_text()
    base = docs.select("doc_id", F.length(text).alias("chars"), without_white_space(text).alias("body"))
    base = base.withColumn("hash", F.xxhash64("body"))
    most = max(1.0, HOT_SHARE * docs.count())
    counts = base.groupBy("hash").count().where(F.col("count") > most)
    hot = F.broadcast(counts.select("hash", F.ceil(F.col("count") / most).alias("parts")))  # 1 / HOT_SHARE rows
    spread = F.pmod(F.xxhash64("doc_id", "chars"), F.coalesce("parts", F.lit(1)))
    ordered = (
        base.join(hot, "hash", "left").withColumn("part", spread).withColumn("opening", F.left("body", F.lit(16)))
        .repartitionByRange("opening", "hash", "part")
    )
    rank = [F.col("chars").desc(), F.col("doc_id").asc_nulls_last()]
    equal = Window.partitionBy("opening", "hash", "part", "body")
    rows = ordered.select(
        "doc_id", "chars", "parts", "part",
        F.sha2("body", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(*rank)).alias("place"),
        F.count("*").over(equal).alias("size"),
        F.first(F.struct(F.col("chars").alias("most"), F.col("doc_id").alias("id"))).over(equal.orderBy(*rank)).alias("best"),
    )
    rows = cut(rows)
    best_part = F.struct(-F.col("best.most"), F.col("best.id").isNull(), F.col("best.id"), F.col("part"))
    reconciled = (
        rows.where("place = 1 AND parts IS NOT NULL").groupBy("text_sha256")
        .agg(F.min(best_part).alias("least"), F.sum("size").alias("whole_size"))
        .select("text_sha256", "whole_size", F.col("least.part").alias("best_part"), F.col("least.id").alias("best_id"))
    )
    rows = rows.join(F.broadcast(reconciled), "text_sha256", "left")
    whole = F.col("best_part").isNotNull()
    return rows.select(
        "doc_id",
        F.when(whole, F.col("best_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        ((F.col("place") == 1) & (~whole | (F.col("part") == F.col("best_part")))).alias("kept"),
        "text_sha256",
    )

"""Joins whose busy keys are dealt over several tasks, and that move few rows they don't need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import as_table

#: A key with more than this share of all rows, and more than so many rows, is split.  At
#: most 1 / BUSY_SHARE keys can exceed it, so their list stays small at any size.
BUSY_SHARE, BUSY_ROWS = 1e-3, 2000
#: Bits of the map that says which keys are wanted; it takes 4 MB whatever the number of keys.
#: Spark's bitmaps hold 2^15 bits each.
MAP_BITS, BITMAP_BITS = 1 << 25, 1 << 15


def join_spread(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``; rows without a
    match go.

    The rows of a busy key are dealt over parts, and its one row of ``table`` is copied to
    each of them, so a key that holds a third of all rows does not end up in one task.
    ``rows`` is read more than once and should be a stored table.
    """
    most = max(BUSY_ROWS, BUSY_SHARE * rows.count())
    counts = rows.groupBy(key).count().where(F.col("count") > most)
    busy = F.broadcast(as_table(counts.select(key, F.ceil(F.col("count") / most).cast("int").alias("_parts"))))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(busy, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int"))
    copied = table.join(busy, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(copied.drop("_parts"), [key, "_part"]).drop("_part")


def probably_wanted(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among the first column of ``wanted``.

    A join that follows has then little to shuffle.  The map of wanted keys is of fixed size: the
    more keys are wanted, the more others pass, and never is a wanted one lost.
    """
    place = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(MAP_BITS))
    bits = wanted.select(F.floor(place / BITMAP_BITS).alias("_map"), (place % BITMAP_BITS).alias("_bit"))
    maps = bits.groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS))
    marked = rows.withColumns({"_map": F.floor(place / BITMAP_BITS), "_bit": place % BITMAP_BITS}).join(F.broadcast(maps), "_map")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).drop("_map", "_bit", "_bits")

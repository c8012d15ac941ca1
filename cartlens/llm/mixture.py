"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots.  Slot ``k`` takes the point ``frac(k * golden ratio)`` of
the unit interval, on which every source holds a stretch as long as its share of the mix,
so any run of slots holds the sources in nearly the right proportions.  Each source's
documents are shuffled and laid end to end, and its r-th slot takes the r-th block of
words.  A source whose target exceeds its size is read again from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.frames import cut
from cartlens.llm.spread import join_spread

#: Period of the slot points, and the odd step nearest to its golden section.
PERIOD, STEP = 1 << 31, 1327217885
#: Parts of the unit interval by which slots and sources are joined.
CELLS = 4096
#: Parts in which each source's documents, and slots, are numbered side by side.
STRANDS = 1024


@dataclass(frozen=True)
class MixParams:
    """``weights`` go to the sources in code point order, repeating, the null source last."""

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    most_repeats: int = 2
    block_words: int = 256
    seed: int = 11


def n_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_before(df: DataFrame, group: str, strand: Column, order: list, amount: Column) -> DataFrame:
    """Add ``before``: the group's total amount ahead of each row, in the order of strands and
    of ``order`` within them.  Each strand is summed by itself and then shifted, so that a
    group with a large part of all rows is spread over many tasks."""
    rows = df.withColumn("strand", strand).withColumn("amount", amount)
    of_group = Window.partitionBy(group).orderBy("strand")
    shifts = (
        rows.groupBy(group, "strand")
        .agg(F.sum("amount").alias("total"))
        .withColumn("shift", F.sum("total").over(of_group) - F.col("total"))
        .drop("total")
    )
    within = Window.partitionBy(group, "strand").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("run", F.sum("amount").over(within) - F.col("amount"))
        .join(shifts, [group, "strand"])
        .withColumn("before", F.col("run") + F.col("shift"))
        .drop("strand", "amount", "run", "shift")
    )


def source_targets(sized: DataFrame, params: MixParams) -> DataFrame:
    """One row per source: ``pool`` (its number), source_size and target, both in words.

    Targets are in proportion to the weights but for sources at their limit of
    ``most_repeats`` times their size; the level that the others reach is the largest of the
    levels found by capping the sources one after another, those soonest full first.
    """
    everything = Window.partitionBy()  # one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), "pool")
    weights = F.array(*[F.lit(float(w)) for w in params.weights])
    n = F.lit(len(params.weights))
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("pool", F.row_number().over(by_name))
        .withColumn("weight", F.get(weights, (F.col("pool") - 1) % n))
        .withColumn("cap", params.most_repeats * F.col("source_size").cast("double"))
        .withColumn("wanted", params.share * F.sum("source_size").over(everything))
        .withColumn("left", F.col("wanted") - F.sum("cap").over(soonest) + F.col("cap"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(soonest) + F.col("weight"))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    reached = F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight"))
    return sources.withColumn("target", target).select("pool", "source", "source_size", "target")


def schedule(pools: DataFrame, n_slots: int) -> DataFrame:
    """Slots (slot, pool, rank): which source each slot takes, and its rank in the source.
    A source too small to be met by any point gets one slot at the end."""
    up_to = Window.orderBy("pool")  # one row per source
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    ends = pools.where("target > 0").withColumn("end", F.sum(share).over(up_to))
    spans = (
        ends.withColumn("start", F.coalesce(F.lag("end").over(up_to), F.lit(0.0)))
        .withColumn("end", F.when(F.lead("pool").over(up_to).isNull(), F.lit(2.0)).otherwise(F.col("end")))
        .select("pool", "start", "end")
    )
    last = F.least(F.floor(F.col("end") * CELLS), F.lit(CELLS - 1))
    cells = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * CELLS), last)))
    point = (F.col("id") % PERIOD * STEP % PERIOD) / F.lit(float(PERIOD))
    slots = pools.sparkSession.range(n_slots).withColumn("point", point)
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
    slots = slots.where("point >= start AND point < end").select(F.col("id").alias("slot"), "pool")
    late = spans.join(slots, "pool", "left_anti")
    slots = slots.unionByName(late.select((n_slots + F.col("pool")).cast("long").alias("slot"), "pool"))
    stretch = max(1, -(-n_slots // STRANDS))
    strand = F.floor(F.col("slot") / stretch)
    return running_before(slots, "pool", strand, ["slot"], F.lit(1)).withColumnRenamed("before", "rank")


def mix(docs: DataFrame, params: MixParams = MixParams()) -> tuple[DataFrame, DataFrame]:
    """The plan of a mix, as two tables.

    * ``placed``: one row per document with doc_id, source, size, pool, before (its first
      word's place among its source's words), source_size and target.
    * ``taken``: one row per slot and document: slot, pool, before, doc_id, size, and the
      words from..to that the slot takes of the document.

    Texts that are null or hold no word have size 0 and are taken by no slot.  A null source
    is a source of its own.  Repeated rows are documents of their own.
    """
    sized = cut(docs.select("doc_id", "source", n_words().alias("size")))
    pools = cut(source_targets(sized, params))
    order = F.xxhash64(F.lit(params.seed), "doc_id")
    placed = sized.join(pools, sized["source"].eqNullSafe(pools["source"])).drop(pools["source"])
    placed = cut(
        running_before(
            placed.withColumn("order", order), "pool", F.pmod("order", F.lit(STRANDS)),
            ["order", "doc_id", "size"], F.col("size"),
        ).drop("order")
    )
    words = pools.agg(F.sum("target")).first()[0] or 0
    slots = schedule(pools, int(-(-words // params.block_words)))
    slots = cut(slots)
    blocks = (
        slots.groupBy("pool").count().join(pools, "pool")
        .select("pool", F.round("target").cast("long").alias("end"), "count")
        .withColumn("block", F.greatest(F.ceil(F.col("end") / F.col("count")), F.lit(1)))
        .drop("count")
    )
    repeats = F.explode(F.array(*[F.lit(i) for i in range(params.most_repeats)]))
    laid = (
        join_spread(placed.where("size > 0").withColumn("again", repeats), blocks, "pool")
        .withColumn("start", F.col("before") + F.col("again") * F.col("source_size"))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), F.col("end")))
        .where("start < stop")
    )
    ranks = F.sequence(F.floor(F.col("start") / F.col("block")), F.floor((F.col("stop") - 1) / F.col("block")))
    taken = laid.withColumn("rank", F.explode(ranks)).join(slots, ["pool", "rank"])
    first = F.greatest(F.col("start"), F.col("rank") * F.col("block")) - F.col("start")
    last = F.least(F.col("stop"), (F.col("rank") + 1) * F.col("block")) - F.col("start")
    taken = taken.select("slot", "pool", "before", "doc_id", "size", first.alias("from"), last.alias("to"))
    return placed, taken


def words_taken(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """Per document: doc_id, size, source_size, target and the words that the mix takes."""
    placed, taken = mix(docs, params)
    # With a size above 0, no two documents of a source begin at the same word.
    row = ["pool", "before", "size"]
    sums = taken.groupBy(*row).agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    out = placed.join(sums, row, "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """``docs`` with each row as many times as the mix takes it, to the nearest whole number.
    A document that the end of a source's target cuts in two counts by its larger part."""
    row = F.xxhash64("doc_id", "source", n_words())
    times = words_taken(docs, params).where("taken > 0")
    times = times.select(
        F.xxhash64("doc_id", "source", "size").alias("_taken_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")
    )
    # Rows that repeat id, source and size share what the mix takes of them.
    times = times.groupBy("_taken_row").agg(F.round(F.avg("_times")).cast("int").alias("_times")).where("_times > 0")
    repeated = docs.withColumn("_row", row).join(times, F.col("_row") == F.col("_taken_row"))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)

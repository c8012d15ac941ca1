"""Document fingerprints by winnowing, in SQL functions alone.

A text is cut into words, long words into pieces.  Every run of pieces is hashed, and of each
window of neighbouring hashes the least is kept, the rightmost one on ties.  So two texts that
share ``run + window - 1`` pieces in a row always share a mark, whatever surrounds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.frames import cut, whole_text

#: Characters in a piece at most, pieces in a hashed run, and runs in a window (a power of 2).
PIECE, RUN, WINDOW = 8, 4, 8
_PLACES = (1 << 31) - 1


def _least_with(reach: int):
    """The lesser of a value and the one ``reach`` places on, if there is one."""
    return lambda value, i: F.least(value, F.get("_least", i + reach))


def with_marks(df: DataFrame, text: str, marks: str) -> DataFrame:
    """Add the marks of a text as longs: 31 bits of hash above the run's place from the end,
    so that the least of a window is the rightmost of its least hashes.  `mark_hashes` and
    `mark_places` read them.  Texts without words have no marks."""
    count = F.size("_pieces") - (RUN - 1)

    def packed(_: Column, i: Column) -> Column:
        hashed = F.hash(F.slice("_pieces", i + 1, RUN)).bitwiseAND(F.lit(_PLACES)).cast("long")
        return F.shiftleft(hashed, 32) + (F.lit(_PLACES) - i)

    df = df.withColumn("_pieces", F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"), F.lit(0)))
    df = df.withColumn("_least", F.transform(F.slice("_pieces", 1, F.greatest(count, F.lit(1))), packed))
    reach = 1
    while reach < WINDOW:
        df = df.withColumn("_least", F.transform("_least", _least_with(reach)))
        reach *= 2
    full = F.greatest(F.size("_least") - (WINDOW - 1), F.lit(1))
    return df.withColumn(marks, F.array_distinct(F.slice("_least", 1, full))).drop("_pieces", "_least")


def mark_hashes(marks: str) -> Column:
    return F.transform(marks, lambda m: F.shiftright(m, 32).cast("int"))


def mark_places(marks: str) -> Column:
    """Number of the piece, from 0, at which each marked run begins."""
    return F.transform(marks, lambda m: (F.lit(_PLACES) - m.bitwiseAND(F.lit(_PLACES))).cast("int"))


def likeness(a: str, b: str) -> Column:
    """Shared part of two lists of hashes, 0 to 1; two empty lists are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def following(ids: DataFrame, order: Column) -> DataFrame:
    """Add ``next``: the ``doc`` of the row after each one in the order, of the first row after
    the last.  Rows are sorted in ranges; only one row per range is looked at together."""
    placed = ids.repartitionByRange(order, "doc").sortWithinPartitions(order, "doc")
    placed = cut(placed.withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy("range").agg(F.min_by("doc", "place").alias("first"))
    by_range = Window.orderBy("range")
    first_of_all = F.first("first").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranges = ranges.select("range", F.coalesce(F.lead("first").over(by_range), first_of_all).alias("beyond"))
    after = F.lead("doc").over(Window.partitionBy("range").orderBy("place"))
    placed = placed.withColumn("next", after).join(ranges, "range")
    return placed.withColumn("next", F.coalesce("next", "beyond")).drop("range", "beyond", "place")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The edited text has its last third replaced by the opening of the next document (by
    descending doc_id, null last).  Per document: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and the likeness of its fingerprint to the edited text's (near_edited)
    and to the next document's (near_next).  Null texts count as empty; repeated rows have the
    same next document.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    third = F.floor(F.length("text") / 3).cast("int")
    ids = texts.groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.first(third).alias("third"))
    ring = cut(following(ids, F.col("doc_id").desc_nulls_last()).select(F.col("doc").alias("before"), "next", "third"))
    marked = with_marks(texts, "text", "marks").withColumn("marks", mark_hashes("marks"))
    openings = (
        marked.join(ring, F.col("doc") == F.col("next"))
        .select("before", F.left("text", F.col("third")).alias("opening"), F.col("marks").alias("next_marks"), F.col("doc_id").alias("next_id"))
        .dropDuplicates(["before"])
    )
    pairs = marked.join(openings, F.col("doc") == F.col("before"))
    kept = F.left("text", F.length("text") - F.floor(F.length("text") / 3).cast("int"))
    pairs = pairs.withColumn("edited", F.concat(kept, "opening"))
    pairs = with_marks(pairs, "edited", "edited_marks").withColumn("edited_marks", mark_hashes("edited_marks"))
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("marks").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_marks").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness("marks", "edited_marks").alias("near_edited"),
        likeness("marks", "next_marks").alias("near_next"),
        "next_id",
    )

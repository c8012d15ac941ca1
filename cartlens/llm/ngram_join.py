"""Similarity join on word n-grams: MinHash bands propose, full n-gram sets decide.

Texts that agree in one band of their MinHash signature become candidates.  Candidates are
gathered to connected groups by links to one text per band value, never by all pairs of a
band; inside each group all texts are then compared on their whole n-gram sets, block by
block, so that a large group is spread over tasks and only counts and one link per text
leave them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.byte_hash import as_bytes, mixed, run_hashes, shingles
from cartlens.llm.components import components
from cartlens.llm.frames import cut, whole_text

#: Texts, and characters, that one side of a compared block holds.
BLOCK_TEXTS, BLOCK_CHARS = 512, 8 << 20
#: N-grams that are hashed, or compared, at a time.
STEP = 4096


@dataclass(frozen=True)
class JoinParams:
    """Link texts whose sets of ``words``-word n-grams have a Jaccard index of at least
    ``similarity``; a pair at that very index is found with probability ``recall``."""

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.997
    most_hashes: int = 200

    def bands(self) -> tuple[int, int]:
        """Bands and rows: the most selective choice that reaches the recall."""
        best = (self.most_hashes, 1)
        for rows in range(1, self.most_hashes):
            miss = math.log(1 - self.recall) / math.log1p(-(self.similarity**rows))
            if math.ceil(miss) * rows > self.most_hashes:
                break
            best = math.ceil(miss), rows
        return best


def band_values(data: np.ndarray, params: JoinParams) -> np.ndarray:
    """One 64-bit value per band of a text's signature; none for a text without words."""
    grams = shingles(data, params.words)
    if not len(grams):
        return np.zeros(0, np.int64)
    bands, rows = params.bands()
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factor = (seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
    offset = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]
    grams = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(grams), STEP):
        np.minimum(least, (grams[i : i + STEP] * factor + offset).min(axis=1), out=least)
    signature = least.reshape(bands, rows).astype(np.uint64)
    joined = [run_hashes(np.append(row, np.uint64(band)), rows + 1)[0] for band, row in enumerate(signature)]
    return np.array(joined, np.uint64).view(np.int64)


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the similarity, as a square table."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    keep = shared[column] > 1  # the others are in one set only
    place = np.cumsum(shared > 1) - 1
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, STEP):
        lo, hi = np.searchsorted(column, [first, first + STEP])
        part = np.zeros((len(sets), min(STEP, int(column[-1]) + 1 - first)), np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(linked, False)
    return linked


def _compare(params: JoinParams):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """All texts of one block side against the other, or against themselves."""
        block = block.drop_duplicates("copy").sort_values("copy", ignore_index=True)
        linked = _linked([np.frombuffer(g, np.uint64) for g in block["grams"]], params.similarity)
        if block["left"].iat[0] != block["right"].iat[0]:
            part = block["part"].to_numpy()
            linked &= part[:, None] != part
        links = linked.astype(np.int64) @ block["copies"].to_numpy()
        lead = np.arange(len(block))
        while True:  # to the least text within reach
            nearer = np.minimum(lead, np.where(linked, lead, len(lead)).min(axis=1))
            if (nearer == lead).all():
                break
            lead = nearer
        names = block["copy"].to_numpy(object)
        return pd.DataFrame({"copy": names, "lead": names[lead], "links": links}).astype({"copy": object, "lead": object})

    return compare


def similarity_join(docs: DataFrame, params: JoinParams = JoinParams()) -> DataFrame:
    """Per document: doc_id, copy (digest of its text), class_id and n_links.

    A class is a connected group of linked texts and its id the least doc_id in it; n_links
    counts the other documents that a document is linked to, equal texts included.  Texts of
    fewer words than an n-gram form one n-gram of all their words; texts without words
    (null counts as empty) are linked to equal texts only.  Repeated rows are documents of
    their own.
    """
    @F.pandas_udf("array<bigint>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([band_values(as_bytes(t), params) for t in texts], dtype=object)

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingles(as_bytes(t), params.words).tobytes() for t in texts], dtype=object)

    text = whole_text()
    rows = cut(docs.select("doc_id", F.md5(text).alias("copy"), F.length(text).alias("chars"), signed(text).alias("bands")))
    texts = rows.groupBy("copy").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
        F.first("chars").alias("chars"), F.first("bands").alias("bands"),
    )
    texts = cut(texts)
    banded = texts.select("copy", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("copy").alias("lead"), F.count("*").alias("n")).where("n > 1")
    proposed = banded.join(leads, "band").select(F.col("copy").alias("a"), F.col("lead").alias("b"))
    groups = cut(components(proposed).withColumnsRenamed({"node": "copy", "root": "group"}).join(texts.drop("bands"), "copy"))
    parts = groups.groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("chars") / BLOCK_CHARS)).cast("int").alias("parts")
    )
    members = groups.join(parts, "group").withColumn("part", F.pmod(F.hash("copy"), F.col("parts")))
    members = members.select("copy", "group", "copies", "part", "parts", "first_id")
    # One row of each text is looked up by its id; the digest tells it from others of that id.
    read = docs.select(F.col("doc_id").alias("id"), text.alias("text"))
    found = read.join(members, F.col("id").eqNullSafe(F.col("first_id"))).where(F.md5("text") == F.col("copy"))
    found = found.withColumn("grams", grams("text")).drop("text")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = found.withColumn("other", other).withColumns(
        {"left": F.least("part", "other"), "right": F.greatest("part", "other")}
    )
    compared = cut(
        blocks.select("group", "left", "right", "part", "copy", "copies", "grams")
        .groupBy("group", "left", "right")
        .applyInPandas(_compare(params), "copy string, lead string, links long")
    )
    roots = components(compared.select(F.col("copy").alias("a"), F.col("lead").alias("b")))
    links = compared.groupBy("copy").agg(F.sum("links").alias("links"))
    classed = texts.select("copy", "copies", "first_id").join(roots.withColumnRenamed("node", "copy"), "copy", "left")
    classed = classed.join(links, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    ids = classed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    classed = classed.join(ids, "root").select("copy", "class_id", n_links.alias("n_links"))
    return rows.select("doc_id", "copy").join(classed, "copy").select("doc_id", "class_id", "n_links", "copy")


def one_of_each_class(docs: DataFrame, params: JoinParams = JoinParams()) -> DataFrame:
    """``docs`` without near duplicates: the document of least doc_id of each class stays, and
    of repeated rows one."""
    classes = similarity_join(docs, params)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    first = first.select(F.col("doc_id").alias("_first_id"), F.col("copy").alias("_first_copy")).distinct()
    keyed = docs.withColumn("_copy", F.md5(whole_text()))
    same = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_copy") == F.col("_first_copy"))
    return keyed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_copy"]).drop("_copy")

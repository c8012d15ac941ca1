"""Removing byte strings that occur before, anywhere in a table of documents.

Every string of ``length`` bytes holds a least hash of its short byte runs.  Equal strings
have equal least hashes, so a text is cut where this hash changes, and only segments whose hash
occurs more than once can share strings.  Equal segments are told by a hash of their content
and reduced to their first occurrence.  Only the different ones of a least hash are copied out
of their texts, and a suffix array over them finds the strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.byte_hash import as_bytes, run_hashes, stretch_hashes
from cartlens.llm.frames import as_table, whole_text
from cartlens.llm.suffix_array import common_prefixes, suffix_order

#: Bytes in a hashed run.
RUN = 16
#: Bytes of a text that are hashed at a time.
STRETCH = 1 << 20
_PLACE = np.uint64(2 * STRETCH - 1)
#: Bytes of segments that one suffix array covers, about.
SHARD = 2 << 20
#: Never part of UTF-8 text; parts the segments of a shard.
_BETWEEN = b"\xff"
#: What is known of a segment that is to be cut out of its text.
_WANTED = ["least", "bytes", "start", "size"]


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least hash, hash of the content, start and size of each segment: the bytes of all
    neighbouring strings of ``length`` bytes whose least hash is that of the same run."""
    found = []
    for at in range(0, max(0, len(data) - length + 1), STRETCH):
        hashes = run_hashes(data[at : at + STRETCH + length - 1], RUN)
        # The place below the hash: of equal hashes in a string the leftmost counts.
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = length - RUN + 1, 1
        while reach < width:  # least of 2, 4, 8 ... runs, the last step overlapping
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        size = np.diff(np.append(first, len(least))) + length - 1
        content = stretch_hashes(hashes, first, first + size - RUN + 1)
        found.append((hashes[least[first] & _PLACE], content, first + at, size))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _segment_table(length: int):
    def table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = [segments(as_bytes(text), length) for text in batch["text"]]
            least, content, start, size = (np.concatenate(part) for part in zip(*rows, strict=True))
            row = np.repeat(np.arange(len(batch)), [len(r[0]) for r in rows])
            yield pd.DataFrame({
                "least": least.view(np.int64),
                "content": content.view(np.int64),
                "doc_id": batch["doc_id"].astype("Int64").take(row).array,
                "doc": batch["doc"].to_numpy()[row],
                "start": start.astype(np.int32),
                "size": size.astype(np.int32),
            })

    return table


def _cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wanted segments of each text with their bytes."""
    for batch in batches:
        cuts: list[bytes] = []
        for text, start, size in zip(batch["text"], batch["start"], batch["size"], strict=True):
            data = text.encode("utf-8", "replace")
            cuts += [data[a : a + n] for a, n in zip(start.tolist(), size.tolist(), strict=True)]
        row = np.repeat(np.arange(len(batch)), batch["start"].map(len))
        out = pd.DataFrame({c: np.concatenate([*batch[c], np.zeros(0, np.int64)]) for c in _WANTED})
        out["last"] = batch["doc_id"].isna().to_numpy()[row]
        out["doc_id"] = batch["doc_id"].astype("Int64").take(row).array
        out["doc"] = batch["doc"].to_numpy()[row]
        out["segment"] = pd.Series(cuts, dtype=object)
        yield out


def _may_share(shard: pd.DataFrame, length: int) -> np.ndarray:
    """Which segments hold a string of ``length`` bytes whose hash occurs elsewhere too."""
    size = shard["size"].to_numpy()
    strings = size - length + 1
    segment = np.repeat(np.arange(len(shard)), strings)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(strings) - strings, strings)
    begins = np.cumsum(size) - size
    hashes = run_hashes(np.frombuffer(b"".join(shard["segment"]), np.uint8), length)[begins[segment] + within]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    may = np.zeros(len(shard), bool)
    may[segment[order[same]]] = may[segment[order[same + 1]]] = True
    return may


def _shared_strings(length: int):
    def shared(shard: pd.DataFrame) -> pd.DataFrame:
        """Spans of the shard's segments whose strings also start earlier."""
        shard = shard[_may_share(shard, length)]
        if shard.empty:
            return pd.DataFrame({"doc": [], "start": [], "stop": []}, dtype=np.int64)
        shard = shard.sort_values(["last", "doc_id", "doc", "start"], ignore_index=True)
        s = np.frombuffer(_BETWEEN.join(shard["segment"]), np.uint8)
        begins = np.cumsum(shard["size"].to_numpy() + 1) - shard["size"].to_numpy() - 1
        order = suffix_order(s, length)
        # Segments lie in the order of their documents, so the least place is the earliest.
        opens = np.flatnonzero(common_prefixes(s, order)[order] < length)
        earliest = np.repeat(np.minimum.reduceat(order, opens), np.diff(np.append(opens, len(order))))
        again = np.sort(order[order != earliest])
        segment = np.searchsorted(begins, again, "right") - 1
        inside = again + length <= begins[segment] + shard["size"].to_numpy()[segment]
        again, segment = again[inside], segment[inside]
        first = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        segment, last = segment[first], np.append(first, len(again))[1:] - 1
        start = shard["start"].to_numpy()[segment] - begins[segment]
        doc = shard["doc"].to_numpy()[segment]
        return pd.DataFrame({"doc": doc, "start": start + again[first], "stop": start + again[last] + length})

    return shared


def _keyed(docs: DataFrame) -> DataFrame:
    keyed = docs.select("doc_id", whole_text().alias("text"))
    return keyed.withColumn("doc", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Stretches of texts whose strings of ``length`` bytes all start earlier too: doc (hash of
    doc_id and text), start, and stop, the end of the last such string.  They may overlap.

    Earlier means in a smaller doc_id (null last), or further ahead in the same text.  Texts
    are UTF-8; null counts as empty.  Rows that repeat doc_id and text are treated alike: what
    they share with each other is no repetition.
    """
    read = _keyed(docs)
    table = read.mapInPandas(_segment_table(length), "least long, content long, doc_id long, doc long, start int, size int")
    several = as_table(table.groupBy("least").count().where("count > 1").select("least"))
    found = as_table(table.join(several, "least"))

    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "doc", "start")
    kinds = found.groupBy("least", "content").agg(F.min(place).alias("first"), F.first("size").alias("size"), F.count("*").alias("times"))
    kinds = as_table(kinds)
    copied = kinds.where("times > 1").select("least", "content", F.col("first.doc").alias("first_doc"), F.col("first.start").alias("first_start"))
    copies = found.drop("doc_id").join(copied, ["least", "content"]).where("doc <> first_doc or start <> first_start")
    copies = as_table(copies.select("doc", "start", (F.col("start") + F.col("size")).alias("stop")))

    per_hash = kinds.groupBy("least").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1")
    wanted = kinds.join(per_hash, "least").select("first.*", "least", "bytes", "size")
    wanted = wanted.groupBy("doc").agg(*[F.collect_list(c).alias(c) for c in _WANTED])
    texts = read.join(wanted, "doc").dropDuplicates(["doc"])
    differing = as_table(texts.mapInPandas(
        _cut_segments, "least long, bytes long, last boolean, doc_id long, doc long, start int, size int, segment binary"
    ))
    shards = 1 + (differing.agg(F.sum("size")).first()[0] or 0) // SHARD
    induced = (
        differing.where(F.col("bytes") <= SHARD).withColumn("shard", F.pmod(F.xxhash64("least"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_shared_strings(length), "doc long, start long, stop long")
    )
    one_by_one = _shared_one_by_one(differing.where(F.col("bytes") > SHARD), length)
    return copies.unionByName(as_table(induced.unionByName(one_by_one)))


def _shared_one_by_one(segments: DataFrame, length: int) -> DataFrame:
    """The same for hashes with more different segments than a suffix array should hold: each
    string is a row, and reduced to its earliest start before it is shuffled."""
    at = F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("skip")
    strings = segments.select("last", "doc_id", "doc", "start", "segment", at)
    strings = strings.withColumn("start", F.col("start") + F.col("skip"))
    strings = strings.withColumn("string", F.substring("segment", F.col("skip") + 1, F.lit(length)))
    place = F.struct("last", "doc_id", "doc", "start")
    earliest = strings.groupBy("string").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(earliest, "string").where(place != F.col("first"))
    return later.select("doc", F.col("start").cast("long"), (F.col("start") + length).cast("long").alias("stop"))


def without_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (stretches removed) and ``kept``, the
    bytes left of its text.  Every byte of a string that `repeated_spans` names is removed."""
    spans = repeated_spans(docs, length).groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut_out(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, stop in zip(texts, starts, stops, strict=True):
            data = text.encode("utf-8", "replace")
            if start is None:
                out.append((0, 0, data))
                continue
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, stop, -1)
            gone = np.cumsum(depth)[:-1] > 0
            n_spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    cleaned = _keyed(docs).join(spans, "doc", "left").withColumn("out", cut_out("text", "starts", "stops"))
    return cleaned.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "out.*")

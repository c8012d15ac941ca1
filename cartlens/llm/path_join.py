"""Near-duplicate groups by chosen paths: a set similarity join with recursive branching.

Documents are sets of word n-grams.  In each of several independent trees a document walks
down from node to node: a node picks one or two places of the MinHash signature, and the
tokens found there name the child nodes that the document moves to.  At the threshold a
similar pair shares on average at least one child per step, so it stays together while
unlike documents part.  Small nodes are compared exhaustively, and further trees repeat the
search until a pair at the threshold is missed with a probability of (1 - similarity) ^ trees.

Large groups of near copies would never part.  So every node has a lead, and each document is
first linked to the likeliest lead of its nodes, which costs one comparison; what is connected
by then counts as one piece, and the recursion only goes on where a node holds several pieces.  Every link is
confirmed on the full n-gram sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartlens.llm.byte_hash import as_bytes, mixed, run_hashes, word_hashes
from cartlens.llm.components import components
from cartlens.llm.frames import as_table, whole_text
from cartlens.llm.spread import join_spread, probably_wanted

#: Places of a signature; one byte of each least hash is kept.
PLACES = 64
#: N-grams that are hashed, and rows of nodes that are compared, at a time.
STEP, BATCH = 4096, 8192
#: N-grams that one side of a compared block holds.
GRAMS = 1 << 20
_SEEDS = mixed(np.arange(1, 2 * PLACES + 1, dtype=np.uint64))
_FACTOR = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSET = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class PathParams:
    """Link documents whose sets of ``words``-word n-grams have a Jaccard index of at least
    ``percent`` / 100.  A node of up to ``small`` documents is compared exhaustively; one that
    is larger after ``depth`` steps is compared in blocks of that size."""

    words: int = 3
    percent: int = 85
    trees: int = 8
    small: int = 256
    depth: int = 6

    def least_matches(self) -> int:
        """Signature places that two linked documents share, but for one pair in a million."""
        j = self.percent / 100
        return math.floor(PLACES * j - 5 * math.sqrt(PLACES * j * (1 - j)))


def gram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of so many words, A-Z in lower case.  Fewer words
    are one run; a text without words has none."""
    hashes = word_hashes(_UPPER[as_bytes(text)])
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def least_tokens(grams: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the signature's hash functions."""
    short = (grams >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), STEP):
        np.minimum(least, (short[i : i + STEP] * _FACTOR + _OFFSET).min(axis=0), out=least)
    return least


def _described(params: PathParams):
    """Per text: digest and size of its set, signature, and first node in every tree."""

    @F.pandas_udf("set binary, size long, signature binary, nodes array<bigint>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tree = np.arange(params.trees, dtype=np.uint64) << np.uint64(32)
        for texts in batches:
            rows = []
            for text in texts:
                grams = gram_set(text, params.words)
                if not len(grams):
                    rows.append((None, 0, None, []))
                    continue
                least = least_tokens(grams)
                nodes = mixed(least[: params.trees].astype(np.uint64) | tree).view(np.int64)
                digest = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                rows.append((digest, len(grams), least.astype(np.uint8).tobytes(), nodes))
            yield pd.DataFrame(rows, columns=["set", "size", "signature", "nodes"])

    return described


@F.pandas_udf(LongType())
def _matches(a: pd.Series, b: pd.Series) -> pd.Series:
    """Places at which two signatures agree."""
    left, right = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, PLACES) for s in (a, b))
    return pd.Series((left == right).sum(axis=1))


def _sizes_allow(a: str, b: str, params: PathParams):
    return F.least(a, b) * 100 >= F.greatest(a, b) * params.percent


def _full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, params: PathParams) -> DataFrame:
    """(set, grams) of the wanted sets, made again from one text of each."""

    @F.pandas_udf("array<bigint>")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([gram_set(t, params.words).view(np.int64) for t in texts], dtype=object)

    wanted = as_table(wanted.distinct().join(sets, "set").select("set", "first"))
    read = docs.select(F.col("doc_id").alias("id"), whole_text().alias("text"))
    read = probably_wanted(read, "id", wanted.select("first.doc_id"))
    found = read.join(wanted, F.col("id").eqNullSafe(F.col("first.doc_id"))).where(F.md5("text") == F.col("first.copy"))
    return as_table(found.dropDuplicates(["set"]).select("set", grams("text").alias("grams")))


def _linked_to_leads(docs: DataFrame, sets: DataFrame, pairs: DataFrame, params: PathParams) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    pairs = as_table(pairs)
    full = _full_sets(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("set")), params)
    both = pairs.join(full.withColumnsRenamed({"set": "a", "grams": "grams_a"}), "a")
    both = join_spread(both, full.withColumnsRenamed({"set": "b", "grams": "grams_b"}), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return as_table(both.where(shared * 100 >= union * params.percent).select("a", "b"))


def _pieces(links: DataFrame) -> DataFrame:
    """(set, piece) of every linked set."""
    return as_table(components(links).withColumnsRenamed({"node": "set", "root": "piece"}))


def _nodes_apart(places: DataFrame, params: PathParams) -> DataFrame:
    """The small nodes that hold several pieces: large ones branch until they are small."""
    ended, open_nodes = [], places
    for depth in range(1, params.depth + 1):
        counts = open_nodes.groupBy("node").agg(
            F.count("*").alias("members"), F.sum("size").alias("grams"), F.min("piece").alias("least"), F.max("piece").alias("most")
        )
        counts = as_table(counts.where("least <> most").select("node", "members", "grams"))
        kept = as_table(join_spread(open_nodes, counts, "node"))
        small = F.col("members") <= params.small
        ended.append(kept if depth == params.depth else kept.where(small))
        open_nodes = kept.where(~small).drop("members", "grams")
        if depth == params.depth or open_nodes.isEmpty():
            break
        # One place, or two, so that the average is 1 / similarity.
        second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(params.percent)) < 100 - params.percent
        pick = F.explode(F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
        open_nodes = open_nodes.withColumn("pick", pick)
        token = F.expr(f"substring(signature, cast(pmod(xxhash64(node, pick), {PLACES}) as int) + 1, 1)")
        open_nodes = as_table(open_nodes.withColumn("node", F.xxhash64("node", "pick", token)).drop("pick"))
    whole = ended[0]
    for more in ended[1:]:
        whole = whole.unionByName(more)
    return whole


def _likely(params: PathParams):
    def likely(blocks: pd.DataFrame) -> pd.DataFrame:
        """The documents of each block that may be linked to one of another piece, by their
        signatures and sizes.  All blocks are gone through at once: each row meets the next of
        its block, then the one after that, and so on."""
        blocks = blocks.drop_duplicates(["block", "set"]).sort_values("block", ignore_index=True)
        marks = np.frombuffer(b"".join(blocks["signature"]), np.uint8).reshape(-1, PLACES)
        size, part, piece = blocks["size"].to_numpy(), blocks["part"].to_numpy(), pd.factorize(blocks["piece"])[0]
        _, first, rows = np.unique(blocks["block"], return_index=True, return_counts=True)
        end, two_parts = np.repeat(first + rows, rows), blocks["two_parts"].to_numpy()
        found, here = np.zeros(len(blocks), bool), np.arange(len(blocks))
        for step in range(1, int(rows.max())):
            here = here[here + step < end[here]]
            there = here + step
            fits = (piece[here] != piece[there]) & ~(two_parts[here] & (part[here] == part[there]))
            fits &= np.minimum(size[here], size[there]) * 100 >= np.maximum(size[here], size[there]) * params.percent
            i, j = here[fits], there[fits]
            near = (marks[i] == marks[j]).sum(axis=1) >= params.least_matches()
            found[i[near]] = found[j[near]] = True
        return blocks.loc[found, ["block", "set"]]

    return likely


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common, as a square table."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1, STEP):
        here = slice(*np.searchsorted(column, [first, first + STEP]))
        holds = np.zeros((len(sets), STEP), np.float32)
        holds[owner[here], column[here] - first] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def _compare(params: PathParams):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Every document of a block with the first one it is linked to, directly or not."""
        common = shared_counts([np.asarray(g, np.int64) for g in block["grams"]])
        sizes = np.diag(common)
        linked = common * 100 >= (sizes[:, None] + sizes - common) * params.percent
        lead = np.arange(len(block))
        while True:
            nearer = np.where(linked, lead, len(lead)).min(axis=1)
            if (nearer == lead).all():
                break
            lead = nearer
        names = block["set"].to_numpy(object)
        return pd.DataFrame({"a": names, "b": names[lead]})[lead != np.arange(len(lead))]

    return compare


def _linked_in_nodes(docs: DataFrame, sets: DataFrame, nodes: DataFrame, params: PathParams) -> DataFrame:
    """Links (a, b) that join the pieces of each node; all pairs of its documents are tried."""
    parts = F.greatest(F.ceil(F.col("members") / params.small), F.ceil(F.col("grams") / GRAMS)).cast("int")
    blocks = nodes.withColumn("part", F.pmod(F.hash("set"), parts))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    blocks = blocks.withColumn("two_parts", F.col("part") != F.col("other"))
    blocks = blocks.withColumn("block", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")))
    batch = F.pmod("block", F.lit(max(1, nodes.count() // BATCH))).alias("batch")
    likely = as_table(blocks.groupBy(batch).applyInPandas(_likely(params), "block long, set binary"))
    # The same documents often meet in several trees: one of the blocks is enough.
    print_of = likely.groupBy("block").agg(F.bit_xor(F.xxhash64("set")).alias("print"), F.count("*").alias("n"))
    likely = as_table(likely.join(print_of.groupBy("print", "n").agg(F.min("block").alias("block")), "block").select("block", "set"))
    full = _full_sets(docs, sets, likely.select("set"), params)
    return as_table(likely.join(full, "set").groupBy("block").applyInPandas(_compare(params), "a binary, b binary"))


def near_copies(docs: DataFrame, params: PathParams = PathParams()) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set), component_id and kept.

    Linked documents, and those linked to them in turn, form a component; its id is the
    least doc_id in it, and that document is kept.  Documents of equal sets are linked.  A
    text of fewer words than an n-gram is one n-gram of all its words; a text without words
    (null counts as one) has an empty set and is linked with nothing.  Repeated rows are
    documents of their own, so each of them is kept if its id is the least.  Null ids come
    last: they name a component only if it has no other id.  Other columns are not read.
    """
    described = docs.select("doc_id", F.md5(whole_text()).alias("copy"), _described(params)("text").alias("d"))
    rows = as_table(described.select("doc_id", "copy", "d.*"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy"))
    sets = rows.where("size > 0").groupBy("set").agg(
        least.alias("first"), *[F.first(c).alias(c) for c in ("size", "signature", "nodes")]
    )
    sets = as_table(sets)
    marks = sets.select("set", "size", "signature")
    placed = sets.select("set", F.explode("nodes").alias("node"))

    # Another lead in every tree, so that a group of near copies meets several of its own.
    lead = F.min(F.struct(F.xxhash64("node", "set"), "set"))["set"]
    leads = placed.groupBy("node").agg(lead.alias("lead"), F.count("*").alias("members"))
    placed = as_table(join_spread(placed, as_table(leads.where("members > 1")), "node"))
    pairs = placed.where(F.col("set") != F.col("lead")).select(F.col("set").alias("a"), F.col("lead").alias("b")).distinct()
    pairs = pairs.join(marks.withColumnsRenamed({"set": "a", "size": "size_a", "signature": "signature_a"}), "a")
    pairs = join_spread(as_table(pairs), marks.withColumnsRenamed({"set": "b", "size": "size_b", "signature": "signature_b"}), "b")
    pairs = pairs.where(_sizes_allow("size_a", "size_b", params))
    pairs = pairs.withColumn("matches", _matches("signature_a", "signature_b")).where(F.col("matches") >= params.least_matches())
    likeliest = pairs.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    links = _linked_to_leads(docs, sets, likeliest, params)

    known = placed.select("set", "node").join(marks, "set").join(_pieces(links), "set", "left")
    known = known.withColumn("piece", F.coalesce("piece", "set"))
    links = links.unionByName(_linked_in_nodes(docs, sets, _nodes_apart(as_table(known), params), params))
    pieces = _pieces(links)

    whole = as_table(sets.select("set", "first.doc_id").join(pieces, "set", "left").withColumn("piece", F.coalesce("piece", "set")))
    ids = whole.groupBy("piece").agg(F.min("doc_id").alias("component_id"))
    named = as_table(join_spread(whole.select("set", "piece"), ids, "piece").select("set", "component_id"))
    alone = rows.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    grouped = join_spread(rows.where("size > 0").select("doc_id", "size", "set"), named, "set")
    every = grouped.select("doc_id", "size", "component_id").unionByName(alone)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return every.select("doc_id", F.col("size").alias("n_shingles"), "component_id", kept.alias("kept"))

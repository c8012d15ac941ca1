"""Short codes for vectors: product quantisation in exact integer arithmetic.

Components are scaled to integers, vectors are cut into equal parts, and each part is
replaced by the number of the nearest entry of its codebook.  All distances are exact, so
ties and results do not depend on the machine or on how rows are dealt over tasks.

The dot products behind the distances run as float64 matrix products.  Integers are split
into limbs so small that no sum of products reaches 2^53, where float64 stops being exact;
the limb products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import cut
from cartlens.llm.spread import join_spread

#: Largest size of an integer component: squared distances then fit into 64 bits.
MOST = 1 << 27
#: Bits of a limb.  Two limbs multiply to 2^28, so 2^25 products can be added exactly.
LIMB = 14
#: Vectors that are compared with the codebooks at a time.
STEP = 4096


@dataclass(frozen=True)
class CodeParams:
    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


def exact_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of the rows of ``a`` with the rows of ``b``, both of integers."""
    total = np.zeros((len(a), len(b)), np.int64)
    for shift_a, limb_a in _limbs(a):
        for shift_b, limb_b in _limbs(b):
            total += (limb_a @ limb_b.T).astype(np.int64) << (shift_a + shift_b)
    return total


def _limbs(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(shift, limb) parts that add up to the values; the last one carries the sign."""
    out, shift = [], 0
    while True:
        if not len(values) or np.abs(values).max() < 1 << LIMB:
            return [*out, (shift, values.astype(np.float64))]
        out.append((shift, (values & ((1 << LIMB) - 1)).astype(np.float64)))
        values, shift = values >> LIMB, shift + LIMB


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the first one of equally near, and its squared distance."""
    squares = (values * values).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)
    distances = squares - 2 * exact_dots(values, entries)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(values)), chosen]


def _integers(vectors: pd.Series, scale: int) -> np.ndarray:
    rows = np.floor(np.stack(vectors.to_list()).astype(np.float64) * scale)
    if np.abs(rows).max() > MOST:
        raise ValueError(f"a vector component exceeds {MOST / scale:g}; scale the vectors down first")
    return rows.astype(np.int64)


def _blocks(batches: Iterator[pd.DataFrame], params: CodeParams) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with their vectors as integers of shape (rows, parts, width)."""
    for batch in batches:
        for i in range(0, len(batch), STEP):
            rows = batch.iloc[i : i + STEP]
            yield rows, _integers(rows["vector"], params.scale).reshape(len(rows), params.parts, -1)


def _means(kept: DataFrame, books: np.ndarray, params: CodeParams) -> np.ndarray:
    """The codebooks (parts, entries, width) after one round of assigning and averaging.

    Each task adds up its own rows, and Spark adds the tasks' sums, so what reaches the
    driver is one row per codebook entry at any size of the table."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, values in _blocks(batches, params):
            for part in range(params.parts):
                chosen, _ = nearest(values[:, part], books[part])
                np.add.at(sums[part], chosen, values[:, part])
                counts[part] += np.bincount(chosen, minlength=params.entries)[: len(counts[part])]
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    sums = kept.select("vector").mapInPandas(partial, "part int, entry int, n long, sums array<bigint>")
    width = books.shape[2]
    whole = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    books = books.copy()
    for row in whole.collect():  # parts x entries rows
        books[row["part"], row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return books


def _coded(kept: DataFrame, books: np.ndarray, params: CodeParams) -> DataFrame:
    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, values in _blocks(batches, params):
            found = [nearest(values[:, part], books[part]) for part in range(params.parts)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"], "code": [c.tobytes() for c in codes], "error": error})

    types = dict(kept.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"
    return kept.select("vec_id", "label", "vector").mapInPandas(coded, schema)


def compressed(vectors: DataFrame, params: CodeParams = CodeParams(), vector: str = "embedding") -> DataFrame:
    """Per vector: vec_id, label, code (one byte per part), error (squared distance to what
    the code stands for), label_error (errors of all vectors of that label added up, those
    without a label together) and codebooks_sha256 (of all entries' components in order,
    joined by commas).

    Rows whose vector is null or holds a null or a non-finite component are left out.  All
    others must be of one length that the parts divide, with components up to MOST / scale;
    anything else raises an error.  Codebooks start from the vectors of least id; rows that
    repeat an id are taken in order of their vectors.  Repeated rows count as often as they
    occur.  With fewer rows than entries there are as many entries as rows.  Other columns
    are not read.
    """
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(usable).select("vec_id", "label", F.col(vector).cast("array<double>").alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(params.entries).select("vector").toPandas()["vector"]
    if not len(first):
        empty = kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty.withColumns({"label_error": F.col("error"), "codebooks_sha256": F.lit("")})
    length = len(first.iat[0])
    if length == 0 or length % params.parts or not kept.where(F.size("vector") != length).isEmpty():
        raise ValueError(f"vectors must be of one length that is a multiple of {params.parts}")
    books = _integers(first, params.scale).reshape(len(first), params.parts, -1).transpose(1, 0, 2)
    for _ in range(params.rounds):
        books = _means(kept, books, params)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = cut(_coded(kept, books, params).withColumn("group", F.struct("label")))
    errors = coded.groupBy("group").agg(F.sum("error").alias("label_error"))
    named = join_spread(coded, errors, "group").drop("group")
    return named.withColumn("codebooks_sha256", F.lit(digest))

"""Quality selection by importance resampling with hashed n-gram models.

Two generative models are counted: one of target text (documents labelled as good) and
one of the raw text (the whole table).  The log ratio of a document's probabilities under
both is its importance weight.  Adding Gumbel noise and keeping the ``k`` largest draws
``k`` documents without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.hashing import uniform01
from cartlens.llm.byte_hash import as_bytes, run_hashes, word_hashes
from cartlens.llm.frames import cut, whole_text

#: Buckets that the n-grams of bytes are hashed to, and as many for pairs of word echoes.
BUCKETS = 1 << 17
#: Bytes in an n-gram.
GRAM = 4
#: Count added to each bucket of both models, as if the target text held its usual share.
PRIOR = 10.0
#: Power that importance weights are taken to before drawing: the larger, the less chance
#: decides about short texts, whose weights are near 1.
SHARPNESS = 8.0
#: A word met again within so many words is an echo; echoes mark generated filler.
ECHO = 3
#: Texts are hashed in stretches of this many bytes, which bounds a task's memory.
STRETCH = 1 << 20


def grams(text: str | None) -> np.ndarray:
    """Bucket of each n-gram of a text: runs of bytes, and for each word which of the words
    just before it it repeats (none of them, in ordinary prose)."""
    data, found = as_bytes(text), []
    for start in range(0, len(data), STRETCH):
        part = data[start : start + STRETCH]
        words = word_hashes(part)
        echo = np.zeros(len(words), np.int64)
        for back in range(ECHO, 0, -1):
            echo[back:][words[back:] == words[:-back]] = back
        runs = run_hashes(part, min(GRAM, len(part)))
        found += [(runs % np.uint64(BUCKETS)).astype(np.int64), np.repeat(BUCKETS + echo, GRAM)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of all n-grams in a task's texts, and of those in its target texts."""
    raw = np.zeros(BUCKETS + ECHO + 1, np.int64)
    target = raw.copy()
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"], strict=True):
            counts = np.bincount(grams(text), minlength=len(raw))
            raw += counts
            if good == 1:
                target += counts
    seen = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by a hash: (doc_id, good)."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    one = known.groupBy("doc_id").agg(F.max(label).alias("good"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def best_cutoff(values: np.ndarray, wanted: np.ndarray) -> float:
    """The value at or above which to accept with fewest errors, in the middle of its gap;
    infinite if all examples are of one kind."""
    if wanted.all() or not wanted.any():
        return -np.inf if wanted.all() else np.inf
    order = np.argsort(values, kind="stable")
    values, wanted = values[order], wanted[order]
    edges = np.flatnonzero(np.diff(values)) + 1  # equal values stay on one side
    errors = np.cumsum(np.where(wanted, 1, -1))[edges - 1] if len(edges) else np.zeros(0)
    if not len(edges) or errors.min() >= 0:
        return float(values[0])
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax(values[edges[best]] - values[edges[best] - 1])]
    return float(values[edges[widest] - 1 : edges[widest] + 1].mean())


class QualityModel:
    """Importance weights of documents for the text that ``labels`` marks as good.

    The raw model counts every document.  The target model and the cutoff are fitted on at
    most ``sample_rows`` labelled ones.  Without any labelled document all weights are 0.
    """

    def __init__(
        self, docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000
    ) -> None:
        self._sample = F.broadcast(cut(labelled_sample(labels, label, sample_rows)))
        texts = docs.select("doc_id", whole_text().alias("text")).join(self._sample, "doc_id", "left")
        counts = (
            texts.select("text", "good")
            .mapInPandas(_counted, "bucket long, raw long, target long")
            .groupBy("bucket")
            .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .toPandas()  # one row per bucket, whatever the input
        )
        # Observed against expected counts of target text; rare n-grams have little say.
        ratio = np.zeros(BUCKETS + ECHO + 1)
        expected = counts["raw"] * (counts["target"].sum() / max(1, counts["raw"].sum()))
        ratio[counts["bucket"]] = np.log((counts["target"] + PRIOR) / (expected + PRIOR))
        ratios = docs.sparkSession.sparkContext.broadcast(ratio)

        @F.pandas_udf("double")
        def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([ratios.value[grams(t)].sum() for t in texts], dtype="float64")

        self._weight = weight

    def weighted(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``log_weight``, and ``draw``: the weight with its Gumbel noise."""
        noise = -F.log(-F.log(uniform01(F.lit(1), F.col("doc_id")) + F.lit(2.0**-54)))
        weighted = docs.withColumn("log_weight", self._weight(whole_text()))
        return weighted.withColumn("_draw", SHARPNESS * F.col("log_weight") + noise)

    def cutoff(self, weighted: DataFrame) -> float:
        """The weight that parts good from other labelled documents with fewest errors."""
        rows = weighted.join(self._sample, "doc_id").select("log_weight", "good").toPandas()
        return best_cutoff(rows["log_weight"].to_numpy(), rows["good"].to_numpy() == 1)


def kth_largest(df: DataFrame, value: str, k: int) -> float:
    """The k-th largest value of a column: a bracket from a sketch, then an exact sort of the
    few rows inside it."""
    n = df.count()
    if k >= n:
        return -np.inf
    if k <= 0:
        return np.inf
    share, v = 1 - k / n, F.col(value)
    around = [max(0.0, share - 1e-3), min(1.0, share + 1e-3)]
    low, high = df.agg(F.percentile_approx(v, around, 10_000)).first()[0]
    above = df.where(v > high).count()
    inside = df.where(v.between(low, high)).orderBy(v.desc()).limit(k - above)
    return inside.agg(F.min(v)).first()[0]


def resample(
    docs: DataFrame, labels: DataFrame, k: int | None = None, sample_rows: int = 20_000
) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``: whether a document is among the ``k`` drawn.

    Without ``k``, as many are drawn as have a weight above the cutoff that labels give.
    Null texts count as empty (weight 0); rows that tie with the last drawn one are kept;
    repeated rows share their fate; an empty table gives an empty result.
    """
    model = QualityModel(docs, labels, sample_rows=sample_rows)
    drawn = cut(model.weighted(docs.select("doc_id", "text")).drop("text"))
    if k is None:
        k = drawn.where(F.col("log_weight") >= model.cutoff(drawn)).count()
    kept = F.col("_draw") >= F.lit(float(kth_largest(drawn, "_draw", k)))
    return model.weighted(docs).withColumn("kept", kept).drop("_draw")

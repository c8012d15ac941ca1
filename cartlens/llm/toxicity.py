"""Toxicity scores of texts, after undoing the spelling tricks that hide words.

Disguised spellings ("1d1ot", "l o s e r", "stuuupid") are read as what a noisy channel made
of plain words: every character may stand for several letters, repeated ones for fewer, what parts
single letters for nothing or for the end of a word, and the Viterbi path that a character model of the corpus finds likeliest is the restored word.
A text is then judged by its most telling words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.byte_hash import as_bytes
from cartlens.llm.frames import cut, whole_text
from cartlens.llm.quality import best_cutoff, labelled_sample

#: Letters that characters are used for in disguised spellings.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Beginnings of a word, by length, that count as features besides the whole word.
OPENINGS = (4, 5, 6)
#: How fast the score rises with evidence.
STEEPNESS = 2.0
#: Features kept, the most telling first, and words that a Python worker remembers.
MOST_FEATURES, CACHED_WORDS = 50_000, 500_000

_SYMBOLS = re.escape("".join(LOOKALIKES))
_DISGUISED = re.compile(rf"[a-z{_SYMBOLS}]*(?:[a-z][{_SYMBOLS}]|[{_SYMBOLS}][a-z])[a-z{_SYMBOLS}]*|\w*([a-z])\1\1\w*")
_ONE = rf"(?:[^\W\d_]|[{_SYMBOLS}])"
_SPACED = re.compile(rf"(?<![^\W_]){_ONE}([ .*_-]+){_ONE}(?:\1{_ONE})+(?![^\W_])")
#: Share of words that begin with a letter and end there, from which it counts as a word.
ONE_LETTER_WORD = 0.05
_EDGES = " .,;:!?\"'()[]{}<>|*#%&$-_…«»¿¡"
#: Classes of bytes in the character model: other, a to z, and bytes of other letters.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = range(1, 27)
_CLASS[128:] = 27
_N = 28


def _letter_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of all runs of three character classes."""
    counts = np.zeros(_N**3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            c = _CLASS[as_bytes(text.lower())]
            counts += np.bincount((c[:-2] * _N + c[1:-1]) * _N + c[2:], minlength=_N**3)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"run": seen, "n": counts[seen]})


def letter_model(texts: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, counted over all texts."""
    runs = texts.mapInPandas(_letter_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts = np.full(_N**3, 0.1)
    rows = runs.toPandas()  # at most one row per run of classes
    counts[rows["run"]] += rows["n"]
    counts = counts.reshape(_N, _N, _N)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restored(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word, or of words whose letters are parted by
    line feeds; those that end a word become spaces."""
    paths = {(0, 0): (0.0, "")}
    for shown, run in ((m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*|\n", word)):
        if shown == "\n":
            for (a, b), (score, text) in list(paths.items()):
                if b:
                    ended = score + model[a, b, 0], text + " "
                    paths[b, 0] = max(paths.get((b, 0), ended), ended)
            continue
        letters = LOOKALIKES.get(shown, shown)
        found: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letter in letters:
                c, state, total, spelled = _letter(letter), (a, b), score, text
                for _ in range(min(run, 2)):
                    total += model[state[0], state[1], c]
                    state, spelled = (state[1], c), spelled + letter
                    if total > found.get(state, (-math.inf, ""))[0]:
                        found[state] = total, spelled
        paths = found
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _letter(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def features(shown: str, model: np.ndarray) -> list[str]:
    """The word behind a shown one, marked at its end, and its beginnings."""
    word = shown.lower().strip(_EDGES)
    if _DISGUISED.fullmatch(word):
        word = restored(word, model)
    return [word + "$", *(word[:n] for n in OPENINGS if len(word) >= n)]


def shown_words(text: str, model: np.ndarray) -> list[str]:
    """Words at white space, and the words that letters standing apart spell."""
    words = []
    for run in _SPACED.finditer(text):
        letters = run[0].lower().split(run[1])
        # "a" or "I" in front may be a word or the first letter of one: both are looked at.
        alone = model[0, _letter(letters[0]), 0] > math.log(ONE_LETTER_WORD)
        for start in range(1 + alone):
            words += [restored(parted.join(letters[start:]), model) for parted in ("", "\n")]
    return text.split() + " ".join(words).split()


class Evidence(dict):
    """The strongest evidence that a shown word gives, worked out when first asked for."""

    def __init__(self, weights: dict[str, float], model: np.ndarray) -> None:
        self.weights, self.model = weights, model

    def __missing__(self, shown: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = max(self.weights.get(f, 0.0) for f in features(shown, self.model))
        self[shown] = found
        return found

    def of(self, text: str | None) -> float:
        return max(map(self.__getitem__, shown_words(text or "", self.model)), default=0.0)


def _weights(counts: pd.DataFrame, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log ratio of a feature's share of toxic and clean texts, less for rare features."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    weight = ratio - 2 / np.sqrt(toxic + 0.5)
    return {f: w for f, w in zip(counts["feature"], weight, strict=True) if w > 0}


class ToxicityModel:
    """Fitted on at most ``sample_rows`` labelled documents, equal texts once; the character
    model counts all documents.  Half of the sample gives the evidence by which the other half
    is judged, which sets the evidence where the score is 0.5.  Without toxic examples every
    score is near 0."""

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20_000) -> None:
        texts = docs.select("doc_id", whole_text().alias("text"))
        model = letter_model(texts.select("text"))
        sample = F.broadcast(labelled_sample(labels, label, sample_rows))
        half = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
        sample = cut(texts.join(sample, "doc_id").select("text", "good", half).dropDuplicates(["text"]))

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts: list[Counter] = [Counter() for _ in range(4)]
            for batch in batches:
                for text, toxic, half in zip(batch["text"], batch["good"], batch["half"], strict=True):
                    found = {f for word in set(shown_words(text, model)) for f in features(word, model)}
                    counts[2 * half + int(toxic)].update(found)
            for i, n in enumerate(counts):
                found = pd.Series(list(n), dtype=object)
                yield pd.DataFrame({"feature": found, "kind": i, "n": pd.Series(list(n.values()), dtype="int64")})

        kinds = [F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(4)]
        counts = sample.mapInPandas(counted, "feature string, kind int, n long").groupBy("feature").agg(*kinds)
        telling = counts.where("n1 + n3 >= 2 AND n1 + n3 > n0 + n2")
        counts = telling.orderBy(F.expr("n1 + n3").desc(), "feature").limit(MOST_FEATURES).toPandas()
        sizes = {(r["half"], r["good"]): r["count"] for r in sample.groupBy("half", "good").count().collect()}
        n = [sizes.get((i // 2, i % 2), 0) for i in range(4)]
        c = [counts[f"n{i}"].to_numpy(float) for i in range(4)]
        halves = [_weights(counts, c[2 * h + 1], c[2 * h], n[2 * h + 1], n[2 * h]) for h in range(2)]

        def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            by_half = [Evidence(weights, model) for weights in halves]
            for batch in batches:
                found = [by_half[1 - half].of(text) for text, half in zip(batch["text"], batch["half"], strict=True)]
                yield pd.DataFrame({"evidence": found, "toxic": batch["good"].astype(float)})

        fit = sample.mapInPandas(judged, "evidence double, toxic double").toPandas()
        cutoff = best_cutoff(fit["evidence"].to_numpy(), fit["toxic"].to_numpy() == 1) if len(fit) else np.inf
        weights = _weights(counts, c[1] + c[3], c[0] + c[2], n[1] + n[3], n[0] + n[2])
        sent = docs.sparkSession.sparkContext.broadcast((weights, model))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            evidence = Evidence(*sent.value)
            for texts in batches:
                found = np.array([evidence.of(text) for text in texts], float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(STEEPNESS * (found - cutoff), -30, 30))))

        self.score = score


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    A fifth of the ids, by checksum, is held out: their labels are not used.  Null texts count
    as empty and, like texts without telling words, get the lowest score."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = ToxicityModel(docs, labels.where(~held_out), sample_rows=sample_rows)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(whole_text()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run of period p matches itself p words later over a minimum length, so some k-gram of
words occurs at both places.  The k-grams of a text are indexed; texts without a repeated
one hold no run.  In the others, pairs of occurrences are taken lag by lag at just the
places that every run of that period must touch, and extended along their diagonal to both
sides.  A table of how far each lag is covered keeps a stretch from being extended again.
The work on a text of n words is about n log n, however often it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.byte_hash import mixed, run_hashes

#: Least length of a run in words; a run holds at least two periods as well.
LEAST = 12
#: Words that a run shares with itself one period on, at least.
GRAM = LEAST // 2
#: Pairs of places that are looked at together, and bytes of text whose words are held at a time.
PAIRS, BYTES = 1 << 20, 1 << 20
#: Times that the coverage table is used before what is left is extended together.
PASSES = 32


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The same number for the same pair of numbers."""
    return np.unique(left.astype(np.int64) * (int(right.max()) + 1) + right, return_inverse=True)[1]


class _Matches:
    """How far a sequence agrees with itself from two places on, forwards and backwards."""

    def __init__(self, words: np.ndarray):
        self.size, self.names = len(words), [words]  # names[j]: of the runs of 2^j words
        while 2 << len(self.names) - 1 <= self.size:
            last, half = self.names[-1], 1 << len(self.names) - 1
            self.names.append(_named(last[:-half], last[half:]))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from the later ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for j in range(len(self.names) - 1, -1, -1):
            fits = np.flatnonzero(b + length + (1 << j) <= self.size)
            at = length[fits]
            length[fits[self.names[j][a[fits] + at] == self.names[j][b[fits] + at]]] += 1 << j
        return length

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words before the earlier ``a`` and before ``b``."""
        length = np.zeros(len(a), np.int64)
        for j in range(len(self.names) - 1, -1, -1):
            fits = np.flatnonzero(a - length >= 1 << j)
            at = length[fits] + (1 << j)
            length[fits[self.names[j][a[fits] - at] == self.names[j][b[fits] - at]]] += 1 << j
        return length


def _seeds(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, lag) of equal k-grams, in order of lag and place: of each stretch that may be
    half a run at least one."""
    lags = np.arange(1, len(grams))
    steps = np.maximum(LEAST - lags, lags) - GRAM + 1
    counts = (len(grams) - lags - 1) // steps + 1
    batch = np.cumsum(counts) // PAIRS
    for which in np.split(np.arange(len(lags)), np.flatnonzero(np.diff(batch)) + 1):
        lag, step = np.repeat(lags[which], counts[which]), np.repeat(steps[which], counts[which])
        before = np.repeat(np.cumsum(counts[which]) - counts[which], counts[which])
        place = (np.arange(len(lag)) - before) * step
        equal = grams[place] == grams[place + lag]
        yield place[equal], lag[equal]


def runs_of(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a sequence of word numbers, by start and period."""
    if len(words) < LEAST:
        return np.zeros((0, 3), np.int64)
    matches = _Matches(words)
    quads = matches.names[2]
    grams, found = _named(quads[:-2], quads[2:]), []
    for place, lag in _seeds(grams):
        covered = np.zeros(len(words), np.int64)
        for done in range(PASSES + 1):
            if not len(place):
                break
            first = np.append(True, lag[1:] != lag[:-1]) | (done == PASSES)
            a, p = place[first], lag[first]
            start, end = a - matches.backwards(a, a + p), a + matches.forwards(a, a + p)
            covered[p] = end
            found.append(np.stack([start, end + p - start, p], axis=1))
            left = (place >= covered[lag]) & ~first
            place, lag = place[left], lag[left]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[runs[:, 1] >= np.maximum(LEAST, 2 * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period gives the same stretch again: the smallest one counts.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_repeats(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The owners of sequences in which a k-gram occurs twice."""
    grams, first, last = run_hashes(words, GRAM), owner[: 1 - GRAM], owner[GRAM - 1 :]
    inside = first == last
    keys = np.sort(mixed(grams[inside] + mixed(first[inside].astype(np.uint64))))
    twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    own = mixed(grams[inside] + mixed(first[inside].astype(np.uint64)))
    return np.unique(first[inside][twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own])


def _slices(texts: pd.Series) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace"))
        size += len(held[-1])
        if size >= BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _analysed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        for held in _slices(texts):
            rows, split = [], [text.split() for text in held]
            counts = np.array([len(words) for words in split], np.int64)
            every = np.empty(int(counts.sum()), object)
            every[:] = [word for words in split for word in words]
            numbers, ends = pd.factorize(every)[0], np.cumsum(counts)
            repeating = set()
            if len(numbers) >= GRAM:
                repeating = set(_with_repeats(numbers, np.repeat(np.arange(len(split)), counts)).tolist())
            for i, words in enumerate(split):
                runs = np.zeros((0, 3), np.int64)
                if i in repeating:
                    runs = runs_of(numbers[ends[i] - counts[i] : ends[i]])
                if len(runs):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((len(split[i]), *runs.T, b" ".join(words)))
            yield pd.DataFrame(rows, columns=["n_words", "start", "length", "period", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, runs and collapsed.

    Words lie between the white space characters ``[\\x20\\x09-\\x0D]`` and are numbered from
    0.  A run is a stretch of at least 12 words and two periods that cannot be made longer;
    ``runs`` holds (start, length, period) of each, by start and period, with its smallest
    period.  ``collapsed`` is the UTF-8 text, joined by single spaces, of the words that no run
    holds after its first period.  A null text counts as empty and has neither words nor runs.
    Every row is looked at by itself, so repeated rows give repeated results; other columns are
    not read.
    """
    schema = "n_words long, start array<bigint>, length array<bigint>, period array<bigint>, collapsed binary"
    found = docs.select("doc_id", F.pandas_udf(_analysed, schema)("text").alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select("doc_id", "found.n_words", runs.alias("runs"), "found.collapsed")

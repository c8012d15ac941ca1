"""Suffix order of a byte string by induced sorting, bucket by bucket with NumPy.

Suffixes are classified by whether they are smaller or larger than the next one.  Those of
the smaller kind that follow a larger one ("leftmost-smaller") are sorted first; their order
induces that of all others in two sweeps over the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one after it (the last is not)."""
    change = np.append(np.sign(np.diff(s.astype(np.int64))), -1)
    places = np.where(change != 0, np.arange(len(s)), len(s))
    return change[np.minimum.accumulate(places[::-1])[::-1]] > 0


class _Induction:
    """Both sweeps over one string."""

    def __init__(self, s: np.ndarray, smaller: np.ndarray) -> None:
        self.s, self.smaller = s, smaller
        self.sizes = np.bincount(s, minlength=256)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.present = np.flatnonzero(self.sizes)

    def order(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes, from the leftmost-smaller ones in their order."""
        s, order = self.s, np.full(len(self.s), -1, np.int64)
        of_byte = np.split(leftmost[np.argsort(s[leftmost], kind="stable")], np.cumsum(np.bincount(s[leftmost], minlength=256))[:-1])
        heads = self.starts.copy()
        self._put(order, heads, np.array([len(s)]), False)
        for c in self.present:
            done = self.starts[c]
            while done < heads[c]:  # a run of one byte fills its own bucket further
                wave, done = order[done : heads[c]], heads[c]
                self._put(order, heads, wave, False)
            self._put(order, heads, of_byte[c], False)
        tails = self.ends.copy()
        for c in self.present[::-1]:
            done = self.ends[c]
            while done > tails[c]:
                wave, done = order[tails[c] : done], tails[c]
                self._put(order, tails, wave[::-1], True)
            self._put(order, tails, order[self.starts[c] : heads[c]][::-1], True)
        return order

    def _put(self, order: np.ndarray, edge: np.ndarray, suffixes: np.ndarray, smaller: bool) -> None:
        """Place the suffixes one byte longer than the given ones at the edge of their buckets."""
        before = suffixes[suffixes > 0] - 1
        before = before[self.smaller[before] == smaller]
        if not len(before):
            return
        first = self.s[before]
        by_byte = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = first[by_byte]
        if smaller:
            order[edge[first] - 1 - rank] = before[by_byte]
            edge -= counts
        else:
            order[edge[first] + rank] = before[by_byte]
            edge += counts


def suffix_order(s: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of a byte string, sorted by at least the first ``depth`` bytes.

    The leftmost-smaller substrings are sorted by a first induction and named; names are then
    ordered by ever longer runs of them, doubling, until all differ or reach the depth.
    """
    if not len(s):
        return np.zeros(0, np.int64)
    smaller = _smaller_than_next(s)
    induce = _Induction(s, smaller)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return induce.order(leftmost)
    rough = induce.order(leftmost)
    marked = np.zeros(len(s) + 1, bool)
    marked[leftmost] = True
    ordered = rough[marked[rough]]
    number = np.zeros(len(s), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    stops = np.append(leftmost[1:] + 1, len(s))
    names = np.zeros(len(leftmost), np.int64)
    names[number[ordered]] = np.cumsum(_differs_from_last(s, ordered, stops[number[ordered]]))
    run = 1
    while names.max() + 1 < len(names) and 2 * run < depth + 2:  # each name spans two bytes or more
        later = np.append(names[run:], np.full(min(run, len(names)), -1))[: len(names)]
        by_pair = np.lexsort((later, names))
        a, b = names[by_pair], later[by_pair]
        new = np.append(0, np.cumsum((a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        names[by_pair] = new
        run *= 2
    return induce.order(leftmost[np.argsort(names, kind="stable")])


def _differs_from_last(s: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each substring differs from the one before it in the list (the first: no)."""
    lengths = stops - starts
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same = np.flatnonzero(~differs[1:]) + 1
    if len(same):
        n = lengths[same]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        unlike = s[np.repeat(starts[same], n) + within] != s[np.repeat(starts[same - 1], n) + within]
        differs[same] = np.logical_or.reduceat(unlike, np.cumsum(n) - n)
    return differs


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By place in the string: how many bytes a suffix shares with the one sorted before it.

    Where both are preceded by the same byte the number is one less than at the place before,
    so only the other places are compared.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(s, np.zeros(8, np.uint8)).astype(np.uint64)
    eight = np.zeros(n + 1, np.uint64)
    for i in range(8):
        eight[:n] |= padded[i : i + n] << np.uint64(8 * i)
    previous = np.arange(n) - 1
    follows = (before > 0) & (previous >= 0)
    follows[follows] = (s[before[follows] - 1] == s[previous[follows]]) & (before[previous[follows]] == before[follows] - 1)
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    live = compared[before[compared] >= 0]
    while len(live):
        a, b = live + shared[live], before[live] + shared[live]
        unlike = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
        lowest = unlike & (~unlike + np.uint64(1))
        step = np.where(unlike == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[live] += np.minimum(step, n - np.maximum(a, b))
        live = live[(step == 8) & (np.maximum(a, b) + 8 < n)]
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return np.maximum(shared[last] - (np.arange(n) - last), 0)

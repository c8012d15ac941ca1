"""Hashes of words and of byte runs in a text, for all positions at once with NumPy.

Words are runs between the white space characters ``[\\x20\\x09-\\x0D]``.  All arithmetic
is on unsigned 64-bit integers that wrap, so a hash depends on the text alone, not on the
task or machine that computes it.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Words longer than this count as several, cut at multiples of it.
LONGEST_WORD = 4096

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes for which tables of powers are held ready; longer texts make their own.
STRETCH = 1 << 17


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The base to the power of 1, 2, 3 ..., and to that of 0, -1, -2 ..."""
    powers = np.cumprod(np.full(length, _BASE, np.uint64))
    inverse = np.full(length, pow(int(_BASE), -1, 1 << 64), np.uint64)
    inverse[:1] = 1
    return powers, np.cumprod(inverse)


_STRETCH_POWERS, _STRETCH_INVERSE = _power_tables(STRETCH)
_POWERS = _STRETCH_POWERS[:LONGEST_WORD]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _BASE
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_WHITE[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if len(starts) and (ends - starts).max() > LONGEST_WORD:
        pieces = [np.arange(s, e, LONGEST_WORD) for s, e in zip(starts, ends, strict=True)]
        firsts = np.concatenate(pieces)
        ends = np.minimum(firsts + LONGEST_WORD, np.repeat(ends, [len(p) for p in pieces]))
        starts = firsts
    return starts, ends


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word, in order."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return stretch_hashes(data + np.uint64(1), starts, ends)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the values from each start to its end; equal stretches have equal ones."""
    # Values times rising powers of the base, taken from a running sum over all of them.
    powers, inverse = (_STRETCH_POWERS, _STRETCH_INVERSE) if len(values) <= STRETCH else _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` neighbouring values (empty if there are fewer)."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    count = len(values) - length + 1
    block, size = values.astype(np.uint64) + np.uint64(1), 1
    total, done = np.zeros(count, np.uint64), 0
    # Runs of 1, 2, 4 ... values are joined by the binary digits of the length.
    while True:
        if length & size:
            total = total * _power(size) + block[done : done + count]
            done += size
        if size * 2 > length:
            return mixed(total)
        block = block[:-size] * _power(size) + block[size:]
        size *= 2


def _power(exponent: int) -> np.uint64:
    return _POWERS[exponent - 1]


def shingles(data: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of so many words; a shorter text is one run."""
    hashes = word_hashes(data)
    return np.unique(run_hashes(hashes, min(words, len(hashes)) or 1))

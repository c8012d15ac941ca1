"""Reproducible pseudo-random draws keyed by a hash of (seed, replicate, entity).

A draw depends only on its key, never on partitioning, row order or cluster size, so a
replicate is the same whichever task computes it and whenever a lost task is re-run.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform01(*keys: Column) -> Column:
    """Uniform draw in [0, 1) from the 64-bit xxhash of the keys (53 random bits)."""
    h = F.xxhash64(*keys)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def poisson1_thresholds(k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(X <= k) of a Poisson(1) variable for k = 0..k_max-1."""
    out, p, acc = [], math.exp(-1.0), 0.0
    for k in range(k_max):
        acc += p
        out.append(acc)
        p = p / (k + 1)
    return out


def poisson1_weights(keys: np.ndarray, n_replicates: int) -> np.ndarray:
    """Poisson(1) draws of shape (keys, replicates) from 64-bit entity hashes: the same for a
    key in every task and every batch."""
    with np.errstate(over="ignore"):
        steps = np.arange(1, n_replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = np.asarray(keys).astype(np.int64).view(np.uint64)[:, None] + steps
        # the finalising steps of SplitMix64 spread every bit of the sum
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return _poisson1((x >> np.uint64(11)) / float(1 << 53))


def poisson1_of_hashes(hashes: np.ndarray) -> np.ndarray:
    """Poisson(1) draws from 64-bit hashes of (seed, replicate, entity)."""
    bits = hashes & _MASK53
    draws = _STEP_DRAWS[bits >> (53 - _STEP_BITS)]
    # the few steps that hold a threshold
    open_at = np.nonzero(draws < 0)
    draws[open_at] = _poisson1(bits[open_at] / float(1 << 53))
    return draws


def _poisson1(u: np.ndarray) -> np.ndarray:
    return np.searchsorted(poisson1_thresholds(), u, side="right").astype(float)


def _draws_by_step(bits: int) -> np.ndarray:
    """The draw of all uniform values in each of 2**bits equal steps, -1 where they differ."""
    ends = np.arange((1 << bits) + 1) / float(1 << bits)
    first, last = _poisson1(ends[:-1]), _poisson1(ends[1:])
    return np.where(first == last, first, -1.0)


_STEP_BITS = 12
_STEP_DRAWS = _draws_by_step(_STEP_BITS)

"""Small numpy routines that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` consecutive codes, made by doubling the length covered."""
    hashes = (codes.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indices at which any of the columns differs from its previous value, and index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each part begins when parts of these sizes are laid end to end."""
    return np.cumsum(sizes) - sizes


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds of any size."""
    return np.exp(-np.logaddexp(0, -log_odds))

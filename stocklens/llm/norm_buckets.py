"""Exact inner-product search within a task, using norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

For each bucket, a query's score threshold implies a minimum cosine similarity, called the local
threshold. If it exceeds 1, the whole bucket is pruned. Otherwise it bounds each coordinate of a
candidate's unit vector to an interval (coordinate pruning). The score threshold also implies a
minimum norm (length pruning). Each query uses the cheaper strategy for the bucket, and inner
products are computed for the remaining candidates.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from stocklens.llm.arrays import concat_ranges, run_starts

NO_THRESHOLD = np.iinfo(np.int64).min

_VECTORS_PER_BUCKET = 512
_FOCUS_COORDINATES = 3
# Approximate cost of one gathered inner product, relative to one in a matrix multiplication.
_GATHER_COST = 8
# Widens every bound so that rounding error cannot prune a valid candidate.
_TOLERANCE = 1e-6


class InnerProducts(NamedTuple):
    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Vectors:
    """Integer vectors stored as matrix rows, with their norms (`lengths`) and unit vectors (`directions`)."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids, self.matrix = ids, matrix
        self.lengths = np.linalg.norm(matrix, axis=1)
        self.directions = matrix / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def focus(self) -> np.ndarray:
        """Indices of each vector's largest-magnitude coordinates, which give the tightest pruning intervals."""
        return np.argsort(-np.abs(self.directions), axis=1)[:, :_FOCUS_COORDINATES]


def find_top_k_products(
    queries: Vectors, thresholds: np.ndarray, vectors: Vectors, k: int
) -> InnerProducts:
    """Return each query's top `k` inner products at or above its threshold, excluding self-matches by id."""
    top_k = InnerProducts(*np.zeros((3, 0), np.int64))
    thresholds = thresholds.copy()
    norm_order = np.lexsort((vectors.ids, -vectors.lengths))
    for start in range(0, len(norm_order), _VECTORS_PER_BUCKET):
        bucket_indices = norm_order[start : start + _VECTORS_PER_BUCKET]
        bucket = Vectors(vectors.ids[bucket_indices], vectors.matrix[bucket_indices])
        min_norms = thresholds / np.maximum(queries.lengths, 1) * (1 - _TOLERANCE)
        long_enough = np.searchsorted(-bucket.lengths, -min_norms, "right")
        if not long_enough.any():
            break
        local_thresholds = min_norms / max(bucket.lengths[0], 1)
        handled_queries, coordinate_products = _prune_by_coordinates(
            queries, bucket, local_thresholds, long_enough
        )
        long_enough[handled_queries] = 0
        candidates = [
            top_k,
            coordinate_products,
            _length_pruning(queries, thresholds, bucket, long_enough, k),
        ]
        top_k, ranks = _select_top_k(
            InnerProducts(*map(np.concatenate, zip(*candidates))), thresholds, k
        )
        thresholds[top_k.query[ranks == k]] = top_k.score[ranks == k]
    return top_k


def _prune_by_coordinates(
    queries: Vectors,
    bucket: Vectors,
    local_thresholds: np.ndarray,
    long_enough: np.ndarray,
) -> tuple[np.ndarray, InnerProducts]:
    """Apply coordinate pruning to the queries for which it is cheaper than length pruning.

    Returns the indices of those queries and their inner products with the remaining candidates.
    """
    eligible = np.flatnonzero((local_thresholds > 0) & (long_enough > 0))
    focus = queries.focus[eligible]
    angles = np.arccos(np.clip(queries.directions[eligible[:, None], focus], -1, 1))
    max_angles = np.arccos(np.minimum(local_thresholds[eligible], 1))[:, None]
    lower = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE

    # Offset each coordinate into a disjoint range so that one sorted array indexes all coordinates.
    shifted = (bucket.directions + 4 * np.arange(bucket.matrix.shape[1])).ravel()
    order = np.argsort(shifted)
    starts, stops = (
        np.searchsorted(shifted[order], bound + 4 * focus) for bound in (lower, upper)
    )
    most_selective = np.arange(len(eligible)), (stops - starts).argmin(axis=1)
    starts, sizes = starts[most_selective], (stops - starts)[most_selective]
    selected = np.flatnonzero(sizes * _GATHER_COST < long_enough[eligible])

    row = np.repeat(selected, sizes[selected])
    vector_idx = (
        order[concat_ranges(starts[selected], sizes[selected])]
        // bucket.matrix.shape[1]
    )
    coordinates = bucket.directions[vector_idx[:, None], focus[row]]
    is_candidate = ((coordinates >= lower[row]) & (coordinates <= upper[row])).all(
        axis=1
    )
    is_candidate &= queries.ids[eligible[row]] != bucket.ids[vector_idx]
    query_idx = eligible[row[is_candidate]]
    vector_idx = vector_idx[is_candidate]
    scores = np.zeros(len(query_idx), np.int64)
    for query_column, bucket_column in zip(queries.matrix.T, bucket.matrix.T):
        scores += query_column[query_idx] * bucket_column[vector_idx]
    return eligible[selected], InnerProducts(query_idx, bucket.ids[vector_idx], scores)


def _length_pruning(
    queries: Vectors,
    thresholds: np.ndarray,
    bucket: Vectors,
    long_enough: np.ndarray,
    k: int,
) -> InnerProducts:
    """Score the bucket prefix that meets at least one query's minimum norm, and return the top-k candidates."""
    active = np.flatnonzero(long_enough)
    prefix_size = long_enough.max()
    # float64 is much faster than int64, and is exact as long as no partial sum exceeds 2**53.
    dtype = (
        np.float64 if queries.lengths.max() * bucket.lengths[0] < 2**52 else np.int64
    )
    scores = (
        queries.matrix[active].astype(dtype)
        @ bucket.matrix[:prefix_size].astype(dtype).T
    ).astype(np.int64)
    non_self_mask = queries.ids[active, None] != bucket.ids[:prefix_size]
    scores[~non_self_mask] = NO_THRESHOLD
    min_scores = thresholds[active]
    if prefix_size > k:
        is_unset = min_scores == NO_THRESHOLD
        min_scores[is_unset] = np.partition(scores[is_unset], -k, axis=1)[:, -k]
    row, vector_idx = np.nonzero(non_self_mask & (scores >= min_scores[:, None]))
    return InnerProducts(active[row], bucket.ids[vector_idx], scores[row, vector_idx])


def _select_top_k(
    products: InnerProducts, thresholds: np.ndarray, k: int
) -> tuple[InnerProducts, np.ndarray]:
    order = np.lexsort((products.vec_id, -products.score, products.query))
    order = order[products.score[order] >= thresholds[products.query[order]]]
    group_sizes = np.diff(run_starts(products.query[order]), append=len(order))
    ranks = concat_ranges(np.ones_like(group_sizes), group_sizes)
    return (
        InnerProducts(*(column[order[ranks <= k]] for column in products)),
        ranks[ranks <= k],
    )

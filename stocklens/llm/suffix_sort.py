"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets of one task.

Multikey quicksort orders suffixes by their leading bytes. Groups that remain tied share a long
prefix, and each is sorted with a blind trie using one string comparison per suffix. Every step is
vectorised across all groups with NumPy.

A suffix's rank is its index in the suffix array. Tied suffixes share the lowest of their indices.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stocklens.llm.arrays import run_starts

SHALLOW_BYTES = 16
# Maximum group size for a trie. Quicksort keeps partitioning larger groups until they fit.
TRIE_SUFFIXES = 32

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def rank_suffixes(
    text: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes at `starts` by bucket and then by their first `depth` bytes.

    Suffixes in the same bucket must be contiguous, and each must be at least `depth` bytes long.
    """
    padded_text = np.frombuffer(text + bytes(_KEY_BYTES), np.uint8)
    ranks = _run_start_per_element(buckets)
    trie_suffixes = _multikey_quicksort(padded_text, starts, ranks, depth)
    trie_suffixes = trie_suffixes[np.argsort(ranks[trie_suffixes])]
    if len(trie_suffixes):
        ranks[trie_suffixes] += _BlindTries(
            padded_text,
            starts[trie_suffixes],
            _run_start_per_element(ranks[trie_suffixes]),
            depth,
        ).places()
    return ranks


def _run_start_per_element(values: np.ndarray) -> np.ndarray:
    starts = run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def _multikey_quicksort(
    text: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine `ranks` in place using 8-byte keys, and return the suffixes that still need trie sorting."""
    keys_by_offset = np.ndarray(
        len(text) - _KEY_BYTES + 1, ">u8", text, strides=(1,)
    ).astype(np.uint64)
    keys_by_offset >>= np.uint64(8 * max(_KEY_BYTES - depth, 0))
    max_key_offset = max(depth - _KEY_BYTES, 0)

    # The last member of a group becomes its pivot, so a random permutation gives random pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    matched_bytes = np.zeros(len(starts), np.int64)
    pivots = np.empty(len(starts), np.uint64)
    trie_suffixes = [active[:0]]
    while len(active):
        group_ids = ranks[active]
        keys = keys_by_offset[
            starts[active] + np.minimum(matched_bytes, max_key_offset)
        ]
        pivots[group_ids] = keys
        pivot_keys = pivots[group_ids]
        ge_pivot = keys >= pivot_keys
        gt_pivot = keys > pivot_keys
        left_partition_ids = 3 * group_ids
        partition_ids = left_partition_ids + ge_pivot + gt_pivot
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        ranks[active] = (
            group_ids
            + ge_pivot * partition_sizes[left_partition_ids]
            + gt_pivot * partition_sizes[left_partition_ids + 1]
        )
        matched_bytes += _KEY_BYTES * (keys == pivot_keys)

        group_sizes = partition_sizes[partition_ids]
        is_tied = (group_sizes > 1) & (matched_bytes < depth)
        use_trie = (
            is_tied & (matched_bytes >= SHALLOW_BYTES) & (group_sizes <= TRIE_SUFFIXES)
        )
        trie_suffixes.append(active[use_trie])
        remaining = np.flatnonzero(is_tied & ~use_trie)
        active = active[remaining]
        matched_bytes = matched_bytes[remaining]
    return np.concatenate(trie_suffixes)


class _BlindTries:
    """One binary trie per group, in which each node stores only the position of its branching bit.

    Inserting suffix i creates at most one node, also numbered i. Slots 3i and 3i + 1 of `links` are
    its children, and slot 3i + 2 is the root of the group that starts at i. Leaf i is stored as ~i.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, group_starts: np.ndarray, depth: int
    ) -> None:
        self.text = text
        self.starts = starts
        self.depth = depth
        self.roots = 3 * group_starts + 2
        self.branch_bits = np.zeros(len(starts), np.int64)
        self.links = np.zeros(3 * len(starts), np.int64)
        self.links[self.roots] = ~group_starts
        offsets_in_group = np.arange(len(starts)) - group_starts
        for offset in range(1, offsets_in_group.max() + 1):
            self._insert(np.flatnonzero(offsets_in_group == offset))

    def places(self) -> np.ndarray:
        """Return each suffix's rank within its group, i.e. the number of smaller suffixes."""
        ranks = np.zeros(len(self.starts), np.int64)
        suffixes = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            bits = self._bits(suffixes, self.branch_bits[nodes])
            ranks[suffixes] += (
                bits * np.bincount(nodes[bits == 0], minlength=len(ranks))[nodes]
            )
            nodes = self.links[3 * nodes + bits]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert the suffixes, at most one per trie. A suffix equal to an existing leaf adds no node."""
        leaves = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self.depth))
        ]
        prefixes = sliding_window_view(self.text, self.depth)
        xor_bytes = prefixes[self.starts[suffixes]] ^ prefixes[self.starts[leaves]]
        lcp_lengths = (xor_bytes != 0).argmax(axis=1)
        mismatch_bits = xor_bytes[np.arange(len(suffixes)), lcp_lengths]

        is_new = mismatch_bits != 0
        suffixes = suffixes[is_new]
        bit_positions = 8 * lcp_lengths[is_new] + _LEADING_ZEROS[mismatch_bits[is_new]]
        slots = self._descend(suffixes, bit_positions)
        bits = self._bits(suffixes, bit_positions)
        self.branch_bits[suffixes] = bit_positions
        self.links[3 * suffixes + bits] = ~suffixes
        self.links[3 * suffixes + 1 - bits] = self.links[slots]
        self.links[slots] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the first slot on each suffix's path with a leaf or a node branching at or beyond its bit limit."""
        slots = self.roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 3 * nodes + self._bits(
                suffixes[active], self.branch_bits[nodes]
            )
        return slots

    def _bits(self, suffixes: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self.text[self.starts[suffixes] + bit_positions // 8]
            >> (7 - bit_positions % 8)
        ) & 1

"""Approximate passage matching within a maximum edit distance, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m + 1 - q(k + 1) of its q-grams with the text, all on k + 1 adjacent diagonals. Shared q-grams
are counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, 2006), and only bands
that reach this bound are aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from stocklens.llm.arrays import ngram_hashes, start_offsets, concat_ranges, run_starts

_MAX_QGRAM_LENGTH = 8
_STRIDE = 2**16
_HITS_PER_BATCH = 2**20
_BANDS_PER_BATCH = 2**12
# Sentinel that separates texts and pads short passages. It never occurs in normalized text.
_GAP = "\0"


class PassageIndex:
    """A q-gram index for matching passages with up to `error_rate` edits per character."""

    def __init__(self, passages: Sequence[str], error_rate: float) -> None:
        self.lengths = np.array([len(passage) for passage in passages])
        self.budgets = (self.lengths * error_rate).astype(np.int64)
        self.gram = int(
            min(_MAX_QGRAM_LENGTH, (self.lengths // (self.budgets + 1)).min())
        )
        self.least_hits = self.lengths + 1 - self.gram * (self.budgets + 1)
        self.longest = int(self.lengths.max())
        # Diagonals per cell. A band spans two cells, so any k + 1 adjacent diagonals fall within one band.
        self.cell = int(self.budgets.max()) + 1
        self.characters = _to_code_points(
            "".join(passage.ljust(self.longest, _GAP) for passage in passages)
        )

        # Q-grams are compared by hash only. Alignment rejects any false positives caused by collisions.
        qgram_starts = concat_ranges(
            np.arange(len(passages)) * self.longest, self.lengths - self.gram + 1
        )
        self.slot_bits = min(len(qgram_starts).bit_length() + 3, 22)
        slots = self._slots(self.characters)[qgram_starts]
        self.entries = qgram_starts[np.argsort(slots)].astype(np.int32)
        self.slot_ends = np.cumsum(
            np.bincount(slots + 1, minlength=2**self.slot_bits + 1), dtype=np.int32
        )
        self.slot_used = np.diff(self.slot_ends) > 0

    def occurrences(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, edit distance) for each match.

        A pair may be yielded more than once; its minimum edit distance is always included.
        """
        separator = _GAP * (self.longest + 4 * self.cell)
        code_points = _to_code_points(separator.join(["", *texts, ""]))
        text_starts = len(separator) + start_offsets(
            np.array([len(text) + len(separator) for text in texts])
        )
        band_chunks = (
            self._bands(code_points, start, min(start + _STRIDE, len(code_points)))
            for start in range(0, len(code_points), _STRIDE)
        )
        bands = np.concatenate(list(band_chunks))
        for start in range(0, len(bands), _BANDS_PER_BATCH):
            passage_ids, diagonals = bands[start : start + _BANDS_PER_BATCH].T
            distances, ends = self._align(code_points, passage_ids, diagonals)
            is_match = distances <= self.budgets[passage_ids]
            text_ids = np.searchsorted(text_starts, ends[is_match]) - 1
            yield from zip(
                text_ids.tolist(),
                passage_ids[is_match].tolist(),
                distances[is_match].tolist(),
            )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (
            ngram_hashes(code_points, self.gram) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def _bands(self, code_points: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return (passage index, first diagonal) per band with enough hits, for matches starting in [start, stop)."""
        slots = self._slots(code_points[start : stop + self.longest + self.cell])
        positions = np.flatnonzero(self.slot_used[slots])
        entry_starts = self.slot_ends[slots[positions]]
        counts = self.slot_ends[slots[positions] + 1] - entry_starts
        if counts.sum() > _HITS_PER_BATCH and stop - start > self.longest:
            mid = (start + stop) // 2
            return np.concatenate(
                [
                    self._bands(code_points, start, mid),
                    self._bands(code_points, mid, stop),
                ]
            )

        passage_ids, passage_offsets = np.divmod(
            self.entries[concat_ranges(entry_starts, counts)], self.longest
        )
        cells = (
            np.repeat(positions, counts) - passage_offsets + self.longest
        ) // self.cell
        keys = np.sort((passage_ids.astype(np.int64) << 32) | cells)
        key_starts = run_starts(keys)
        keys, hits = keys[key_starts], np.diff(key_starts, append=len(keys))
        hits[:-1] += hits[1:] * (np.diff(keys) == 1)
        keys = keys[hits >= self.least_hits[keys >> 32]]
        return np.column_stack(
            [keys >> 32, start - self.longest + (keys % 2**32) * self.cell]
        )

    def _align(
        self, code_points: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end offset of the substring that best matches each band's passage.

        The cell before the band is included because an alignment may pass through it without a hit.
        """
        band_offsets = np.arange(3 * self.cell, dtype=np.int16)[:, None]
        window_starts = diagonals - self.cell
        windows = code_points.take(
            window_starts + np.arange(self.longest + len(band_offsets))[:, None],
            mode="clip",
        )
        lengths = self.lengths[passage_ids]
        costs = np.zeros((len(band_offsets), len(passage_ids)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                windows[row : row + len(band_offsets)]
                != self.characters[passage_ids * self.longest + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                where=row < lengths,
            )
        return costs.min(axis=0), window_starts + costs.argmin(axis=0) + lengths


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

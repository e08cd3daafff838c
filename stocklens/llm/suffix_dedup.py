"""Remove all occurrences of long repeated byte strings using a distributed suffix array."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stocklens.llm.arrays import start_offsets, concat_ranges
from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import text_bytes, join_findings
from stocklens.llm.suffix_sort import rank_suffixes
from stocklens.llm.superkmers import (
    BUCKET_ROWS,
    WindowScheme,
    merge_runs_into_spans,
    find_repeated_windows,
    remove_spans,
)

_RESULT_SCHEMA = "struct<n_bytes: long, n_removed: long, spans: array<struct<start: long, stop: long>>, kept: binary>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs more than once in the corpus.

    Suffixes are partitioned into buckets by the minimiser of their first `min_bytes` bytes. Each
    bucket is deep-shallow sorted to that depth, and tied suffixes mark the start of a duplicate.
    Matches may overlap or fall within one document, but never cross document boundaries. All
    occurrences are removed, including the first. `bucket_rows` limits the work per bucket and does
    not affect the result.

    Adds `n_bytes`, `n_removed`, `spans` (the maximal removed spans, as UTF-8 byte offsets) and
    `kept` (the remaining bytes). `kept` is binary because a span may end inside a character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Ids do not affect
    matching and may be null or non-unique; duplicate rows are matched like any other duplicate text.
    Texts are never truncated, empty input gives an empty result, and existing columns with the
    output names are overwritten.
    """

    def deduplicate_texts(
        texts: list[bytes], runs_per_text: list[list[dict] | None]
    ) -> list[tuple]:
        results = []
        for text, runs in zip(texts, runs_per_text):
            spans = merge_runs_into_spans(runs, min_bytes)
            kept_bytes = b"".join(remove_spans(text, spans))
            results.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
        return results

    repeats_df = find_repeated_windows(
        docs, _SuffixPrefixScheme(min_bytes), bucket_rows
    )
    return join_findings(
        docs,
        repeats_df,
        lambda runs_col: map_blocks(
            deduplicate_texts, _RESULT_SCHEMA, text_bytes(), runs_col
        ),
    )


class _SuffixPrefixScheme(WindowScheme):
    keeps_first = False

    def split(self, text: bytes) -> bytes:
        return text

    def pack(self, symbols: bytes) -> bytes:
        return symbols

    def codes(self, texts: Sequence[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(texts), np.uint8)

    def repeats(self, buckets: pa.RecordBatch) -> np.ndarray:
        suffix_counts = buckets["windows"].to_numpy()
        ranks = rank_suffixes(
            text=b"".join(buckets["packed"].to_pylist()),
            starts=concat_ranges(
                start_offsets(suffix_counts + self.size - 1), suffix_counts
            ),
            buckets=np.repeat(buckets["bucket"].to_numpy(), suffix_counts),
            depth=self.size,
        )
        return np.bincount(ranks)[ranks] > 1

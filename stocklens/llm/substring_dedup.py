"""Cross-document exact substring deduplication using super-k-mer partitioning."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stocklens.llm.arrays import start_offsets, concat_ranges, run_starts
from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import text_bytes, join_findings
from stocklens.llm.superkmers import (
    BUCKET_ROWS,
    WindowScheme,
    merge_runs_into_spans,
    find_repeated_windows,
    remove_spans,
)

_RESULT_SCHEMA = "struct<n_words: long, n_removed: long, spans: array<struct<start: long, stop: long>>, kept: binary>"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every window of `window_words` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Consecutive windows that
    share a minimiser are shuffled to its bucket as one string, and each bucket is sorted to find
    duplicates. `bucket_rows` limits the work per bucket and does not affect the result.

    Adds `n_words`, `n_removed`, `spans` (the maximal removed spans, as word offsets) and `kept`.
    `kept` is the original text if nothing is removed, and otherwise the remaining words with the
    whitespace that follows each.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last.
    Rows that share an id, including duplicate rows, are never deduplicated against each other.
    Texts are never truncated, empty input gives an empty result, and existing columns with the
    output names are overwritten.
    """

    def deduplicate_texts(
        texts: list[bytes], runs_per_text: list[list[dict] | None]
    ) -> list[tuple]:
        results = []
        for text, runs in zip(texts, runs_per_text):
            spans, kept_text = merge_runs_into_spans(runs, window_words), text
            if spans:
                kept_text = b"".join(
                    chain.from_iterable(
                        remove_spans(_WORD_AND_SPACE_PATTERN.findall(text), spans)
                    )
                ).rstrip()
            results.append(
                (
                    len(text.split()),
                    sum(stop - start for start, stop in spans),
                    spans,
                    kept_text,
                )
            )
        return results

    repeats_df = find_repeated_windows(
        docs, _WordWindowScheme(window_words), bucket_rows
    )
    result_df = join_findings(
        docs,
        repeats_df,
        lambda runs_col: map_blocks(
            deduplicate_texts, _RESULT_SCHEMA, text_bytes(), runs_col
        ),
    )
    return result_df.withColumn("kept", col("kept").cast("string"))


class _WordWindowScheme(WindowScheme):
    keeps_first = True

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def pack(self, symbols: Sequence[bytes]) -> bytes:
        return b" ".join(symbols)

    def codes(self, texts: Sequence[Sequence[bytes]]) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64
        )

    def repeats(self, buckets: pa.RecordBatch) -> np.ndarray:
        window_counts = buckets["windows"].to_numpy()
        word_ids = pc.dictionary_encode(
            pc.split_pattern(buckets["packed"], b" ").flatten()
        ).indices.to_numpy()
        windows = sliding_window_view(word_ids, self.size)[
            concat_ranges(start_offsets(window_counts + self.size - 1), window_counts)
        ]
        windows = windows.view(f"V{word_ids.itemsize * self.size}").ravel()
        doc_ids = np.repeat(buckets["doc"].to_numpy(), window_counts)

        order = np.argsort(windows)
        group_starts = run_starts(windows[order])
        group_sizes = np.diff(group_starts, append=len(order))
        min_doc_ids = np.empty_like(doc_ids)
        min_doc_ids[order] = np.repeat(
            np.minimum.reduceat(doc_ids[order], group_starts), group_sizes
        )
        return doc_ids > min_doc_ids

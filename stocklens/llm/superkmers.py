"""Find duplicate windows in a corpus without shuffling every window.

A window's minimiser is its fixed-length substring with the smallest hash, so equal windows have
equal minimisers. Consecutive windows usually share a minimiser; such a run is a super-k-mer, and it
is shuffled to its minimiser's bucket as one packed string. Hashes are only used for bucketing.
Windows are always compared by content.

1. Count minimisers and drop the super-k-mers whose minimiser occurs only once.
2. Extract the remaining super-k-mers from their documents and resolve duplicates within each block.
3. Re-split oversized buckets using a minimiser nearly as long as the window. Split any that are
   still oversized into single windows, which Spark aggregates.
4. Sort each remaining bucket, now of bounded size, within a task.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stocklens.llm.arrays import (
    ngram_hashes,
    start_offsets,
    concat_ranges,
    run_starts,
    sliding_minimum,
)
from stocklens.llm.blocks import blocks, rebatch_by_key
from stocklens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    stored,
    text_bytes,
)
from stocklens.operators.joins import salted_lookup_join
from stocklens.operators.measures import union_by_name
from stocklens.sources.workspace import scratch_folder

# Maximum number of super-k-mers to sort per bucket.
BUCKET_ROWS = 1000

_LOCATION_SCHEMA = "doc long, text_hash long, start int, windows int"
_OCCURRENCE_SCHEMA = f"{_LOCATION_SCHEMA}, bucket long, recurs boolean, leads boolean"
_PACKED_SCHEMA = f"{_LOCATION_SCHEMA}, bucket long, packed binary, repeated boolean"

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_STRIDE = 2**15
_PACKING_BYTES = 2**22
_SORTING_BYTES = 2**19
_COPY_GROUPS_PER_BUCKET = 8


@dataclass(frozen=True)
class WindowScheme(ABC):
    """Strategy for splitting text into symbols and finding repeated windows of `size` symbols in a bucket."""

    size: int

    # If true, a window counts as repeated only if it also occurs in a document with a smaller id.
    keeps_first: ClassVar[bool]

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(f"A window needs at least one symbol, not {self.size}")

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text or packed string into symbols."""

    @abstractmethod
    def pack(self, symbols: Sequence) -> bytes:
        """Serialise symbols to a byte string that uniquely identifies the sequence."""

    @abstractmethod
    def codes(self, texts: Sequence[Sequence]) -> np.ndarray:
        """Encode each symbol of the split texts as an integer, deterministically across tasks."""

    @abstractmethod
    def repeats(self, buckets: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the repeated windows in super-k-mers sorted by `bucket`."""


def find_repeated_windows(
    docs: DataFrame, scheme: WindowScheme, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return the keys of documents with repeated windows, with their runs (`start`, `windows`) in `found`."""
    texts_df = docs.select(*document_key(), text_bytes().alias("text"))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        candidates_df = join_by_document(
            texts_df, _find_shared_super_kmers(texts_df, scheme, scratch_dir), "inner"
        )
        packed_df = stored(
            candidates_df.mapInArrow(
                partial(_pack_super_kmers, scheme), _PACKED_SCHEMA
            ),
            scratch_dir,
        )
        stage_dfs = _find_repeated_runs(packed_df, scheme, bucket_rows, scratch_dir)
        runs_df = union_by_name(
            *(
                df.select(*DOCUMENT_KEY, struct("start", "windows").alias("run"))
                for df in stage_dfs
            )
        )
        return stored(
            runs_df.groupBy(*DOCUMENT_KEY).agg(collect_set("run").alias("found"))
        )


def merge_runs_into_spans(
    runs: Iterable[dict] | None, window_size: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs of windows into sorted (start, stop) spans of symbols."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted(
        (run["start"], run["start"] + run["windows"] + window_size - 1)
        for run in runs or ()
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def remove_spans(symbols: Sequence, spans: Sequence[tuple[int, int]]) -> list[Sequence]:
    """Return the slices of `symbols` before, between and after the spans."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(symbols)]
    return [
        symbols[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def _find_shared_super_kmers(
    texts_df: DataFrame, scheme: WindowScheme, scratch_dir: str
) -> DataFrame:
    """Return, per document, the locations (`places`) of super-k-mers whose minimiser occurs more than once."""
    with scratch_folder(texts_df.sparkSession) as occurrences_dir:
        occurrences_df = stored(
            texts_df.mapInArrow(partial(_scan_occurrences, scheme), _OCCURRENCE_SCHEMA),
            occurrences_dir,
        )
        # Shuffle only the first row per minimiser in each batch, regardless of its frequency.
        first_rows_df = occurrences_df.filter("leads").withColumn(
            "batches", count("*").over(Window.partitionBy("bucket"))
        )
        shared_df = union_by_name(
            occurrences_df.filter("recurs"),
            first_rows_df.filter("NOT recurs AND batches > 1").drop("batches"),
        )
        locations = sort_array(collect_set(struct("start", "windows", "bucket")))
        return stored(
            shared_df.groupBy(*DOCUMENT_KEY).agg(locations.alias("places")), scratch_dir
        )


def _find_repeated_runs(
    packed_df: DataFrame, scheme: WindowScheme, bucket_rows: int, scratch_dir: str
) -> Iterator[DataFrame]:
    """Yield the runs of repeated windows in packed super-k-mers, one DataFrame per detection stage."""
    yield packed_df.filter("repeated")
    sortable_dfs = []
    for minimiser in (scheme.size - scheme.size // 10, scheme.size):
        pending_df = packed_df.filter(col("packed").isNotNull())
        split_counts_df = pending_df.groupBy("bucket").agg(
            ceil(count("*") / bucket_rows).alias("shares")
        )
        oversized_df = stored(split_counts_df.filter(col("shares") > 1), scratch_dir)
        bucket_sizes_df = oversized_df.select("bucket", col("shares") * bucket_rows)
        joined_df = salted_lookup_join(
            pending_df, oversized_df, "bucket", counts=bucket_sizes_df
        )
        sortable_dfs.append(
            joined_df.filter(col("shares").isNull()).drop("shares", "repeated")
        )
        if oversized_df.isEmpty():
            break
        colocated_df = _colocate_duplicates(joined_df.filter(col("shares").isNotNull()))
        packed_df = stored(
            colocated_df.mapInArrow(
                partial(_resplit_super_kmers, scheme, minimiser), _PACKED_SCHEMA
            ),
            scratch_dir,
        )
        yield packed_df.filter("repeated")
    else:
        yield _find_repeated_single_windows(
            packed_df.filter(col("packed").isNotNull()), scheme, scratch_dir
        )
    buckets_df = (
        union_by_name(*sortable_dfs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    yield buckets_df.mapInArrow(partial(_sort_buckets, scheme), _LOCATION_SCHEMA)


def _colocate_duplicates(oversized_df: DataFrame) -> DataFrame:
    """Colocate duplicate super-k-mers, salting so that each group is a fraction of the bucket size limit."""
    salt = pmod(
        xxhash64(*DOCUMENT_KEY, "start"), col("shares") * _COPY_GROUPS_PER_BUCKET
    )
    colocated_df = oversized_df.repartition(col("packed"), salt).sortWithinPartitions(
        "packed"
    )
    return colocated_df.select(*DOCUMENT_KEY, "start", "windows", "bucket", "packed")


def _find_repeated_single_windows(
    windows_df: DataFrame, scheme: WindowScheme, scratch_dir: str
) -> DataFrame:
    counts_df = windows_df.groupBy("packed").agg(
        count("*").alias("copies"), F.min("doc").alias("first_doc")
    )
    counts_df = stored(counts_df.filter(col("copies") > 1), scratch_dir)
    repeated_df = salted_lookup_join(
        windows_df,
        counts_df,
        "packed",
        "inner",
        counts=counts_df.select("packed", "copies"),
    )
    return (
        repeated_df.filter(col("doc") > col("first_doc"))
        if scheme.keeps_first
        else repeated_df
    )


class _SuperKmers(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    # Whether the minimiser may occur more than once within the super-k-mer, as in periodic text.
    periodic: np.ndarray


def _split_into_super_kmers(
    scheme: WindowScheme, texts: Sequence[Sequence], minimiser: int
) -> _SuperKmers:
    """Split texts into super-k-mers by scanning their concatenation, dropping windows that cross text boundaries."""
    text_lengths = np.array([len(text) for text in texts])
    text_starts = start_offsets(text_lengths)
    window_stops = text_starts + np.maximum(text_lengths - scheme.size + 1, 0)
    # Pad so that every position has a full window, even in texts shorter than the window size.
    codes = np.pad(scheme.codes(texts), (0, scheme.size))
    run_offsets, buckets, is_periodic = map(
        np.concatenate, zip(*_iter_minimiser_runs(codes, scheme.size, minimiser))
    )

    boundaries = np.sort(np.concatenate([run_offsets, text_starts, window_stops]))
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    is_valid = (window_counts > 0) & (starts < window_stops[text_indices])
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    text_indices = text_indices[is_valid]
    run_indices = np.searchsorted(run_offsets, starts, "right") - 1
    return _SuperKmers(
        text_indices,
        starts - text_starts[text_indices],
        window_counts,
        buckets[run_indices].view(np.int64),
        is_periodic[run_indices],
    )


def _iter_minimiser_runs(
    codes: np.ndarray, window_size: int, minimiser: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, each run's first window offset, minimiser hash and periodic flag."""
    ngrams_per_window = window_size - minimiser + 1
    position_mask = np.uint64(2**32 - 1)
    for offset in range(0, len(codes) - window_size + 1, _STRIDE):
        hashes = ngram_hashes(
            codes[offset : offset + _STRIDE + window_size - 1], minimiser
        )
        minima = sliding_minimum(
            (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64),
            ngrams_per_window,
        )
        run_offsets = run_starts(minima)
        minimiser_hashes = hashes[minima[run_offsets] & position_mask]
        # Merge runs in periodic text, where the minimiser's position changes every period but its value does not.
        merged_starts = run_starts(minimiser_hashes, run_offsets // ngrams_per_window)
        yield offset + run_offsets[merged_starts], minimiser_hashes[
            merged_starts
        ], np.diff(merged_starts, append=len(run_offsets)) > 1


def _build_location_batch(
    batch: pa.RecordBatch,
    row_indices: Sequence[int],
    starts: Sequence[int],
    window_counts: Sequence[int],
) -> pa.RecordBatch:
    keys = batch.select(DOCUMENT_KEY).take(row_indices)
    return keys.append_column("start", pa.array(starts, pa.int32())).append_column(
        "windows", pa.array(window_counts, pa.int32())
    )


def _scan_occurrences(
    scheme: WindowScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        locations, super_kmers_per_block = [], []
        for block in blocks([batch]):
            texts = [scheme.split(text) for text in block["text"].to_pylist()]
            super_kmers_per_block.append(
                super_kmers := _split_into_super_kmers(
                    scheme, texts, minimiser=max(scheme.size // 4, 1)
                )
            )
            locations.append(
                _build_location_batch(
                    block, super_kmers.text, super_kmers.start, super_kmers.windows
                )
            )
        buckets = np.concatenate(
            [super_kmers.bucket for super_kmers in super_kmers_per_block]
        )
        _, first_indices, group_ids, counts = np.unique(
            buckets, return_index=True, return_inverse=True, return_counts=True
        )
        is_recurring = (counts[group_ids] > 1) | np.concatenate(
            [super_kmers.periodic for super_kmers in super_kmers_per_block]
        )
        yield (
            pa.concat_batches(locations)
            .append_column("bucket", pa.array(buckets))
            .append_column("recurs", pa.array(is_recurring))
            .append_column(
                "leads", pa.array(first_indices[group_ids] == np.arange(len(buckets)))
            )
        )


def _pack_super_kmers(
    scheme: WindowScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _PACKING_BYTES):
        row_indices = pc.list_parent_indices(block["places"]).to_numpy()
        starts, window_counts, buckets = (
            field.to_numpy() for field in block["places"].flatten().flatten()
        )
        texts = [scheme.split(text) for text in block["text"].to_pylist()]
        locations = _build_location_batch(
            block, row_indices, starts, window_counts
        ).append_column("bucket", pa.array(buckets))
        yield _resolve_duplicates(
            scheme,
            locations.append_column(
                "packed",
                _pack_slices(scheme, texts, row_indices, starts, window_counts),
            ),
        )


def _resplit_super_kmers(
    scheme: WindowScheme, minimiser: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, _PACKING_BYTES):
        resolved = _resolve_duplicates(scheme, batch)
        duplicates = resolved.filter(resolved["repeated"])
        yield duplicates.set_column(
            duplicates.schema.get_field_index("packed"),
            "packed",
            pa.nulls(len(duplicates), pa.binary()),
        )
        for block in blocks([resolved.drop_null()], 4 * _PACKING_BYTES // scheme.size):
            texts = [scheme.split(text) for text in block["packed"].to_pylist()]
            super_kmers = _split_into_super_kmers(scheme, texts, minimiser)
            resplit_batch = (
                _build_location_batch(
                    block,
                    super_kmers.text,
                    block["start"].to_numpy()[super_kmers.text] + super_kmers.start,
                    super_kmers.windows,
                )
                .append_column("bucket", pa.array(super_kmers.bucket))
                .append_column(
                    "packed",
                    _pack_slices(
                        scheme,
                        texts,
                        super_kmers.text,
                        super_kmers.start,
                        super_kmers.windows,
                    ),
                )
            )
            yield _resolve_duplicates(scheme, resplit_batch)


def _pack_slices(
    scheme: WindowScheme,
    texts: Sequence[Sequence],
    text_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.Array:
    slices = zip(
        text_indices.tolist(),
        starts.tolist(),
        (starts + window_counts + scheme.size - 1).tolist(),
    )
    return pa.array(
        [scheme.pack(texts[index][start:stop]) for index, start, stop in slices],
        pa.binary(),
    )


def _resolve_duplicates(scheme: WindowScheme, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicate super-k-mers within the batch as `repeated`, and null out `packed` where it is no longer needed."""
    string_ids = pc.dictionary_encode(batch["packed"]).indices.to_numpy()
    doc_ids, text_hashes, starts = (
        batch[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
    )
    order = np.lexsort((starts, text_hashes, doc_ids, string_ids))
    first_indices = order[run_starts(string_ids[order])][string_ids]
    is_repeated = (
        doc_ids > doc_ids[first_indices]
        if scheme.keeps_first
        else np.bincount(string_ids)[string_ids] > 1
    )
    keep_packed = ~is_repeated | (first_indices == np.arange(len(batch)))
    packed = pc.if_else(pa.array(keep_packed), batch["packed"], None)
    batch = (
        batch.drop_columns("packed")
        .append_column("packed", packed)
        .append_column("repeated", pa.array(is_repeated))
    )
    # Deduplicate locations, since duplicate input rows produce identical ones.
    return batch.take(
        np.sort(
            order[
                run_starts(
                    string_ids[order], doc_ids[order], text_hashes[order], starts[order]
                )
            ]
        )
    )


def _sort_buckets(
    scheme: WindowScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "bucket", _SORTING_BYTES):
        resolved = _resolve_duplicates(scheme, block)
        yield resolved.filter(resolved["repeated"]).select(
            [*DOCUMENT_KEY, "start", "windows"]
        )

        pending = resolved.drop_null()
        bucket_sizes = np.diff(
            run_starts(pending["bucket"].to_numpy()), append=len(pending)
        )
        # A bucket's only super-k-mer may still have internal repeats, so skip it only if it is already flagged as repeated.
        pending = pending.filter(
            pc.or_(
                pa.array(np.repeat(bucket_sizes > 1, bucket_sizes)),
                pc.invert(pending["repeated"]),
            )
        )
        if len(pending):
            window_counts = pending["windows"].to_numpy()
            row_indices = np.repeat(np.arange(len(pending)), window_counts)
            starts = concat_ranges(pending["start"].to_numpy(), window_counts)
            is_repeated = scheme.repeats(pending)
            run_offsets = run_starts(row_indices, is_repeated)
            runs = _build_location_batch(
                pending,
                row_indices[run_offsets],
                starts[run_offsets],
                np.diff(run_offsets, append=len(row_indices)),
            )
            yield runs.filter(is_repeated[run_offsets])

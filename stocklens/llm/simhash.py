"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
)

from stocklens.llm.blocks import blocks, map_blocks, rebatch_by_key
from stocklens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    join_by_document,
    stored,
    text_bytes,
    join_findings,
)
from stocklens.llm.golay import INDEX_BITS, fuzzy_indices
from stocklens.operators.graphs import connected_components
from stocklens.operators.joins import lookup_join, salted_lookup_join
from stocklens.operators.measures import union_by_name

# Maximum number of fingerprints compared under one Golay key.
BUCKET_ROWS = 512

_SEED = 42
# (bit offset, width) of each of a fingerprint's three segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Number of wildcard bits in a masked key, which caps its bucket at 4,096 fingerprints.
_OPEN_BITS = 12
_HASHES_PER_BATCH = 2**15


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `max_distance` (at most 3).

    Adds the signed 64-bit `fingerprint`, the group's smallest id as `component_id`, and
    `is_representative`, which flags the document with that id. `bucket_rows` does not affect the result.

    Null and empty texts have fingerprint 0 and are matched like any other text. Null ids sort last,
    so `component_id` is null only if all ids in the group are null. Ties on the smallest id are
    broken by hash, and duplicate rows get identical results. Texts are never truncated. Empty input
    returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    groups_df = _assign_groups(docs, shingle_words, max_distance, bucket_rows)
    result_struct = struct("fingerprint", "component_id", "is_representative")
    return join_findings(
        docs, groups_df.withColumn("found", result_struct), lambda fields: fields
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one representative row per `group_near_duplicates` group, even if that row is duplicated."""
    representatives_df = _assign_groups(
        docs, shingle_words, max_distance, BUCKET_ROWS
    ).filter("is_representative")
    keyed_df = docs.select(*document_key(), struct("*").alias("row"))
    unique_keys_df, duplicate_keys_df = (
        representatives_df.filter(condition).select(*DOCUMENT_KEY)
        for condition in ("copies = 1", "copies > 1")
    )
    deduplicated_df = join_by_document(keyed_df, unique_keys_df, "left_semi")
    if not duplicate_keys_df.isEmpty():
        canonical_row = min_by("row", col("row").cast("string")).alias("row")
        duplicates_df = lookup_join(
            keyed_df, stored(duplicate_keys_df), DOCUMENT_KEY, "left_semi"
        )
        deduplicated_df = union_by_name(
            deduplicated_df, duplicates_df.groupBy(*DOCUMENT_KEY).agg(canonical_row)
        )
    return deduplicated_df.select("row.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a binary text column: the bits set in more than half of its shingles' XXH64 hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Every occurrence of a shingle
    counts, and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    return map_blocks(
        lambda texts: [_simhash(doc_text, shingle_words) for doc_text in texts],
        "long",
        text,
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = 2, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Build edges (`node`, `other`) with the same connected components as all pairs within `max_distance` bits.

    Input `fingerprint` values must be unique. Fingerprints that share a blocking key are compared
    in one task, which emits a spanning forest of the matching pairs. Fingerprints under a hot Golay
    key fall back to masked keys, which are more numerous but have a bounded bucket size.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError(
            f"The keys cover distances from 0 to 3 bits, not {max_distance}"
        )
    keyed_df = stored(
        fingerprints_df.mapInArrow(
            partial(_generate_golay_keys, max_distance), "key long, fingerprint long"
        )
    )
    hot_keys_df = stored(
        keyed_df.groupBy("key").count().filter(col("count") > bucket_rows)
    )
    flagged_df = salted_lookup_join(keyed_df, hot_keys_df, "key", counts=hot_keys_df)
    fallback_df = (
        flagged_df.filter(col("count").isNotNull()).select("fingerprint").distinct()
    )
    buckets_df = union_by_name(
        flagged_df.filter(col("count").isNull()).select("key", "fingerprint"),
        fallback_df.select(
            explode(_masked_keys(max_distance)).alias("key"), "fingerprint"
        ),
    )
    partitioned_df = buckets_df.repartition("key").sortWithinPartitions("key")
    return stored(
        partitioned_df.mapInArrow(
            partial(_verify_candidate_pairs, max_distance), "node long, other long"
        )
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return one row per document key, with its near-duplicate group and input row count (`copies`)."""
    fingerprints_df = docs.select(
        *document_key(),
        "doc_id",
        fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
    )
    fingerprints_df = stored(
        fingerprints_df.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    # Deduplicate by fingerprint so that identical documents form a single graph node downstream.
    nodes_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    components_df = connected_components(
        build_fingerprint_edges(
            nodes_df.select("fingerprint"), max_distance, bucket_rows
        )
    )
    nodes_df = lookup_join(
        nodes_df, components_df.toDF("fingerprint", "root"), "fingerprint"
    )
    nodes_df = stored(nodes_df.withColumn("root", coalesce("root", "fingerprint")))
    representatives_df = nodes_df.groupBy("root").agg(F.min("first").alias("leader"))
    representatives_df = stored(
        salted_lookup_join(nodes_df, representatives_df, "root").select(
            "fingerprint", "leader"
        )
    )
    return stored(
        salted_lookup_join(fingerprints_df, representatives_df, "fingerprint").select(
            *DOCUMENT_KEY,
            "copies",
            "fingerprint",
            col("leader.doc_id").alias("component_id"),
            (struct(*DOCUMENT_KEY) == col("leader").dropFields("doc_id")).alias(
                "is_representative"
            ),
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _generate_golay_keys(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate blocking keys by pairing each fingerprint segment with the fuzzy indices of the next segment.

    With up to two differing bits across three segments, one segment matches exactly and the next
    differs by at most two bits, which its fuzzy indices tolerate. With three differing bits there
    may be no exact match, but two segments differ by at most two bits each, so both parts of the
    key use fuzzy indices.
    """
    for block in blocks(batches):
        fingerprints = block["fingerprint"].to_numpy()
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        indices = [fuzzy_indices(segment) for segment in segments]
        for segment_idx, segment in enumerate(segments):
            prefixes = segment[:, None] if max_distance <= 2 else indices[segment_idx]
            suffixes = indices[(segment_idx + 1) % len(segments)]
            pairs = (prefixes[:, :, None] << INDEX_BITS) | suffixes[:, None, :]
            keys = (
                np.sort(pairs.reshape(len(fingerprints), -1)) * len(segments)
                + segment_idx
            )
            row, column = np.nonzero(np.diff(keys, prepend=-1))
            yield pa.record_batch(
                {"key": keys[row, column], "fingerprint": fingerprints[row]}
            )


def _masked_keys(max_distance: int) -> Column:
    """Build one key per combination of `max_distance` masked bit fields. Near duplicates share at least one key."""
    width = _OPEN_BITS // max(max_distance, 1)
    field_masks = [
        ((1 << width) - 1 << offset) % 2**64 for offset in range(0, 64, width)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(field_masks, max_distance)], np.uint64
    )
    return transform(
        lit(masks.view(np.int64)),
        lambda mask: xxhash64(mask, mask.bitwiseOR(col("fingerprint"))),
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "key"):
        keys = block["key"].to_numpy()
        fingerprints = block["fingerprint"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        remaining_in_bucket = (
            np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
        )
        rows, lag = np.flatnonzero(remaining_in_bucket), 1
        while len(rows):
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + lag]).view(np.uint64)
                )
                <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matches], node_indices[matches + lag]
            )
            rows = rows[remaining_in_bucket[rows] > lag]
            lag = lag + 1
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (`left`, `right`) pair using union-find, and return every node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

"""Suffix-array and substring deduplication against counting every window."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm.substring_dedup import remove_repeated_passages
from stocklens.llm.suffix_dedup import remove_repeated_bytes
from stocklens.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def sliding_windows(symbols, size):
    return [symbols[start : start + size] for start in range(len(symbols) - size + 1)]


def drop_covered_symbols(symbols, starts, size):
    covered = {start + offset for start in starts for offset in range(size)}
    return [symbol for index, symbol in enumerate(symbols) if index not in covered]


def reference_byte_dedup(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, size)
    )
    for doc_id, text in texts:
        starts = [
            start
            for start, window in enumerate(sliding_windows(text, size))
            if counts[window] > 1
        ]
        retained = bytes(drop_covered_symbols(text, starts, size))
        yield doc_id, len(text), len(text) - len(retained), retained


def reference_word_dedup(rows, size):
    tokenized_docs = [
        (
            doc_id,
            np.inf if doc_id is None else doc_id,
            tuple((text or "").encode().split()),
        )
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        for window in sliding_windows(words, size):
            first_seen_rank.setdefault(window, rank)
    for doc_id, rank, words in tokenized_docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if first_seen_rank[window] < rank
        ]
        retained = drop_covered_symbols(words, starts, size)
        yield doc_id, len(words), len(words) - len(retained), tuple(retained)


@settings(max_examples=200, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(
            [b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 40, bytes(range(21))]
        ),
        max_size=40,
    ),
    depth=st.integers(1, 70),
    buckets=st.integers(1, 3),
)
def test_deep_shallow_suffix_sort_matches_naive_sort(parts, depth, buckets):
    text = b"".join(parts) + bytes(depth)
    starts = np.arange(len(text) - depth + 1)
    bucket_ids = starts * buckets // len(starts)
    keys = list(zip(bucket_ids, sliding_windows(text, depth)))
    sorted_keys = sorted(keys)
    assert rank_suffixes(text, starts, bucket_ids, depth).tolist() == [
        bisect_left(sorted_keys, key) for key in keys
    ]


@pytest.mark.parametrize(
    ("size", "bucket_rows"), [(200, 1000), (200, 2), (13, 20), (1, 1000)]
)
def test_byte_dedup_matches_reference_across_bucket_sizes(spark, size, bucket_rows):
    result = remove_repeated_bytes(
        documents(spark, edge_case_rows()), size, bucket_rows
    )
    assert collect_multiset(
        result, "doc_id", "n_bytes", "n_removed", "kept"
    ) == Counter(reference_byte_dedup(edge_case_rows(), size))


@pytest.mark.parametrize(
    ("size", "bucket_rows"), [(50, 1000), (50, 2), (3, 20), (1, 1000)]
)
def test_passage_dedup_matches_reference_across_bucket_sizes(spark, size, bucket_rows):
    result = remove_repeated_passages(
        documents(spark, edge_case_rows()), size, bucket_rows
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.kept.encode().split()))
        for row in result
    )
    assert actual == Counter(reference_word_dedup(edge_case_rows(), size))


@pytest.mark.parametrize(("size", "bucket_rows"), [(200, 1000), (24, 3)])
def test_detects_self_overlapping_repeats_near_minimum_length(spark, size, bucket_rows):
    rng = random.Random(size)

    def generate_periodic_text() -> str:
        unit = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        return (unit * 2 * size)[: size + len(unit) + rng.randint(-2, 5)]

    rows = [
        (doc_id, "".join(generate_periodic_text() for _ in range(1 + doc_id % 3)))
        for doc_id in range(500)
    ]
    result = remove_repeated_bytes(documents(spark, rows), size, bucket_rows)
    assert collect_multiset(
        result, "doc_id", "n_bytes", "n_removed", "kept"
    ) == Counter(reference_byte_dedup(rows, size))


def test_byte_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rows = [
        (1, "xxabc"),
        (2, "deyy"),
        (3, "abcde"),
        (4, "-ooooooo-"),
        (5, "12345+12345"),
        (6, "qqqqq"),
    ]
    result = remove_repeated_bytes(
        documents(spark, rows).coalesce(1), min_bytes=5
    ).collect()
    assert {row.doc_id: row.spans for row in result if row.spans} == {
        4: [(1, 8)],
        5: [(0, 5), (6, 11)],
    }


def test_passage_dedup_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a b c \n"), (2, "Title\n\na  b\tc\nlast  line\n"), (3, "a b c")]
    result = remove_repeated_passages(documents(spark, rows), window_words=3)
    assert dict(result.select("doc_id", "kept").collect()) == {
        1: " a b c \n",
        2: "Title\n\nlast  line",
        3: "",
    }


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_conflicting_columns(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    docs_df = with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]),
        "kept",
        "spans",
    )
    duplicate = operator(docs_df).filter("doc_id = 2").first()
    assert (
        len(duplicate.kept),
        len(duplicate.spans),
        duplicate.doc,
        duplicate.found,
        duplicate["odd.name"],
    ) == (0, 1, "mine", "mine", "mine")

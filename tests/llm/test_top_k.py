"""Test top-k inner product search against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from stocklens.llm import norm_buckets
from stocklens.llm.norm_buckets import NO_THRESHOLD, Vectors, find_top_k_products
from stocklens.llm.top_k import choose_block_size, quantize, top_k_inner_products
from tests.llm.corpora import collect_multiset, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def random_matrix(num_rows, width, spread, scale):
    rng = np.random.default_rng(width)
    directions = rng.normal(size=(num_rows, width))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * rng.lognormal(0, spread, (num_rows, 1)) * scale).astype(
        np.int64
    )


@pytest.mark.parametrize(
    ("width", "spread", "scale"),
    [(3, 0, 1000), (2, 0, 4), (16, 1, 50), (4, 0.1, 10**9), (1, 1, 9)],
)
def test_pruned_search_matches_brute_force(width, spread, scale):
    matrix = random_matrix(2000, width, spread, scale)
    ids = np.arange(len(matrix))
    actual = find_top_k_products(
        Vectors(ids[:40], matrix[:40]),
        np.full(40, NO_THRESHOLD),
        Vectors(ids, matrix),
        k=5,
    )
    rows = list(enumerate(matrix.tolist()))
    expected = brute_force_top_k(rows[:40], rows, 5)
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_uses_coordinate_pruning_when_norms_are_similar(monkeypatch):
    query_counts = []
    length_pruning = norm_buckets._length_pruning

    def length_pruning_spy(queries, thresholds, bucket, candidates, k):
        query_counts.append(np.count_nonzero(candidates))
        return length_pruning(queries, thresholds, bucket, candidates, k)

    monkeypatch.setattr(norm_buckets, "_length_pruning", length_pruning_spy)
    vectors = Vectors(np.arange(2000), random_matrix(2000, 2, 0, 10**6))
    find_top_k_products(vectors, np.full(2000, NO_THRESHOLD), vectors, k=5)
    assert query_counts == [2000, 0, 0, 0]


@pytest.mark.parametrize(
    ("k", "block", "slab"), [(7, 4096, 4096), (7, 16, 50), (400, 40, 100)]
)
def test_top_k_matches_brute_force_across_block_sizes(spark, k, block, slab):
    valid_rows = list(enumerate(random_matrix(240, 6, 1, 8).tolist()))
    valid_rows += [(300 + n, [5, 5, 5, 0, 0, 0]) for n in range(60)]
    valid_rows += [
        (400, [0] * 6),
        (405, []),
        (410, [-90, 3]),
        (415, [1] * 9),
        (420, [7] * 6),
        (420, [7] * 6),
    ]
    invalid_rows = [(None, [1] * 6), (500, None), (505, [1, None]), (510, [2**62] * 6)]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).coalesce(2),
        "score",
        "length",
        "slab",
    )
    result = top_k_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, block, slab
    )
    assert collect_multiset(result) == Counter(
        brute_force_top_k([row for row in valid_rows if row[0] % 5 == 0], valid_rows, k)
    )


def test_large_query_block_is_searched_in_batches(spark):
    rows = list(enumerate(random_matrix(9000, 4, 0.5, 30).tolist()))
    queries_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    result = top_k_inner_products(
        queries_df,
        queries_df.filter("vec_id < 30"),
        k=2,
        block_queries=9000,
        slab_vectors=20,
    )
    assert collect_multiset(result) == Counter(brute_force_top_k(rows, rows[:30], 2))


@pytest.mark.parametrize(
    ("products", "width", "rows"),
    [
        (0, 1, 4096),
        (8 * 10**10, 64, 10_000),
        (10**16, 64, 32_768),
        (10**16, 4096, 1024),
    ],
)
def test_block_size_scales_with_workload_up_to_memory_limit(products, width, rows):
    assert choose_block_size(products, width, tasks=200) == rows


def test_empty_input_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], SCHEMA).coalesce(1)
    assert (
        top_k_inner_products(vectors_df.limit(0), vectors_df).count()
        == top_k_inner_products(vectors_df, vectors_df.limit(0)).count()
        == 0
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    df = spark.createDataFrame(
        [([0.51, -0.01, None, float("nan"), float("-inf")],)], "embedding array<float>"
    )
    assert df.select(quantize(col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]

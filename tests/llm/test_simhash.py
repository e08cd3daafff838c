"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stocklens.llm.golay import WORD_BITS, fuzzy_indices
from stocklens.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, settings


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if src not in components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def test_words_within_hamming_distance_two_share_a_codeword_index():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(2**11)
    word_indices = fuzzy_indices(words)
    assert Counter(len(set(indices)) for indices in word_indices.tolist()) == {
        1: 277,
        6: 1771,
    }
    for bits in [
        *combinations(range(WORD_BITS), 1),
        *combinations(range(WORD_BITS), 2),
    ]:
        flipped_indices = fuzzy_indices(words ^ sum(1 << bit for bit in bits))
        assert (
            (word_indices[:, :, None] == flipped_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 512), (1, 1), (2, 512), (2, 1), (3, 512), (3, 2)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, distance, bucket_rows
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, bucket_rows).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_component_id_is_min_doc_id_in_group(spark):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in edge_case_rows()]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows()), "fingerprint", "copies"
    )
    expected = Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in rows
    )
    assert (
        collect_multiset(
            group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (get_min_doc_id(min(component)),) for component in set(components.values())
    )


def test_many_duplicates_form_one_group_with_broadcast_disabled(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id < 3, concat('text ', id), 'the same again') AS text"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        sizes = group_near_duplicates(docs_df).groupBy("component_id").count().collect()
    assert dict(sizes) == {0: 1, 1: 1, 2: 1, 3: 59_997}


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        build_fingerprint_edges(spark.range(1).toDF("fingerprint"), max_distance=4)

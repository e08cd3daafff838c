"""Test packing against its constraints and a brute-force best-fit implementation."""

from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict

from stocklens.llm.packing import pack_documents
from stocklens.llm.tokens import with_token_counts
from tests.llm.corpora import collect_multiset, documents, with_conflicting_columns

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def get_bins(layout):
    bins = defaultdict(list)
    for chunk in layout.orderBy("bin_offset", "n_tokens").collect():
        bins[chunk.bin_id].append(chunk)
    return list(bins.values())


def test_assigns_documents_to_best_fit_bin_without_conflicts(spark):
    rng = random.Random(1)
    sizes = sorted(rng.sample(range(1, 1000), 300), reverse=True)
    rows = [
        (doc_id, size, rng.choice("aaabcde"), rng.randrange(8))
        for doc_id, size in enumerate(sizes)
    ]
    expected = []
    for row in rows:
        bins_with_capacity = [
            bin_rows
            for bin_rows in expected
            if sum(other[1] for other in bin_rows) + row[1] <= 1000
        ]
        eligible_bins = [
            bin_rows
            for bin_rows in bins_with_capacity
            if all(other[2] != row[2] and other[3] != row[3] for other in bin_rows)
        ]
        if eligible_bins:
            max(
                eligible_bins, key=lambda bin_rows: sum(other[1] for other in bin_rows)
            ).append(row)
        else:
            expected.append([row])
    actual = get_bins(
        pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=1000)
    )
    assert sorted([chunk.doc_id for chunk in bin_rows] for bin_rows in actual) == [
        [row[0] for row in bin_rows] for bin_rows in expected
    ]


def test_packs_each_token_exactly_once_regardless_of_input_and_partitioning(spark):
    rng = random.Random(2)
    edge_cases = [
        (None, 30, None, None),
        (None, 20, None, None),
        (1, None, "a", 1),
        (2, -4, "a", 1),
        (3, 0, None, 1),
    ]
    rows = [*edge_cases, (4, 2550, "a", 2), (5, 200, "b", 3), *[(6, 10, "c", 4)] * 70]
    rows += [
        (10 + n, rng.randint(1, 120), rng.choice("aabcd"), n // 2) for n in range(300)
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "bin_id", "shard", "number"
    )
    layout = pack_documents(docs, capacity=100, shard_pieces=64)

    actual, expected = Counter(), Counter()
    for bin_rows in get_bins(layout):
        assert [chunk.bin_offset for chunk in bin_rows] == [
            sum(c.n_tokens for c in bin_rows[:n]) for n in range(len(bin_rows))
        ]
        assert sum(chunk.n_tokens for chunk in bin_rows) <= 100
        for column in ("source", "cluster_id"):
            assert (
                max(
                    Counter(
                        chunk[column] for chunk in bin_rows if chunk[column] is not None
                    ).values(),
                    default=1,
                )
                == 1
            )
        actual.update(
            (chunk.doc_id, chunk.token_start + n)
            for chunk in bin_rows
            for n in range(chunk.n_tokens)
        )
    expected.update(
        (doc_id, n) for doc_id, size, _, _ in rows for n in range(size or 0)
    )
    assert actual == expected
    assert layout.count() == sum(
        max(-(-(size or 0) // 100), 1) for _, size, _, _ in rows
    )
    assert collect_multiset(
        pack_documents(docs.repartition(5), capacity=100, shard_pieces=64)
    ) == collect_multiset(layout)


def test_supports_disabled_constraints_and_empty_input(spark):
    docs = spark.createDataFrame([(n, 25, "a", 1) for n in range(8)], SCHEMA)
    assert (
        len(get_bins(pack_documents(docs, capacity=100, source=None, cluster=None)))
        == 2
    )
    assert pack_documents(docs.limit(0)).count() == 0


def test_counts_tokens_over_full_text(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    vocab_path = tmp_path / "tiny.tiktoken"
    vocab_path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = [None, "", "ab é", "ab " * 20_000, f"x {'ab' * 600_000}{' ' * 50_000}y"]
    token_counts = with_token_counts(
        documents(spark, list(enumerate(texts))), str(vocab_path)
    ).orderBy("doc_id")
    assert [row.n_tokens for row in token_counts.select("n_tokens").collect()] == [
        0,
        0,
        4,
        40_000,
        650_003,
    ]

"""End-to-end tests for the LLM queries on the sample tables."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, octet_length, sha2

from stocklens.llm import queries
from stocklens.llm.documents import read_table, stored
from tests.llm.corpora import collect_multiset
from tests.llm.test_repeats import reference_byte_dedup
from tests.llm.test_simhash import reference_simhash


@pytest.fixture(scope="module")
def texts(spark, sample_data):
    return dict(
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.top_k_search, "embeddings", queries.TOP_PRODUCTS_SQL),
        (queries.substring_dedup, "documents", queries.LATER_PASSAGES_SQL),
    ],
    ids=["top-k search", "substring dedup"],
)
def test_queries_match_reference_sql(spark, sample_data, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/{table}.parquet").create_view(table)
        assert collect_multiset(query(spark, sample_data)) == Counter(
            connection.sql(sql).fetchall()
        )


def worst_class_accuracy(predictions_df, label_col):
    accuracy_by_class = dict(
        predictions_df.groupBy(label_col)
        .agg(avg((col("predicted") == col(label_col)).cast("int")))
        .collect()
    )
    return min(accuracy_by_class[0], accuracy_by_class[1])


def held_out(spark, query, data_dir):
    return stored(
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )


def test_quality_classifier_per_class_accuracy_on_held_out_documents(
    spark, large_sample_data
):
    assert (
        worst_class_accuracy(
            held_out(spark, queries.quality_classifier, large_sample_data), "quality"
        )
        > 0.99
    )


def test_toxicity_classifier_per_class_accuracy_on_held_out_documents(
    spark, large_sample_data
):
    predictions_df = held_out(spark, queries.toxicity_classifier, large_sample_data)
    assert worst_class_accuracy(predictions_df.filter("quality = 1"), "toxic") > 0.98
    # Lower threshold: about half of the low-quality documents labelled toxic no longer contain an abusive word.
    assert worst_class_accuracy(predictions_df, "toxic") > 0.9


def test_suffix_array_dedup_reports_sha256_of_retained_bytes(spark, sample_data, texts):
    expected = [
        (*stats, hashlib.sha256(retained).hexdigest())
        for *stats, retained in reference_byte_dedup(texts.items(), 200)
    ]
    result = queries.suffix_array_dedup(spark, sample_data)
    assert collect_multiset(
        result, "doc_id", "n_bytes", "n_removed", "kept_sha256"
    ) == Counter(expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_data, texts):
    expected = [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}")
        for doc_id, text in texts.items()
    ]
    assert collect_multiset(
        queries.simhash_near_dedup(spark, sample_data), "doc_id", "fingerprint"
    ) == Counter(expected)


def test_decontamination_flags_only_documents_containing_benchmark_items(
    spark, sample_data, texts
):
    items = [row.text for row in read_table(spark, sample_data, "benchmark").collect()]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert collect_multiset(
        queries.benchmark_decontamination(spark, sample_data), "doc_id", "contaminated"
    ) == Counter(expected)


def test_license_scan_counts_base_notices_separately(spark, tmp_path):
    rows = [(1, "By CC BY-NC; the MIT License. All rights reserved"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert set(collect_multiset(queries.license_scan(spark, str(tmp_path)))) == {
        (1, 10, 2, 1, 7, "cc-by,reserved", "cc-by,cc-by-nc,mit,reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    }


def test_warc_round_trip_preserves_every_page(spark, sample_data):
    pages_df = read_table(spark, sample_data, "pages").select(
        "page_id", octet_length("html"), sha2("html", 256)
    )
    assert collect_multiset(
        queries.warc_round_trip(spark, sample_data),
        "page_id",
        "payload_bytes",
        "payload_digest",
    ) == collect_multiset(pages_df)


def test_best_fit_packing_includes_every_document_with_little_padding(
    spark, sample_data, texts
):
    totals_df = queries.best_fit_packing(spark, sample_data).agg(
        count_distinct("doc_id"), F.sum("n_tokens") / count_distinct("bin_id") / 2048
    )
    doc_count, fill_ratio = totals_df.first()
    assert doc_count == len(texts)
    assert fill_ratio > 0.95

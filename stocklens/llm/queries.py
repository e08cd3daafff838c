"""Queries that run each operator over its full input table in a folder of Parquet tables.

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `pages`. The queries report
texts as digests; the underlying operators return the texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
    xxhash64,
)

from stocklens.llm.decontamination import mark_contamination
from stocklens.llm.documents import read_table, text_or_empty
from stocklens.llm.licenses import scan_licenses
from stocklens.llm.packing import pack_documents
from stocklens.llm.quality import QualityModel, fit_quality_model, score_quality
from stocklens.llm.simhash import group_near_duplicates
from stocklens.llm.substring_dedup import remove_repeated_passages
from stocklens.llm.suffix_dedup import remove_repeated_bytes
from stocklens.llm.tokens import with_token_counts
from stocklens.llm.top_k import quantize, top_k_inner_products
from stocklens.llm.toxicity import fit_toxicity_model, score_toxicity
from stocklens.llm.warc import read_archive_chunks, summarize_records, write_archives
from stocklens.sources import files
from stocklens.sources.workspace import make_unique_path

# The three most common notices, whose occurrences are counted separately in the license report.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")

# DuckDB reference query for `top_k_search`: compares every query with every row by brute force.
TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), products AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
"""

# DuckDB reference query for `substring_dedup`: materializes every window. Assumes unique ids.
LATER_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
), starts AS (
    SELECT doc_id, word, position,
        position + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality. The third flagged `held_out` is not trained on."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return _select_predictions(scored_df, _is_quality_holdout())


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on the folder's labels, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(
        read_table(spark, folder, "documents"),
        train_labels.withColumn("label", col("quality")),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and summarize the result for each document."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and return the top 20 inner products for each id divisible by 20."""
    vectors_df = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 64)
    )
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in the training sequences from `build_sequence_layout`."""
    return build_sequence_layout(read_table(spark, folder, "documents"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, with no repeated source or duplicate text within a sequence."""
    text_hash = when(text_or_empty() != "", xxhash64(text_or_empty()))
    return pack_documents(
        with_token_counts(docs.withColumn("cluster_id", text_hash)), capacity=2048
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, with the restriction level as `score`."""
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.license")), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives in the shared workspace, then read them back and summarize the records."""
    output_path = make_unique_path(spark, "warc")
    archives = write_archives(
        read_table(spark, folder, "pages"), output_path, min_revisit_bytes=100
    )
    files.remove_at_exit(spark, output_path)
    return summarize_records(read_archive_chunks(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
        "intact",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    flagged_df = mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items = array_join(col("item_ids").cast("array<string>"), ",").alias("items")
    return flagged_df.select(
        "doc_id", "contaminated", size("item_ids").alias("n_items"), items, "min_edits"
    )


def toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic. The fifth flagged `held_out` is not trained on."""
    docs = read_table(spark, folder, "documents")
    is_holdout = _in_fold(0, folds=5)
    train_labels = (
        read_table(spark, folder, "labels")
        .filter(~is_holdout)
        .withColumn("label", col("toxic"))
    )
    return _select_predictions(
        score_toxicity(docs, fit_toxicity_model(docs, train_labels)), is_holdout
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups_df = group_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "is_representative",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller id, and summarize each document."""
    normalized_text = trim(
        regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(1, folds=3)


def _select_predictions(scored_df: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )

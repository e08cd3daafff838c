"""Document table conventions and helpers for attaching operator results.

A document is a row with an integer `doc_id` and a `text`. Both are nullable and duplicate rows are allowed.
Operators preserve all input rows and columns; a result column overwrites an input column of the same name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from stocklens.sources.workspace import materialize

# Composite key that identifies documents even with null or non-unique IDs. Exact duplicates share a key and results.
DOCUMENT_KEY = ["doc", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_as_valid_utf8() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def nulls_last(id_col: str) -> Column:
    """Return a sort key that orders null IDs last."""
    return coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))


def document_key() -> list[Column]:
    return [
        nulls_last("doc_id").alias("doc"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def with_struct_fields(
    df: DataFrame, result: Column, transform: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Flatten the struct `result`, or `transform(result)` if a transform is given, into top-level columns."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, result)
    if transform:
        df = df.withColumn(temp_col, transform(col(temp_col)))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame, findings_df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings_df` on the document key and add the fields of `transform(found)` as columns.

    `findings_df` must have a `found` column and at most one row per document key.
    """
    *key_cols, found_col = (_temp_column_name() for _ in range(len(DOCUMENT_KEY) + 1))
    keyed_df = docs.withColumns(dict(zip(key_cols, document_key())))
    joined_df = join_by_document(
        keyed_df,
        findings_df.select(*DOCUMENT_KEY, "found").toDF(*key_cols, found_col),
        "left",
        key_cols,
    )
    return with_struct_fields(joined_df, transform(col(found_col))).drop(
        *key_cols, found_col
    )


def join_by_document(
    docs: DataFrame,
    metadata_df: DataFrame,
    how: str,
    key_cols: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Join documents to a narrow table with at most one row per document.

    That table grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the texts, which would spill to disk.
    """
    return docs.join(metadata_df.hint("shuffle_hash"), list(key_cols), how)


def stored(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write `df` to an intermediate table with `materialize` and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, scratch_dir)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete the shuffle files of each write as soon as it completes.

    Text shuffles are as large as the corpus, and Spark would otherwise retain them until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _temp_column_name() -> str:
    return f"working_{uuid.uuid4().int}"

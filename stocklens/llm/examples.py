"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

# Maximum number of labels to sample. At 12 bytes each they can be broadcast, which avoids shuffling the texts.
MAX_EXAMPLES = 50_000


def sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a hash-based sample of at most `max_examples` labelled IDs.

    `labels_df` has the columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are
    null IDs and IDs with conflicting labels.
    """
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sample_df = label_range_df.filter("label = highest").select(
        "doc_id", col("label").cast("int")
    )
    sample_df = sample_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")

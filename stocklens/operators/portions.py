"""Size partitions by row count, so that larger inputs produce more tasks instead of larger ones.

Spark sizes tasks by compressed bytes. Narrow rows compress so well that a task can receive millions,
all of which a sort or high-cardinality aggregation must buffer. Adaptive query execution (AQE)
does not override an explicit partition count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, pmod, row_number, xxhash64

# Session config key and default for the target number of rows that one task sorts or aggregates.
ROWS_PER_PARTITION_CONF = "spark.stocklens.rowsPerPortion"
DEFAULT_ROWS_PER_PARTITION = 500_000
# Number of hash buckets used to detect hot keys.
_BUCKETS = 4096


def get_rows_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_PARTITION_CONF, str(DEFAULT_ROWS_PER_PARTITION)))


def partitions_for_row_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows, at least one per core."""
    return max(
        math.ceil(row_count / get_rows_per_partition(spark)),
        spark.sparkContext.defaultParallelism,
    )


def compute_partition_count(df: DataFrame) -> int:
    """Return the number of partitions needed for `df`, at least one per core. Triggers a count action."""
    return partitions_for_row_count(df.sparkSession, df.count())


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` into `compute_partition_count` partitions.

    Aggregations and windows whose keys include `key_cols` need no further shuffle.
    """
    return df.repartition(compute_partition_count(df), *key_cols)


def prepare_for_shuffle(df: DataFrame, portions: int) -> DataFrame:
    """Spread rows across enough tasks to limit per-task memory in a shuffle to `portions` partitions.

    By default, a map task streams its output to at most 200 partitions (the bypass merge threshold).
    Above that it buffers its entire input, which can be tens of millions of rows in a scan. In that
    case the data is first shuffled into 200 partitions, unless it already has at least that many.
    """
    bypass_threshold = int(
        df.sparkSession.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    if portions <= bypass_threshold or df.rdd.getNumPartitions() >= bypass_threshold:
        return df
    # Dropping a column between this shuffle and the next stops Spark from collapsing them into one.
    partition_id = pmod(xxhash64(*df.columns), lit(bypass_threshold)).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(bypass_threshold, "_task")
        .drop("_task")
    )


def profile_key_skew(
    df: DataFrame, *key_cols: str, portions: int | None = None
) -> tuple[int, Column]:
    """Return the row count and a predicate matching potential hot keys, using a single scan.

    A hash bucket is hot if it exceeds the average by more than a tenth of a partition. Partition size
    is the row count divided by `portions` if given, or the configured size otherwise. The predicate
    is never null and is the same for all rows of a key. With no hot buckets it is a false literal,
    so Spark prunes the hot-key branch of the plan.
    """
    bucket = pmod(xxhash64(*key_cols), lit(_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    rows_per_partition = (
        row_count / portions if portions else get_rows_per_partition(df.sparkSession)
    )
    skew_threshold = row_count / _BUCKETS + rows_per_partition / 10
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    return row_count, bucket.isin(hot_buckets) if hot_buckets else lit(False)


def preaggregate_hot_rows(df: DataFrame) -> DataFrame:
    """Pre-aggregate heavily duplicated rows, adding a `copies` count for the caller to sum.

    Potentially hot rows are combined map-side so their duplicates never land in a single task. Other
    rows pass through with a count of 1, since aggregating them would buffer a task's entire input.
    """
    _, is_hot = profile_key_skew(df, *df.columns)
    return (
        df.filter(~is_hot)
        .withColumn("copies", lit(1))
        .unionByName(_count_copies(df.filter(is_hot)))
    )


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Set `is_repeat` on all but one of each set of identical rows, and add a `copies` weight to each row.

    Nulls compare equal. Grouping by all columns would buffer nearly all of a task's input, so rows
    are sorted in partitions sized by row count instead. Map-side aggregation is used only for
    heavily duplicated rows, or when the whole table fits in one partition.
    """
    row_count, is_hot = profile_key_skew(df, *df.columns)
    if row_count <= get_rows_per_partition(df.sparkSession):
        return _count_copies(df).withColumn("is_repeat", lit(False))
    num_partitions = partitions_for_row_count(df.sparkSession, row_count)
    duplicate_window = Window.partitionBy(*df.columns).orderBy(df.columns[0])
    return (
        prepare_for_shuffle(df.filter(~is_hot), num_partitions)
        .repartition(num_partitions, *df.columns)
        .withColumns(
            {"copies": lit(1), "is_repeat": row_number().over(duplicate_window) > 1}
        )
        .unionByName(
            _count_copies(df.filter(is_hot)).withColumn("is_repeat", lit(False))
        )
    )


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))

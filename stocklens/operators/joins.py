"""Join helpers that scale to large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from stocklens.functions.quantities import coalesce_zero
from stocklens.operators.measures import (
    PartialMeasures,
    drop_nulls,
    aggregate_by_key,
    union_by_name,
)
from stocklens.sources.workspace import materialize

# Maximum number of rows that a single task should produce for one key.
ROWS_PER_TASK = 50_000
# Rows with up to this many copies are replicated without a shuffle.
_MAX_INLINE_COPIES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size for the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize an aggregate to get accurate size statistics, unless it can already be broadcast.

    Spark otherwise estimates an aggregate to be as large as its input.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner", "left_semi"] = "left",
) -> DataFrame:
    """Join to a lookup table with one row, or a bounded number of rows, per key. Null keys never match.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled in a way
    that lets adaptive query execution (AQE) split skewed partitions. The result is the same either way.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    if how != "left":
        df = drop_nulls(df, *on)
    # AQE cannot split a skewed join that reuses an aggregate's partitioning. A null-safe condition
    # forces a separate shuffle, and is equivalent here because the lookup side has no null keys.
    return null_safe_join(df, drop_nulls(lookup_df, *on), on, how)


def find_unmatched(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Return the rows of an aggregated DataFrame that have no match in the lookup table.

    Spark may push an anti join below the aggregate, where it shuffles and sorts every input row
    and sends a hot key to a single task. An outer join is used because it is not pushed down.
    """
    joined_df = lookup_join(df, lookup_df.select(on, lit(True).alias("_matched")), on)
    return joined_df.filter(col("_matched").isNull()).drop("_matched")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: Literal["left", "inner", "left_semi"] = "left",
    counts: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys, including null, instead of relying on AQE.

    If the lookup table cannot be broadcast, each hot key's rows are salted by row hash and its
    lookup entry is replicated for every salt value. Detecting hot keys takes an extra scan, unless
    `counts` provides approximate row counts per key. Inaccurate counts never change the result.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, on, how)
    num_partitions = _get_shuffle_partitions(df)
    counts = df.groupBy(on).count() if counts is None else counts.toDF(on, "count")
    # Keys outside the top `num_partitions` are smaller than an average partition. The limit also bounds the broadcast.
    top_keys = (
        counts.filter(col("count") > rows_per_task)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    required_salts = least(ceil(col("count") / rows_per_task), lit(num_partitions))
    hot_keys = materialize(top_keys.select(on, required_salts.alias("_shares")))
    if hot_keys.isEmpty():
        return lookup_join(df, lookup_df, on, how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side_df, broadcast(hot_keys), [on], "left")
            .withColumn("_share", salt)
            .drop("_shares")
        )

    num_salts = coalesce("_shares", lit(1))
    salted_df = with_salt(df, pmod(xxhash64("*"), num_salts))
    replicated_df = with_salt(
        drop_nulls(lookup_df, on), explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [on, "_share"], how).drop("_share")


def lookup_join_measures(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    grain: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> PartialMeasures:
    """Replace the join key `on` with the lookup table's other columns.

    All columns of `df` other than `on` and `grain` must be measures. If the lookup table cannot be
    broadcast, batch input is pre-aggregated so that hot keys shuffle few rows.
    """
    if not fits_broadcast(lookup_df) and not df.isStreaming:
        df = aggregate_by_key(df, key=[on, *grain])
    return PartialMeasures(lookup_join(df, lookup_df, on, how).drop(on))


def skewed_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join to a table that may have any number of rows per key.

    AQE never splits the right side of a left join, so right-side keys are counted first and hot
    keys are salted in proportion to their row counts.
    """
    on = list(on)
    # Duplicates compress so well that size in bytes is a poor proxy for row count.
    if fits_broadcast(right_df) and right_df.count() <= rows_per_task:
        return left_df.join(broadcast(right_df), on, "left")
    salt_counts = (
        drop_nulls(right_df, *on)
        .groupBy(*on)
        .agg(ceil(F.count("*") / rows_per_task).alias("shares"))
    )
    hot_keys = materialize(salt_counts.filter(col("shares") > 1))
    if hot_keys.isEmpty():
        return left_df.join(right_df, on, "left")

    # Exact duplicates hash to the same value, so salt by row position instead. Materialize the
    # result so that a task retry cannot assign different salts.
    salt = coalesce_zero(pmod(monotonically_increasing_id(), col("shares")))
    salted_df = materialize(
        lookup_join(right_df, hot_keys, on).withColumn("share", salt).drop("shares")
    )
    assigned_salts = with_size_stats(
        lookup_join(salted_df, hot_keys, on, "left_semi")
        .select(*on, "share")
        .distinct()
    )
    replicated_df = lookup_join(left_df, assigned_salts, on).withColumn(
        "share", coalesce_zero("share")
    )
    return (
        repartition_for_compute(replicated_df, *on, "share")
        .join(salted_df, [*on, "share"], "left")
        .drop("share")
    )


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, spreading larger counts across tasks."""
    count = col(count_col)
    inline_df = df.filter(count.between(1, _MAX_INLINE_COPIES)).withColumn(
        "copies", count
    )
    batches = df.filter(count > _MAX_INLINE_COPIES).withColumn(
        "first_copy", explode(sequence(lit(0), count - 1, lit(rows_per_task)))
    )
    distributed_df = repartition_for_compute(batches, *batches.columns).withColumn(
        "copies", least(count - col("first_copy"), lit(rows_per_task))
    )
    return (
        union_by_name(inline_df, distributed_df)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*df.columns)
    )


def repartition_for_compute(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    return df.repartition(_get_shuffle_partitions(df), *key_cols)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, so null keys match each other."""
    aliases = {name: f"other_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

"""Row numbers, running totals and exact quantiles over groups of any size.

A window function sends each group to a single task, which does not scale to a branch or the whole
catalogue. Instead, rows are range-partitioned by the sort key and each partition is counted
independently. A summary with one row per group and partition then provides the offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from stocklens.functions.quantities import coalesce_zero
from stocklens.operators.joins import lookup_join, with_size_stats
from stocklens.sources.workspace import materialize


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    within: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers 1..n, either globally or per value of the non-null column `within`."""
    partitioned_df = _assign_slices(df, order_by, within)
    partition_stats = partitioned_df.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.min("_position").alias("first_position")
    )
    offset = _sum_preceding_slices("size") - col("first_position") + 1
    offsets = with_size_stats(
        partition_stats.select("_group", "_slice", offset.alias("_shift"))
    )
    return lookup_join(partitioned_df, offsets, ["_group", "_slice"]).select(
        *df.columns, (col("_position") + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame, value_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add `rank`, the inclusive `running_total` of `value_col`, and its `grand_total`."""
    partitioned_df = _assign_slices(df, order_by, within=None)
    partition_stats = partitioned_df.groupBy("_group", "_slice").agg(
        count("*").alias("size"), F.sum(value_col).alias("subtotal")
    )
    offsets = partition_stats.select(
        "_slice",
        _sum_preceding_slices("size").alias("_rows_before"),
        _sum_preceding_slices("subtotal").alias("_total_before"),
        F.sum("subtotal").over(Window.partitionBy("_group")).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(partitioned_df, with_size_stats(offsets), "_slice").select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("rank"),
        (col("_total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def quantiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles per group from a frequency table with one `count` per group and value.

    Uses the nearest-rank method: quantile q of n values is at ascending position ceil(q * n). The cost
    per group depends only on its number of distinct values, which suits whole days and hours.
    `extra_aggs` are additional aggregates over the same rows.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = counts.withColumns(
        {
            "_reached": F.sum("count").over(group_window.orderBy(value_col)),
            "_size": F.sum("count").over(group_window),
        }
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_rank = (
            col("_reached") * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return cumulative_counts.groupBy(*group_cols).agg(
        *(
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
        *extra_aggs,
    )


def _assign_slices(
    df: DataFrame, order_by: Sequence[Column], within: str | None
) -> DataFrame:
    """Range-partition and sort, adding `_group`, `_slice` (partition ID) and `_position` (consecutive per partition)."""
    # Break ties by input partition, so that many rows with the same sort key can span several partitions.
    sort_key = [*([within] if within else []), *order_by, "_input_partition"]
    # Range boundaries are sampled and can differ between runs, so materialize to keep them stable.
    return materialize(
        df.withColumn("_input_partition", spark_partition_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .select(
            *df.columns,
            (col(within) if within else lit("all")).alias("_group"),
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_position"),
        )
    )


def _sum_preceding_slices(subtotal_col: str) -> Column:
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(subtotal_col).over(preceding_window))

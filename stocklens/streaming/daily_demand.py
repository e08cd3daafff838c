"""Streaming daily sales per branch, with redelivered invoice lines deduplicated.

A duplicate may arrive arbitrarily late, so no watermark can bound the deduplication state.
Instead of one state entry per line, a bitmap table stores one bit per `line_id`, 64 per row.
Loaders assign increasing ids, so a batch scans only a few narrow ranges of that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, count, count_if, expr, shiftright

from stocklens.functions.dates import cast_to_date
from stocklens.functions.quantities import coalesce_zero, cast_decimals_to_double
from stocklens.operators.measures import drop_nulls, union_by_name
from stocklens.operators.portions import compute_partition_count, preaggregate_hot_rows
from stocklens.operators.sales import sold_and_returned
from stocklens.sources.extract import Source
from stocklens.sources.workspace import cached
from stocklens.streaming.runner import (
    FILES_PER_BATCH,
    StreamRun,
    merge_into,
    build_range_filter,
)

DAY_KEY = ("branch_code", "invoice_date")


def stream_daily_demand(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily line counts, sales and returns per branch. Late lines update past days."""
    run = StreamRun(spark, source, target, files_per_batch, interval)
    feed = drop_nulls(run.feed("invoice_lines"), "invoice_date").select(
        "line_id",
        shiftright("line_id", 6).alias("block"),
        *DAY_KEY,
        "quantity_invoiced",
        (cast_to_date("loaded_at") > col("invoice_date")).alias("late"),
    )
    daily_table = run.table("days", DAY_KEY, _aggregate_daily_totals(feed).schema)
    bitmap_table = run.table(
        "seen_lines", ["block"], feed.select("block", _line_bit().alias("seen")).schema
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_deduplicate_lines(batch)) as lines, cached(
            _merge_bitmaps(lines.withColumn("seen", _line_bit()))
        ) as batch_bitmaps:
            stored_bitmaps = bitmap_table.read(
                build_range_filter(batch_bitmaps, "block"),
                among=batch_bitmaps.select("block"),
            )
            # Commit the daily totals first, with the batch id. If the run stops before the bitmaps
            # are updated, that id prevents the replayed batch from being counted twice.
            if daily_table.notes.get("batch") != batch_id:
                new_lines = lines.join(stored_bitmaps, "block", "left").filter(
                    coalesce_zero("seen").bitwiseAND(_line_bit()) == 0
                )
                merge_into(
                    daily_table, _aggregate_daily_totals(new_lines), {"batch": batch_id}
                )
            bitmap_table.upsert(
                _merge_bitmaps(union_by_name(stored_bitmaps, batch_bitmaps))
            )

    run.process(feed, apply_batch)
    return cast_decimals_to_double(daily_table.read())


def _deduplicate_lines(batch: DataFrame) -> DataFrame:
    """Return the batch's distinct lines, partitioned by block."""
    return (
        preaggregate_hot_rows(batch)
        .drop("copies")
        .repartition(compute_partition_count(batch), "block")
        .distinct()
    )


def _line_bit() -> Column:
    return expr("shiftleft(1L, int(line_id & 63))")


def _merge_bitmaps(df: DataFrame) -> DataFrame:
    return df.groupBy("block").agg(bit_or("seen").alias("seen"))


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DAY_KEY).agg(
        count("*").alias("line_count"),
        *sold_and_returned(),
        count_if("late").alias("late_lines"),
    )

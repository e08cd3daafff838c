"""Streaming tables built from system b's stock movements feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from stocklens.config import KEY
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators.measures import drop_nulls, aggregate_by_key
from stocklens.operators.recency import move_dates
from stocklens.sources.extract import Source
from stocklens.sources.tables import TOMBSTONE_COLUMN
from stocklens.streaming.runner import FILES_PER_BATCH, StreamRun, merge_into


def stream_last_movement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest receipt and shipment dates per product and branch.

    The output table is the only state needed, because taking the maximum date is idempotent.
    """
    run = StreamRun(spark, source, target, files_per_batch, interval)
    feed = run.feed("stock_moves")

    def get_latest_dates(moves: DataFrame) -> DataFrame:
        return aggregate_by_key(
            move_dates(
                run.inputs.replacing(stock_moves=moves), "move_receipt", "move_shipment"
            )
        ).select(
            *KEY,
            col("move_receipt").alias("last_po_date"),
            col("move_shipment").alias("last_so_date"),
        )

    last_movements = run.table("last_movements", KEY, get_latest_dates(feed).schema)
    run.process(
        feed, lambda batch, _: merge_into(last_movements, get_latest_dates(batch))
    )
    return last_movements.read()


def stream_location_balance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the stock balance per product and location. A balance that reaches 0 is deleted."""
    run = StreamRun(spark, source, target, files_per_batch, interval)
    moves = drop_nulls(
        run.feed("stock_moves"),
        "product_id",
        "location_id",
        "location_dest_id",
        "quantity",
    )

    def build_posting(location_col: str, delta: Column) -> Column:
        return struct(col(location_col).alias("location_id"), delta.alias("balance"))

    postings = array(
        build_posting("location_dest_id", col("quantity")),
        build_posting("location_id", -col("quantity")),
    )
    key = ("product_id", "location_id")
    balances = aggregate_by_key(
        moves.filter(col("move_state") == "done").select(
            "product_id", inline(postings)
        ),
        key=key,
    )
    return cast_decimals_to_double(
        run.maintain(
            "balances", key, balances.withColumn(TOMBSTONE_COLUMN, col("balance") == 0)
        )
    )

"""Match goods receipts to the nearest previous and next sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklens.config import KEY
from stocklens.functions.dates import cast_to_date, days_between
from stocklens.operators.codes import SYSTEM_B, branch_codes
from stocklens.operators.joins import lookup_join
from stocklens.operators.ledger import completed_moves, with_product_code
from stocklens.operators.measures import drop_null_keys
from stocklens.operators.sales import filter_sale_lines
from stocklens.operators.timeline import with_nearest_event_days
from stocklens.sources.extract import Source, open_extract


def receipt_to_first_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Return each goods receipt with its key's previous and next sale dates and the days until the next sale."""
    tables = open_extract(spark, source)
    moves = completed_moves(tables).filter(
        col("location_id") == tables.conventions.supplier_location
    )
    receipts = with_product_code(tables, moves).select(
        "move_id",
        "product_code",
        col("to_branch").alias("branch_code"),
        cast_to_date("move_date").alias("receipt_date"),
    )
    # Sales at branches outside system B cannot match a receipt, so filter them out before the shuffle.
    sales = lookup_join(
        filter_sale_lines(tables["invoice_lines"]),
        branch_codes(tables, SYSTEM_B),
        "branch_code",
        "left_semi",
    )
    return (
        with_nearest_event_days(
            drop_null_keys(receipts), "receipt_date", sales, "invoice_date", KEY
        )
        .withColumnsRenamed(
            {
                "previous_event_day": "previous_sale_date",
                "next_event_day": "next_sale_date",
            }
        )
        .withColumn("wait_days", days_between("receipt_date", "next_sale_date"))
    )

"""The report's last movement dates per source, and the indicators derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklens.config import KEY
from stocklens.functions import indicators
from stocklens.functions.dates import days_between
from stocklens.operators import recency
from stocklens.operators.measures import drop_null_keys, aggregate_by_key
from stocklens.sources.extract import Extract, Source, open_extract


def last_receipt_from_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return system A's latest goods receipt per product and branch, in local time; null if never received."""
    receipts = aggregate_by_key(recency.order_receipts(open_extract(spark, source)))
    return receipts.select(*KEY, col("order_receipt").alias("last_po_date"))


def last_receipt_from_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of the latest stock move from a supplier per product and branch in system B."""
    receipts = aggregate_by_key(
        recency.move_dates(open_extract(spark, source), "move_receipt")
    )
    return receipts.select(*KEY, col("move_receipt").alias("last_po_date"))


def last_purchase_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest goods receipt date per product and branch across both systems.

    The date is null for a key ordered but never received in system A, even if system B has a receipt.
    """
    tables = open_extract(spark, source)
    receipts = aggregate_by_key(
        recency.order_receipts(tables), recency.move_dates(tables, "move_receipt")
    )
    return receipts.select(*KEY, recency.last_purchase().alias("last_po_date"))


def last_sale_from_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest invoice date per product and branch over the full history."""
    invoiced = aggregate_by_key(
        recency.invoice_dates(open_extract(spark, source)["invoice_lines"])
    )
    return invoiced.select(*KEY, col("invoice_date").alias("last_so_date"))


def last_sale_from_moves(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date of the latest stock move to a buyer per product and branch in system B."""
    shipments = aggregate_by_key(
        recency.move_dates(open_extract(spark, source), "move_shipment")
    )
    return shipments.select(*KEY, col("move_shipment").alias("last_so_date"))


def last_sale_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest sale date per product and branch across invoices and shipments.

    The date is null for a key whose invoices all have null dates, even if it has shipments.
    """
    tables = open_extract(spark, source)
    sales = aggregate_by_key(
        recency.invoice_dates(tables["invoice_lines"]),
        recency.move_dates(tables, "move_shipment"),
    )
    return sales.select(*KEY, recency.last_sale().alias("last_so_date"))


def transfer_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Return every transfer line keyed by destination branch, with its ETA and effective arrival date."""
    return recency.transfer_arrivals(open_extract(spark, source))


def last_transfer_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest inbound transfer date per product and branch, both as reported and by actual arrival."""
    return aggregate_by_key(recency.transfer_dates(open_extract(spark, source)))


def lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the gap between last receipt and last sale, as the report's day-of-month values and as elapsed days."""
    return _get_last_activity_dates(open_extract(spark, source)).withColumns(
        {
            **indicators.lead_times("last_po_date", "last_so_date"),
            "elapsed_days": days_between("last_so_date", "last_po_date"),
        }
    )


def stock_condition(spark: SparkSession, source: Source) -> DataFrame:
    """Classify stock as old or replenished since its last sale, using actual transfer arrivals."""
    condition = indicators.stock_condition(
        "last_po_date", "last_so_date", "last_arrived_date"
    )
    return _get_last_activity_dates(
        open_extract(spark, source), with_transfers=True
    ).withColumn("stock_condition", condition)


def _get_last_activity_dates(
    tables: Extract, with_transfers: bool = False
) -> DataFrame:
    invoiced = aggregate_by_key(recency.invoice_dates(tables["invoice_lines"]))
    movements = [
        recency.order_receipts(tables),
        recency.move_dates(tables, "move_receipt", "move_shipment"),
    ]
    date_columns = [
        recency.last_purchase().alias("last_po_date"),
        recency.last_sale().alias("last_so_date"),
    ]
    if with_transfers:
        movements.append(recency.transfer_dates(tables))
        date_columns.append(col("last_arrived_date"))
    return drop_null_keys(
        aggregate_by_key(invoiced, aggregate_by_key(*movements))
    ).select(*KEY, *date_columns)

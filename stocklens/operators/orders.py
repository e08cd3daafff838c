"""Purchase and transfer orders from system A, and the warehouse documents that record their receipt."""

from __future__ import annotations

import operator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from stocklens.functions.dates import days_between, seconds_between
from stocklens.functions.quantities import coalesce_zero
from stocklens.operators.codes import CODE_TABLES, SYSTEM_A, branch_codes, product_codes
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls
from stocklens.operators.ranking import quantiles_from_counts
from stocklens.operators.timeline import with_nearest_event_days
from stocklens.sources.extract import Extract

ORDER_TABLES = ("order_headers", "order_lines", *CODE_TABLES)

PURCHASE = "purchase"
TRANSFER = "transfer"
LANE_KEY = ("from_branch", "to_branch")

# Statuses of transfers that have reached their destination, and of orders that are still open.
ARRIVED_STATUSES = ("received", "done")
OPEN_STATUS_BY_TYPE = {PURCHASE: "purchase", TRANSFER: "shipped"}


def headers(tables: Extract, order_type: str) -> DataFrame:
    return (
        tables["order_headers"]
        .filter(col("order_type") == order_type)
        .drop("order_type")
    )


def lines(tables: Extract, order_type: str) -> DataFrame:
    return (
        tables["order_lines"].filter(col("order_type") == order_type).drop("order_type")
    )


def open_order_lines(tables: Extract, *order_types: str) -> DataFrame:
    """Return the lines of confirmed purchases or shipped transfers, with their `eta` and destination key."""
    tables.open(*ORDER_TABLES)
    is_open = reduce(
        operator.or_,
        (
            (col("order_type") == kind)
            & (col("order_status") == OPEN_STATUS_BY_TYPE[kind])
            for kind in order_types
        ),
    )
    order_key = ["order_type", "order_id"]
    open_headers = (
        tables["order_headers"]
        .filter(is_open)
        .select(*order_key, "destination_branch_id", "eta")
    )
    open_lines = lookup_join(
        tables["order_lines"].filter(col("order_type").isin(*order_types)),
        open_headers,
        order_key,
        "inner",
    )
    receiving_branch = when(col("order_type") == PURCHASE, col("branch_id")).otherwise(
        col("destination_branch_id")
    )
    open_lines = lookup_join(
        open_lines.withColumn("branch_id", receiving_branch),
        branch_codes(tables, SYSTEM_A),
        "branch_id",
    )
    return lookup_join(open_lines, product_codes(tables, SYSTEM_A), "product_id")


def open_quantity() -> Column:
    """Return the outstanding quantity of an order line, which is negative if more was received than ordered."""
    return coalesce_zero("ordered_quantity") - coalesce_zero("received_quantity")


def completed_pickings(tables: Extract) -> DataFrame:
    """Return completed warehouse documents, with their origin as `order_name`."""
    pickings = tables["stock_pickings"].filter(col("picking_state") == "done")
    return pickings.select(col("origin").alias("order_name"), "date_done")


def with_first_receipt(purchases: DataFrame, pickings: DataFrame) -> DataFrame:
    """Add `planned_days` (order date to ETA) and `actual_days` (order date to first subsequent receipt)."""
    receipts = with_nearest_event_days(
        purchases, "ordered_at", pickings, "date_done", ["order_name"]
    )
    return receipts.select(
        *purchases.columns,
        days_between("ordered_at", "eta").alias("planned_days"),
        days_between("ordered_at", "next_event_day").alias("actual_days"),
    )


def median_lead_days(purchases: DataFrame) -> DataFrame:
    """Compute `median_days` and the number of `deliveries` per supplier from `with_first_receipt` output."""
    counts = (
        drop_nulls(purchases, "supplier_id", "actual_days")
        .groupBy("supplier_id", "actual_days")
        .count()
    )
    deliveries = F.sum("count").alias("deliveries")
    return quantiles_from_counts(
        counts,
        ["supplier_id"],
        "actual_days",
        {"median_days": Fraction(1, 2)},
        deliveries,
    )


def arrived_transfers(tables: Extract) -> DataFrame:
    """Return arrived transfer headers with `from_branch` and `to_branch`, excluding same-branch transfers."""
    transfers = headers(tables, TRANSFER).filter(
        col("order_status").isin(*ARRIVED_STATUSES)
    )
    for id_col, code_col in (
        ("source_branch_id", "from_branch"),
        ("destination_branch_id", "to_branch"),
    ):
        transfers = lookup_join(
            transfers, branch_codes(tables, SYSTEM_A, id_col, code_col), id_col, "inner"
        )
    return transfers.filter(col("from_branch") != col("to_branch"))


def transfer_lanes(tables: Extract) -> DataFrame:
    """Compute the median lead time of arrived transfers, in whole `hours`, per `from_branch` and `to_branch`."""
    hours = (
        ceil(seconds_between("ordered_at", "eta") / 3600).cast("long").alias("hours")
    )
    counts = (
        arrived_transfers(tables)
        .filter(col("eta") > col("ordered_at"))
        .groupBy(*LANE_KEY, hours)
        .count()
    )
    return quantiles_from_counts(counts, LANE_KEY, "hours", {"hours": Fraction(1, 2)})

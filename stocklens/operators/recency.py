"""Latest receipt, sale and transfer dates per product and branch.

Each source yields rows for `aggregate_by_key` with a date and a presence flag. The flag distinguishes
a key that has only null dates from one missing from the source, because the two merge differently.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from stocklens.config import KEY
from stocklens.functions.dates import cast_to_date
from stocklens.operators import codes, orders
from stocklens.operators.codes import SYSTEM_A, SYSTEM_B
from stocklens.operators.joins import (
    lookup_join,
    lookup_join_measures,
    salted_lookup_join,
)
from stocklens.operators.ledger import MOVE_TABLES
from stocklens.operators.measures import PartialMeasures, drop_nulls
from stocklens.sources.extract import Extract


def order_receipts(tables: Extract) -> PartialMeasures:
    """Return `order_receipt`, the local time of the latest receipt of merchandise purchased in system A.

    Pickings reference an order rather than a line, so all products in an order share its receipts.
    """
    tables.open("stock_pickings", *orders.ORDER_TABLES)
    tz_offset = make_dt_interval(hours=lit(tables.conventions.receipt_shift_hours))
    latest_receipt = (F.max("date_done") + tz_offset).alias("order_receipt")
    receipts_by_name = (
        orders.completed_pickings(tables).groupBy("order_name").agg(latest_receipt)
    )
    receipts_by_order = lookup_join(
        orders.headers(tables, orders.PURCHASE), receipts_by_name, "order_name", "inner"
    )

    branches = drop_nulls(codes.branch_codes(tables, SYSTEM_A), "branch_code")
    lines = lookup_join(
        orders.lines(tables, orders.PURCHASE), branches, "branch_id", "inner"
    )
    lines = lookup_join(
        lines, receipts_by_order.select("order_id", "order_receipt"), "order_id"
    ).select(
        "product_id",
        "branch_code",
        "order_receipt",
        lit(True).alias("has_order_receipt"),
    )
    return _join_merchandise_codes(tables, SYSTEM_A, lines)


def move_dates(tables: Extract, *kinds: str) -> PartialMeasures:
    """Return `move_receipt` and/or `move_shipment` dates for system B merchandise moves in any state.

    A move from the supplier location is a receipt at the destination branch, and a move to the buyer
    location is a shipment at the source branch. A direct delivery is both. Moves are scanned once.
    """
    tables.open(*MOVE_TABLES)
    source = col("location_id")
    destination = col("location_dest_id")
    event_rules = {
        "move_receipt": (source == tables.conventions.supplier_location, destination),
        "move_shipment": (destination == tables.conventions.buyer_location, source),
    }

    def build_event(kind: str) -> Column:
        condition, location = event_rules[kind]
        return when(
            condition, struct(lit(kind).alias("kind"), location.alias("location_id"))
        )

    moves = tables["stock_moves"].filter(
        reduce(operator.or_, (event_rules[kind][0] for kind in kinds))
    )
    events = drop_nulls(
        moves.select(
            "product_id", "move_date", inline(array(*map(build_event, kinds)))
        ),
        "kind",
    )
    event_dates = lookup_join(
        events, codes.location_branches(tables, SYSTEM_B), "location_id"
    ).select(
        "product_id",
        "branch_code",
        *(when(col("kind") == kind, col("move_date")).alias(kind) for kind in kinds),
        *((col("kind") == kind).alias(f"has_{kind}") for kind in kinds),
    )
    return _join_merchandise_codes(tables, SYSTEM_B, event_dates)


def invoice_dates(invoices: DataFrame) -> DataFrame:
    """Return the `invoice_date` of every line for all products, including returns and future dates."""
    return invoices.select(*KEY, "invoice_date", lit(True).alias("has_invoice_date"))


def transfer_arrivals(tables: Extract) -> DataFrame:
    """Return transfer lines keyed by destination. `last_to_date` is the ETA if the status is null or indicates arrival."""
    tables.open(*orders.ORDER_TABLES)
    destinations = codes.branch_codes(tables, SYSTEM_A, "destination_branch_id")
    transfers = lookup_join(
        orders.headers(tables, orders.TRANSFER), destinations, "destination_branch_id"
    )
    transfers = transfers.select("order_id", "branch_code", "eta", "order_status")
    lines = lookup_join(orders.lines(tables, orders.TRANSFER), transfers, "order_id")
    status = col("order_status")
    return salted_lookup_join(
        lines, codes.product_codes(tables, SYSTEM_A), "product_id"
    ).select(
        "order_line_id",
        *KEY,
        col("eta").alias("last_to_date_origin"),
        status.alias("transfer_status"),
        when(status.isNull() | status.isin(*orders.ARRIVED_STATUSES), col("eta")).alias(
            "last_to_date"
        ),
    )


def transfer_dates(tables: Extract) -> DataFrame:
    """Return `last_to_date` for in-transit transfers (always null) and `last_arrived_date` for arrived ones."""
    is_in_transit = (
        col("transfer_status") == orders.OPEN_STATUS_BY_TYPE[orders.TRANSFER]
    )
    has_arrived = col("transfer_status").isin(*orders.ARRIVED_STATUSES)
    return (
        transfer_arrivals(tables)
        .filter(is_in_transit | has_arrived)
        .select(
            *KEY,
            when(is_in_transit, col("last_to_date")).alias("last_to_date"),
            when(has_arrived, col("last_to_date")).alias("last_arrived_date"),
        )
    )


def last_purchase(ignore_null_dates: bool = False) -> Column:
    """Return a key's latest receipt time across both systems. System A receipts are truncated to the day."""
    return _latest_date(
        {
            "order_receipt": cast_to_date("order_receipt"),
            "move_receipt": col("move_receipt"),
        },
        ignore_null_dates,
    )


def last_sale(ignore_null_dates: bool = False) -> Column:
    """Return a key's latest invoice or shipment date."""
    return _latest_date(
        {"invoice_date": col("invoice_date"), "move_shipment": col("move_shipment")},
        ignore_null_dates,
    )


def _latest_date(dates: dict[str, Column], ignore_null_dates: bool) -> Column:
    """Return the latest date across sources.

    Unless `ignore_null_dates` is set, the result is null if any source has the key but no date for it.
    """
    latest = greatest(*(value.cast("timestamp_ntz") for value in dates.values()))
    if ignore_null_dates:
        return latest
    has_null_date = reduce(
        operator.or_,
        (col(f"has_{source}") & value.isNull() for source, value in dates.items()),
    )
    return when(has_null_date, None).otherwise(latest)


def _join_merchandise_codes(
    tables: Extract, erp: str, df: DataFrame
) -> PartialMeasures:
    return lookup_join_measures(
        df, codes.merchandise_codes(tables, erp), "product_id", ["branch_code"], "inner"
    )

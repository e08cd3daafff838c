"""Reconcile quantities across sources that describe the same goods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, trunc, when

from stocklens.config import KEY
from stocklens.functions.locations import is_internal
from stocklens.functions.quantities import (
    coalesce_zero,
    cast_decimals_to_double,
    zero_filled,
)
from stocklens.operators import orders
from stocklens.operators.balances import on_hand_stock, quant_measures
from stocklens.operators.ledger import completed_moves, measures_by_product_code
from stocklens.operators.measures import drop_null_keys, drop_nulls, aggregate_by_key
from stocklens.sources.extract import Source, open_extract


def on_hand_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return product-branch keys where the stock views differ from the quants in internal locations."""
    tables = open_extract(spark, source)
    views = on_hand_stock(tables["stock_balances"]).select(
        *KEY, coalesce_zero("physical_stock").alias("view_quantity")
    )
    quants = quant_measures(
        tables, is_internal(), quant_quantity=coalesce_zero("quantity")
    )
    return _find_mismatches(
        aggregate_by_key(views, quants),
        view_only="view_quantity",
        quants_only="quant_quantity",
    )


def transit_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return product-branch keys where shipped transfers differ from the inbound in-transit stock."""
    tables = open_extract(spark, source)
    shipped = orders.open_order_lines(tables, orders.TRANSFER).select(
        *KEY, coalesce_zero("ordered_quantity").alias("shipped_quantity")
    )
    quants = quant_measures(
        tables, col("is_transit_to"), transit_quantity=coalesce_zero("quantity")
    )
    return _find_mismatches(
        aggregate_by_key(shipped, quants),
        transfers_only="shipped_quantity",
        quants_only="transit_quantity",
    )


def open_purchase_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return product-branch keys where the report's open purchases input differs from the purchase orders."""
    tables = open_extract(spark, source)
    reported = tables["open_purchases"].select(
        *KEY, coalesce_zero("purchase_quantity_po").alias("reported_quantity")
    )
    open_lines = orders.open_order_lines(tables, orders.PURCHASE).filter(
        orders.open_quantity() > 0
    )
    totals = aggregate_by_key(
        reported,
        open_lines.select(*KEY, orders.open_quantity().alias("awaited_quantity")),
    )
    return _find_mismatches(
        totals, reported_only="reported_quantity", orders_only="awaited_quantity"
    )


def invoice_shipment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which system B's invoiced and shipped quantities differ, per product and branch.

    The running difference returns to 0 where only the timing differs.
    """
    tables = open_extract(spark, source)
    month_key = [*KEY, "month_start"]
    invoiced = tables["invoice_lines"].filter(col("data_type") == "erp_b")
    invoiced = invoiced.select(
        *KEY,
        trunc("invoice_date", "month").alias("month_start"),
        col("quantity_invoiced").alias("invoiced_quantity"),
    )

    def build_entry(condition: Column, branch_column: str, quantity: Column) -> Column:
        return when(
            condition,
            struct(
                col(branch_column).alias("branch_code"),
                quantity.alias("shipped_quantity"),
            ),
        )

    is_delivery = col("location_dest_id") == tables.conventions.buyer_location
    is_return = col("location_id") == tables.conventions.buyer_location
    ledger_entries = array(
        build_entry(is_delivery, "from_branch", col("quantity")),
        build_entry(is_return, "to_branch", -col("quantity")),
    )
    moves = completed_moves(tables).filter(is_delivery | is_return)
    shipped = moves.select(
        "product_id",
        trunc("move_date", "month").alias("month_start"),
        inline(ledger_entries),
    )
    shipped = measures_by_product_code(tables, shipped, "branch_code", "month_start")

    monthly_totals = drop_nulls(
        aggregate_by_key(invoiced, shipped, key=month_key), *month_key
    )
    running_window = Window.partitionBy(*KEY).orderBy("month_start")
    return cast_decimals_to_double(
        zero_filled(monthly_totals, "invoiced_quantity", "shipped_quantity")
        .withColumn("difference", col("invoiced_quantity") - col("shipped_quantity"))
        .filter(col("difference") != 0)
        .withColumn("running_difference", F.sum("difference").over(running_window))
    )


def _find_mismatches(totals: DataFrame, **columns_by_label: str) -> DataFrame:
    """Return the non-null keys whose totals differ between two sources.

    `columns_by_label` maps the finding label for keys present in only one source to that source's total column.
    """
    (left_only, left_column), (right_only, right_column) = columns_by_label.items()
    finding = (
        when(col(right_column).isNull(), left_only)
        .when(col(left_column).isNull(), right_only)
        .otherwise("differs")
    )
    compared = drop_null_keys(totals).withColumns(
        {
            "difference": coalesce_zero(left_column) - coalesce_zero(right_column),
            "finding": finding,
        }
    )
    return cast_decimals_to_double(compared.filter(col("difference") != 0))

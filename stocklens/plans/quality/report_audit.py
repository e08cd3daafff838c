"""Audit the inventory report for silently dropped keys, join fan-out and incorrect values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from stocklens.config import KEY
from stocklens.functions import indicators
from stocklens.functions.quantities import (
    coalesce_zero,
    cast_decimals_to_double,
    zero_filled,
)
from stocklens.operators import recency
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls, aggregate_by_key
from stocklens.operators.position import holdings, key_spine
from stocklens.operators.products import categorised_products
from stocklens.sources.extract import Source, open_extract


def report_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """Return product-branch keys that appear in an input but not in the report, with the exclusion reason.

    A key may have no product code, be staged non-merchandise, appear only in movements, or have a
    product that is missing from the product master or has no category. `hidden_physical` is its stock on hand.
    """
    tables = open_extract(spark, source)
    tables.open()
    movements = (
        recency.order_receipts(tables),
        recency.move_dates(tables, "move_receipt", "move_shipment"),
        recency.transfer_arrivals(tables),
    )
    invoice_keys = tables["invoice_lines"].select(*KEY, lit(True).alias("listed"))
    movement_keys = (
        movement.transform(lambda df: df.select(*KEY)) for movement in movements
    )
    keys = aggregate_by_key(holdings(tables), invoice_keys, *movement_keys)

    is_unlisted = ~col("listed").eqNullSafe(True)
    reason = (
        when(col("product_code").isNull(), "no_product_code")
        .when(is_unlisted & col("staged"), "staging_prefix")
        .when(is_unlisted, "movements_only")
        .when(col("master_rows").isNull(), "not_in_master")
        .when(col("master_rows") == 0, "no_category")
    )
    classified = lookup_join(
        keys, _count_categorized_master_rows(tables["product_master"]), "product_code"
    ).select(
        *KEY,
        reason.alias("reason"),
        coalesce_zero("total_physical").alias("hidden_physical"),
    )
    return cast_decimals_to_double(drop_nulls(classified, "reason"))


def report_key_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return keys with multiple report rows, their row counts per input, and the stock a dashboard would double-count."""
    tables = open_extract(spark, source)
    keys = lookup_join(
        key_spine(tables),
        _count_categorized_master_rows(tables["product_master"]),
        "product_code",
        "inner",
    )
    # Rows with a null branch add their key to the report but never match in its joins.
    joined_columns = ("balance_rows", "purchase_rows", "total_physical")
    keys = keys.withColumns(
        {
            name: when(col("branch_code").isNotNull(), col(name))
            for name in joined_columns
        }
    )

    fanout_factor = greatest("purchase_rows", lit(1)) * col("master_rows")
    row_counts = zero_filled(keys, *joined_columns).select(
        *KEY,
        "balance_rows",
        "purchase_rows",
        "master_rows",
        (greatest("balance_rows", lit(1)) * fanout_factor).alias("report_rows"),
        (col("total_physical") * (fanout_factor - 1)).alias("overstated_physical"),
    )
    return cast_decimals_to_double(row_counts.filter(col("report_rows") > 1))


def correction_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the report keys per branch that each correction would change if enabled on its own.

    Use this to assess the impact on dashboards before migrating them to the corrected report. A key counts as
    changed if any of its rows changes or it is dropped from the report. Keys with a null branch can only be dropped.
    """
    tables = open_extract(spark, source)
    tables.open()
    corrected_staging = aggregate_by_key(
        holdings(tables, internal_staging=True)
    ).select(
        *KEY,
        col("listed").alias("still_listed"),
        col("staging_quantity").alias("internal_quantity"),
    )
    invoiced = aggregate_by_key(recency.invoice_dates(tables["invoice_lines"]))
    invoiced = invoiced.withColumns({"listed": lit(True), "still_listed": lit(True)})
    stock_and_movements = aggregate_by_key(
        holdings(tables),
        recency.order_receipts(tables),
        recency.move_dates(tables, "move_receipt", "move_shipment"),
        recency.transfer_dates(tables),
    )
    keys = aggregate_by_key(invoiced, stock_and_movements, corrected_staging).filter(
        "listed"
    )
    keys = lookup_join(
        keys, categorised_products(tables["product_master"]), "product_code", "inner"
    )
    keys = keys.withColumns(
        {"purchased": recency.last_purchase(), "sold": recency.last_sale()}
    )

    def compute_lead_time(elapsed: bool) -> Column:
        return indicators.lead_times("purchased", "sold", elapsed)[
            "lead_time_so_po_in_day"
        ]

    def is_masked_by_null(reported_column: str, corrected_date: Column) -> Column:
        return col(reported_column).isNull() & corrected_date.isNotNull()

    change_conditions = {
        "arrived_transfers": col("last_arrived_date").isNotNull(),
        "elapsed_lead_times": compute_lead_time(elapsed=True)
        != compute_lead_time(elapsed=False),
        "internal_staging": coalesce_zero("staging_quantity")
        != coalesce_zero("internal_quantity"),
        "ignore_null_dates": is_masked_by_null(
            "purchased", recency.last_purchase(ignore_null_dates=True)
        )
        | is_masked_by_null("sold", recency.last_sale(ignore_null_dates=True)),
        "sum_on_hand": col("balance_rows") > 1,
    }
    change_conditions = {
        correction: is_changed & col("branch_code").isNotNull()
        for correction, is_changed in change_conditions.items()
    }
    change_conditions["internal_staging"] |= ~col("still_listed").eqNullSafe(True)
    counts = (
        count_if(is_changed).alias(correction)
        for correction, is_changed in change_conditions.items()
    )
    return keys.groupBy("branch_code").agg(count("*").alias("report_keys"), *counts)


def _count_categorized_master_rows(product_master: DataFrame) -> DataFrame:
    """Count the product master rows with a non-null category for each product."""
    by_product = product_master.groupBy(col("default_code").alias("product_code"))
    return by_product.agg(count("product_category").alias("master_rows"))

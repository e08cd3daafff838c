"""The stock position: quantities, sales rates and latest activity dates per product and branch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stocklens.config import KEY, SALES_HORIZONS, Corrections
from stocklens.functions.locations import is_staging, is_transit
from stocklens.functions.quantities import safe_divide, zero_filled
from stocklens.operators import recency
from stocklens.operators.balances import (
    QUANT_TABLES,
    on_hand_stock,
    quant_measures,
    stock_measures,
)
from stocklens.operators.codes import is_merchandise
from stocklens.operators.joins import skewed_left_join
from stocklens.operators.measures import (
    PartialMeasures,
    aggregate_by_key,
    union_by_name,
)
from stocklens.operators.products import product_attributes
from stocklens.operators.sales import trailing_windows, sum_over_windows
from stocklens.sources.extract import Extract

# Report column names for quantities and rates. Dashboards depend on them, including the misspelling.
QUANTITY_COLUMNS = {
    "physical_stock": "physical_stock_quantity",
    "sales_stock": "sale_stock_quantity",
    "staging_quantity": "staging_quantity",
    "transit_quantity": "in_transit_quantity",
    "purchase_quantity_po": "purhase_order_quantity",
}
RATE_COLUMNS = {days: f"average_sale_{days}day_quantity" for days in SALES_HORIZONS}
MEASURES = (*QUANTITY_COLUMNS.values(), *RATE_COLUMNS.values())


def holdings(tables: Extract, internal_staging: bool = False) -> PartialMeasures:
    """Combine the stock views, open purchases and in-transit or staged quants for `aggregate_by_key`.

    `listed` marks rows whose key should appear in the report. It is set on all rows except staged
    goods that are not merchandise.
    """
    listed = lit(True).alias("listed")
    in_transit = is_transit()
    staged = is_staging(internal_staging)
    quants = quant_measures(
        tables,
        in_transit | staged,
        in_transit=in_transit,
        staged=staged,
        transit_quantity=when(in_transit, col("quantity")),
        staging_quantity=when(staged, col("quantity")),
    )
    stock_and_purchases = union_by_name(
        on_hand_stock(tables["stock_balances"]).select(
            *KEY,
            listed,
            lit(1).alias("balance_rows"),
            col("physical_stock").alias("total_physical"),
        ),
        tables["open_purchases"].select(*KEY, listed, lit(1).alias("purchase_rows")),
    )
    is_listed = col("in_transit") | is_merchandise(tables)
    return quants.transform(
        lambda df: union_by_name(
            stock_and_purchases, df.withColumn("listed", is_listed).drop("in_transit")
        )
    )


def key_spine(tables: Extract) -> DataFrame:
    """Return holdings for every key with listed holdings or an invoice of any date, including null codes."""
    tables.open("invoice_lines", "stock_balances", "open_purchases", *QUANT_TABLES)
    invoiced_keys = tables["invoice_lines"].select(*KEY, lit(True).alias("listed"))
    return aggregate_by_key(holdings(tables), invoiced_keys).filter("listed")


def summarize_invoices(invoices: DataFrame, as_of: date) -> DataFrame:
    """Aggregate all of the report's invoice measures per key in a single scan."""
    totals = sum_over_windows(
        invoices, trailing_windows(as_of), F.max("invoice_date").alias("invoice_date")
    )
    return totals.withColumns({"has_invoice_date": lit(True), "listed": lit(True)})


def summarize_by_key(
    tables: Extract, as_of: date, corrections: Corrections = Corrections()
) -> DataFrame:
    """Return exact totals and latest dates for every key in any source, whether or not it is `listed`."""
    tables.open()
    sources = [
        holdings(tables, corrections.internal_staging),
        recency.order_receipts(tables),
        recency.move_dates(tables, "move_receipt", "move_shipment"),
    ]
    if corrections.arrived_transfers:
        sources.append(recency.transfer_dates(tables))
    # Aggregate invoices separately from the other sources to keep shuffled rows narrow. The two
    # results are co-partitioned, so merging them needs no further shuffle.
    return aggregate_by_key(
        summarize_invoices(tables["invoice_lines"], as_of), aggregate_by_key(*sources)
    )


def build_stock_position(
    tables: Extract, summary: DataFrame, corrections: Corrections = Corrections()
) -> DataFrame:
    """Build the stock position for the listed keys in `summarize_by_key` output, using report column names.

    A key has one row per combination of its on-hand, open-purchase and product-master rows. Missing
    measures are null. A key with a null code matches no source, and so has no measures.
    """
    # In-transit transfers have no arrival date, so this is always null without the correction.
    last_transfer_date = (
        col("last_arrived_date") if corrections.arrived_transfers else lit(None)
    )
    dates = {
        "last_purchase_order_date": recency.last_purchase(
            corrections.ignore_null_dates
        ),
        "last_sale_order_date": recency.last_sale(corrections.ignore_null_dates),
        "last_transfer_order_date": last_transfer_date.cast("timestamp_ntz"),
    }
    measures = {
        "staging_quantity": col("staging_quantity"),
        "transit_quantity": col("transit_quantity"),
        **{
            name: safe_divide(f"sold_{days}d", lit(days))
            for days, name in RATE_COLUMNS.items()
        },
        **dates,
    }
    has_complete_key = col("product_code").isNotNull() & col("branch_code").isNotNull()
    df = summary.filter("listed").select(
        *KEY,
        *(
            when(has_complete_key, value).alias(name)
            for name, value in measures.items()
        ),
    )

    on_hand = stock_measures(tables["stock_balances"], "physical_stock", "sales_stock")
    df = (
        df.join(aggregate_by_key(on_hand), list(KEY), "left")
        if corrections.sum_on_hand
        else skewed_left_join(df, on_hand, KEY)
    )
    df = skewed_left_join(df, tables["open_purchases"], KEY)
    df = skewed_left_join(
        df, product_attributes(tables["product_master"]), ["product_code"]
    )
    return df.select(
        "branch_code",
        "product_code",
        "product_name",
        "product_category",
        col("sub_category").alias("product_sub_category"),
        *(
            col(source_col).cast("decimal(38,4)").alias(name)
            for source_col, name in QUANTITY_COLUMNS.items()
        ),
        *RATE_COLUMNS.values(),
        *dates,
    )


def zero_fill_measures(position: DataFrame) -> DataFrame:
    """Fill null quantities and rates with 0. Dates and product attributes stay null."""
    return zero_filled(position, *MEASURES)

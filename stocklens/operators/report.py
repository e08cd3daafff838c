"""The inventory report: the stock position of categorised products, with indicators and row numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from stocklens.config import COVER_HORIZON, Corrections
from stocklens.functions import indicators
from stocklens.operators.measures import drop_nulls
from stocklens.operators.position import (
    RATE_COLUMNS,
    summarize_by_key,
    build_stock_position,
    zero_fill_measures,
)
from stocklens.operators.ranking import with_row_number
from stocklens.sources.extract import Extract

# Report sort order: the key, then every column that can vary within a key as a tie-breaker.
REPORT_ORDER = (
    "branch_code",
    "product_code",
    "physical_stock_quantity",
    "sale_stock_quantity",
    "purhase_order_quantity",
    "product_name",
    "product_category",
    "product_sub_category",
)


def with_indicators(position: DataFrame, elapsed_lead_times: bool = False) -> DataFrame:
    """Add lead times, stock and sale condition and days of cover to a zero-filled stock position."""
    purchase_date_col = "last_purchase_order_date"
    sale_date_col = "last_sale_order_date"
    rate_col = RATE_COLUMNS[COVER_HORIZON]
    return position.withColumns(
        {
            **indicators.lead_times(
                purchase_date_col, sale_date_col, elapsed_lead_times
            ),
            "stock_condition": indicators.stock_condition(
                purchase_date_col, sale_date_col, "last_transfer_order_date"
            ),
            "sale_condition": indicators.sale_condition(rate_col),
            **indicators.days_of_cover(
                "physical_stock_quantity", "sale_stock_quantity", rate_col
            ),
        }
    )


def report_rows(
    tables: Extract, summary: DataFrame, corrections: Corrections = Corrections()
) -> DataFrame:
    """Build the report rows from `summarize_by_key` output, without row numbers."""
    return with_indicators(
        _prepare_report_rows(build_stock_position(tables, summary, corrections)),
        corrections.elapsed_lead_times,
    )


def with_report_row_number(df: DataFrame) -> DataFrame:
    """Add a consecutive `row_number`, ordered by the `REPORT_ORDER` columns present in `df`."""
    order_by = [asc_nulls_last(name) for name in REPORT_ORDER if name in df.columns]
    return with_row_number(df, "row_number", order_by)


def build_report(
    tables: Extract, as_of: date, corrections: Corrections = Corrections()
) -> DataFrame:
    """Build the full 27-column report with exact quantities.

    `as_of` affects only the sales windows. Balances are undated, so an earlier date does not
    reproduce a historical report.
    """
    position = build_stock_position(
        tables, summarize_by_key(tables, as_of, corrections), corrections
    )
    # Row numbering sorts and materializes the data, so add the derived columns afterwards.
    report = with_indicators(
        with_report_row_number(_prepare_report_rows(position)),
        corrections.elapsed_lead_times,
    )
    return report.select(*report.drop("row_number").columns, "row_number")


def _prepare_report_rows(position: DataFrame) -> DataFrame:
    return zero_fill_measures(drop_nulls(position, "product_category"))

"""Sellable stock combined with recent sales, the input to all stock cover metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from stocklens.config import COVER_HORIZON, KEY
from stocklens.functions.quantities import zero_filled
from stocklens.operators.balances import stock_measures
from stocklens.operators.measures import (
    PartialMeasures,
    drop_null_keys,
    aggregate_by_key,
)
from stocklens.operators.sales import sales_measures
from stocklens.sources.extract import Extract


def stock_and_sales(
    tables: Extract, as_of: date, *extra_measures: DataFrame | PartialMeasures
) -> DataFrame:
    """Sum `sales_stock`, `sold_60d` and extra measures per non-null key in any input, filling nulls with 0."""
    totals = aggregate_by_key(
        stock_measures(tables["stock_balances"], "sales_stock"),
        sales_measures(tables["invoice_lines"], as_of, COVER_HORIZON, "sold_60d"),
        *extra_measures,
    )
    return zero_filled(
        drop_null_keys(totals), *(name for name in totals.columns if name not in KEY)
    )

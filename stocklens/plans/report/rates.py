"""The report's sales rates and the indicators derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY, SALES_HORIZONS
from stocklens.functions import indicators
from stocklens.functions.dates import add_months, in_days_before
from stocklens.functions.quantities import cast_decimals_to_double, zero_filled
from stocklens.operators import sales
from stocklens.operators.balances import on_hand_stock, stock_measures
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_null_keys, aggregate_by_key
from stocklens.sources.extract import Source, open_extract


def sales_velocity(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    horizons: Sequence[int] = SALES_HORIZONS,
) -> DataFrame:
    """Compute average units sold per calendar day over each trailing window, per product and branch.

    Each window ends the day before `as_of`. Returns are netted against sales, so a rate may be negative.
    """
    return sales.sales_velocity(
        open_extract(spark, source)["invoice_lines"], as_of, horizons
    )


def days_of_cover(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = COVER_HORIZON,
) -> DataFrame:
    """Compute days of cover for the physical and sellable stock of each on-hand row.

    When the sales rate is 0, days of cover are null and `day_of_supply_with_overflow` is 9999999 so
    that it sorts last.
    """
    tables = open_extract(spark, source)
    stock = zero_filled(
        on_hand_stock(tables["stock_balances"]), "physical_stock", "sales_stock"
    )
    sales_totals = aggregate_by_key(
        sales.sales_measures(
            tables["invoice_lines"], as_of, horizon, f"sold_{horizon}d"
        )
    )
    stock_with_rates = lookup_join(stock, sales_totals, KEY).select(
        *stock.columns, *sales.daily_rates([horizon])
    )
    cover_columns = indicators.days_of_cover(
        "physical_stock", "sales_stock", f"avg_day_{horizon}"
    )
    return cast_decimals_to_double(stock_with_rates.withColumns(cover_columns))


def sale_condition(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = COVER_HORIZON,
) -> DataFrame:
    """Classify whether each stocked or ever-invoiced product is selling at a branch, at `as_of` and a month earlier."""
    tables = open_extract(spark, source)
    windows = sales.trailing_windows(as_of, [horizon])
    windows["sold_before"] = in_days_before(
        "invoice_date", add_months(as_of, -1), horizon
    )
    sales_totals = sales.sum_over_windows(
        drop_null_keys(tables["invoice_lines"]), windows
    )
    return sales_totals.join(
        stock_measures(tables["stock_balances"]).distinct(), list(KEY), "full"
    ).select(
        *KEY,
        *sales.daily_rates([horizon]),
        indicators.sale_condition(f"sold_{horizon}d").alias("sale_condition"),
        indicators.sale_condition("sold_before").alias("previous_condition"),
    )

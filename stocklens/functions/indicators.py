"""Report metrics derived from each key's stock, sales rate and latest transaction dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, when

from stocklens.config import INFINITE_COVER_DAYS
from stocklens.functions.dates import days_between
from stocklens.functions.quantities import column, safe_divide


def lead_times(
    purchase_date: str, sale_date: str, use_elapsed: bool = False
) -> dict[str, Column]:
    """Return the days from last sale to last purchase as an integer, and the reverse as a string.

    Unless `use_elapsed` is set, only the day-of-month values are subtracted: 28 February to 2 March
    gives -26.
    """
    days = (
        days_between(sale_date, purchase_date)
        if use_elapsed
        else dayofmonth(purchase_date) - dayofmonth(sale_date)
    )
    return {
        "lead_time_so_po_in_day": days,
        "lead_time_po_so_in_day": coalesce((-days).cast("string"), lit("no po")),
    }


def stock_condition(purchase_date: str, sale_date: str, transfer_date: str) -> Column:
    """Classify stock as new if both a purchase and a transfer were received after the last sale."""
    is_replenished = (col(sale_date) < col(purchase_date)) & (
        col(sale_date) < col(transfer_date)
    )
    return when(is_replenished, "new stock").otherwise("old stock")


def sale_condition(net_sales: Column | str) -> Column:
    return when(column(net_sales) > 0, "sales").otherwise("no sales")


def days_of_cover(
    physical_qty: str, sellable_qty: str, daily_rate: str
) -> dict[str, Column]:
    """Compute days of cover for physical and sellable stock. Negative stock or net returns give negative days."""
    days_of_supply = safe_divide(sellable_qty, daily_rate)
    return {
        "day_of_inventory": safe_divide(physical_qty, daily_rate),
        "day_of_supply": days_of_supply,
        "day_of_supply_with_overflow": coalesce(
            days_of_supply, lit(float(INFINITE_COVER_DAYS))
        ),
    }

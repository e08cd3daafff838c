"""The daily stock ledger and derived stockout, turnover and holding time metrics.

All plans process each key's ledger rows in date order, so they reuse the partitioning from the ledger's last shuffle.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    least,
    lit,
    nullif,
    when,
)

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.dates import days_between
from stocklens.functions.quantities import (
    clamp_non_negative,
    safe_divide,
    average_per_period,
    total,
    cast_decimals_to_double,
)
from stocklens.operators import ledger
from stocklens.operators.ledger import ledger_window
from stocklens.sources.extract import Source, open_extract


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return quantity in, quantity out and closing balance per product, branch and day with a movement.

    Only completed moves into or out of a branch are included. Balances start from 0 and may be
    negative.
    """
    return cast_decimals_to_double(ledger.stock_ledger(open_extract(spark, source)))


def stockout_spells(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return stockout periods and their durations per product and branch.

    A stockout is a run of consecutive days with a ledger balance of 0 or less. If it is still ongoing
    at `as_of`, `restocked_date` is null.
    """
    is_in_stock = col("closing_balance") > 0
    # Gaps and islands: rows in the same stockout share a running count of in-stock rows.
    stockouts = (
        ledger.balance_periods(open_extract(spark, source), as_of)
        .withColumn("spell", count_if(is_in_stock).over(ledger_window()))
        .filter(~is_in_stock)
        .groupBy(*KEY, "spell")
        .agg(
            F.min("ledger_date").alias("start_date"),
            F.max("until").alias("until"),
            F.min("closing_balance").alias("lowest_balance"),
        )
    )
    return cast_decimals_to_double(
        stockouts.select(
            *KEY,
            "start_date",
            nullif("until", lit(as_of)).alias("restocked_date"),
            days_between("start_date", "until").alias("days_out"),
            "lowest_balance",
        )
    )


def inventory_turnover(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Compute inventory turnover and days in stock per product and branch from time-weighted balances.

    Turnover is the quantity issued in the last `days` days divided by the average stock over that period.
    Negative balances count as 0.
    """
    start = lit(as_of - timedelta(days=days))
    days_held = _days_held_since(start)
    is_in_stock = col("closing_balance") > 0
    stock_stats = (
        ledger.balance_periods(open_extract(spark, source), as_of)
        .groupBy(*KEY)
        .agg(
            average_per_period(
                total(col("closing_balance") * days_held, is_in_stock), days
            ).alias("average_stock"),
            total(days_held, is_in_stock).cast("int").alias("days_in_stock"),
            total("quantity_out", col("ledger_date") >= start).alias("issued_quantity"),
        )
    )
    return cast_decimals_to_double(
        stock_stats.withColumn(
            "turnover", safe_divide("issued_quantity", "average_stock")
        )
    )


def lost_sales_estimate(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = 180,
    min_stocked_days: int = 14,
) -> DataFrame:
    """Estimate lost sales per product and branch for recent days that opened and closed out of stock.

    `daily_rate` is the average quantity issued on `stocked_days`, the days that opened with stock. With
    fewer than `min_stocked_days` such days, it falls back to the product's rate across all branches, or null
    if that also has too few. Any quantity issued on `empty_days` is subtracted from the estimate.
    """
    start = lit(as_of - timedelta(days=days))
    closing = col("closing_balance")
    issued = col("quantity_out")
    opening = closing - col("quantity_in") + issued
    # Each ledger row covers its movement day plus the days its balance carries forward without movements.
    movement_day = (col("ledger_date") >= start).cast("int")
    carry_forward_days = _days_held_since(start) - movement_day
    has_opening_stock = opening > 0
    is_stockout = (opening <= 0) & (closing <= 0)
    stock_stats = (
        ledger.balance_periods(open_extract(spark, source), as_of)
        .groupBy(*KEY)
        .agg(
            (
                total(movement_day, has_opening_stock)
                + total(carry_forward_days, closing > 0)
            )
            .cast("int")
            .alias("stocked_days"),
            (total(movement_day, is_stockout) + total(carry_forward_days, closing <= 0))
            .cast("int")
            .alias("empty_days"),
            total(issued * movement_day, has_opening_stock).alias(
                "issued_when_stocked"
            ),
            total(issued * movement_day, is_stockout).alias("issued_when_empty"),
        )
    )

    def daily_rate(quantity: Column, stocked_days: Column) -> Column:
        return when(
            stocked_days >= min_stocked_days, safe_divide(quantity, stocked_days)
        )

    branch_totals = col("issued_when_stocked"), col("stocked_days")
    product_totals = (
        F.sum(measure).over(Window.partitionBy("product_code"))
        for measure in branch_totals
    )
    lost_quantity = col("daily_rate") * col("empty_days") - col("issued_when_empty")
    return cast_decimals_to_double(
        stock_stats.withColumn(
            "daily_rate",
            coalesce(daily_rate(*branch_totals), daily_rate(*product_totals)),
        )
        .withColumn(
            "lost_quantity", when(lost_quantity < 0, 0.0).otherwise(lost_quantity)
        )
        .filter(col("empty_days") > 0)
    )


def fifo_holding_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stock holding time per product and branch, matching issues to receipts in FIFO order.

    No join between receipts and issues is needed. The n-th unit is in stock while cumulative receipts are
    at least n and cumulative issues are below n, so unit-days can be derived from the two running totals.
    """
    date_window = ledger_window()
    daily_ledger = ledger.stock_ledger(open_extract(spark, source)).withColumns(
        {
            "in_so_far": F.sum("quantity_in").over(date_window),
            "out_so_far": F.sum("quantity_out").over(date_window),
            "out_in_all": F.sum("quantity_out").over(
                date_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "days_to_next": days_between(
                "ledger_date", lead("ledger_date").over(date_window)
            ),
        }
    )
    matched_on_hand = clamp_non_negative(
        least("in_so_far", "out_in_all") - col("out_so_far")
    )
    matched_quantity = least(F.sum("quantity_in"), F.sum("quantity_out"))
    has_unmatched_receipts = col("in_so_far") > col("out_in_all")
    return cast_decimals_to_double(
        daily_ledger.groupBy(*KEY).agg(
            matched_quantity.alias("matched_quantity"),
            safe_divide(
                total(matched_on_hand * col("days_to_next")), matched_quantity
            ).alias("average_holding_days"),
            (F.sum("quantity_in") - matched_quantity).alias("remaining_quantity"),
            (F.sum("quantity_out") - matched_quantity).alias("uncovered_quantity"),
            F.min(when(has_unmatched_receipts, col("ledger_date"))).alias(
                "oldest_remaining_date"
            ),
        )
    )


def _days_held_since(start: Column) -> Column:
    """Return the number of days in a balance period that fall on or after `start`."""
    return clamp_non_negative(days_between(greatest("ledger_date", start), "until"))

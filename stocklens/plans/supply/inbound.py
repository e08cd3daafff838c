"""Delivery performance of inbound purchases and transfers."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, least, lit

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.dates import days_between, timestamp_ntz_literal
from stocklens.functions.quantities import (
    clamp_non_negative,
    safe_divide,
    cast_decimals_to_double,
)
from stocklens.operators import orders
from stocklens.operators.measures import drop_nulls
from stocklens.operators.ranking import quantiles_from_counts
from stocklens.sources.extract import Source, open_extract


def supplier_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's days from order to first receipt (mean and exact quantiles) and on-time rate.

    The first receipt is the earliest completed picking that matches the order name and does not predate the order.
    """
    tables = open_extract(spark, source)
    purchases = drop_nulls(orders.headers(tables, orders.PURCHASE), "supplier_id")
    received_orders = drop_nulls(
        orders.with_first_receipt(purchases, orders.completed_pickings(tables)),
        "actual_days",
    )
    lead_time_counts = received_orders.groupBy("supplier_id", "actual_days").agg(
        count("*").alias("count"),
        count("planned_days").alias("planned"),
        count_if(col("actual_days") <= col("planned_days")).alias("on_time"),
    )
    supplier_stats = quantiles_from_counts(
        lead_time_counts,
        ["supplier_id"],
        "actual_days",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        F.sum("count").alias("received_orders"),
        safe_divide(F.sum(col("count") * col("actual_days")), F.sum("count")).alias(
            "mean_days"
        ),
        safe_divide(F.sum("on_time"), F.sum("planned")).alias("on_time_share"),
    )
    return supplier_stats.select(
        "supplier_id",
        "received_orders",
        "mean_days",
        "median_days",
        "p90_days",
        "on_time_share",
    )


def supplier_fill_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's fill rate on completed orders. Over-delivery on one line does not offset another."""
    tables = open_extract(spark, source)
    completed_orders = drop_nulls(
        orders.headers(tables, orders.PURCHASE), "supplier_id"
    ).filter(col("order_status") == "done")
    lines = orders.lines(tables, orders.PURCHASE).filter(col("ordered_quantity") > 0)
    shortfall = least(
        clamp_non_negative(orders.open_quantity()), col("ordered_quantity")
    )
    order_totals = lines.groupBy("order_id").agg(
        F.sum("ordered_quantity").alias("ordered"), F.sum(shortfall).alias("missing")
    )
    return cast_decimals_to_double(
        order_totals.join(completed_orders, "order_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("finished_orders"),
            count_if(col("missing") == 0).alias("complete_orders"),
            F.sum("ordered").alias("ordered_quantity"),
            F.sum("missing").alias("missing_quantity"),
            safe_divide(F.sum("ordered") - F.sum("missing"), F.sum("ordered")).alias(
                "fill_rate"
            ),
        )
    )


def overdue_inbound(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate open purchases and transfers past their ETA by product, branch and order type."""
    open_lines = orders.open_order_lines(
        open_extract(spark, source), orders.PURCHASE, orders.TRANSFER
    )
    return cast_decimals_to_double(
        open_lines.filter(
            (col("eta") < timestamp_ntz_literal(as_of)) & (orders.open_quantity() > 0)
        )
        .groupBy(*KEY, "order_type")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum(orders.open_quantity()).alias("open_quantity"),
            days_between(F.min("eta"), lit(as_of)).alias("most_days_late"),
        )
    )

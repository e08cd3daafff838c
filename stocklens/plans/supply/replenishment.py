"""Replenishment planning: shortage forecasts, reorder points and stock rebalancing between branches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    desc,
    last,
    lead,
    lit,
    sqrt,
    when,
)

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, DEFAULT_LEAD_DAYS, KEY
from stocklens.functions.dates import (
    days_between,
    timestamp_ntz_literal,
    seconds_between,
)
from stocklens.functions.locations import is_transit
from stocklens.functions.quantities import (
    from_ticks,
    clamp_non_negative,
    coalesce_zero,
    safe_divide,
    scatter,
    average_per_period,
    ticks,
    integer_divide,
    cast_decimals_to_double,
)
from stocklens.operators import orders
from stocklens.operators.balances import quant_measures, stock_measures
from stocklens.operators.codes import SYSTEM_A, product_codes
from stocklens.operators.cover import stock_and_sales
from stocklens.operators.joins import lookup_join, lookup_join_measures
from stocklens.operators.measures import drop_null_keys, drop_nulls, aggregate_by_key
from stocklens.operators.sales import daily_demand, filter_recent_lines
from stocklens.sources.extract import Extract, Source, open_extract


def supply_vs_demand(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare sellable and inbound stock with 60 days of demand to identify shortages at each branch.

    Inbound stock is in transit or on order. The `verdict` column is "short", "covered", or
    "covered_by_inbound" if demand is only met by including inbound stock.
    """
    tables = open_extract(spark, source)
    measures_df = stock_and_sales(
        tables,
        as_of,
        tables["open_purchases"].withColumnRenamed(
            "purchase_quantity_po", "inbound_quantity"
        ),
        quant_measures(tables, is_transit(), inbound_quantity=col("quantity")),
    )
    stock = col("sales_stock")
    inbound = col("inbound_quantity")
    demand = clamp_non_negative("sold_60d")
    gap = stock + inbound - demand
    verdict = (
        when(gap < 0, "short")
        .when(stock >= demand, "covered")
        .otherwise("covered_by_inbound")
    )
    result_columns = {"demand_60d": demand, "gap_quantity": gap, "verdict": verdict}
    return cast_decimals_to_double(
        measures_df.withColumns(result_columns).drop("sold_60d")
    )


def run_out_dates(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project the stockout date for each product and branch with sales, using its 60-day sales rate.

    Unlike days of supply, this includes purchases and transfers from their due date, provided they arrive
    in time. Overdue orders are excluded. `next_arrival_date` is the first arrival after the stockout.
    `run_out_date` is null only if it would exceed the maximum supported date, 9999-12-31.
    """
    tables = open_extract(spark, source)
    open_lines_df = orders.open_order_lines(tables, orders.PURCHASE, orders.TRANSFER)
    open_lines_df = drop_null_keys(open_lines_df).filter(
        (col("eta") >= timestamp_ntz_literal(as_of)) & (orders.open_quantity() > 0)
    )
    arrivals_df = open_lines_df.select(
        *KEY,
        days_between(lit(as_of), "eta").alias("day"),
        orders.open_quantity().alias("supply"),
    )
    on_hand_df = stock_and_sales(tables, as_of).filter(col("sold_60d") > 0)
    on_hand_df = on_hand_df.select(
        *KEY,
        lit(0).alias("day"),
        clamp_non_negative("sales_stock").alias("supply"),
        "sold_60d",
    )

    day_window = Window.partitionBy(*KEY).orderBy("day")
    sold_60d = F.sum("sold_60d").over(day_window)
    coverage_df = aggregate_by_key(
        on_hand_df, arrivals_df, key=[*KEY, "day"]
    ).withColumns(
        {
            "sold_60d": sold_60d,
            "days_covered": integer_divide(
                F.sum("supply").over(day_window) * COVER_HORIZON, sold_60d
            ),
            "next_day": lead("day").over(day_window),
        }
    )
    stockouts_df = drop_nulls(coverage_df, "days_covered").filter(
        "next_day IS NULL OR days_covered < next_day"
    )
    days_covered = F.min("days_covered")
    return stockouts_df.groupBy(*KEY).agg(
        average_per_period(F.max("sold_60d"), COVER_HORIZON).alias("avg_day_60"),
        when(
            days_covered <= (date.max - as_of).days,
            date_add(lit(as_of), days_covered.cast("int")),
        ).alias("run_out_date"),
        date_add(lit(as_of), F.min("next_day")).alias("next_arrival_date"),
    )


def reorder_points(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = 90,
    safety_factor: float = 1.645,
    default_lead_days: float = DEFAULT_LEAD_DAYS,
) -> DataFrame:
    """Compute safety stock and reorder point per product and branch from demand variability and planned lead time.

    The default safety factor is the z-score for a 95% service level.
    """
    tables = open_extract(spark, source)
    demand_df = daily_demand(filter_recent_lines(tables["invoice_lines"], as_of, days))
    measures_df = aggregate_by_key(
        demand_df.select(
            *KEY, "quantity", (ticks("quantity") * ticks("quantity")).alias("squares")
        ),
        stock_measures(tables["stock_balances"], "sales_stock").withColumnRenamed(
            "sales_stock", "position"
        ),
        tables["open_purchases"].withColumnRenamed("purchase_quantity_po", "position"),
    ).filter(col("quantity") > 0)

    sample_variance = safe_divide(
        scatter(days, ticks("quantity"), col("squares")), lit(days * (days - 1))
    )
    return cast_decimals_to_double(
        lookup_join(measures_df, _compute_planned_lead_days(tables), "product_code")
        .select(
            *KEY,
            average_per_period("quantity", days).alias("daily_mean"),
            from_ticks(sqrt(sample_variance)).alias("daily_stddev"),
            coalesce("lead_days", lit(default_lead_days)).alias("lead_days"),
            "position",
        )
        .withColumn(
            "safety_stock", safety_factor * col("daily_stddev") * sqrt("lead_days")
        )
        .withColumn(
            "reorder_point", col("daily_mean") * col("lead_days") + col("safety_stock")
        )
        .withColumn("inventory_position", coalesce_zero("position"))
        .withColumn("reorder_now", col("inventory_position") < col("reorder_point"))
        .drop("position")
    )


def rebalancing_transfers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Propose transfers from branches with more than 60 days of supply of a product to branches with less.

    The largest surpluses are allocated to the largest deficits first. Each overlap between a product's cumulative
    surplus and deficit intervals becomes a transfer, which avoids joining source and destination branches.
    """
    measures_df = stock_and_sales(open_extract(spark, source), as_of)
    surplus = clamp_non_negative("sales_stock") - clamp_non_negative("sold_60d")
    imbalances_df = measures_df.filter(surplus != 0).select(
        *KEY, (surplus > 0).alias("gives"), F.abs(surplus).alias("amount")
    )

    # Each product has one row per branch here, and all windows share the same partitioning by product.
    product_window = Window.partitionBy("product_code")
    amount_window = product_window.orderBy(desc("amount"), "branch_code")
    has_surplus = col("gives")
    cumulative_surplus, cumulative_deficit = (
        F.sum(when(condition, col("amount"))).over(amount_window)
        for condition in (has_surplus, ~has_surplus)
    )
    boundaries_df = imbalances_df.withColumn(
        "cut", when(has_surplus, cumulative_surplus).otherwise(cumulative_deficit)
    )

    boundary_window = product_window.orderBy(desc("cut"), "gives")
    from_branch, to_branch = (
        last(when(condition, col("branch_code")), True).over(boundary_window)
        for condition in (has_surplus, ~has_surplus)
    )
    transfers_df = boundaries_df.select(
        "product_code",
        from_branch.alias("from_branch"),
        to_branch.alias("to_branch"),
        (col("cut") - coalesce_zero(lead("cut").over(boundary_window))).alias(
            "quantity"
        ),
    )
    return cast_decimals_to_double(transfers_df.dropna().filter(col("quantity") > 0))


def _compute_planned_lead_days(tables: Extract) -> DataFrame:
    """Compute each product's mean time from order to ETA across its purchase lines, in fractional days."""
    headers_df = orders.headers(tables, orders.PURCHASE).filter(
        col("eta") > col("ordered_at")
    )
    headers_df = headers_df.select(
        "order_id", seconds_between("ordered_at", "eta").alias("seconds")
    )
    lines_df = lookup_join(
        orders.lines(tables, orders.PURCHASE), headers_df, "order_id", "inner"
    )
    lines_df = lines_df.select("product_id", "seconds", lit(1).alias("lines"))
    lead_days = safe_divide("seconds", "lines") / timedelta(days=1).total_seconds()
    product_measures_df = lookup_join_measures(
        lines_df, product_codes(tables, SYSTEM_A), "product_id", [], "inner"
    )
    return aggregate_by_key(product_measures_df, key=["product_code"]).select(
        "product_code", lead_days.alias("lead_days")
    )

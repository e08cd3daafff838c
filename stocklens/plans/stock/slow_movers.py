"""Slow-moving and dead stock reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, lit, when

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, INFINITE_COVER_DAYS, KEY
from stocklens.functions.dates import days_between
from stocklens.functions.quantities import (
    from_ticks,
    ticks,
    integer_divide,
    cast_decimals_to_double,
)
from stocklens.operators.balances import stock_measures
from stocklens.operators.cover import stock_and_sales
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_null_keys, aggregate_by_key
from stocklens.operators.products import deduplicate_products
from stocklens.operators.ranking import with_row_number
from stocklens.operators.sales import filter_sale_lines
from stocklens.sources.extract import Source, open_extract


def slow_mover_ranking(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank each branch's stocked products from slowest to fastest, by whole days of supply.

    Days of supply is sellable stock divided by average daily sales over 60 days. Products without
    net sales rank first, and ties are ordered by descending stock.
    """
    in_stock = stock_and_sales(open_extract(spark, source), as_of).filter(
        col("sales_stock") > 0
    )
    whole_days = integer_divide(col("sales_stock") * COVER_HORIZON, col("sold_60d"))
    supply_days = (
        when(col("sold_60d") > 0, whole_days)
        .otherwise(INFINITE_COVER_DAYS)
        .alias("supply_days")
    )
    stock_cover = in_stock.select(
        "branch_code", "product_code", "sales_stock", "sold_60d", supply_days
    )
    slowest_first = [desc("supply_days"), desc("sales_stock"), asc("product_code")]
    return cast_decimals_to_double(
        with_row_number(stock_cover, "slow_rank", slowest_first, within="branch_code")
    )


def dead_stock(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Return stock unsold at its branch for `days` days, its cost, and how many other branches still sell it.

    Only lines with a positive quantity dated before `as_of` count as sales. `last_sale_date` is
    null for stock that has never sold.
    """
    tables = open_extract(spark, source)
    sales = drop_null_keys(filter_sale_lines(tables["invoice_lines"])).filter(
        col("invoice_date") < lit(as_of)
    )
    summary = aggregate_by_key(
        stock_measures(tables["stock_balances"], "physical_stock"),
        sales.select(*KEY, col("invoice_date").alias("last_sale_date")),
    ).withColumn("idle_days", days_between("last_sale_date", lit(as_of)))

    has_recent_sale = coalesce(col("idle_days") <= days, lit(False))
    # After aggregation, each window partition has one row per branch regardless of invoice volume.
    summary = summary.withColumn(
        "selling_branches",
        count_if(has_recent_sale).over(Window.partitionBy("product_code")),
    )
    unsold_stock = summary.filter((col("physical_stock") > 0) & ~has_recent_sale)
    stock_value = from_ticks(
        ticks("physical_stock") * ticks("unit_cost"), power=2
    ).alias("stock_value")
    with_costs = lookup_join(
        unsold_stock,
        deduplicate_products(tables["product_master"], "unit_cost"),
        "product_code",
    )
    return cast_decimals_to_double(
        with_costs.select(
            *KEY,
            "physical_stock",
            "last_sale_date",
            "idle_days",
            stock_value,
            "selling_branches",
        )
    )

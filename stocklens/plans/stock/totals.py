"""Stock aggregations across the branch network and product categories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, when

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import safe_divide, total, cast_decimals_to_double
from stocklens.operators.balances import stock_measures
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import aggregate_by_key, rollup_level
from stocklens.operators.products import categorised_products
from stocklens.operators.sales import sales_measures
from stocklens.sources.extract import Source, open_extract


def network_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stock in distribution centres and shops, and the branch with the most stock."""
    stock = stock_measures(
        open_extract(spark, source)["stock_balances"],
        "stock_view",
        "physical_stock",
        "sales_stock",
    )
    branch_totals = stock.groupBy(*KEY).agg(
        total("physical_stock", col("stock_view") == "dc").alias("dc_physical"),
        total("physical_stock", col("stock_view") == "branch").alias("branch_physical"),
        total("sales_stock").alias("sales_stock"),
        total("physical_stock").alias("holding"),
    )
    on_hand = col("holding")
    return cast_decimals_to_double(
        branch_totals.groupBy("product_code").agg(
            *(
                F.sum(name).alias(name)
                for name in ("dc_physical", "branch_physical", "sales_stock")
            ),
            count_if(on_hand > 0).alias("stocked_branches"),
            F.min(when(on_hand > 0, struct(-on_hand, "branch_code")))[
                "branch_code"
            ].alias("top_branch"),
            F.max(when(on_hand > 0, on_hand)).alias("top_physical"),
        )
    )


def stock_rollup(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute stock, sales and days of inventory by branch, by category, by both and overall.

    Each product is assigned one category to avoid double counting; uncategorised products are
    excluded. `rollup_level` identifies the grouping set.
    """
    tables = open_extract(spark, source)
    stock = stock_measures(tables["stock_balances"], "physical_stock", "sales_stock")
    summary = aggregate_by_key(
        stock.withColumn("stocked", col("physical_stock") > 0),
        sales_measures(tables["invoice_lines"], as_of, COVER_HORIZON, "sold_60d"),
    )
    summary = lookup_join(
        summary, categorised_products(tables["product_master"]), "product_code", "inner"
    )
    dimensions = ("branch_code", "product_category")
    measures = ("physical_stock", "sales_stock", "sold_60d")
    totals = summary.cube(*dimensions).agg(
        rollup_level("branch", "category"),
        count_distinct(when(col("stocked"), col("product_code"))).alias(
            "stocked_products"
        ),
        *(total(name).alias(name) for name in measures),
    )
    inventory_days = safe_divide(
        col("physical_stock") * COVER_HORIZON, "sold_60d"
    ).alias("day_of_inventory")
    return cast_decimals_to_double(
        totals.select(
            "rollup_level", *dimensions, "stocked_products", *measures, inventory_days
        )
    )

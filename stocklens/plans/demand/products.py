"""Product-level demand analysis: top sellers, ABC classification, launch-adjusted rates and return rates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    date_sub,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.dates import days_between, in_days_before
from stocklens.functions.quantities import (
    from_ticks,
    coalesce_zero,
    safe_divide,
    ticks,
    total,
    cast_decimals_to_double,
)
from stocklens.operators import sales
from stocklens.operators.balances import stock_measures
from stocklens.operators.joins import lookup_join, with_size_stats
from stocklens.operators.measures import drop_null_keys, drop_nulls, aggregate_by_key
from stocklens.operators.products import categorised_products, deduplicate_products
from stocklens.operators.ranking import with_running_total
from stocklens.sources.extract import Source, open_extract

# A product gets the first class whose threshold exceeds the cumulative value share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_sellers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, top: int = 10
) -> DataFrame:
    """Return the best-selling products per branch and category over the last 30 days, with their stock.

    `category_share` is a product's share of net sales in its category at that branch.
    """
    tables = open_extract(spark, source)
    net_sales = aggregate_by_key(
        sales.sales_measures(tables["invoice_lines"], as_of, 30, "sold_30d")
    ).filter("sold_30d > 0")
    net_sales = lookup_join(
        net_sales,
        categorised_products(tables["product_master"]),
        "product_code",
        "inner",
    )

    group_key = ("branch_code", "product_category")
    rank_window = Window.partitionBy(*group_key).orderBy(
        desc("sold_30d"), "product_code"
    )
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    top_products = net_sales.withColumn(
        "sales_rank", row_number().over(rank_window)
    ).filter(col("sales_rank") <= top)
    top_products = with_size_stats(
        lookup_join(
            top_products,
            net_sales.groupBy(*group_key).agg(F.sum("sold_30d").alias("shelf_total")),
            group_key,
        )
    )
    top_product_stock = lookup_join(
        stock_measures(tables["stock_balances"], "sales_stock"),
        top_products,
        KEY,
        "left_semi",
    )
    return cast_decimals_to_double(
        top_products.join(
            aggregate_by_key(top_product_stock), list(KEY), "left"
        ).select(
            *group_key,
            "sales_rank",
            "product_code",
            "sold_30d",
            safe_divide("sold_30d", "shelf_total").alias("category_share"),
            coalesce_zero("sales_stock").alias("sales_stock"),
        )
    )


def abc_classification(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """Classify products as A, B or C by their share of the cost of goods sold, to focus stock control.

    In descending order of value, class A covers the first 80% of the total and class B the next 15%.
    """
    tables = open_extract(spark, source)
    net_sales = sales.product_sales(tables["invoice_lines"], as_of, days, "sold")
    sales_with_cost = net_sales.join(
        deduplicate_products(tables["product_master"], "unit_cost"), "product_code"
    )
    usage_values = sales_with_cost.select(
        "product_code", (ticks("sold") * ticks("unit_cost")).alias("value")
    ).filter("value > 0")
    ranked = with_running_total(
        usage_values, "value", [desc("value"), asc("product_code")]
    )

    preceding_total = col("running_total") - col("value")
    grand_total = col("grand_total")
    abc_class = (
        when(preceding_total * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_code",
        from_ticks("value", power=2).alias("usage_value"),
        col("rank").alias("value_rank"),
        safe_divide("running_total", grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def launch_adjusted_rates(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = COVER_HORIZON,
) -> DataFrame:
    """Compute sales rates for products new to a branch, averaged over the days since their first sale there.

    The report divides by the full horizon, which understates a new product's rate and overstates its cover.
    Returns dated before the first sale count towards the report's rate but not the since-launch rate.
    """
    lines = drop_null_keys(open_extract(spark, source)["invoice_lines"]).filter(
        col("invoice_date") < lit(as_of)
    )
    # Clamp all dates before the horizon to a single day to limit the rows per key downstream.
    day = greatest("invoice_date", date_sub(lit(as_of), horizon + 1)).alias("day")
    daily_sales = lines.groupBy(*KEY, day).agg(
        F.sum("quantity_invoiced").alias("quantity"),
        bool_or(col("quantity_invoiced") > 0).alias("sold"),
    )
    first_sale_date = F.min(when(col("sold"), col("day"))).over(
        Window.partitionBy(*KEY)
    )
    key_totals = (
        daily_sales.withColumn("first_sale_date", first_sale_date)
        .groupBy(*KEY, "first_sale_date")
        .agg(
            total("quantity", in_days_before("day", as_of, horizon)).alias(
                f"sold_{horizon}d"
            ),
            total("quantity", col("day") >= col("first_sale_date")).alias(
                "sold_since_launch"
            ),
        )
    )
    days_on_sale = days_between("first_sale_date", lit(as_of))
    return key_totals.filter(days_on_sale < horizon).select(
        *KEY,
        "first_sale_date",
        days_on_sale.alias("days_on_sale"),
        *sales.daily_rates([horizon]),
        safe_divide("sold_since_launch", days_on_sale).alias("avg_day_since_launch"),
    )


def return_rates(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Compute returns as a share of gross sales per product and category, since net rates hide them."""
    tables = open_extract(spark, source)
    lines = drop_nulls(
        sales.filter_recent_lines(tables["invoice_lines"], as_of, days), "product_code"
    )
    products = lines.groupBy("product_code").agg(*sales.sold_and_returned())
    products = products.join(
        categorised_products(tables["product_master"]), "product_code", "left"
    )
    category_rate = safe_divide(
        F.sum("returned_quantity"), F.sum("sold_quantity")
    ).alias("category_return_rate")
    return cast_decimals_to_double(
        lookup_join(
            products,
            products.groupBy("product_category").agg(category_rate),
            "product_category",
        ).select(
            "product_code",
            "product_category",
            "sold_quantity",
            "returned_quantity",
            safe_divide("returned_quantity", "sold_quantity").alias("return_rate"),
            "category_return_rate",
        )
    )

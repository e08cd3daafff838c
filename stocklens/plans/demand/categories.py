"""Monthly demand by product category."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, trunc, when, year

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.dates import add_months
from stocklens.functions.quantities import (
    coalesce_zero,
    safe_divide,
    average_per_period,
    total,
    cast_decimals_to_double,
)
from stocklens.operators.joins import lookup_join_measures
from stocklens.operators.measures import drop_null_keys, aggregate_by_key
from stocklens.operators.products import categorised_products
from stocklens.operators.sales import filter_recent_lines
from stocklens.sources.extract import Source, open_extract


def category_sales_growth(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly units per branch and category, with year-over-year growth and year-to-date totals."""
    tables = open_extract(spark, source)
    lines = drop_null_keys(tables["invoice_lines"]).filter(
        col("invoice_date") < lit(as_of)
    )
    lines = lines.select(
        *KEY, trunc("invoice_date", "month").alias("month_start"), "quantity_invoiced"
    )
    categories = categorised_products(tables["product_master"])
    series_key = ("branch_code", "product_category")
    measures = lookup_join_measures(
        lines, categories, "product_code", ["branch_code", "month_start"]
    )
    monthly_sales = aggregate_by_key(measures, key=[*series_key, "month_start"])
    monthly_sales = monthly_sales.select(
        *series_key, "month_start", coalesce_zero("quantity_invoiced").alias("quantity")
    )

    month_number = year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy(*series_key).orderBy(month_number).rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*series_key, year("month_start")).orderBy(
        "month_start"
    )
    prior_quantity = col("prior_year_quantity")
    return cast_decimals_to_double(
        monthly_sales.withColumn(
            "prior_year_quantity", F.sum("quantity").over(prior_year_window)
        )
        .withColumn(
            "growth",
            when(
                prior_quantity > 0,
                safe_divide(col("quantity") - prior_quantity, prior_quantity),
            ),
        )
        .withColumn("year_to_date", F.sum("quantity").over(ytd_window))
    )


def seasonal_indices(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """Compute month-of-year demand indices per category, used to adjust trailing rates for seasonality.

    A month's index is its daily rate divided by the category's daily rate over the last `years` years.
    """
    tables = open_extract(spark, source)
    days = (as_of - add_months(as_of, -12 * years)).days
    days_in_month = Counter(
        (as_of - timedelta(days=offset)).month for offset in range(1, days + 1)
    )

    lines = filter_recent_lines(tables["invoice_lines"], as_of, days)
    lines = lines.select(
        "product_code", F.month("invoice_date").alias("month"), "quantity_invoiced"
    )
    measures = lookup_join_measures(
        lines,
        categorised_products(tables["product_master"]),
        "product_code",
        ["month"],
        "inner",
    )
    monthly_sales = aggregate_by_key(
        measures, key=["product_category", "month"]
    ).withColumn("sold", coalesce_zero("quantity_invoiced"))

    month_structs = [
        struct(
            lit(month).alias("month_of_year"),
            total("sold", col("month") == month).alias("quantity"),
            lit(day_count).alias("days"),
        )
        for month, day_count in sorted(days_in_month.items())
    ]
    category_totals = monthly_sales.groupBy("product_category").agg(
        F.sum("sold").alias("sold"), array(*month_structs).alias("months")
    )
    daily_rate = safe_divide("quantity", "days")
    seasonal_index = when(
        col("sold") > 0, safe_divide(daily_rate, average_per_period("sold", days))
    )
    return cast_decimals_to_double(
        category_totals.select("product_category", "sold", inline("months")).select(
            "product_category",
            "month_of_year",
            "quantity",
            daily_rate.alias("daily_rate"),
            seasonal_index.alias("seasonal_index"),
        )
    )

"""The product master. It should have one row per code, but contains duplicates with conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace

from stocklens.operators.measures import drop_nulls


def product_attributes(product_master: DataFrame) -> DataFrame:
    """Select the report attributes of every master row, removing straight double quotes from the name."""
    return product_master.select(
        col("default_code").alias("product_code"),
        "product_category",
        "sub_category",
        replace("product_name", lit('"'), lit("")).alias("product_name"),
    )


def deduplicate_products(product_master: DataFrame, *cols: str) -> DataFrame:
    """Return one row per `product_code` with the given columns, to prevent join fan-out.

    Conflicts resolve to the maximum `unit_cost` and the minimum of every other column.
    """
    products = drop_nulls(product_master, "default_code").withColumnRenamed(
        "default_code", "product_code"
    )
    if not cols:
        return products.select("product_code").distinct()
    agg_exprs = [
        (F.max if name == "unit_cost" else F.min)(name).alias(name) for name in cols
    ]
    return products.groupBy("product_code").agg(*agg_exprs)


def categorised_products(product_master: DataFrame) -> DataFrame:
    """Return the `product_category` of each product that has one."""
    return deduplicate_products(
        drop_nulls(product_master, "product_category"), "product_category"
    )

"""Individual report steps for stock quantities and product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators import balances, products
from stocklens.sources.extract import Source, open_extract


def on_hand_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return physical and sellable stock for each row of the distribution centre and shop stock views."""
    return cast_decimals_to_double(
        balances.on_hand_stock(open_extract(spark, source)["stock_balances"])
    )


def open_purchase_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity ordered but not yet received for each row of the purchasing feed."""
    return cast_decimals_to_double(open_extract(spark, source)["open_purchases"])


def located_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return every stock quant with its product and branch codes and its in-transit and staging flags."""
    return cast_decimals_to_double(
        balances.enriched_quants(open_extract(spark, source))
    )


def in_transit_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quantity in transit to buyers or branches, per product and branch."""
    return cast_decimals_to_double(
        balances.in_transit_stock(open_extract(spark, source))
    )


def staging_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the staged quantity per product and branch, both in total and for internal locations only."""
    return cast_decimals_to_double(balances.staging_stock(open_extract(spark, source)))


def product_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category, sub-category and name with double quotes removed, for every product master row."""
    return products.product_attributes(open_extract(spark, source)["product_master"])

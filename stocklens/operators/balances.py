"""Current stock: on hand, on order, in transit and staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stocklens.config import KEY
from stocklens.functions.locations import is_internal, is_staging, is_transit
from stocklens.operators.codes import CODE_TABLES, SYSTEM_A, locations, product_codes
from stocklens.operators.joins import (
    lookup_join,
    lookup_join_measures,
    salted_lookup_join,
)
from stocklens.operators.measures import (
    PartialMeasures,
    drop_null_keys,
    aggregate_by_key,
)
from stocklens.sources.extract import Extract

QUANT_TABLES = ("stock_quants", "stock_locations", *CODE_TABLES)


def on_hand_stock(balances: DataFrame) -> DataFrame:
    """Return the unaggregated rows of both the distribution-centre and branch stock views."""
    return balances.select(
        col("product").alias("product_code"),
        col("branch").alias("branch_code"),
        "stock_view",
        col("physical").alias("physical_stock"),
        col("available_spot").alias("sales_stock"),
    )


def stock_measures(balances: DataFrame, *measure_cols: str) -> DataFrame:
    """Select `physical_stock`, `sales_stock` or both from rows with a non-null key, for `aggregate_by_key`."""
    return drop_null_keys(on_hand_stock(balances)).select(*KEY, *measure_cols)


def enriched_quants(tables: Extract) -> DataFrame:
    """Return every quant with its product and branch codes and its transit and staging flags."""
    tables.open(*QUANT_TABLES)
    quants_with_location = lookup_join(
        tables["stock_quants"], locations(tables, SYSTEM_A), "location_id"
    )
    return salted_lookup_join(
        quants_with_location, product_codes(tables, SYSTEM_A), "product_id"
    ).select(
        "quant_id",
        *KEY,
        "quantity",
        "location_usage",
        is_transit().alias("in_transit"),
        is_staging().alias("in_staging"),
    )


def quants_at(tables: Extract, location_filter: Column) -> DataFrame:
    """Return the quants matching `location_filter`, with their location's columns and `branch_code`."""
    return lookup_join(
        tables["stock_quants"],
        locations(tables, SYSTEM_A).filter(location_filter),
        "location_id",
        "inner",
    )


def quant_measures(
    tables: Extract, location_filter: Column, **measures: Column
) -> PartialMeasures:
    """Return the keys and measures of the quants matching `location_filter`, for `aggregate_by_key`."""
    tables.open(*QUANT_TABLES)
    quants = (
        quants_at(tables, location_filter)
        .withColumns(measures)
        .select("product_id", "branch_code", *measures)
    )
    return lookup_join_measures(
        quants, product_codes(tables, SYSTEM_A), "product_id", ["branch_code"]
    )


def in_transit_stock(tables: Extract) -> DataFrame:
    """Return `transit_quantity` for each key with a quant in transit."""
    return aggregate_by_key(
        quant_measures(tables, is_transit(), transit_quantity=col("quantity"))
    )


def staging_stock(tables: Extract) -> DataFrame:
    """Return `staging_quantity` for each key with a staged quant, and the portion at internal locations."""
    quantity = col("quantity")
    return aggregate_by_key(
        quant_measures(
            tables,
            is_staging(),
            staging_quantity=quantity,
            internal_quantity=when(is_internal(), quantity),
        )
    )

"""Report assembly steps: build the key spine, join measures and attributes, and assign row numbers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators import position, report
from stocklens.operators.joins import lookup_join
from stocklens.operators.products import categorised_products
from stocklens.sources.extract import Source, open_extract


def key_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product-branch key with on-hand, in-transit or staged stock, open purchases or any invoice."""
    return position.key_spine(open_extract(spark, source)).select(*KEY)


def stock_position(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all quantities, rates, dates and attributes for each product and branch in the key spine.

    Duplicate keys in the stock views, open purchases and product master fan out into multiple rows.
    """
    return cast_decimals_to_double(
        position.zero_fill_measures(_build_unfilled_position(spark, source, as_of))
    )


def zero_fill_measures(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fill the stock position's null quantities and rates with 0, listing the filled columns in `zero_filled`."""
    filled_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in position.MEASURES)
    )
    measures = _build_unfilled_position(spark, source, as_of).select(
        *KEY, *position.MEASURES, filled_columns.alias("zero_filled")
    )
    return cast_decimals_to_double(position.zero_fill_measures(measures))


def number_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive row numbers across all reportable keys, ordered by branch and then product."""
    tables = open_extract(spark, source)
    keys = position.key_spine(tables)
    reportable_keys = lookup_join(
        keys,
        categorised_products(tables["product_master"]),
        "product_code",
        "left_semi",
    )
    return report.with_report_row_number(
        reportable_keys.select("branch_code", "product_code")
    )


def _build_unfilled_position(
    spark: SparkSession, source: Source, as_of: date
) -> DataFrame:
    tables = open_extract(spark, source)
    return position.build_stock_position(
        tables, position.summarize_by_key(tables, as_of)
    )

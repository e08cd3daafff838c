"""Monthly stock statement for the month-end accounting close."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.dates import cast_to_date, timestamp_ntz_literal
from stocklens.functions.quantities import from_ticks, coalesce_zero, ticks, total
from stocklens.operators.codes import SYSTEM_B, locations
from stocklens.operators.joins import lookup_join
from stocklens.operators.ledger import (
    measures_by_product_code,
    split_moves_by_direction,
)
from stocklens.operators.measures import aggregate_by_key
from stocklens.operators.products import deduplicate_products
from stocklens.sources.extract import Extract, Source, open_extract

VALUE_COLUMNS = (
    "purchase_value",
    "sale_value",
    "transfer_value",
    "loss_value",
    "other_value",
)

_ACCOUNT_KEY = ("branch_code", "product_category")


def month_end_stock_statement(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the monthly roll-forward of system B's stock at cost, per branch and category.

    The closing value is the opening value plus purchases, sales, transfers, losses and other moves;
    outbound values are negative. Every month from the first move up to `as_of` has a row.
    `uncosted_moves` counts the moves that are valued at 0 because their product has no unit cost.
    """
    tables = open_extract(spark, source)
    products = deduplicate_products(
        tables["product_master"], "product_category", "unit_cost"
    )
    value = ticks("quantity") * ticks("unit_cost")
    monthly_totals = (
        lookup_join(
            _aggregate_monthly_quantities(tables, as_of), products, "product_code"
        )
        .groupBy(*_ACCOUNT_KEY, "month_start")
        .agg(
            *(
                total(value, col("heading") == move_type).alias(move_type)
                for move_type in VALUE_COLUMNS
            ),
            total(value).alias("change"),
            total("moves", col("unit_cost").isNull()).alias("uncosted_moves"),
        )
    )

    # Forward-fill each closing value into the following months that have no moves.
    month_window = Window.partitionBy(*_ACCOUNT_KEY).orderBy("month_start")
    end_month_exclusive = add_months(trunc(lit(as_of - timedelta(days=1)), "month"), 1)
    next_month = coalesce(lead("month_start").over(month_window), end_month_exclusive)
    months_held = _month_number(next_month) - _month_number("month_start")
    monthly_totals = monthly_totals.withColumns(
        {"closing": F.sum("change").over(month_window), "months_held": months_held}
    )

    def zero_if_gap_month(col_name: str) -> Column:
        return coalesce_zero(when(col("months_later") == 0, col(col_name)))

    return monthly_totals.withColumn(
        "months_later", explode(sequence(lit(0), col("months_held") - 1))
    ).select(
        *_ACCOUNT_KEY,
        add_months("month_start", col("months_later")).alias("month_start"),
        from_ticks(col("closing") - zero_if_gap_month("change"), power=2).alias(
            "opening_value"
        ),
        *(
            from_ticks(zero_if_gap_month(move_type), power=2).alias(move_type)
            for move_type in VALUE_COLUMNS
        ),
        from_ticks("closing", power=2).alias("closing_value"),
        zero_if_gap_month("uncosted_moves").alias("uncosted_moves"),
    )


def _aggregate_monthly_quantities(tables: Extract, as_of: date) -> DataFrame:
    """Aggregate the signed `quantity` and number of `moves` per key, month and move type (`heading`)."""
    location_usages = locations(tables, SYSTEM_B).select(
        col("location_id").alias("other_location_id"), "location_usage"
    )
    counterpart_location = col("other_location_id")
    move_type = (
        when(
            counterpart_location == tables.conventions.supplier_location,
            "purchase_value",
        )
        .when(counterpart_location == tables.conventions.buyer_location, "sale_value")
        .when(col("other_branch").isNotNull(), "transfer_value")
        .when(col("location_usage") == "inventory", "loss_value")
        .otherwise("other_value")
    )
    signed_moves = lookup_join(
        split_moves_by_direction(tables).filter(
            col("move_date") < timestamp_ntz_literal(as_of)
        ),
        location_usages,
        "other_location_id",
    ).select(
        "product_id",
        "branch_code",
        trunc(cast_to_date("move_date"), "month").alias("month_start"),
        move_type.alias("heading"),
        when(col("incoming"), col("quantity"))
        .otherwise(-col("quantity"))
        .alias("quantity"),
        lit(1).alias("moves"),
    )
    grain = ["branch_code", "month_start", "heading"]
    return aggregate_by_key(
        measures_by_product_code(tables, signed_moves, *grain),
        key=["product_code", *grain],
    )


def _month_number(date_col: Column | str) -> Column:
    return year(date_col) * 12 + month(date_col)

"""Daily stock history, rebuilt from the stock moves of system B."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, when

from stocklens.config import KEY
from stocklens.functions.dates import cast_to_date, timestamp_ntz_literal
from stocklens.functions.quantities import zero_filled
from stocklens.operators.codes import (
    CODE_TABLES,
    SYSTEM_B,
    location_branches,
    product_codes,
)
from stocklens.operators.joins import lookup_join, lookup_join_measures
from stocklens.operators.measures import PartialMeasures, drop_nulls, aggregate_by_key
from stocklens.sources.extract import Extract

MOVE_TABLES = ("stock_moves", "stock_locations", *CODE_TABLES)


def completed_moves(tables: Extract) -> DataFrame:
    """Return completed, dated moves with `from_branch` and `to_branch`, which are null for external locations."""
    tables.open(*MOVE_TABLES)
    moves = drop_nulls(tables["stock_moves"], "move_date").filter(
        col("move_state") == "done"
    )
    branches = location_branches(tables, SYSTEM_B)
    moves = lookup_join(
        moves, branches.toDF("location_id", "from_branch"), "location_id"
    )
    return lookup_join(
        moves, branches.toDF("location_dest_id", "to_branch"), "location_dest_id"
    )


def with_product_code(tables: Extract, moves: DataFrame) -> DataFrame:
    """Replace `product_id` with `product_code`, dropping products that have no code."""
    return lookup_join(
        moves, _non_null_product_codes(tables), "product_id", "inner"
    ).drop("product_id")


def measures_by_product_code(
    tables: Extract, moves: DataFrame, *grain: str
) -> PartialMeasures:
    """Replace `product_id` with `product_code` and return partial measures for `aggregate_by_key`.

    All other columns outside `grain` must be measures. Products that have no code are dropped.
    """
    return lookup_join_measures(
        moves, _non_null_product_codes(tables), "product_id", grain, "inner"
    )


def split_moves_by_direction(tables: Extract) -> DataFrame:
    """Split each completed move into an `incoming` row for its destination branch and an outgoing row for its source.

    `other_location_id` and `other_branch` identify the opposite end of the move.
    """
    moves = completed_moves(tables).filter(
        (col("quantity") > 0) & ~col("from_branch").eqNullSafe(col("to_branch"))
    )

    def select_by_direction(incoming_col: str, outgoing_col: str) -> Column:
        return when(col("incoming"), col(incoming_col)).otherwise(col(outgoing_col))

    entries = moves.withColumn("incoming", explode(lit([True, False]))).select(
        "product_id",
        "move_date",
        "quantity",
        "incoming",
        select_by_direction("to_branch", "from_branch").alias("branch_code"),
        select_by_direction("from_branch", "to_branch").alias("other_branch"),
        select_by_direction("location_id", "location_dest_id").alias(
            "other_location_id"
        ),
    )
    return drop_nulls(entries, "branch_code")


def ledger_window() -> WindowSpec:
    """Return a per-key window ordered by date. With at most one row per day, even hot keys stay small."""
    return Window.partitionBy(*KEY).orderBy("ledger_date")


def stock_ledger(tables: Extract) -> DataFrame:
    """Compute `quantity_in`, `quantity_out` and `closing_balance` for each key and `ledger_date` with a move."""
    entries = split_moves_by_direction(tables).select(
        "product_id",
        "branch_code",
        cast_to_date("move_date").alias("ledger_date"),
        when(col("incoming"), col("quantity")).alias("quantity_in"),
        when(~col("incoming"), col("quantity")).alias("quantity_out"),
    )
    entries = measures_by_product_code(tables, entries, "branch_code", "ledger_date")
    daily_totals = zero_filled(
        aggregate_by_key(entries, key=[*KEY, "ledger_date"]),
        "quantity_in",
        "quantity_out",
    )
    net_change = col("quantity_in") - col("quantity_out")
    return daily_totals.withColumn(
        "closing_balance", F.sum(net_change).over(ledger_window())
    )


def balance_periods(tables: Extract, as_of: date) -> DataFrame:
    """Return the ledger before `as_of`, with each balance valid from `ledger_date` to `until` (exclusive)."""
    moves = tables["stock_moves"].filter(
        col("move_date") < timestamp_ntz_literal(as_of)
    )
    next_date = lead("ledger_date").over(ledger_window())
    return stock_ledger(tables.replacing(stock_moves=moves)).withColumn(
        "until", coalesce(next_date, lit(as_of))
    )


def _non_null_product_codes(tables: Extract) -> DataFrame:
    return drop_nulls(product_codes(tables, SYSTEM_B), "product_code")

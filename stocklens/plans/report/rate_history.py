"""Point-in-time history of the sales rates for each report date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from stocklens.config import DEFAULT_AS_OF, KEY, SALES_HORIZONS
from stocklens.functions.dates import add_months, cast_to_date, month_starts
from stocklens.operators.sales import (
    aggregate_daily_by_origin,
    daily_rates,
    trailing_windows,
    sum_over_windows,
)
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import DatedTable
from stocklens.sources.workspace import make_unique_path


def compute_point_in_time_rates(
    invoices: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Compute sales rates per report date and key, using only the lines loaded before that date."""
    report_date = col("origin")
    available_date = greatest(cast_to_date("loaded_at"), "invoice_date").alias(
        "known_on"
    )
    lines = invoices.select(*KEY, "invoice_date", available_date, "quantity_invoiced")
    daily_sales = aggregate_daily_by_origin(
        lines, report_dates, max(SALES_HORIZONS), grain=["known_on"]
    )
    sales_totals = sum_over_windows(
        daily_sales.filter(col("known_on") < report_date),
        trailing_windows(report_date),
        key=["origin", *KEY],
    )
    return sales_totals.select(report_date.alias("as_of"), *KEY, *daily_rates())


def backfill_rates(
    invoices: DataFrame,
    target: str,
    report_dates: Sequence[date],
    redo: bool = False,
    dates_per_pass: int = 12,
) -> DatedTable:
    """Backfill rates for the report dates missing from `target`, or for all given dates if `redo` is set.

    Each batch scans the invoices once and is committed separately, so an interrupted backfill resumes
    after the last completed batch. Dates not in `report_dates` are left unchanged.
    """
    history = DatedTable(invoices.sparkSession, target, "as_of")
    pending_dates = sorted(
        set(report_dates) if redo else set(report_dates) - history.dates
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        history.replace_dates(
            compute_point_in_time_rates(invoices, batch_dates), batch_dates
        )
    return history


def sales_rate_backfill(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    since: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the six sales rates for each month start from `since` to `as_of` (default: the last twelve)."""
    since = since or add_months(as_of.replace(day=1), -11)
    invoices = open_extract(spark, source)["invoice_lines"]
    target = target or make_unique_path(spark, "sales_rate_history")
    return backfill_rates(invoices, target, month_starts(since, as_of), redo).read(
        since, as_of
    )

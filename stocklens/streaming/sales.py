"""Streaming sales rates and low-stock alerts from the invoice feed. The state is one row per key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, xxhash64

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import (
    coalesce_zero,
    safe_divide,
    cast_decimals_to_double,
)
from stocklens.operators.balances import stock_measures
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_null_keys, aggregate_by_key
from stocklens.operators.sales import daily_rates, trailing_windows, sum_over_windows
from stocklens.sources.extract import Source
from stocklens.sources.tables import TOMBSTONE_COLUMN
from stocklens.sources.workspace import cached
from stocklens.streaming.runner import FILES_PER_BATCH, StreamRun


def stream_sales_velocity(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the six sales rates and the last invoice date per product and branch."""
    run = StreamRun(spark, source, target, files_per_batch, interval, as_of)
    last_invoice = F.max("invoice_date").alias("last_invoice_date")
    totals = sum_over_windows(
        run.feed("invoice_lines"), trailing_windows(as_of), last_invoice
    )
    return run.maintain(
        "rates", KEY, totals.select(*KEY, *daily_rates(), "last_invoice_date")
    )


def stream_low_cover_alerts(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    warn_days: int = 7,
) -> DataFrame:
    """Maintain alerts for stock that will run out within `warn_days`, net of invoices from `as_of` onward.

    An alert is deleted when returns, late lines or new stock resolve it. A batch recomputes only
    its own keys, unless the stock views have changed; then all keys are recomputed from stored sales.
    """
    run = StreamRun(spark, source, target, files_per_batch, interval, as_of)
    lines = drop_null_keys(run.feed("invoice_lines")).filter(
        col("invoice_date") >= date_sub(lit(as_of), COVER_HORIZON)
    )
    windows = trailing_windows(as_of, [COVER_HORIZON]) | {
        "sold_since": col("invoice_date") >= lit(as_of)
    }
    totals = sum_over_windows(lines, windows)

    def read_current_stock() -> DataFrame:
        return stock_measures(run.inputs.current("stock_balances"), "sales_stock")

    sales = run.table("sales", KEY, totals.schema)
    alerts = run.table(
        "alerts",
        KEY,
        _build_cover_alerts(sales.read(), read_current_stock(), warn_days)
        .drop(TOMBSTONE_COLUMN)
        .schema,
    )

    def refresh_alerts(changed_sales: DataFrame | None = None) -> None:
        stock = read_current_stock()
        metadata = {"stock": _checksum(stock), "warn_days": warn_days}
        if alerts.notes != metadata:
            alerts.replace(
                _build_cover_alerts(sales.read(), stock, warn_days)
                .filter(~col(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN),
                metadata,
            )
        elif changed_sales is not None:
            matching_stock = lookup_join(
                stock, changed_sales.select(*KEY), KEY, "left_semi"
            )
            alerts.upsert(
                _build_cover_alerts(changed_sales, matching_stock, warn_days), metadata
            )

    def apply_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as changed_sales:
            sales.upsert(changed_sales)
            refresh_alerts(changed_sales)

    if sales.exists:
        refresh_alerts()
    run.process(totals, apply_batch)
    return cast_decimals_to_double(alerts.read())


def _build_cover_alerts(
    sales: DataFrame, stock: DataFrame, warn_days: int
) -> DataFrame:
    """Return an alert row for each key of `sales`, marked as a tombstone unless its stock cover is low."""
    remaining = coalesce_zero("sales_stock") - coalesce_zero("sold_since")
    sold = coalesce_zero(f"sold_{COVER_HORIZON}d")
    (rate,) = daily_rates([COVER_HORIZON])
    is_low = (sold > 0) & (remaining * COVER_HORIZON < sold * warn_days)
    return sales.join(aggregate_by_key(stock), list(KEY), "left").select(
        *KEY,
        remaining.alias("remaining_stock"),
        rate,
        safe_divide(remaining, rate).alias("days_left"),
        (~is_low).alias(TOMBSTONE_COLUMN),
    )


def _checksum(df: DataFrame) -> str:
    """Compute an order-independent checksum of `df` in one scan, without shuffling its rows."""
    return str(df.agg(F.sum(xxhash64(*df.columns).cast("decimal(28,0)"))).first()[0])

"""Point-in-time sales features per key for the forecasting models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, least, lit, log

from stocklens.config import KEY
from stocklens.functions.dates import days_between, in_days_before
from stocklens.functions.quantities import safe_divide, total
from stocklens.operators.measures import drop_null_keys
from stocklens.operators.sales import aggregate_daily_by_origin, sum_over_windows
from stocklens.sources.workspace import materialize

# Lookback windows for sale counts, in days before the forecast origin.
COUNT_WINDOWS = (14, 30, 60, 90, 180, 365)
HISTORY_DAYS = max(COUNT_WINDOWS)
# A key is scored only if it has an invoice line within this many days before the origin.
ACTIVE_DAYS = 180


def build_sales_features(
    lines: DataFrame,
    latest_origin: date,
    step_days: int,
    *extra_aggs: Column,
    **windows: Column,
) -> DataFrame:
    """Materialize one row per `origin` and active key, with origins `step_days` apart over the full history.

    `sales_Nd` counts the key's sales in the N days before the origin, scaled up if the history is
    shorter than N days. `extra_aggs` and `windows` are passed to `sum_over_windows` and evaluated on
    daily aggregates, which include `sales` (sale count) and `log_sizes` (sum of log quantities). Their
    input also covers the `step_days` days starting at the origin, which are fully observed by any later origin.
    """
    origins, first_day = _get_rolling_origins(
        drop_null_keys(lines), latest_origin, step_days
    )
    observed_days = days_between(lit(first_day), "origin")

    def scaled_sale_count(days: int) -> Column:
        return safe_divide(
            total("sales", is_in_lookback_window(days)) * days,
            least(observed_days, lit(days)),
        )

    quantity = col("quantity_invoiced")
    measures = (
        quantity,
        (quantity > 0).cast("int").alias("sales"),
        log(quantity).alias("log_sizes"),
    )
    samples = sum_over_windows(
        aggregate_daily_by_origin(
            drop_null_keys(lines).select(*KEY, "invoice_date", *measures),
            origins,
            HISTORY_DAYS,
            step_days,
        ),
        windows,
        bool_or(is_in_lookback_window(ACTIVE_DAYS)).alias("active"),
        *(scaled_sale_count(days).alias(f"sales_{days}d") for days in COUNT_WINDOWS),
        *extra_aggs,
        key=["origin", *KEY],
    )
    return materialize(samples.filter("active").drop("active"))


def is_in_lookback_window(days: int = HISTORY_DAYS) -> Column:
    return in_days_before("invoice_date", col("origin"), days)


def weighted_sum(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the dot product of `features` and a linear model's `weights` as a column expression."""
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(features, weights, strict=True)
        ),
        lit(0.0),
    )


def _get_rolling_origins(
    lines: DataFrame, latest_origin: date, step_days: int
) -> tuple[list[date], date]:
    """Return the rolling forecast origins and the earliest invoice date.

    The origins are `latest_origin`, the previous origin and every origin that follows a step with invoice lines.
    """
    steps_back = floor(
        (days_between("invoice_date", lit(latest_origin)) - 1) / step_days
    )
    prior_lines = lines.filter(col("invoice_date") < lit(latest_origin))
    # Safe to collect: there is one row per step, so the date range bounds the result size.
    first_day_by_step = dict(
        prior_lines.groupBy(steps_back).agg(F.min("invoice_date")).collect()
    )
    origins = [
        latest_origin - timedelta(days=step_days * steps)
        for steps in {0, 1, *first_day_by_step}
    ]
    return origins, min(first_day_by_step.values(), default=latest_origin)

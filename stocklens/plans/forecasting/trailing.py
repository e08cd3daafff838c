"""Forecasts that need no training: trailing-rate backtests and exponential smoothing for intermittent demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from stocklens.config import DEFAULT_AS_OF, KEY, SALES_HORIZONS
from stocklens.functions.dates import add_months, days_between, month_starts
from stocklens.functions.quantities import (
    coalesce_zero,
    safe_divide,
    average_per_period,
    total,
)
from stocklens.operators.measures import drop_null_keys
from stocklens.operators.sales import (
    aggregate_daily_by_origin,
    daily_demand,
    trailing_windows,
    sum_over_windows,
)
from stocklens.sources.extract import Source, open_extract


def horizon_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
    days: int = 30,
) -> DataFrame:
    """Backtest each of the six trailing sales rates as a forecast of the next `days` days, per branch.

    The forecast origins are the last `months` month starts whose outcomes are known on `as_of`.
    Each origin has one sample for every key with invoice lines in the lookback window.
    """
    latest_origin = (as_of - timedelta(days=days)).replace(day=1)
    origins = month_starts(add_months(latest_origin, 1 - months), latest_origin)
    lines = drop_null_keys(open_extract(spark, source)["invoice_lines"]).select(
        *KEY, "invoice_date", "quantity_invoiced"
    )
    lines = aggregate_daily_by_origin(lines, origins, max(SALES_HORIZONS), days)
    is_history = col("invoice_date") < col("origin")
    windows = trailing_windows(col("origin")) | {"actual": ~is_history}
    samples = sum_over_windows(
        lines, windows, F.max(is_history).alias("is_case"), key=["origin", *KEY]
    ).filter("is_case")

    def build_metrics(horizon: int) -> Column:
        # Keep forecasts and errors scaled by the horizon until the final division so they stay exact.
        scaled_forecast = coalesce_zero(f"sold_{horizon}d") * days
        scaled_error = scaled_forecast - coalesce_zero("actual") * horizon
        return struct(
            lit(horizon).alias("horizon_days"),
            count("*").alias("case_count"),
            average_per_period(F.sum(scaled_forecast), horizon).alias(
                "forecast_quantity"
            ),
            total("actual").cast("double").alias("actual_quantity"),
            safe_divide(F.sum(F.abs(scaled_error)), count("*") * horizon).alias(
                "mean_absolute_error"
            ),
            (sqrt(avg(scaled_error.cast("double") ** 2)) / horizon).alias(
                "root_mean_squared_error"
            ),
        )

    branch_metrics = samples.groupBy("branch_code").agg(
        array(*map(build_metrics, SALES_HORIZONS)).alias("scores")
    )
    return branch_metrics.select("branch_code", inline("scores"))


def intermittent_demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    smoothing: float = 0.1,
) -> DataFrame:
    """Forecast daily demand with Croston's method, which stays positive when trailing rates fall to zero.

    Demand sizes and inter-demand intervals are exponentially smoothed. The recurrence is computed as
    an equivalent weighted sum, where each weight depends only on the number of later observations.
    """
    lines = open_extract(spark, source)["invoice_lines"].filter(
        col("invoice_date") < lit(as_of)
    )
    recency_window = Window.partitionBy(*KEY).orderBy(desc("invoice_date"))
    demands = (
        daily_demand(lines, sorted_for=recency_window)
        .filter(col("quantity") > 0)
        .withColumns(
            {
                "gap": days_between(
                    lead("invoice_date").over(recency_window), "invoice_date"
                ),
                "is_first_gap": lead("invoice_date", 2).over(recency_window).isNull(),
                "decay": F.pow(1 - smoothing, row_number().over(recency_window) - 1),
            }
        )
    )
    # A window aggregate reuses the sorted rows; groupBy would hold a hash table in memory alongside the sort.
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_demand = col("gap").isNull()

    def smooth_exponentially(col_name: str, is_first: Column) -> Column:
        return F.sum(
            col(col_name) * col("decay") * when(is_first, 1.0).otherwise(smoothing)
        ).over(unbounded_window)

    stat_cols = {
        "demand_days": count("*").over(unbounded_window),
        "smoothed_size": smooth_exponentially("quantity", is_first_demand),
        "smoothed_gap": smooth_exponentially("gap", col("is_first_gap")),
    }
    demand_stats = (
        demands.withColumns(stat_cols).filter(is_first_demand).select(*KEY, *stat_cols)
    )
    return demand_stats.filter(col("demand_days") > 1).withColumn(
        "daily_forecast", safe_divide("smoothed_size", "smoothed_gap")
    )

"""Regression-based demand forecast for the next 30 days.

Trailing averages are sensitive to bulk sales. This model instead multiplies a key's geometric mean
sale size by a weighted sum of its sale counts in six trailing windows. One set of coefficients is
fitted across all keys and the full history by weighted least squares, in a single pass over the samples.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import (
    clamp_non_negative,
    coalesce_zero,
    safe_divide,
    average_per_period,
    total,
    cast_decimals_to_double,
)
from stocklens.plans.forecasting import features
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path

FORECAST_DAYS = 30


def demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write a forecast for the 30 days from `as_of` and return a backtest on the preceding 30 days.

    The backtest forecast uses only invoice lines before the holdout period. It is returned with
    the actual quantity and a baseline derived from the report's 60-day sales rate.
    """
    samples = _build_samples(open_extract(spark, source)["invoice_lines"], as_of)
    forecast = _forecast(samples, as_of).select("origin", *KEY, "forecast_quantity")
    SnapshotTable(spark, target or make_unique_path(spark, "demand_forecast")).replace(
        forecast
    )
    backtest = _forecast(samples, as_of - timedelta(days=FORECAST_DAYS))
    return cast_decimals_to_double(
        backtest.select(
            *KEY, "forecast_quantity", "baseline_quantity", "actual_quantity"
        )
    )


def forecast_upcoming_demand(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return each active key's `forecast_quantity` for the 30 days from `as_of`."""
    return _forecast(_build_samples(invoices, as_of), as_of).select(
        *KEY, "forecast_quantity"
    )


def _build_samples(invoices: DataFrame, as_of: date) -> DataFrame:
    mean_log_size = safe_divide(
        total("log_sizes", features.is_in_lookback_window()),
        total("sales", features.is_in_lookback_window()),
    )
    samples = features.build_sales_features(
        invoices,
        as_of,
        FORECAST_DAYS,
        coalesce_zero(exp(mean_log_size)).alias("typical_size"),
        recent_quantity=features.is_in_lookback_window(COVER_HORIZON),
        actual_quantity=col("invoice_date") >= col("origin"),
    )
    baseline = average_per_period(col("recent_quantity") * FORECAST_DAYS, COVER_HORIZON)
    return samples.withColumns(
        {
            "baseline_quantity": baseline,
            "actual_quantity": coalesce_zero("actual_quantity"),
        }
    )


def _forecast(samples: DataFrame, origin: date) -> DataFrame:
    prediction = _fit(samples.filter(col("origin") < lit(origin)))
    forecast = F.round(clamp_non_negative(prediction), 4)
    return samples.filter(col("origin") == lit(origin)).withColumn(
        "forecast_quantity", forecast
    )


def _fit(train_samples: DataFrame) -> Column:
    """Fit the model and return its prediction expression, or the baseline if there is no demand to train on."""
    if train_samples.filter(
        (col("actual_quantity") > 0) & (col("typical_size") > 0)
    ).isEmpty():
        return col("baseline_quantity")
    feature_cols = [
        col(f"sales_{days}d") * col("typical_size") for days in features.COUNT_WINDOWS
    ]
    # Variance grows with demand, so a few best sellers would dominate an unweighted fit.
    demand_level = col("sales_180d") * col("typical_size") * (FORECAST_DAYS / 180)
    training_data = train_samples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("actual_quantity").cast("double").alias("label"),
        (1 / (1 + demand_level)).alias("weight"),
    )
    model = GeneralizedLinearRegression(fitIntercept=False, weightCol="weight").fit(
        training_data
    )
    return features.weighted_sum(feature_cols, model.coefficients)

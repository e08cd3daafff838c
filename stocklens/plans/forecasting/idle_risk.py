"""Predict the risk that a product stops selling at a branch, using logistic regression on recency and frequency."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.dates import days_between
from stocklens.operators.sales import filter_sale_lines
from stocklens.plans.forecasting import features
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path

IDLE_DAYS = 60


def no_sale_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Write each active key's probability of no sales in the 60 days from `as_of` and return a backtest.

    The backtest contains predicted probabilities and actual outcomes for the preceding 60 days,
    using a model trained on all invoice lines before that holdout period.
    """
    days_since_sale = when(
        features.is_in_lookback_window(), days_between("invoice_date", "origin")
    )
    samples = features.build_sales_features(
        filter_sale_lines(open_extract(spark, source)["invoice_lines"]),
        as_of,
        IDLE_DAYS,
        F.min(days_since_sale).alias("days_since_last"),
        F.max(days_since_sale).alias("days_since_first"),
        bool_and(col("invoice_date") < col("origin")).alias("went_idle"),
    )
    predictions = _predict(samples, as_of).select("origin", *KEY, "idle_probability")
    SnapshotTable(spark, target or make_unique_path(spark, "no_sale_risk")).replace(
        predictions
    )
    return _predict(samples, as_of - timedelta(days=IDLE_DAYS)).select(
        *KEY, "idle_probability", "went_idle"
    )


def _predict(samples: DataFrame, origin: date) -> DataFrame:
    probability = _fit(samples.filter(col("origin") < lit(origin)))
    return samples.filter(col("origin") == lit(origin)).withColumn(
        "idle_probability", F.round(probability, 6)
    )


def _fit(train_samples: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a Laplace-smoothed base rate if a class is missing."""
    idle_count, sample_count = train_samples.agg(
        count_if("went_idle"), count("*")
    ).first()
    if idle_count in (0, sample_count):
        return lit((idle_count + 1) / (sample_count + 2))

    days_since_last = col("days_since_last")
    days_since_first = col("days_since_first")
    # A long gap since the last sale is a stronger signal for a key that used to sell frequently.
    expected_missed_sales = (
        (col("sales_365d") - 1)
        * days_since_last
        / (days_since_first - days_since_last + 30)
    )
    feature_cols = [log1p(f"sales_{days}d") for days in features.COUNT_WINDOWS]
    feature_cols += [
        log1p("sales_180d") ** 2,
        log(days_since_last),
        log(days_since_first),
        log1p(expected_missed_sales),
    ]
    training_data = train_samples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("went_idle").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        training_data
    )
    return 1 / (
        1
        + exp(
            -model.intercept - features.weighted_sum(feature_cols, model.coefficients)
        )
    )

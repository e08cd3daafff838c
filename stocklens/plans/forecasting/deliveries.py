"""Purchase order lead time forecasts.

A supplier's median lead time is the best predictor once it has delivered a few orders. Until then the
prediction relies on the order's planned lead time, adjusted by a linear regression across all suppliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    expm1,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    when,
)

from stocklens.config import DEFAULT_AS_OF, DEFAULT_LEAD_DAYS
from stocklens.functions.dates import add_months, timestamp_ntz_literal
from stocklens.functions.quantities import clamp_non_negative, coalesce_zero
from stocklens.operators import orders
from stocklens.operators.joins import lookup_join
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize


def receipt_date_forecast(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, months: int = 4
) -> DataFrame:
    """Predict days to first receipt for orders placed on or after a cutoff `months` months before `as_of`.

    The model is trained only on receipts before the cutoff, so each prediction can be evaluated
    out of sample against the planned and actual days returned with it.
    """
    tables = open_extract(spark, source)
    cutoff = add_months(as_of, -months)
    purchases = orders.with_first_receipt(
        orders.headers(tables, orders.PURCHASE), orders.completed_pickings(tables)
    )
    purchases = materialize(
        purchases.select(
            "order_id", "supplier_id", "ordered_at", "planned_days", "actual_days"
        )
    )
    train_orders = purchases.filter(date_add("ordered_at", "actual_days") < lit(cutoff))

    # Shrink the supplier median toward the regression estimate, which is weighted as one delivery.
    delivery_count = coalesce_zero("deliveries")
    predicted_days = (
        delivery_count * coalesce_zero("median_days")
        + _fit_lead_time_model(train_orders)
    ) / (delivery_count + 1)
    test_orders = purchases.filter(col("ordered_at") >= timestamp_ntz_literal(cutoff))
    return lookup_join(
        test_orders, orders.median_lead_days(train_orders), "supplier_id"
    ).select(
        "order_id",
        "supplier_id",
        "planned_days",
        F.round(predicted_days, 4).alias("predicted_days"),
        "actual_days",
    )


def _fit_lead_time_model(train_orders: DataFrame) -> Column:
    """Regress actual on planned days and return the prediction, using a log-log fit to limit outlier influence."""
    planned_days = when(col("planned_days") >= 0, col("planned_days"))
    x = log1p(planned_days)
    y = log1p("actual_days")
    slope, intercept, mean = train_orders.agg(
        regr_slope(y, x), regr_intercept(y, x), avg(y)
    ).first()
    log_prediction = coalesce(lit(intercept) + lit(slope) * x, lit(mean))
    return clamp_non_negative(
        coalesce(expm1(log_prediction), planned_days, lit(DEFAULT_LEAD_DAYS))
    )

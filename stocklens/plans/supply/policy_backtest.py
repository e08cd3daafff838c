"""Backtest of a reorder policy based on the report's 60-day sales rate."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.dates import days_between, week_start
from stocklens.functions.quantities import TICKS_PER_UNIT, ticks
from stocklens.operators.sales import daily_demand, filter_recent_lines
from stocklens.sources.extract import Source, open_extract

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEYS_PER_BATCH = 4096
_RESULT_SCHEMA = (
    "product_code string, branch_code string, cover_days int, demand_quantity double, lost_quantity double,"
    " short_days int, order_count int, average_stock double"
)


def reorder_policy_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    weeks: int = 52,
    cover_days: Sequence[int] = (30, 60, 90),
    lead_weeks: int = 2,
) -> DataFrame:
    """Backtest a weekly order-up-to policy, returning average stock and lost sales for each cover target.

    The backtest covers the last `weeks` complete weeks. Each Monday's target is `cover_days` of demand
    at the 60-day rate, rounded up to whole units; opening stock equals the first target. Every Monday,
    the order placed `lead_weeks` earlier arrives and a new order brings stock plus open orders up to
    the target. Unmet demand is lost, and a day with net returns counts as zero demand.
    """
    if weeks < 1 or lead_weeks < 1:
        raise ValueError("weeks and lead_weeks must be positive")
    end_date = week_start(as_of)
    num_days = COVER_HORIZON + 7 * weeks
    demand = daily_demand(
        filter_recent_lines(
            open_extract(spark, source)["invoice_lines"], end_date, num_days
        )
    ).filter("quantity > 0")
    day_index = days_between(lit(end_date - timedelta(days=num_days)), "invoice_date")
    # The collected list is bounded: at most one entry per day, regardless of invoice volume.
    sales_by_key = demand.groupBy(*KEY).agg(
        collect_list(struct(day_index, ticks("quantity").cast("long"))).alias("sales"),
        F.max(day_index).alias("last_day"),
    )

    def backtest_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, _KEYS_PER_BATCH)
                for offset in range(0, len(batch), _KEYS_PER_BATCH)
            ):
                daily_ticks = _build_daily_ticks_matrix(
                    chunk["sales"], num_days, max(cover_days)
                )
                for cover in cover_days:
                    yield pa.record_batch(
                        {name: chunk[name] for name in KEY}
                        | _simulate_policy(daily_ticks, cover, lead_weeks)
                    )

    return sales_by_key.filter(col("last_day") >= COVER_HORIZON).mapInArrow(
        backtest_partition, _RESULT_SCHEMA
    )


def _build_daily_ticks_matrix(
    sales: pa.ListArray, num_days: int, max_cover_days: int
) -> np.ndarray:
    """Build a demand matrix of shape (days, keys), using Python integers if a sum could overflow int64."""
    day_index, quantity = (field.to_numpy() for field in sales.flatten().flatten())
    dtype = (
        np.int64
        if int(quantity.max()) * num_days * max(max_cover_days, 1) < 2**62
        else object
    )
    daily_ticks = np.zeros((num_days, len(sales)), np.int64)
    daily_ticks[day_index, pc.list_parent_indices(sales).to_numpy()] = quantity
    return daily_ticks.astype(dtype)


def _simulate_policy(
    daily_ticks: np.ndarray, cover_days: int, lead_weeks: int
) -> dict[str, np.ndarray]:
    """Simulate the policy vectorized across keys, iterating over days because stock depends on the previous day."""

    def compute_target_stock(review_day: int) -> np.ndarray:
        trailing_sales = daily_ticks[review_day - COVER_HORIZON : review_day].sum(
            axis=0
        )
        return (
            -(-trailing_sales * cover_days // (COVER_HORIZON * TICKS_PER_UNIT))
            * TICKS_PER_UNIT
        )

    stock = compute_target_stock(COVER_HORIZON)
    lost_sales = np.zeros_like(stock)
    cumulative_stock = np.zeros_like(stock)
    stockout_days, order_count = np.zeros((2, len(stock)), np.int32)
    open_orders = [np.zeros_like(stock)] * lead_weeks
    for review_day in range(COVER_HORIZON, len(daily_ticks), 7):
        stock = stock + open_orders.pop(0)
        open_orders.append(
            np.maximum(compute_target_stock(review_day) - stock - sum(open_orders), 0)
        )
        order_count += open_orders[-1] > 0
        for demand in daily_ticks[review_day : review_day + 7]:
            fulfilled = np.minimum(stock, demand)
            stockout_days += fulfilled < demand
            lost_sales += demand - fulfilled
            stock = stock - fulfilled
            cumulative_stock += stock

    def to_units(tick_counts: np.ndarray) -> np.ndarray:
        return tick_counts.astype(float) / TICKS_PER_UNIT

    return {
        "cover_days": np.full(len(stock), cover_days, np.int32),
        "demand_quantity": to_units(daily_ticks[COVER_HORIZON:].sum(axis=0)),
        "lost_quantity": to_units(lost_sales),
        "short_days": stockout_days,
        "order_count": order_count,
        "average_stock": to_units(cumulative_stock)
        / (len(daily_ticks) - COVER_HORIZON),
    }

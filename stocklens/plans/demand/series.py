"""Daily and weekly demand time series per product and branch, with pattern, trend and spike analysis.

Invoice lines are pre-aggregated by day or week, so each window partition has at most one row per period.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import (
    from_ticks,
    coalesce_zero,
    safe_divide,
    scatter,
    average_per_period,
    ticks,
    cast_decimals_to_double,
)
from stocklens.operators.sales import (
    daily_demand,
    get_window_start_monday,
    weekly_demand,
)
from stocklens.sources.extract import Source, open_extract

# Cutoffs from Syntetos, Boylan and Croston (2005) for the average demand interval and the
# squared coefficient of variation of demand sizes.
INTERVAL_CUTOFF = Fraction("1.32")
VARIATION_CUTOFF = Fraction("0.49")


def weekly_demand_series(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, weeks: int = 26
) -> DataFrame:
    """Return zero-filled weekly demand from each key's first week onward, with a four-week moving average."""
    demand = weekly_demand(open_extract(spark, source)["invoice_lines"], as_of, weeks)
    week_window = Window.partitionBy(*KEY).orderBy("week")
    spans = demand.withColumn(
        "span", lead("week", default=weeks).over(week_window) - col("week")
    )
    gap_filled = spans.withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    ).select(
        *KEY,
        (col("week") + col("offset")).alias("week"),
        when(col("offset") == 0, col("quantity")).otherwise(0).alias("quantity"),
    )
    rolling_window = week_window.rowsBetween(-3, 0)
    return cast_decimals_to_double(
        gap_filled.select(
            *KEY,
            date_add(lit(get_window_start_monday(as_of, weeks)), col("week") * 7).alias(
                "week_start"
            ),
            "quantity",
            safe_divide(
                F.sum("quantity").over(rolling_window), count("*").over(rolling_window)
            ).alias("average_4_weeks"),
        )
    )


def demand_patterns(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, weeks: int = 52
) -> DataFrame:
    """Classify demand as smooth, erratic, intermittent or lumpy, to show where an average rate is misleading.

    Only weeks with positive net sales are included. Demand is smooth if it is frequent and stable in size,
    erratic if frequent but variable, intermittent if infrequent but stable, and lumpy otherwise.
    """
    demand = weekly_demand(open_extract(spark, source)["invoice_lines"], as_of, weeks)
    size = ticks("quantity")
    demand_stats = (
        demand.filter(col("quantity") > 0)
        .groupBy(*KEY)
        .agg(
            count("*").cast("int").alias("demand_weeks"),
            scatter(count("*"), F.sum(size), F.sum(size * size)).alias("scatter"),
            (F.sum(size) * F.sum(size)).alias("squared_total"),
        )
    )
    is_frequent = _is_ratio_below(lit(weeks), col("demand_weeks"), INTERVAL_CUTOFF)
    is_stable = _is_ratio_below(col("scatter"), col("squared_total"), VARIATION_CUTOFF)
    pattern = (
        when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
    )
    return demand_stats.select(
        *KEY,
        "demand_weeks",
        safe_divide(lit(weeks), "demand_weeks").alias("average_interval"),
        safe_divide("scatter", "squared_total").alias("squared_variation"),
        pattern.otherwise("lumpy").alias("demand_pattern"),
    )


def demand_trend(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, weeks: int = 52
) -> DataFrame:
    """Fit a least-squares trend line to each key's weekly demand to detect growth or decline.

    Weeks without invoice lines count as zero. They do not affect the sums, so no gap filling is needed.
    """
    demand = weekly_demand(open_extract(spark, source)["invoice_lines"], as_of, weeks)
    week_index_sum = sum(range(weeks))
    week_scatter = weeks * sum(week * week for week in range(weeks)) - week_index_sum**2
    size = ticks("quantity")
    regression_stats = demand.groupBy(*KEY).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(size * (col("week") * weeks - week_index_sum))
        .cast("double")
        .alias("joint_scatter"),
        scatter(weeks, F.sum(size), F.sum(size * size)).cast("double").alias("scatter"),
    )
    return regression_stats.select(
        *KEY,
        average_per_period("quantity", weeks).alias("weekly_mean"),
        (from_ticks("joint_scatter") / week_scatter).alias("weekly_slope"),
        safe_divide(col("joint_scatter") ** 2, col("scatter") * week_scatter).alias(
            "r_squared"
        ),
    )


def demand_spikes(
    spark: SparkSession,
    source: Source,
    days: int = 60,
    z_threshold: int = 4,
    min_selling_days: int = 10,
) -> DataFrame:
    """Detect spikes in daily demand, which distort sales rates.

    A spike is more than `z_threshold` standard deviations above the mean of the preceding `days` days.
    Days without invoice lines count as 0, and the window must have at least `min_selling_days` days with sales.
    """
    day_window = Window.partitionBy(*KEY).orderBy("day")
    lines = open_extract(spark, source)["invoice_lines"]
    demand = daily_demand(lines, sorted_for=day_window).withColumn(
        "size", ticks("quantity")
    )

    def trailing_sum(value: Column) -> Column:
        # Subtract two cumulative sums: Spark updates them incrementally but recomputes a sliding frame per row.
        def cumulative_sum(offset: int) -> Column:
            return coalesce_zero(
                F.sum(value).over(
                    day_window.rangeBetween(Window.unboundedPreceding, offset)
                )
            )

        return cumulative_sum(-1) - cumulative_sum(-days - 1)

    size = col("size")
    trailing_stats = demand.withColumns(
        {
            "selling_days": trailing_sum((size > 0).cast("int")),
            "total": trailing_sum(size),
            "squares": trailing_sum(size * size),
        }
    )
    # Scale both sides by the number of days and square them to keep the comparison exact.
    scaled_deviation = size * days - col("total")
    scaled_variance = scatter(days, col("total"), col("squares"))
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
    )
    return cast_decimals_to_double(
        trailing_stats.filter(
            (col("selling_days") >= min_selling_days) & is_spike
        ).select(
            *KEY,
            "invoice_date",
            "quantity",
            (from_ticks("total") / days).alias("prior_mean"),
            (from_ticks(sqrt(scaled_variance)) / days).alias("prior_stddev"),
        )
    )


def _is_ratio_below(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check `numerator / denominator < threshold` exactly by cross-multiplying. The denominator must be positive."""
    return numerator * threshold.denominator < denominator * threshold.numerator

"""Invoiced quantities per key: over trailing windows, by day and by week. Returns count as negative."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    lit,
    unix_date,
    when,
    xxhash64,
)

from stocklens.config import KEY, SALES_HORIZONS
from stocklens.functions.dates import (
    in_days_before,
    in_days_starting,
    week_start,
    weeks_since,
)
from stocklens.functions.quantities import (
    TICKS_PER_UNIT,
    coalesce_zero,
    average_per_period,
    total,
)
from stocklens.operators.measures import (
    drop_null_keys,
    drop_nulls,
    aggregate_by_key,
    union_by_name,
)
from stocklens.operators.portions import (
    profile_key_skew,
    compute_partition_count,
    partitions_for_row_count,
    prepare_for_shuffle,
)


def trailing_windows(
    as_of: date | Column, horizons: Sequence[int] = SALES_HORIZONS
) -> dict[str, Column]:
    """For each horizon N, map `sold_Nd` to a predicate matching lines dated 1 to N days before `as_of`."""
    return {
        f"sold_{days}d": in_days_before("invoice_date", as_of, days)
        for days in horizons
    }


def sum_over_windows(
    lines: DataFrame,
    windows: Mapping[str, Column],
    *extra_aggs: Column,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Compute the exact quantity per key in each named window (null if empty), along with `extra_aggs`."""

    def sum_quantity(window: Column) -> Column:
        whole, fraction = (
            F.sum(when(window, col(part))) for part in ("whole", "fraction")
        )
        return whole + fraction * lit(1 / Decimal(TICKS_PER_UNIT))

    totals = (sum_quantity(window).alias(name) for name, window in windows.items())
    return _split_quantity(lines).groupBy(*key).agg(*totals, *extra_aggs)


def daily_rates(horizons: Sequence[int] = SALES_HORIZONS) -> list[Column]:
    """Convert `sold_Nd` totals to `avg_day_N`, in units per calendar day regardless of product age."""
    return [
        average_per_period(f"sold_{days}d", days).alias(f"avg_day_{days}")
        for days in horizons
    ]


def sales_velocity(
    invoices: DataFrame, as_of: date, horizons: Sequence[int] = SALES_HORIZONS
) -> DataFrame:
    """Return daily sales rates for every key ever invoiced, with 0 for empty windows."""
    return sum_over_windows(invoices, trailing_windows(as_of, horizons)).select(
        *KEY, *daily_rates(horizons)
    )


def filter_recent_lines(invoices: DataFrame, as_of: date, days: int) -> DataFrame:
    return invoices.filter(in_days_before("invoice_date", as_of, days))


def sales_measures(
    invoices: DataFrame, as_of: date, days: int, output_col: str
) -> DataFrame:
    """Select the last `days` days' quantities as `output_col` for `aggregate_by_key`, dropping null keys."""
    return drop_null_keys(filter_recent_lines(invoices, as_of, days)).select(
        *KEY, col("quantity_invoiced").alias(output_col)
    )


def product_sales(
    invoices: DataFrame, as_of: date, days: int, output_col: str
) -> DataFrame:
    """Sum net quantity per product over the last `days` days as `output_col`, including lines with no branch."""
    lines = drop_nulls(filter_recent_lines(invoices, as_of, days), "product_code")
    return lines.groupBy("product_code").agg(
        total("quantity_invoiced").alias(output_col)
    )


def filter_sale_lines(invoices: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity, excluding returns and zero or null quantities."""
    return invoices.filter(col("quantity_invoiced") > 0)


def sold_and_returned() -> list[Column]:
    """Return aggregate expressions for gross `sold_quantity` and for `returned_quantity` as a positive number."""
    quantity = col("quantity_invoiced")
    return [
        total(quantity, quantity > 0).alias("sold_quantity"),
        total(-quantity, quantity < 0).alias("returned_quantity"),
    ]


def daily_demand(
    invoices: DataFrame, sorted_for: WindowSpec | None = None
) -> DataFrame:
    """Aggregate invoice lines to one row of net `quantity` per key and `invoice_date`.

    The result is partitioned by key, so windows and aggregations by key need no further shuffle.

    To apply a window over each key's days afterwards, pass its spec as `sorted_for`. It must be
    ordered by `invoice_date` or by `day` (days since the epoch), which is then also returned. The
    daily sums then reuse that window's shuffle and sort. Without `sorted_for`, a second shuffle is
    used instead, so no task holds a sort buffer in addition to the caller's aggregation state.
    """
    day_key = [*KEY, "invoice_date"]
    lines = drop_nulls(invoices, *day_key).select(*day_key, "quantity_invoiced")
    num_partitions = compute_partition_count(invoices)

    def sum_by_day(df: DataFrame) -> DataFrame:
        return (
            df.repartition(num_partitions, *day_key)
            .groupBy(*day_key)
            .agg(total("quantity_invoiced").alias("quantity"))
        )

    if sorted_for is None:
        return sum_by_day(lines).repartition(num_partitions, *KEY)

    # Pre-aggregate only skewed keys by day, so a best seller's lines never all land in one task.
    # Those sums use a separate column because their wider type would enlarge every shuffled row.
    _, is_skewed = profile_key_skew(lines, *KEY, portions=num_partitions)
    partitioned = union_by_name(
        lines.filter(~is_skewed), sum_by_day(lines.filter(is_skewed))
    ).repartition(num_partitions, *KEY)
    day_total = F.sum(coalesce("quantity", "quantity_invoiced")).over(
        sorted_for.rangeBetween(0, 0)
    )
    quantity = coalesce_zero(day_total).cast(partitioned.schema["quantity"].dataType)
    return (
        partitioned.withColumn("day", unix_date("invoice_date"))
        .withColumns(
            {"quantity": quantity, "previous_day": lag("day").over(sorted_for)}
        )
        .filter(~col("day").eqNullSafe(col("previous_day")))
        .select(*day_key, "day", "quantity")
    )


def get_window_start_monday(as_of: date, weeks: int) -> date:
    """Return the start date of the last `weeks` complete Monday-to-Sunday weeks before `as_of`."""
    return week_start(as_of) - timedelta(weeks=weeks)


def weekly_demand(invoices: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """Sum net `quantity` per key and zero-based `week` over the last `weeks` complete weeks, omitting empty ones."""
    start = get_window_start_monday(as_of, weeks)
    lines = drop_null_keys(invoices).filter(
        in_days_starting("invoice_date", start, 7 * weeks)
    )
    week = weeks_since("invoice_date", start).alias("week")
    return lines.groupBy(*KEY, week).agg(total("quantity_invoiced").alias("quantity"))


def aggregate_daily_by_origin(
    lines: DataFrame,
    origins: Sequence[date],
    lookback_days: int,
    horizon_days: int = 0,
    grain: Sequence[str] = (),
) -> DataFrame:
    """Replicate each key's daily totals for every `origin` whose window covers the day, so origins share one scan.

    `lines` are aggregated with `aggregate_by_key` by key, `invoice_date` and `grain`, ready for
    `sum_over_windows`. An origin's window covers the `lookback_days` days before it and the
    `horizon_days` days starting on it.

    The result is partitioned by key, with the partition count based on the larger of the line count
    and the (key, origin) pair count. Slow-moving products produce far more pairs than lines.
    """

    def in_origin_window(first_origin: Column, last_origin: Column) -> Column:
        return col("invoice_date").between(
            date_sub(first_origin, lookback_days),
            date_add(last_origin, horizon_days - 1),
        )

    spark = lines.sparkSession
    origins = sorted(set(origins))
    lines = lines.filter(in_origin_window(lit(min(origins)), lit(max(origins))))
    line_count, pair_count = _estimate_line_and_pair_counts(
        lines, origins, lookback_days, horizon_days
    )
    day_key = [*KEY, "invoice_date", *grain]
    num_partitions = partitions_for_row_count(spark, line_count)
    # Most (key, day) groups have a single line, so map-side aggregation would buffer nearly all of its input.
    lines = prepare_for_shuffle(lines, num_partitions).repartition(
        num_partitions, *day_key
    )
    daily_totals = aggregate_by_key(
        _split_quantity(lines).drop("quantity_invoiced"), key=day_key
    )
    # Partition and sort first to make each key's rows contiguous. The exploded rows can then be
    # aggregated within their partition, without a shuffle.
    return (
        daily_totals.repartition(
            partitions_for_row_count(spark, max(line_count, pair_count)), *KEY
        )
        .sortWithinPartitions(xxhash64(*KEY))
        .withColumn("origin", explode(lit(origins)))
        .filter(in_origin_window(col("origin"), col("origin")))
    )


def _estimate_line_and_pair_counts(
    lines: DataFrame, origins: Sequence[date], lookback_days: int, horizon_days: int
) -> tuple[int, int]:
    """Return the line count and an approximate upper bound on (key, origin) pairs, using a single scan."""
    line_count, key_count, min_date, max_date = lines.agg(
        count("*"),
        approx_count_distinct(xxhash64(*KEY)),
        F.min("invoice_date"),
        F.max("invoice_date"),
    ).first()
    if not line_count:
        return 0, 0
    # A key can match any origin window that overlaps the date range; a line only windows that overlap each other.
    origins_per_key = sum(
        (origin - max_date).days <= lookback_days
        and (min_date - origin).days < horizon_days
        for origin in origins
    )
    origins_per_line = max(
        sum(
            0 <= (later - origin).days < lookback_days + horizon_days
            for later in origins
        )
        for origin in origins
    )
    return line_count, min(key_count * origins_per_key, line_count * origins_per_line)


def _split_quantity(lines: DataFrame) -> DataFrame:
    """Split `quantity_invoiced` into `whole` units and a `fraction` in ticks, unless already split.

    Spark deserializes and reserializes every decimal sum for every row, even rows outside its window.
    Summing the two parts as integers is just as exact, and cheaper to compute and shuffle.
    """
    if "whole" in lines.columns:
        return lines
    quantity = col("quantity_invoiced")
    parts = {
        "whole": quantity.cast("long"),
        "fraction": (quantity * TICKS_PER_UNIT).cast("long") % TICKS_PER_UNIT,
    }
    return lines.withColumns(parts)

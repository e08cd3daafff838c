"""A bidirectional as-of join that avoids a many-to-many join between rows and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, last, lit, when

from stocklens.functions.dates import cast_to_date
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls, aggregate_by_key


def with_nearest_event_days(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    key: Sequence[str],
) -> DataFrame:
    """Add the dates of the previous and next events with the same key, or null if there is none.

    `next_event_day` is the date of the first event at or after the row's time, and
    `previous_event_day` is the latest event date before the row's date. Time columns may be dates or
    timestamps. Both sides are first aggregated to one row per key and day, so each window partition
    is bounded by the number of days, regardless of how many rows and events the key has.
    """
    dated = df.withColumn("_day", cast_to_date(time_col))
    day_key = [*key, "_day"]
    timeline = aggregate_by_key(
        drop_nulls(dated, *key, time_col).select(*day_key, lit(True).alias("asked")),
        drop_nulls(events, *key, event_time_col).select(
            *key,
            cast_to_date(event_time_col).alias("_day"),
            col(event_time_col).alias("_last_event"),
        ),
        key=day_key,
    )
    asc_window = Window.partitionBy(*key).orderBy("_day")
    desc_window = Window.partitionBy(*key).orderBy(desc("_day"))
    nearest_day = last(cast_to_date("_last_event"), ignorenulls=True)
    event_lookup = timeline.withColumns(
        {
            "previous_event_day": nearest_day.over(
                asc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_later_day": nearest_day.over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    next_day = when(col("_last_event") >= col(time_col), col("_day")).otherwise(
        col("_later_day")
    )
    return lookup_join(
        dated, event_lookup.filter("asked").drop("asked"), day_key
    ).select(*df.columns, "previous_event_day", next_day.alias("next_event_day"))

"""Publish each daily report under a stable view name and diff it against the previous snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from stocklens.config import COVER_HORIZON, KEY, Corrections
from stocklens.operators.measures import aggregate_by_key
from stocklens.operators.position import RATE_COLUMNS
from stocklens.plans.report.mart import publish_report
from stocklens.sources.extract import Source

_SALES_METRIC_COLUMNS = {
    "rate": RATE_COLUMNS[COVER_HORIZON],
    "condition": "sale_condition",
    "last_sale": "last_sale_order_date",
}


def publish_edition(
    spark: SparkSession,
    source: Source,
    target: str,
    view: str,
    as_of: date | None = None,
    corrections: Corrections = Corrections(),
) -> DataFrame:
    """Publish the report as the catalog `view` and return the `sales_changes` since the view's previous snapshot."""
    previous = spark.table(view) if spark.catalog.tableExists(view) else None
    publish_report(spark, source, target, as_of, corrections, view)
    current = spark.table(view)
    return sales_changes(current.limit(0) if previous is None else previous, current)


def sales_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the keys "added" to or "removed" from the report, and those whose 60-day rate or last sale "changed".

    Key matching is null-safe. `report_rows` is the key's row count in the current snapshot.
    """

    def aggregate_metrics(snapshot: DataFrame, prefix: str) -> DataFrame:
        # All rows for a key have the same rate, so take the max rather than the sum.
        metrics = (
            F.max(column).alias(f"{prefix}_{name}")
            for name, column in _SALES_METRIC_COLUMNS.items()
        )
        return snapshot.groupBy(*KEY).agg(count("*").alias(f"{prefix}_rows"), *metrics)

    is_unchanged = expr("old_rate <=> new_rate AND old_last_sale <=> new_last_sale")
    change_type = when(col("old_rows").isNull(), "added").when(
        col("new_rows").isNull(), "removed"
    )
    return (
        aggregate_by_key(
            aggregate_metrics(previous, "old"), aggregate_metrics(current, "new")
        )
        .select(
            *KEY,
            change_type.when(~is_unchanged, "changed").alias("change_type"),
            col("new_rows").alias("report_rows"),
            *(
                f"{prefix}_{name}"
                for name in _SALES_METRIC_COLUMNS
                for prefix in ("old", "new")
            ),
        )
        .filter(col("change_type").isNotNull())
    )

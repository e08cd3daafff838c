"""Publish the inventory report as the data mart table that dashboards query."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocklens.config import DEFAULT_AS_OF, Corrections
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators.report import build_report
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path


def publish_report(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date | None = None,
    corrections: Corrections = Corrections(),
    view: str | None = None,
) -> DataFrame:
    """Build the report for `as_of` (default: today) and overwrite the table at `target`.

    Returns the stored rows with exact decimal quantities. Raises `SchemaMismatch` if an input column is
    missing or has the wrong type. The previous snapshot stays readable until the new one is complete.
    The catalog `view`, if given, then points to the new snapshot, so dashboards can query a stable name.
    """
    as_of = as_of or date.today()
    report = build_report(open_extract(spark, source), as_of, corrections)
    metadata = {"as_of": as_of.isoformat(), "corrections": asdict(corrections)}
    mart = SnapshotTable(spark, target)
    published = mart.replace(report, metadata)
    if view:
        mart.expose_as(view)
    return published


def inventory_report(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    corrections: Corrections = Corrections(),
    view: str | None = None,
) -> DataFrame:
    """Publish and return stock, sales rates, last movement dates and days of cover per product and branch.

    Includes the `key_spine` keys whose product has a category, numbered by branch and then product.
    Days of cover and the sale condition are based on the 60-day rate. See `publish_report` for storage
    details.
    """
    target = target or make_unique_path(spark, "inventory_report")
    return cast_decimals_to_double(
        publish_report(spark, source, target, as_of, corrections, view)
    )


def inventory_report_corrected(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Publish and return the report with all five corrections enabled, giving valid transfer dates and lead times."""
    return inventory_report(spark, source, as_of, target, Corrections.all(), view)

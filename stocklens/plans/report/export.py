"""Export the report as CSV files for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length

from stocklens.config import DEFAULT_AS_OF, Corrections
from stocklens.functions.quantities import total, cast_decimals_to_double
from stocklens.operators.report import build_report
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.text_files import read_csv, write_csv
from stocklens.sources.workspace import make_unique_path


class IncompleteExport(RuntimeError):
    """Raised when the exported files fail the read-back completeness check."""


def export_report(report: DataFrame, target: str) -> DataFrame:
    """Publish a row-numbered report as CSV files and return their manifest.

    Afterwards, `SnapshotTable(spark, target).folder` contains ``branches/branch=<code>/*.csv`` and
    ``manifest``, with no files from earlier exports. The manifest is built by reading the files
    back, and the export is published only if it accounts for every row.
    """
    spark = report.sparkSession
    with SnapshotTable(spark, target).replacing(report.schema) as snapshot_path:
        write_csv(
            report, f"{snapshot_path}/branches", split_by="branch_code", label="branch"
        )
        manifest = _build_manifest(
            read_csv(spark, f"{snapshot_path}/branches", report.schema)
        )
        manifest.write.parquet(f"{snapshot_path}/manifest")
        manifest = spark.read.schema(manifest.schema).parquet(
            f"{snapshot_path}/manifest"
        )
        _check_complete(manifest, report.count())
    return manifest


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the export published at `target` using the report's schema."""
    export = SnapshotTable(spark, target)
    return read_csv(spark, f"{export.folder}/branches", export.schema)


def branch_report_export(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    corrections: Corrections = Corrections(),
) -> DataFrame:
    """Write the report as CSV files partitioned by branch, and return the manifest used to verify completeness."""
    report = build_report(open_extract(spark, source), as_of, corrections)
    return cast_decimals_to_double(
        export_report(report, target or make_unique_path(spark, "branch_report_export"))
    )


def _build_manifest(exported: DataFrame) -> DataFrame:
    return exported.groupBy("branch_code").agg(
        count("*").alias("report_rows"),
        F.min("row_number").alias("first_row"),
        F.max("row_number").alias("last_row"),
        F.sum("physical_stock_quantity").alias("physical_quantity"),
        total(length("product_name")).alias("name_characters"),
        count_if(col("product_name").isNull()).alias("unnamed_rows"),
    )


def _check_complete(manifest: DataFrame, expected_rows: int) -> None:
    has_gaps = col("report_rows") != col("last_row") - col("first_row") + 1
    actual_rows, branches_with_gaps = manifest.agg(
        total("report_rows"), count_if(has_gaps)
    ).first()
    if actual_rows != expected_rows or branches_with_gaps:
        raise IncompleteExport(
            f"Read back {actual_rows} of {expected_rows} rows; {branches_with_gaps} branches have gaps in their numbers"
        )

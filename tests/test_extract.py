"""Tests for reading input tables from folders, catalogs, DataFrames and ERP source relations."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from stocklens import Conventions, Extract, SchemaMismatch
from stocklens.plans.quality.validation import input_validation
from stocklens.plans.report.balances import product_attributes
from stocklens.plans.report.mart import inventory_report, inventory_report_corrected
from stocklens.plans.report.movements import last_receipt_from_moves
from stocklens.sources.loading import load_extract
from stocklens.sources.relations import RELATIONS, extract_from_relations
from stocklens.sources.schemas import REPORT_TABLES, SCHEMAS
from tests.support import assert_matches_sql, collect_sorted_rows, write_extract


@pytest.fixture(scope="module")
def tables(spark, messy_data) -> Extract:
    return Extract.from_folder(spark, messy_data)


def test_extra_columns_and_column_order_are_ignored(spark, tables):
    purchases = tables["open_purchases"]
    input_df = purchases.select(lit("x").alias("note"), *reversed(purchases.columns))
    result = Extract.from_frames(spark, {"open_purchases": input_df})["open_purchases"]
    assert result.schema == SCHEMAS["open_purchases"]


@pytest.mark.parametrize("job", [inventory_report, input_validation])
def test_schema_mismatch_fails_job_and_reports_all_errors(spark, tables, tmp_path, job):
    invalid_df = (
        tables["stock_moves"]
        .drop("move_date")
        .withColumn("quantity", col("quantity").cast("double"))
    )
    with pytest.raises(SchemaMismatch) as exc_info:
        job(spark, tables.replacing(stock_moves=invalid_df), target=str(tmp_path))
    assert str(exc_info.value) == (
        "Input table stock_moves: column move_date (timestamp_ntz) is missing; "
        "column quantity is double, not decimal(18,4)"
    )
    assert not list(tmp_path.iterdir())


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(
        SchemaMismatch, match="product_master cannot be opened: .*Path does not exist"
    ):
        product_attributes(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatch, match="no DataFrame is given for 'product_master'"
    ):
        product_attributes(spark, Extract.from_frames(spark, {}))


def test_streaming_source_validates_schema_and_allows_empty_folder(
    spark, tables, tmp_path
):
    (tmp_path / "invoice_lines.parquet").mkdir()
    assert (
        Extract.from_folder(spark, str(tmp_path)).feed("invoice_lines", 1).isStreaming
    )
    tables["stock_moves"].drop("move_state").write.parquet(
        str(tmp_path / "stock_moves.parquet")
    )
    with pytest.raises(SchemaMismatch, match="move_state"):
        Extract.from_folder(spark, str(tmp_path)).feed("stock_moves", 1)


def test_reads_tables_from_catalog(spark, tables, messy_data):
    spark.sql("CREATE DATABASE erp")
    tables["product_master"].write.saveAsTable("erp.product_master")
    assert_matches_sql(
        product_attributes(spark, Extract.from_catalog(spark, "erp")),
        "product_attributes",
        messy_data,
    )


def test_report_runs_on_source_relations(spark, sample_data):
    tables = Extract.from_folder(spark, sample_data)
    relations = {}
    for name, relation in RELATIONS.items():
        df = tables[relation.table]
        for column, tag in relation.tags.items():
            df = df.filter(col(column) == tag)
        renamed_cols = (
            col(target_col).alias(source_col)
            for source_col, target_col in relation.renamed.items()
        )
        relations[name] = df.select(*relation.kept, *renamed_cols)
    relations["a_products"] = relations["a_products"].withColumn(
        "id", col("id").cast("int")
    )
    report = inventory_report_corrected(
        spark, extract_from_relations(spark, relations, report_only=True)
    )
    assert_matches_sql(report, "inventory_report_corrected", sample_data)
    with pytest.raises(
        SchemaMismatch, match="invoices lacks the columns line_id, data_type, loaded_at"
    ):
        extract_from_relations(spark, relations).open("invoice_lines")


def test_rejects_relation_missing_required_column(spark, tables):
    extract = extract_from_relations(spark, {"a_pickings": tables["stock_pickings"]})
    with pytest.raises(SchemaMismatch, match="a_pickings lacks the columns state"):
        extract.open("stock_pickings")


def register_source_views(tables: Extract) -> dict[str, str]:
    for name, relation in RELATIONS.items():
        df = tables[relation.table]
        for column, tag in relation.tags.items():
            df = df.filter(col(column) == tag)
        df.select(*relation.columns.values()).toDF(
            *relation.columns
        ).createOrReplaceTempView(f"source_{name}")
    return {name: f"source_{name}" for name in RELATIONS}


def test_load_copies_all_rows_and_is_idempotent(spark, tables, tmp_path):
    for _ in range(2):
        manifest = load_extract(spark, register_source_views(tables), str(tmp_path))
    loaded = Extract.from_folder(spark, str(tmp_path))
    expected = tables.replacing(
        stock_balances=tables["stock_balances"].filter("stock_view <> 'other'")
    )
    row_counts = dict(manifest.groupBy("table_name").sum("row_count").collect())
    for name in REPORT_TABLES:
        expected_rows = collect_sorted_rows(expected[name])
        assert (collect_sorted_rows(loaded[name]), row_counts[name]) == (
            expected_rows,
            len(expected_rows),
        )


def test_load_fails_before_writing_on_missing_relation_or_type_mismatch(
    spark, tables, tmp_path
):
    view_names = register_source_views(tables)
    with pytest.raises(SchemaMismatch, match="b_moves cannot be opened as nowhere"):
        load_extract(spark, view_names | {"b_moves": "nowhere"}, str(tmp_path))
    timestamp_ltz_df = spark.table(view_names["b_moves"]).withColumn(
        "date", col("date").cast("timestamp")
    )
    timestamp_ltz_df.createOrReplaceTempView("zoned_moves")
    with pytest.raises(
        SchemaMismatch, match="b_moves: column date is timestamp, not timestamp_ntz"
    ):
        load_extract(spark, view_names | {"b_moves": "zoned_moves"}, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_jobs_respect_custom_conventions(spark, tmp_path):
    folder = write_extract(
        tmp_path,
        erp_products=[(1, "b", "X1"), (2, "b", "P2")],
        stock_moves=[
            (1, 1, 70, 5, "2025-01-01"),
            (2, 1, 8, 5, "2025-02-01"),
            (3, 2, 70, 5, "2025-03-01"),
        ],
    )
    extract = Extract.from_folder(
        spark, folder, Conventions(merchandise_prefix="X", supplier_location=70)
    )
    assert collect_sorted_rows(last_receipt_from_moves(spark, extract)) == [
        ("X1", None, datetime(2025, 1, 1))
    ]

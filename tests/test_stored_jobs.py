"""Tests for jobs that persist tables, covering reruns, late-arriving data and interrupted runs."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stocklens import Corrections, Extract
from stocklens.config import DEFAULT_AS_OF
from stocklens.crosscheck import build_sql
from stocklens.plans.quality.invoices import InvoiceStore, invoice_fact_load
from stocklens.plans.report.editions import publish_edition
from stocklens.plans.report.export import IncompleteExport, export_report, read_export
from stocklens.plans.report.mart import publish_report
from stocklens.plans.report.rate_history import backfill_rates
from stocklens.plans.report.refresh import RefreshableMart, inventory_mart_refresh
from stocklens.sources.tables import DatedTable, SnapshotTable
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    fail_before_publish,
    write_extract,
)


@pytest.fixture(scope="module")
def report(spark, messy_data, tmp_path_factory):
    return publish_report(
        spark, messy_data, str(tmp_path_factory.mktemp("mart")), DEFAULT_AS_OF
    )


def test_rerun_replaces_mart_only_on_success(spark, report, empty_data, tmp_path):
    target = str(tmp_path / "mart")
    SnapshotTable(spark, target).replace(report)
    with fail_before_publish("mart"):
        publish_report(spark, empty_data, target)
    assert collect_sorted_rows(
        SnapshotTable(spark, target).read()
    ) == collect_sorted_rows(report)

    start_date = date.today()
    publish_report(spark, empty_data, target)
    assert SnapshotTable(spark, target).read().isEmpty()
    assert (
        start_date
        <= date.fromisoformat(SnapshotTable(spark, target).notes["as_of"])
        <= date.today()
    )


def test_interrupted_refresh_applies_batch_exactly_once_on_retry(
    spark, messy_data, tmp_path
):
    with fail_before_publish("rows"):
        inventory_mart_refresh(spark, messy_data, target=str(tmp_path))
    assert not RefreshableMart(spark, str(tmp_path), DEFAULT_AS_OF).is_built
    with fail_before_publish("summary", after=1):
        inventory_mart_refresh(spark, messy_data, target=str(tmp_path))

    for _ in range(2):
        refreshed_df = inventory_mart_refresh(spark, messy_data, target=str(tmp_path))
        assert_matches_sql(refreshed_df, "inventory_mart_refresh", messy_data)


def test_refresh_with_corrections_matches_corrected_report(spark, messy_data, tmp_path):
    mart = inventory_mart_refresh(
        spark, messy_data, target=str(tmp_path), corrections=Corrections.all()
    )
    expected = query_duckdb(messy_data, build_sql("inventory_report_corrected"))
    assert_same_rows(
        mart.drop("refresh_action").collect(), [row[:-1] for row in expected]
    )
    assert not RefreshableMart(spark, str(tmp_path), DEFAULT_AS_OF).is_built


def test_refresh_action_reflects_only_current_batch(spark, tmp_path):
    def make_line(line_id: int, code: str, loaded_at: str) -> tuple:
        return line_id, code, "B1", "2025-08-01", 60, "erp_a", loaded_at

    def refresh() -> list[tuple]:
        mart = inventory_mart_refresh(spark, folder, target=str(tmp_path / "mart"))
        return collect_sorted_rows(
            mart, "product_code", "average_sale_60day_quantity", "refresh_action"
        )

    folder = write_extract(
        tmp_path / "in",
        product_master=[(code, "Tools") for code in ("P1", "P2", "P3")],
        invoice_lines=[
            make_line(1, "P1", "2025-08-24 23:59:59.999999"),
            make_line(2, "P2", "2025-08-25"),
        ],
    )
    assert refresh() == [("P1", 1, "kept"), ("P2", 1, "inserted")]
    add_file(
        folder,
        "invoice_lines",
        [
            make_line(3, "P1", "2025-08-25 00:00:00.000001"),
            make_line(4, "P3", "2025-09-01"),
        ],
    )
    assert refresh() == [("P1", 2, "updated"), ("P2", 1, "kept"), ("P3", 1, "inserted")]


def test_refresh_merges_duplicate_and_late_arriving_lines_after_interruption(
    spark, tmp_path
):
    first_line, late_line = (
        (n, code, "B1", "2025-08-01", 60, "erp_a", f"2025-08-{n}")
        for n, code in ((30, "P1"), (10, "P2"))
    )
    folder = write_extract(
        tmp_path / "in",
        product_master=[("P1", "Tools"), ("P2", "Tools")],
        invoice_lines=[first_line],
    )
    target = str(tmp_path / "mart")
    inventory_mart_refresh(spark, folder, target=target)
    add_file(folder, "invoice_lines", [first_line])
    with fail_before_publish("summary"):
        inventory_mart_refresh(spark, folder, target=target)
    add_file(folder, "invoice_lines", [late_line])

    mart = inventory_mart_refresh(spark, folder, target=target)
    assert collect_sorted_rows(
        mart, "average_sale_60day_quantity", "refresh_action"
    ) == [(1, "inserted"), (2, "updated")]
    expected = query_duckdb(folder, build_sql("inventory_report"))
    assert_same_rows(
        mart.drop("refresh_action").collect(), [row[:-1] for row in expected]
    )


def test_view_points_to_last_successfully_published_edition(spark, tmp_path):
    def publish() -> list[tuple]:
        changes = publish_edition(
            spark, folder, str(tmp_path / "mart"), "editions", DEFAULT_AS_OF
        )
        return collect_sorted_rows(
            changes, "branch_code", "change_type", "old_rate", "new_rate"
        )

    lines = [
        (1, "P1", "B1", "2025-08-01", 60),
        (2, "P1", "B2", "2025-08-01", 60),
        (3, "P1", None, "2025-08-01", 60),
    ]
    folder = write_extract(
        tmp_path / "in", product_master=[("P1", "Tools")], invoice_lines=lines
    )
    assert publish() == [
        ("B1", "added", None, 1),
        ("B2", "added", None, 1),
        (None, "added", None, 0),
    ]
    add_file(folder, "invoice_lines", [lines[0], (4, "P1", "B3", "2025-08-01", 30)])
    with fail_before_publish("mart"):
        publish()
    assert spark.table("editions").count() == 3
    assert publish() == [("B1", "changed", 1, 2), ("B3", "added", None, 0.5)]
    assert (spark.table("editions").count(), len(spark.table("editions").columns)) == (
        4,
        27,
    )


def test_export_round_trip_preserves_report(spark, report, tmp_path):
    manifest = export_report(report, str(tmp_path))
    branches_path = Path(SnapshotTable(spark, str(tmp_path)).folder, "branches")
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path))
    ) == collect_sorted_rows(report)
    assert len(list(branches_path.glob("branch=*"))) == manifest.count()

    product_names = {}
    for path in branches_path.glob("branch=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            product_names |= {
                int(row["row_number"]): row["product_name"]
                for row in csv.DictReader(csv_file)
            }
    assert product_names == {
        row_number: name or ""
        for row_number, name in collect_sorted_rows(
            report, "row_number", "product_name"
        )
    }


def test_published_export_excludes_files_from_previous_or_incomplete_exports(
    spark, report, tmp_path
):
    export_report(report, str(tmp_path))
    export_report(report.filter(col("branch_code") == "BR1"), str(tmp_path))
    with pytest.raises(IncompleteExport, match="gaps"):
        export_report(report.filter(col("row_number") % 2 == 0), str(tmp_path))
    published_path = Path(SnapshotTable(spark, str(tmp_path)).folder)
    assert {path.parent.name for path in published_path.rglob("*.csv")} == {
        "branch=BR1"
    }


def test_backfill_resumes_and_reprocesses_individual_dates(spark, messy_data, tmp_path):
    invoices = Extract.from_folder(spark, messy_data)["invoice_lines"]
    target = str(tmp_path / "history")
    june, july, august = dates = [date(2025, month, 1) for month in (6, 7, 8)]
    expected = collect_sorted_rows(
        backfill_rates(invoices, str(tmp_path / "at_once"), dates).read()
    )

    with fail_before_publish("history", after=1):
        backfill_rates(invoices, target, dates, dates_per_pass=1)
    june_files = set(DatedTable(spark, target, "as_of").read().inputFiles())
    history = backfill_rates(invoices, target, dates)
    assert collect_sorted_rows(history.read()) == expected
    assert set(history.read(june, june).inputFiles()) == june_files

    history = backfill_rates(
        invoices.filter(col("product_code") == "P1"), target, [july], redo=True
    )
    assert collect_sorted_rows(history.read()) == [
        row for row in expected if row[0] in (june, august) or row[1] == "P1"
    ]


def test_facts_and_quarantine_contain_each_source_row_once_after_reruns(
    spark, messy_data, tmp_path
):
    target = str(tmp_path / "invoices")
    invoice_fact_load(spark, messy_data, target)
    with fail_before_publish("invoices"):
        invoice_fact_load(spark, messy_data, target)
    invoice_fact_load(spark, messy_data, target)

    source_df = Extract.from_folder(spark, messy_data)["invoice_lines"]
    store = InvoiceStore(spark, target)
    assert collect_sorted_rows(
        store.facts().drop("invoice_month").union(store.quarantine().drop("outcome"))
    ) == collect_sorted_rows(source_df)
    assert all(
        day.replace(day=1) == month
        for day, month in collect_sorted_rows(
            store.facts(), "invoice_date", "invoice_month"
        )
    )
    assert Path(
        store.table.folder, "destination=fact", "invoice_month=2025-08-01"
    ).is_dir()


def test_heavily_duplicated_line_is_loaded_once(spark, tmp_path):
    line = (1, "P1", "B1", date(2025, 8, 1), 2, "erp_a", datetime(2025, 8, 1))
    folder = write_extract(
        tmp_path, invoice_lines=[line] * 60_000, product_master=[("P1",)]
    )
    assert collect_sorted_rows(invoice_fact_load(spark, folder)) == [
        ("erp_a", "loaded", 1, 2),
        ("erp_a", "repeat", 59_999, 119_998),
    ]

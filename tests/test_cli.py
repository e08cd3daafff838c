"""Tests for running jobs from the command line."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from stocklens.cli import main
from stocklens.jobs import discover_jobs
from stocklens.sources.tables import SnapshotTable
from tests.support import collect_sorted_rows, write_extract


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job_and_as_of_defaults_to_today(spark, tmp_path):
    data_dir = write_extract(
        tmp_path / "in",
        invoice_lines=[(1, "P1", "B1", date.today() - timedelta(days=3), 10)],
    )
    assert (
        main(
            [
                "sales_velocity",
                data_dir,
                "--horizons",
                "2",
                "5",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "avg_day_2", "avg_day_5"
    ) == [(0, 2)]


def test_inventory_report_accepts_correction_flags(spark, messy_data, tmp_path, capsys):
    options = ["--as-of", "2025-08-01", "--target", str(tmp_path), "--sum-on-hand"]
    assert main(["inventory_report", messy_data, *options]) == 0
    metadata = SnapshotTable(spark, str(tmp_path)).notes
    assert metadata["as_of"] == "2025-08-01"
    assert [name for name, enabled in metadata["corrections"].items() if enabled] == [
        "sum_on_hand"
    ]
    assert "day_of_supply" in capsys.readouterr().out


def test_invalid_input_schema_is_reported_on_stderr(spark, tmp_path, capsys):
    spark.range(1).write.parquet(str(tmp_path / "open_purchases.parquet"))
    assert main(["open_purchase_quantity", str(tmp_path)]) == 1
    assert "column product_code (string) is missing" in capsys.readouterr().err

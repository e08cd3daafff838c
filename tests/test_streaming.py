"""Streams must end up with the batch answer, however their rows are cut up and their runs interrupted."""

from __future__ import annotations

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from stocklens import Extract
from stocklens.config import KEY
from stocklens.sources import files
from stocklens.sources.tables import KeyedTable
from stocklens.sources.workspace import get_shared_folder
from stocklens.streaming.daily_demand import stream_daily_demand
from stocklens.streaming.movements import stream_last_movement, stream_location_balance
from stocklens.streaming.runner import build_range_filter
from stocklens.streaming.sales import stream_low_cover_alerts, stream_sales_velocity
from stocklens.streaming.shipments import stream_uninvoiced_shipments
from tests.messy import generate_messy_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    add_file,
    assert_matches_sql,
    executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
    fail_after_publish,
    fail_before_publish,
    write_extract,
)

STREAMING_TABLES = ("invoice_lines", "stock_moves")


def invoice(number: int, day: str, quantity: int) -> tuple:
    return number, "P1", "B1", day, quantity, "erp_b", "2025-09-01"


def shipment(number: int, day: str, quantity: int) -> tuple:
    return number, 1, 20, 9, day, quantity, "done"


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (stream_sales_velocity, "rates"),
        (stream_low_cover_alerts, "alerts"),
        (stream_daily_demand, "seen_lines"),
        (stream_last_movement, "last_movements"),
        (stream_location_balance, "balances"),
        (stream_uninvoiced_shipments, "invoiced"),
    ],
)
def test_stops_before_and_after_publishing_lose_and_double_nothing(
    spark, tmp_path, job, last_table
):
    tables = generate_messy_tables(seed=3)
    folder = write_extract(
        tmp_path / "in",
        **tables | {feed: tables[feed][0::3] for feed in STREAMING_TABLES},
    )

    def run():
        return job(spark, folder, target=str(tmp_path / "out"), files_per_batch=1)

    def deliver(third: int) -> None:
        for feed in STREAMING_TABLES:
            add_file(folder, feed, tables[feed][third::3])

    deliver(1)
    with fail_before_publish(last_table, after=1):
        run()
    deliver(2)
    with fail_after_publish(last_table):
        run()
    assert_matches_sql(run(), job.__name__, folder)


def test_copies_count_once_across_batches_whose_layers_have_been_merged(
    spark, tmp_path
):
    lines = generate_messy_tables(seed=4)["invoice_lines"]
    folder = write_extract(tmp_path / "in")
    for batch in range(9):
        add_file(folder, "invoice_lines", lines[batch::9] + lines[:20])
    result = stream_daily_demand(
        spark, folder, target=str(tmp_path / "out"), files_per_batch=1
    )
    assert_matches_sql(result, "stream_daily_demand", folder)
    assert KeyedTable(
        spark, str(tmp_path / "out/seen_lines"), ["block"]
    ).unused_folders()


def test_an_alert_is_raised_and_withdrawn(spark, tmp_path):
    folder = write_extract(
        tmp_path / "in",
        stock_balances=[("P1", "B1", "branch", 10)],
        invoice_lines=[invoice(1, "2025-08-01", 60)],
    )

    def alerts_after(line: tuple) -> list[tuple]:
        add_file(folder, "invoice_lines", [line])
        return collect_sorted_rows(
            stream_low_cover_alerts(spark, folder, target=str(tmp_path / "out")),
            "days_left",
        )

    assert alerts_after(invoice(2, "2025-09-01", 4)) == [(6,)]
    assert alerts_after(invoice(3, "2025-09-01", -1)) == []


def test_a_resumed_run_judges_all_alerts_by_the_stock_as_it_stands(spark, tmp_path):
    def remaining_after(change: int) -> list[tuple]:
        add_file(folder, "stock_balances", [("P1", "B1", "branch", change)])
        return collect_sorted_rows(
            stream_low_cover_alerts(spark, tables, target=str(tmp_path / "out")),
            "remaining_stock",
        )

    folder = write_extract(
        tmp_path / "in", invoice_lines=[invoice(1, "2025-08-01", 60)]
    )
    tables = Extract.from_folder(spark, folder)
    assert [remaining_after(change) for change in (1, 1000, -999)] == [
        [(1,)],
        [],
        [(2,)],
    ]


def test_a_small_batch_with_one_old_key_reads_and_shuffles_little_of_a_large_table(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(1_000_000).withColumn("units", lit(1)))
    table.upsert(spark.range(0, 1_000_000, 2).withColumn("units", lit(2)))
    batch = make_df(spark, [(7,), (999_990,), (999_993,)], "id long")
    assert table.read(build_range_filter(batch, "id")).count() == 5

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        touched = table.read(among=batch)
        assert collect_sorted_rows(touched) == [(7, 1), (999_990, 2), (999_993, 1)]
        plan = executed_plan(touched)
    assert plan.count("FileScan") == len(
        re.findall("BroadcastHashJoin .*LeftSemi", plan)
    )


@pytest.mark.parametrize(
    "job", [stream_last_movement, stream_daily_demand, stream_uninvoiced_shipments]
)
def test_batches_leave_no_working_tables_or_cached_rows(spark, tmp_path, job):
    def working_tables() -> int:
        return len(
            files.list_matching_names(
                spark, f"{get_shared_folder(spark)}/stocklens/working-*"
            )
        )

    folder = write_extract(tmp_path / "in")
    for number in range(2):
        add_file(folder, "invoice_lines", [invoice(number, "2025-08-01", 1)])
        add_file(folder, "stock_moves", [shipment(number, "2025-08-01", 1)])
    before = working_tables()
    with settings(spark, LARGE_DATA_SETTINGS):
        job(spark, folder, target=str(tmp_path / "out"), files_per_batch=1)
    assert working_tables() - before <= 1
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_a_catalog_table_can_be_a_feed(spark, messy_data):
    spark.sql("CREATE DATABASE feeds")
    Extract.from_folder(spark, messy_data)["invoice_lines"].write.saveAsTable(
        "feeds.invoice_lines"
    )
    rates = stream_sales_velocity(spark, Extract.from_catalog(spark, "feeds"))
    assert_matches_sql(rates, "stream_sales_velocity", messy_data)


def test_a_feed_may_be_any_streaming_dataframe_and_state_is_kept_on_disk(
    spark, messy_data, tmp_path
):
    moves = spark.read.parquet(f"{messy_data}/stock_moves.parquet")
    with pytest.raises(ValueError, match="nor given as a stream"):
        stream_location_balance(
            spark, Extract.from_frames(spark, {"stock_moves": moves})
        )

    moves.write.json(str(tmp_path / "in"))
    feed = spark.readStream.schema(moves.schema).json(str(tmp_path / "in"))
    balances = stream_location_balance(
        spark, Extract.from_frames(spark, {"stock_moves": feed}), str(tmp_path / "out")
    )
    assert_matches_sql(balances, "stream_location_balance", messy_data)
    assert any((tmp_path / "out/progress/state").rglob("*.changelog"))


def test_each_report_date_has_its_own_rates(spark, tmp_path):
    folder = write_extract(tmp_path / "in", invoice_lines=[invoice(1, "2025-08-25", 7)])
    for as_of, rate in [(date(2025, 9, 1), 1), (date(2025, 9, 2), 0)]:
        assert collect_sorted_rows(
            stream_sales_velocity(spark, folder, as_of, str(tmp_path / "out")),
            "avg_day_7",
        ) == [(rate,)]


def test_a_balance_that_returns_to_zero_disappears_even_by_a_very_old_file(
    spark, tmp_path
):
    folder = write_extract(
        tmp_path / "in", stock_moves=[(1, 1, 8, 20, None, 5, "done")]
    )
    target = str(tmp_path / "out")
    assert collect_sorted_rows(stream_location_balance(spark, folder, target)) == [
        (1, 8, -5),
        (1, 20, 5),
    ]
    add_file(folder, "stock_moves", [shipment(2, "2025-08-01", 5)])
    os.utime(max(Path(folder, "stock_moves.parquet").iterdir()), (10**9, 10**9))
    assert collect_sorted_rows(stream_location_balance(spark, folder, target)) == [
        (1, 8, -5),
        (1, 9, 5),
    ]


def test_an_invoice_clears_shipments_whether_it_comes_first_or_last(spark, tmp_path):
    folder = write_extract(
        tmp_path / "in",
        erp_products=[(1, "b", "P1")],
        erp_branches=[(1, "b", "B1")],
        stock_locations=[(20, "b", 1)],
        invoice_lines=[invoice(1, "2025-08-10", 1)],
        stock_moves=[
            shipment(20 + day, f"2025-08-{day:02d}", 2) for day in (2, 3, 10, 11, 25)
        ],
    )

    def open_shipments() -> list[tuple]:
        return collect_sorted_rows(
            stream_uninvoiced_shipments(spark, folder, target=str(tmp_path / "out")),
            "move_id",
            "overdue",
        )

    assert len(open_shipments()) == 5
    add_file(folder, "invoice_lines", [invoice(2, "2025-08-10", 2)])
    add_file(
        folder,
        "stock_moves",
        [shipment(day, f"2025-08-{day:02d}", 1) for day in (2, 3, 10, 11)],
    )
    assert open_shipments() == [
        (2, True),
        (11, True),
        (22, True),
        (31, True),
        (45, False),
    ]


def test_with_an_interval_a_job_keeps_watching_its_feed(spark, tmp_path):
    folder = write_extract(tmp_path / "in", invoice_lines=[invoice(1, "2025-08-31", 7)])

    def wait_for_rate(rate: int) -> None:
        for _ in range(300):
            table = KeyedTable(spark, str(tmp_path / "out/as_of=2025-09-01/rates"), KEY)
            if table.exists and collect_sorted_rows(table.read(), "avg_day_7") == [
                (rate,)
            ]:
                return
            time.sleep(0.2)
        pytest.fail(f"The rate never became {rate}")

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_sales_velocity,
            spark,
            folder,
            target=str(tmp_path / "out"),
            interval="1 second",
        )
        try:
            wait_for_rate(1)
            add_file(folder, "invoice_lines", [invoice(2, "2025-08-30", 14)])
            wait_for_rate(3)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(job.result(), "avg_day_7") == [(3,)]

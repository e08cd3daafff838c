"""Tests for physical plan properties that determine scalability: scans, shuffles, pushdown and broadcasts."""

from __future__ import annotations

import re

import pytest

from stocklens import Extract
from stocklens.config import KEY
from stocklens.plans.demand.products import top_sellers
from stocklens.plans.demand.series import demand_trend
from stocklens.plans.history.ledger import (
    fifo_holding_time,
    stock_ledger,
    stockout_spells,
)
from stocklens.plans.report.assembly import stock_position
from stocklens.plans.report.balances import located_stock
from stocklens.plans.report.movements import last_receipt_from_moves
from stocklens.plans.report.rates import days_of_cover, sales_velocity
from stocklens.plans.supply.replenishment import rebalancing_transfers
from stocklens.streaming.sales import stream_sales_velocity
from tests.support import (
    LARGE_DATA_SETTINGS,
    executed_plan,
    collect_sorted_rows,
    settings,
    write_extract,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_stock_position_scans_large_tables_once_and_limits_shuffles(spark, sample_data):
    plan = executed_plan(stock_position(spark, sample_data))
    for table in (
        "invoice_lines",
        "stock_moves",
        "stock_quants",
        "order_lines",
        "stock_pickings",
    ):
        assert len(find_file_scans(plan, table)) == 1
    assert count_shuffles(plan) <= 4
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_sales_velocity_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, sample_data
):
    plan = executed_plan(sales_velocity(spark, sample_data))
    assert count_shuffles(plan) == 1 and "partial_sum" in plan
    (scan,) = find_file_scans(plan, "invoice_lines")
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == [
        "product_code",
        "branch_code",
        "invoice_date",
        "quantity_invoiced",
    ]


def test_filters_are_pushed_down_to_scans(spark, sample_data):
    (invoice_scan,) = find_file_scans(
        executed_plan(days_of_cover(spark, sample_data)), "invoice_lines"
    )
    assert (
        "GreaterThanOrEqual(invoice_date,2025-07-03), LessThan(invoice_date,2025-09-01)"
        in invoice_scan
    )
    plan = executed_plan(last_receipt_from_moves(spark, sample_data))
    assert "EqualTo(location_id,8)" in find_file_scans(plan, "stock_moves")[0]
    assert (
        "StringStartsWith(default_code,P)" in find_file_scans(plan, "erp_products")[0]
    )


def test_date_partitioned_invoices_support_partition_pruning_and_streaming(
    spark, tmp_path
):
    lines = [
        (n, "P1", "B1", day, 60)
        for n, day in enumerate(["2024-01-01", "2025-08-31", None])
    ]
    tables = Extract.from_folder(
        spark, write_extract(tmp_path / "flat", invoice_lines=lines)
    )
    tables["invoice_lines"].write.partitionBy("invoice_date").parquet(
        str(tmp_path / "invoice_lines.parquet")
    )

    (scan,) = find_file_scans(
        executed_plan(demand_trend(spark, str(tmp_path))), "invoice_lines"
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-09-02", scan)
    assert collect_sorted_rows(
        stream_sales_velocity(spark, str(tmp_path)), "avg_day_60"
    ) == [(1,)]


def test_invoices_bucketed_by_key_need_no_shuffle(spark, sample_data):
    invoices = Extract.from_folder(spark, sample_data)["invoice_lines"]
    spark.sql("CREATE DATABASE bucketed")
    invoices.write.bucketBy(4, *KEY).saveAsTable("bucketed.invoice_lines")
    assert (
        count_shuffles(
            executed_plan(demand_trend(spark, Extract.from_catalog(spark, "bucketed")))
        )
        == 0
    )


def test_broadcast_joins_respect_size_threshold(spark, sample_data):
    assert count_shuffles(executed_plan(located_stock(spark, sample_data))) == 0
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "Broadcast" not in executed_plan(stock_position(spark, sample_data))


def test_top_sellers_applies_window_group_limit_before_shuffle(spark, sample_data):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        executed_plan(top_sellers(spark, sample_data)),
    )


def test_rebalancing_uses_no_joins_and_two_shuffles(spark, sample_data):
    plan = executed_plan(rebalancing_transfers(spark, sample_data))
    assert "Join" not in plan and count_shuffles(plan) == 2


@pytest.mark.parametrize("job", [stock_ledger, stockout_spells, fifo_holding_time])
def test_ledger_jobs_reuse_ledger_partitioning(spark, sample_data, job):
    assert count_shuffles(executed_plan(job(spark, sample_data))) == 2

"""Tests that the number of rows per task is bounded by the target partition size, regardless of input size."""

from __future__ import annotations

import re
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql.functions import spark_partition_id

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.jobs import discover_jobs
from stocklens.operators.portions import (
    flag_duplicates,
    prepare_for_shuffle,
    preaggregate_hot_rows,
)
from stocklens.operators.sales import daily_demand
from stocklens.plans.report.rate_history import backfill_rates
from stocklens.sources.extract import open_extract
from stocklens.sources.loading import load_extract
from stocklens.sources.relations import RELATIONS
from tests import support
from tests.test_extract import register_source_views

ROWS_PER_PARTITION = 200
LINE_COUNT = 4000
PRODUCTS = [f"P{number}" for number in range(500)]
JOBS = discover_jobs()
# Above this many shuffle partitions, a map task buffers its rows until it has read all of its input.
BYPASS_MERGE_THRESHOLD = 200
LARGE_PARTITION_COUNT = 250


@pytest.fixture(autouse=True)
def small_portions(spark):
    spark.conf.set("spark.stocklens.rowsPerPortion", ROWS_PER_PARTITION)
    yield
    spark.conf.unset("spark.stocklens.rowsPerPortion")


@pytest.fixture
def many_portions(spark, small_portions):
    spark.conf.set(
        "spark.stocklens.rowsPerPortion", LINE_COUNT // LARGE_PARTITION_COUNT
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_invoices(tmp_path_factory.mktemp("portions"), range(LINE_COUNT))


@pytest.fixture(scope="module")
def rare_sales(tmp_path_factory) -> str:
    """Synthetic products with one sale each, yielding several times as many cases as invoice lines."""
    days = (
        DEFAULT_AS_OF - timedelta(days=180 + i % 173)
        for i in range(5 * ROWS_PER_PARTITION)
    )
    lines = [
        (i, f"P{i}", "B1", day, 1 + i % 7, "erp_a", day) for i, day in enumerate(days)
    ]
    return support.write_extract(
        tmp_path_factory.mktemp("rare_sales"), invoice_lines=lines
    )


@pytest.fixture(scope="module")
def quiet_keys(spark, tmp_path_factory) -> str:
    """Synthetic products sold on two days each, with enough invoice lines to fill one partition per core."""
    line_ids = range(ROWS_PER_PARTITION * spark.sparkContext.defaultParallelism)
    lines = [
        (i, f"P{i // 2}", "B1", DEFAULT_AS_OF - timedelta(days=1 + i % 9), 2)
        for i in line_ids
    ]
    return support.write_extract(
        tmp_path_factory.mktemp("quiet_keys"), invoice_lines=lines
    )


@pytest.fixture(scope="module")
def best_seller(tmp_path_factory) -> str:
    """Synthetic lines for a hot key and a cold key, with nulls, duplicates, returns and very large daily totals."""
    max_quantity = Decimal("99999999999999.9999")
    sales = [(age, 1 + age % 3) for age in range(10, 22)] + [
        (9, None),
        (8, 5),
        (8, -5),
        (7, 90),
        (7, None),
        (None, 1),
    ]
    lines = [("P1", "B1", *sale) for sale in sales * ROWS_PER_PARTITION] + [
        ("", "B1", *sale) for sale in sales
    ]
    lines += [
        (None, "B1", 1, 1),
        ("P1", None, 1, 1),
        *[("P2", "B1", 1, max_quantity)] * 2,
    ]
    rows = [
        (i // 2, product, branch, age and DEFAULT_AS_OF - timedelta(days=age), quantity)
        for i, (product, branch, age, quantity) in enumerate(lines)
    ]
    return support.write_extract(
        tmp_path_factory.mktemp("best_seller"), invoice_lines=rows
    )


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to Parquet during a test, with its original partitioning."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def write_invoices(path, line_ids) -> str:
    """Write an extract of synthetic invoice lines. Repeated IDs produce exact duplicates."""

    def make_line(line_id: int) -> tuple:
        day = DEFAULT_AS_OF - timedelta(days=1 + line_id % 173)
        return (
            line_id * 16,
            PRODUCTS[line_id % len(PRODUCTS)],
            "B1",
            day,
            1 + line_id % 7,
            "erp_a",
            day,
        )

    product_master = [(code,) for code in PRODUCTS[5:]]
    return support.write_extract(
        path, invoice_lines=map(make_line, line_ids), product_master=product_master
    )


def find_df_with_column(dfs: list[DataFrame], column: str) -> DataFrame:
    return next(df for df in dfs if column in df.columns)


def assert_bounded_partitions(df: DataFrame) -> None:
    """Assert that no partition's share of the rows exceeds twice the target share, ROWS_PER_PARTITION / LINE_COUNT."""
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(sizes) / sum(sizes) <= 2 * ROWS_PER_PARTITION / LINE_COUNT


def shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle in the executed plan, starting from the scan."""
    return [
        int(count)
        for count in reversed(
            re.findall(r"- Exchange .*, (\d+)\), ", support.executed_plan(df))
        )
    ]


def test_no_sale_risk_builds_cases_in_bounded_partitions(spark, folder, written):
    assert JOBS["no_sale_risk"](spark, folder).count() == len(PRODUCTS)
    assert_bounded_partitions(find_df_with_column(written, "went_idle"))


def test_forecast_builds_cases_in_bounded_partitions(spark, folder, written):
    assert JOBS["demand_forecast"](spark, folder).count() == len(PRODUCTS)
    assert_bounded_partitions(find_df_with_column(written, "typical_size"))


def test_forecast_avoids_buffering_in_scan_stage(spark, folder, written, many_portions):
    result = JOBS["demand_forecast"](spark, folder)
    assert shuffle_partition_counts(find_df_with_column(written, "typical_size")) == [
        BYPASS_MERGE_THRESHOLD,
        LARGE_PARTITION_COUNT,
        LARGE_PARTITION_COUNT,
    ]
    with support.settings(spark, {"spark.stocklens.rowsPerPortion": str(LINE_COUNT)}):
        support.assert_same_rows(
            result.collect(), JOBS["demand_forecast"](spark, folder).collect()
        )


def test_network_plan_nets_and_aggregates_weeks_in_bounded_partitions(
    spark, folder, written
):
    JOBS["network_replenishment_plan"](spark, folder, weeks=LINE_COUNT // len(PRODUCTS))
    for column in ("balances", "ticks", "typical_size"):
        assert_bounded_partitions(find_df_with_column(written, column))


@pytest.mark.parametrize("values", [{}, support.LARGE_DATA_SETTINGS])
def test_code_repairs_aggregate_before_join(spark, folder, values):
    with support.settings(spark, values):
        result = JOBS["invoice_code_repairs"](spark, folder)
        plan_above_scan = support.executed_plan(result).partition(
            "FileScan parquet [product_code"
        )[0]
        assert (
            re.findall("Exchange|Join|HashAggregate", plan_above_scan)[-1]
            == "HashAggregate"
        )
        assert support.assert_matches_sql(result, "invoice_code_repairs", folder) == 5


def test_backtest_builds_cases_in_bounded_partitions(spark, folder):
    result = JOBS["horizon_backtest"](spark, folder)
    shuffles = re.findall(
        r"hashpartitioning\(product_code[^)]*, (\d+)\), (\w+)",
        support.executed_plan(result),
    )
    assert set(shuffles) == {
        (str(LINE_COUNT // ROWS_PER_PARTITION), "REPARTITION_BY_NUM")
    }
    support.assert_matches_sql(result, "horizon_backtest", folder)


def test_backtest_avoids_buffering_in_scan_stage(spark, folder, many_portions):
    result = JOBS["horizon_backtest"](spark, folder)
    # The 24 lines dated 31 August fall after the last origin's 30-day horizon, so there is one fewer partition.
    assert shuffle_partition_counts(result)[:-1] == [
        BYPASS_MERGE_THRESHOLD,
        LARGE_PARTITION_COUNT - 1,
        LARGE_PARTITION_COUNT - 1,
    ]
    support.assert_matches_sql(result, "horizon_backtest", folder)


def test_backtest_sizes_partitions_by_case_count_for_sparse_sales(spark, rare_sales):
    result = JOBS["horizon_backtest"](spark, rare_sales)
    _, num_partitions, _ = shuffle_partition_counts(result)
    assert (
        ROWS_PER_PARTITION / 2
        <= result.collect()[0].case_count / num_partitions
        <= ROWS_PER_PARTITION
    )
    support.assert_matches_sql(result, "horizon_backtest", rare_sales)


def test_rate_backfill_aggregates_in_bounded_partitions(spark, folder, written):
    support.assert_matches_sql(
        JOBS["sales_rate_backfill"](spark, folder), "sales_rate_backfill", folder
    )
    assert_bounded_partitions(find_df_with_column(written, "avg_day_7"))


def test_rate_backfill_avoids_buffering_in_scan_stage(
    spark, folder, written, many_portions
):
    support.assert_matches_sql(
        JOBS["sales_rate_backfill"](spark, folder), "sales_rate_backfill", folder
    )
    assert shuffle_partition_counts(find_df_with_column(written, "avg_day_7")) == [
        BYPASS_MERGE_THRESHOLD,
        LARGE_PARTITION_COUNT,
        LARGE_PARTITION_COUNT,
    ]


@pytest.mark.parametrize("days_apart", [1, 30])
def test_rate_backfill_sizes_partitions_by_output_rows_for_sparse_sales(
    spark, rare_sales, tmp_path, written, days_apart
):
    dates = [
        DEFAULT_AS_OF - timedelta(days=180 + days_apart * step) for step in range(-6, 6)
    ]
    backfill_rates(
        open_extract(spark, rare_sales)["invoice_lines"], str(tmp_path), dates
    )
    partition_ids_df = find_df_with_column(written, "avg_day_7").select(
        spark_partition_id().alias("task")
    )
    assert (
        max(size for _, size in partition_ids_df.groupBy("task").count().collect())
        <= 2 * ROWS_PER_PARTITION
    )


def test_rate_backfill_matches_sql_for_sparse_sales(spark, rare_sales):
    support.assert_matches_sql(
        JOBS["sales_rate_backfill"](spark, rare_sales),
        "sales_rate_backfill",
        rare_sales,
    )


@pytest.mark.parametrize("copies", [0, 5 * ROWS_PER_PARTITION])
def test_fact_load_uses_bounded_partitions(spark, tmp_path, written, copies):
    folder = write_invoices(tmp_path, [*range(LINE_COUNT), *range(50), *[77] * copies])
    support.assert_matches_sql(
        JOBS["invoice_fact_load"](spark, folder), "invoice_fact_load", folder
    )
    assert_bounded_partitions(find_df_with_column(written, "outcome"))


def test_only_hot_rows_are_preaggregated(spark):
    df = support.make_df(
        spark,
        [(1, "a"), (1, "a"), (2, None)] + [(None, None)] * ROWS_PER_PARTITION,
        "id long, name string",
    )
    assert support.collect_sorted_rows(preaggregate_hot_rows(df)) == [
        (1, "a", 1),
        (1, "a", 1),
        (2, None, 1),
        (None, None, ROWS_PER_PARTITION),
    ]


def test_manifest_avoids_buffering_in_scan_stage(spark, folder, tmp_path, written):
    manifest = load_extract(
        spark, register_source_views(open_extract(spark, folder)), str(tmp_path)
    )
    assert (
        "invoice_lines",
        None,
        LINE_COUNT,
        LINE_COUNT,
        0,
    ) in support.collect_sorted_rows(manifest)
    plan_above_scan, _ = support.executed_plan(
        find_df_with_column(written, "distinct_rows")
    ).split("FileScan parquet [line_id")
    first_operator = re.findall("(?:Exchange|Aggregate|Sort).*", plan_above_scan)[-1]
    assert (
        f", {LINE_COUNT // ROWS_PER_PARTITION}), REPARTITION_BY_NUM" in first_operator
    )


def test_manifest_counts_messy_data_exactly_across_partitions(
    spark, messy_data, tmp_path
):
    expected = []
    for relation in RELATIONS.values():
        where_clause = "".join(
            f" WHERE {column} = '{tag}'" for column, tag in relation.tags.items()
        )
        rows = support.query_duckdb(messy_data, f"FROM {relation.table}{where_clause}")
        tag_value = next(iter(relation.tags.values()), None)
        expected.append(
            (
                relation.table,
                tag_value,
                len(rows),
                len(set(rows)),
                sum(row.count(None) for row in rows),
            )
        )
    assert any(
        row_count > distinct > ROWS_PER_PARTITION and nulls
        for _, _, row_count, distinct, nulls in expected
    )
    manifest = load_extract(
        spark, register_source_views(open_extract(spark, messy_data)), str(tmp_path)
    )
    support.assert_same_rows(manifest.collect(), expected)


def test_flag_duplicates_preaggregates_hot_rows(spark):
    cold_rows = [
        ("a", None),
        ("a", None),
        (None, "a"),
        ("", None),
        (" ", None),
        ("A", None),
    ]
    flagged_df = flag_duplicates(
        support.make_df(
            spark,
            cold_rows + [(None, None)] * ROWS_PER_PARTITION,
            "code string, name string",
        )
    )
    first_occurrences = [(*row, 1, False) for row in set(cold_rows)]
    support.assert_same_rows(
        flagged_df.collect(),
        [
            *first_occurrences,
            ("a", None, 1, True),
            (None, None, ROWS_PER_PARTITION, False),
        ],
    )


def test_flag_duplicates_avoids_buffering_in_scan_stage(spark, folder, many_portions):
    flagged_df = flag_duplicates(open_extract(spark, folder)["invoice_lines"])
    assert shuffle_partition_counts(flagged_df)[-2:] == [
        BYPASS_MERGE_THRESHOLD,
        LARGE_PARTITION_COUNT,
    ]
    assert (
        support.collect_sorted_rows(flagged_df, "copies", "is_repeat")
        == [(1, False)] * LINE_COUNT
    )


def test_prepare_for_shuffle_preserves_rows_and_splits_hot_key(spark):
    rows = [("P1", i) for i in range(LINE_COUNT)] + [
        ("P1", 1),
        (None, None),
        (None, None),
    ]
    repartitioned_df = prepare_for_shuffle(
        support.make_df(spark, rows, "product_code string, quantity long"),
        LARGE_PARTITION_COUNT,
    )
    support.assert_same_rows(repartitioned_df.collect(), rows)
    assert_bounded_partitions(repartitioned_df)


@pytest.mark.parametrize(
    ("tasks", "portions"),
    [(1, BYPASS_MERGE_THRESHOLD), (BYPASS_MERGE_THRESHOLD, LARGE_PARTITION_COUNT)],
)
def test_prepare_for_shuffle_is_noop_when_it_would_not_reduce_buffering(
    spark, tasks, portions
):
    df = spark.range(LINE_COUNT, numPartitions=tasks)
    assert prepare_for_shuffle(df, portions) is df


def test_spike_detection_uses_bounded_partitions(spark, folder):
    plan = support.executed_plan(JOBS["demand_spikes"](spark, folder))
    shuffles = re.findall(r"hashpartitioning\([^)]*, (\d+)\), (\w+)", plan)
    assert (
        shuffles == [(str(LINE_COUNT // ROWS_PER_PARTITION), "REPARTITION_BY_NUM")] * 2
    )


def test_spike_detection_without_skew_uses_one_shuffle_and_one_sort(spark, quiet_keys):
    result = JOBS["demand_spikes"](spark, quiet_keys)
    assert (
        len(shuffle_partition_counts(result))
        == support.executed_plan(result).count(" Sort [")
        == 1
    )


def test_spike_detection_matches_sql_for_hot_and_cold_keys(spark, best_seller):
    result = JOBS["demand_spikes"](spark, best_seller)
    assert support.assert_matches_sql(result, "demand_spikes", best_seller) == 2
    _, plan_below_sort = support.executed_plan(result).split(" Sort [")
    assert "HashAggregate" in plan_below_sort


def test_intermittent_forecast_without_skew_uses_one_shuffle_and_one_sort(
    spark, quiet_keys
):
    result = JOBS["intermittent_demand_forecast"](spark, quiet_keys)
    assert (
        support.assert_matches_sql(result, "intermittent_demand_forecast", quiet_keys)
        > 0
    )
    plan = support.executed_plan(result)
    assert (
        len(shuffle_partition_counts(result)) == plan.count(" Sort [") == 1
        and "Aggregate" not in plan
    )


def test_intermittent_forecast_matches_sql_for_hot_and_cold_keys(spark, best_seller):
    result = JOBS["intermittent_demand_forecast"](spark, best_seller)
    assert (
        support.assert_matches_sql(result, "intermittent_demand_forecast", best_seller)
        == 2
    )
    _, plan_below_sort = support.executed_plan(result).split(" Sort [")
    assert "HashAggregate" in plan_below_sort


@pytest.mark.parametrize("data", ["best_seller", "messy_data", "empty_data"])
def test_daily_demand_matches_with_and_without_window(spark, request, data):
    lines_df = open_extract(spark, request.getfixturevalue(data))["invoice_lines"]
    baseline_df = daily_demand(lines_df)
    windowed_df = daily_demand(lines_df, Window.partitionBy(*KEY).orderBy("day")).drop(
        "day"
    )
    assert (windowed_df.dtypes, support.collect_sorted_rows(windowed_df)) == (
        baseline_df.dtypes,
        support.collect_sorted_rows(baseline_df),
    )


@pytest.mark.parametrize("copies", [0, 5 * ROWS_PER_PARTITION])
def test_daily_demand_stream_processes_batch_in_bounded_partitions(
    spark, tmp_path, copies
):
    folder = write_invoices(
        tmp_path / "in", [*range(LINE_COUNT), *range(50), *[77] * copies]
    )
    result = JOBS["stream_daily_demand"](spark, folder, target=str(tmp_path / "out"))
    support.assert_matches_sql(result, "stream_daily_demand", folder)
    # Each non-empty task writes its own seen_lines blocks, so the file count reflects the task count.
    assert (
        len(list(tmp_path.glob("out/seen_lines/data/*/*.parquet")))
        >= LINE_COUNT // ROWS_PER_PARTITION
    )

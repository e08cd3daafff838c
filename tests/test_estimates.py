"""Test the sketch-based approximate jobs against exact results."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from stocklens.plans.estimates import sketches
from stocklens.sources.tables import SnapshotTable
from tests.support import query_duckdb, collect_sorted_rows, write_extract

NON_NULL_KEY_FILTER = "product_code IS NOT NULL AND branch_code IS NOT NULL"


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory) -> str:
    """Write synthetic tables with enough distinct products per branch to put every sketch in estimation mode."""
    data_dir = write_extract(tmp_path_factory.mktemp("wide"))
    product_expr = "'P' || if(hash(n, 1) % 4 = 0, floor(sqrt(hash(n, 2) % 900))::INT, hash(n, 3) % 40000 + n % 5 * 12000)"
    table_queries = {
        "invoice_lines": f"""
            SELECT n AS line_id, {product_expr} AS product_code, 'B' || n % 5 AS branch_code,
                   DATE '2025-08-31' - (hash(n, 4) % 55)::INT AS invoice_date,
                   (1 + hash(n, 5) % 9)::DECIMAL(18, 4) AS quantity_invoiced,
                   'erp_a' AS data_type, TIMESTAMP '2025-09-01' AS loaded_at
            FROM range(500000) t(n)""",
        "stock_balances": """
            SELECT 'P' || n // 5 AS product, 'B' || n % 5 AS branch, 'branch' AS stock_view,
                   (hash(n) % 5000)::DECIMAL(18, 4) AS available_spot, available_spot AS physical
            FROM range(440000) t(n)""",
        "product_master": """
            SELECT 'P' || n AS default_code, 'C' || n % 2 AS product_category, '' AS sub_category, '' AS product_name,
                   1::DECIMAL(18, 4) AS unit_cost, NULL::VARCHAR AS replaced_by
            FROM range(88000) t(n)""",
    }
    for table_name, query in table_queries.items():
        duckdb.sql(query).write_parquet(
            f"{data_dir}/{table_name}.parquet/made-up.parquet"
        )
    return data_dir


@pytest.fixture(params=["messy_data", "wide_data", "empty_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_product_estimates_are_within_five_percent(spark, folder, tmp_path):
    exact = query_duckdb(
        folder,
        f"""SELECT ['branch_month', 'branch', 'month', 'total'][1 + grouping(branch_code, month)], branch_code, month,
                   count(*), count(DISTINCT product_code)
            FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM invoice_lines)
            WHERE quantity_invoiced > 0 AND month IS NOT NULL AND {NON_NULL_KEY_FILTER}
            GROUP BY CUBE (branch_code, month) HAVING count(*) > 0""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            sketches.approx_active_products(spark, folder, str(tmp_path))
        )
    }
    assert estimates == {row[:4]: pytest.approx(row[4], rel=0.05) for row in exact}
    assert SnapshotTable(spark, str(tmp_path)).read().count() == sum(
        row[0] == "branch_month" for row in exact
    )


def test_cover_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = query_duckdb(
        folder,
        """SELECT category, list((60 * stock)::DOUBLE / sold::DOUBLE)
           FROM (SELECT product, branch, sum(available_spot) AS stock FROM stock_balances GROUP BY ALL)
           JOIN (SELECT product_code AS product, branch_code AS branch, sum(quantity_invoiced) AS sold
                 FROM invoice_lines WHERE DATE '2025-09-01' - invoice_date BETWEEN 1 AND 60 GROUP BY ALL)
           USING (product, branch)
           JOIN (SELECT default_code AS product, min(product_category) AS category FROM product_master GROUP BY ALL)
           USING (product)
           WHERE stock > 0 AND sold > 0 AND category IS NOT NULL GROUP BY ALL""",
    )
    days_of_cover = {category: sorted(values) for category, values in exact}
    estimates = collect_sorted_rows(sketches.approx_cover_quantiles(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        category: len(values) for category, values in days_of_cover.items()
    }
    for category, count, *quantiles in estimates:
        for percentile, quantile in zip((10, 50, 90, 99), quantiles, strict=True):
            min_rank = max(1, math.floor(Fraction(2 * percentile - 1, 200) * count))
            max_rank = min(count, math.ceil(Fraction(2 * percentile + 1, 200) * count))
            assert (
                days_of_cover[category][min_rank - 1]
                <= quantile
                <= days_of_cover[category][max_rank - 1]
            )


def test_frequent_products_have_full_recall_and_bounded_count_error(spark, folder):
    counts = query_duckdb(
        folder,
        f"""SELECT branch_code, product_code, count(*), sum(count(*)) OVER (PARTITION BY branch_code)
            FROM invoice_lines WHERE {NON_NULL_KEY_FILTER} GROUP BY branch_code, product_code""",
    )
    exact = {
        (branch, product): (line_count, total_lines)
        for branch, product, line_count, total_lines in counts
    }
    estimates = collect_sorted_rows(sketches.approx_frequent_products(spark, folder))
    assert {
        key
        for key, (line_count, total_lines) in exact.items()
        if line_count * 100 >= total_lines
    } <= {row[:2] for row in estimates}
    for branch, product, estimate, branch_lines in estimates:
        line_count, total_lines = exact.pop((branch, product))
        assert branch_lines == total_lines
        assert line_count >= 0.008 * total_lines
        assert abs(estimate - line_count) <= 0.001 * total_lines


def test_branch_overlap_is_within_five_points_of_exact_jaccard(spark, folder):
    products_by_branch = defaultdict(set)
    for branch, product in query_duckdb(
        folder,
        f"""SELECT DISTINCT branch_code, product_code FROM invoice_lines
            WHERE quantity_invoiced > 0 AND DATE '2025-09-01' - invoice_date BETWEEN 1 AND 180 AND {NON_NULL_KEY_FILTER}""",
    ):
        products_by_branch[branch].add(product)
    assert collect_sorted_rows(sketches.approx_branch_overlap(spark, folder)) == [
        (
            branch_a,
            branch_b,
            pytest.approx(
                len(products_a & products_b) / len(products_a | products_b), abs=0.05
            ),
        )
        for (branch_a, products_a), (branch_b, products_b) in combinations(
            sorted(products_by_branch.items()), 2
        )
    ]

"""Tests for the ML models: holdout accuracy, data leakage, and behaviour on sparse or empty input."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Collection
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_distinct, lit, pmod, xxhash64

from stocklens import Extract
from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.crosscheck import build_sql
from stocklens.functions.dates import timestamp_ntz_literal
from stocklens.plans.catalogue.assortment import assortment_recommendations
from stocklens.plans.catalogue.classification import category_prediction
from stocklens.plans.demand.segments import seasonal_segments
from stocklens.plans.forecasting.deliveries import receipt_date_forecast
from stocklens.plans.forecasting.demand import demand_forecast
from stocklens.plans.forecasting.features import build_sales_features
from stocklens.plans.forecasting.idle_risk import no_sale_risk
from stocklens.sources.tables import SnapshotTable
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_sorted_rows,
    write_extract,
)


def records(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def drop_invoice_lines_since(spark, folder: str, origin: date) -> Extract:
    tables = Extract.from_folder(spark, folder)
    return tables.replacing(
        invoice_lines=tables["invoice_lines"].where(col("invoice_date") < lit(origin))
    )


def test_demand_forecast_outperforms_60_day_baseline(
    spark, large_sample_data, tmp_path
):
    result = demand_forecast(spark, large_sample_data, target=str(tmp_path)).toPandas()
    expected = query_duckdb(
        large_sample_data,
        """SELECT product_code, branch_code, coalesce(sum(units) FILTER (age BETWEEN 1 AND 60), 0)::DOUBLE / 2,
                  coalesce(sum(units) FILTER (age BETWEEN -29 AND 0), 0)::DOUBLE
           FROM (SELECT *, quantity_invoiced AS units, DATE '2025-08-02' - invoice_date AS age FROM invoice_lines)
           WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
           GROUP BY ALL HAVING bool_or(age BETWEEN 1 AND 180)""",
    )
    assert_same_rows(
        records(result, *KEY, "baseline_quantity", "actual_quantity"), expected
    )

    actual = result.actual_quantity
    assert (result.forecast_quantity - actual).abs().mean() < 0.95 * (
        result.baseline_quantity - actual
    ).abs().mean()
    assert result.forecast_quantity.sum() == pytest.approx(actual.sum(), rel=0.1)
    stored_totals = (
        SnapshotTable(spark, str(tmp_path))
        .read()
        .groupBy("origin")
        .sum("forecast_quantity")
    )
    assert collect_sorted_rows(stored_totals) == [
        (DEFAULT_AS_OF, pytest.approx(actual.sum(), rel=0.2))
    ]


def test_no_sale_risk_has_high_auc_and_is_calibrated(spark, sample_data, tmp_path):
    result = no_sale_risk(spark, sample_data, target=str(tmp_path)).toPandas()
    expected = query_duckdb(
        sample_data,
        """SELECT product_code, branch_code, NOT bool_or(age BETWEEN -59 AND 0)
           FROM (SELECT *, DATE '2025-07-03' - invoice_date AS age FROM invoice_lines WHERE quantity_invoiced > 0)
           WHERE product_code IS NOT NULL AND branch_code IS NOT NULL
           GROUP BY ALL HAVING bool_or(age BETWEEN 1 AND 180)""",
    )
    assert_same_rows(records(result, *KEY, "went_idle"), expected)

    idle_probs, active_probs = (
        result.idle_probability[result.went_idle == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(idle_probs, active_probs).mean() > 0.75
    assert result.idle_probability.mean() == pytest.approx(
        result.went_idle.mean(), abs=0.04
    )
    assert set(
        collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read(), "origin")
    ) == {(DEFAULT_AS_OF,)}


@pytest.mark.parametrize(
    ("job", "origin", "prediction", "highest"),
    [
        (demand_forecast, date(2025, 8, 2), "forecast_quantity", 1e12),
        (no_sale_risk, date(2025, 7, 3), "idle_probability", 1),
    ],
)
def test_holdout_invoice_lines_do_not_leak_into_predictions(
    spark, messy_data, job, origin, prediction, highest
):
    predicted = collect_sorted_rows(job(spark, messy_data), *KEY, prediction)
    assert predicted == collect_sorted_rows(
        job(spark, drop_invoice_lines_since(spark, messy_data, origin)),
        *KEY,
        prediction,
    )
    assert predicted and all(0 <= value <= highest for *_, value in predicted)


@pytest.mark.parametrize(
    "days",
    [
        ["2025-07-01"],
        ["2025-06-20", "2025-07-10"],
        [f"2025-0{month}-15" for month in range(1, 9)],
    ],
)
def test_single_key_input_produces_predictions(spark, tmp_path, days):
    folder = write_extract(
        tmp_path, invoice_lines=[(n, "P1", "B1", day, 4) for n, day in enumerate(days)]
    )
    assert 0 <= demand_forecast(spark, folder).first().forecast_quantity <= 20
    assert 0 <= no_sale_risk(spark, folder).first().idle_probability <= 1


@pytest.mark.parametrize(
    "job",
    [
        demand_forecast,
        no_sale_risk,
        receipt_date_forecast,
        seasonal_segments,
        category_prediction,
        assortment_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_training_examples_include_oldest_invoice_lines(spark, tmp_path):
    lines = [
        (line_id, "P1", "B1", day, 1)
        for line_id, day in enumerate(["2015-01-01", "2025-08-31"])
    ]
    invoices = Extract.from_folder(spark, write_extract(tmp_path, invoice_lines=lines))[
        "invoice_lines"
    ]
    (oldest,), (latest,) = collect_sorted_rows(
        build_sales_features(invoices, date(2025, 9, 1), 30), "origin"
    )
    assert date(2015, 1, 1) < oldest <= date(2015, 1, 31) and latest == date(2025, 9, 1)


def test_predicted_lead_times_outperform_planned_lead_times(spark, large_sample_data):
    result = (
        receipt_date_forecast(spark, large_sample_data)
        .toPandas()
        .dropna(subset=["planned_days", "actual_days"])
    )
    actual = result.actual_days
    assert (result.predicted_days - actual).abs().mean() < 0.5 * (
        result.planned_days - actual
    ).abs().mean()


def test_holdout_pickings_and_order_statuses_do_not_leak_into_lead_times(
    spark, messy_data
):
    tables = Extract.from_folder(spark, messy_data)
    masked_tables = tables.replacing(
        stock_pickings=tables["stock_pickings"].where(
            col("date_done") < timestamp_ntz_literal(date(2025, 5, 1))
        ),
        order_headers=tables["order_headers"].withColumn("order_status", lit("draft")),
    )
    result = receipt_date_forecast(spark, tables)
    predicted = collect_sorted_rows(result, "order_id", "predicted_days")
    assert predicted == collect_sorted_rows(
        receipt_date_forecast(spark, masked_tables), "order_id", "predicted_days"
    )
    assert all(days >= 0 for _, days in predicted)

    holdout_sql = f"SELECT * EXCLUDE (ordered_at) FROM ({build_sql('first_receipts')}) WHERE ordered_at >= '2025-05-01'"
    assert_same_rows(
        result.drop("predicted_days").collect(), query_duckdb(messy_data, holdout_sql)
    )


def test_lead_time_falls_back_to_planned_or_default_without_history(spark, tmp_path):
    order = {"order_type": "purchase", "ordered_at": "2025-06-01"}
    etas = ["2025-06-04", "2025-05-01", None]
    folder = write_extract(
        tmp_path,
        order_headers=[
            order | {"order_id": n, "eta": eta} for n, eta in enumerate(etas)
        ],
    )
    assert collect_sorted_rows(
        receipt_date_forecast(spark, folder), "order_id", "predicted_days"
    ) == [(0, 3), (1, 14), (2, 14)]


def get_verified_segments(spark, folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Check peak months and centroid distances, then return the segments and the reference sales profiles."""
    result = (
        seasonal_segments(spark, folder)
        .toPandas()
        .set_index("product_code")
        .sort_index()
    )
    monthly_rows = query_duckdb(
        folder,
        """SELECT product_code, month(invoice_date), sum(quantity_invoiced)::DOUBLE FROM invoice_lines
           WHERE quantity_invoiced > 0 AND product_code IS NOT NULL
             AND invoice_date BETWEEN '2023-09-01' AND '2025-08-31'
           GROUP BY 1, 2 QUALIFY sum(count(DISTINCT year(invoice_date))) OVER (PARTITION BY product_code) >= 18""",
    )
    monthly_sales = (
        pd.DataFrame(monthly_rows).pivot(index=0, columns=1, values=2).fillna(0)
    )
    profiles = monthly_sales.div(monthly_sales.sum(axis=1), axis=0)
    distances = (
        (profiles - profiles.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.peak_month.to_dict() == monthly_sales.idxmax(axis=1).to_dict()
    assert result.distance.to_dict() == pytest.approx(distances.to_dict())
    return result, profiles


def test_seasonal_segments_have_low_within_cluster_variance(spark, sample_data):
    result, profiles = get_verified_segments(spark, sample_data)
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert (
        result.distance.sum()
        < 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_seasonal_segments_handle_messy_data(spark, messy_data):
    result, _ = get_verified_segments(spark, messy_data)
    assert result.segment.between(1, 5).all()


def test_equal_profiles_share_a_segment(spark, tmp_path):
    days = pd.date_range("2023-09-01", periods=24, freq="MS").date
    lines = [
        (0, code, None, day, qty)
        for code, qty in [("P1", 1), ("P2", "0.3"), ("P3", "0.7")]
        for day in days
    ]
    result = collect_sorted_rows(
        seasonal_segments(spark, write_extract(tmp_path, invoice_lines=lines))
    )
    assert [row[1:] for row in result] == [(1, 1, pytest.approx(0))] * 3


def test_category_prediction_is_accurate_and_calibrated(spark, large_sample_data):
    labelled = (
        category_prediction(spark, large_sample_data)
        .toPandas()
        .dropna(subset="known_category")
    )
    accuracy = (labelled.predicted_category == labelled.known_category).mean()
    assert accuracy > 0.9
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    others = [
        ("T1", "Tools", "steel hammer"),
        ("T2", "Tools", "hammer"),
        ("W1", "Paint", "white gloss"),
        ("X", None),
    ]
    variants = [
        ("Tools", "claw hammer"),
        ("Paint", 'CLAW "Ham"mer'),
        ("Unique", "Claw Hammer"),
        (None, "claw hammer"),
    ]
    predictions = set()
    for index, (category, name) in enumerate(variants):
        products = [
            (code, label, None, *names)
            for code, label, *names in [*others, ("NEW", category, name)]
        ]
        result = category_prediction(
            spark, write_extract(tmp_path / str(index), product_master=products)
        )
        by_product = {
            code: tuple(prediction) for code, _, *prediction in result.collect()
        }
        assert all(
            predicted and 0 < confidence <= 1
            for predicted, confidence in by_product.values()
        )
        predictions.add(by_product["NEW"])
    assert [predicted for predicted, _ in predictions] == ["Tools"]


def test_category_predictions_match_leave_one_out_naive_bayes(spark, messy_data):
    products = query_duckdb(
        messy_data,
        """SELECT default_code, min(product_category), replace(lower(coalesce(min(product_name), '')), '"', '')
           FROM product_master WHERE default_code IS NOT NULL GROUP BY ALL""",
    )
    tokens = {
        code: set(re.findall(r"\b[^\W\d_]\w*", name)) for code, _, name in products
    }

    def doc_frequency(token: str, codes: Collection[str]) -> float:
        return sum(token in tokens[code] for code in codes) / len(codes)

    for code, _, predicted, confidence in category_prediction(
        spark, messy_data
    ).collect():
        codes_by_category = defaultdict(list)
        for other_code, category, _ in products:
            if other_code != code and category is not None:
                codes_by_category[category].append(other_code)
        scores = {
            category: len(codes)
            * math.prod(
                0.9 * doc_frequency(token, codes) + 0.1 * doc_frequency(token, tokens)
                for token in tokens[code]
            )
            for category, codes in codes_by_category.items()
        }
        assert scores[predicted] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(scores[predicted] / sum(scores.values()))


def test_single_labelled_product_has_null_prediction(spark, tmp_path):
    result = category_prediction(
        spark, write_extract(tmp_path, product_master=[("A", "Tools"), ("B", None)])
    )
    assert collect_sorted_rows(result) == [
        ("A", "Tools", None, None),
        ("B", None, "Tools", 1),
    ]


def test_recommendations_recover_held_out_product_branch_pairs(
    spark, large_sample_data
):
    tables = Extract.from_folder(spark, large_sample_data)

    def is_held_out(product_col: str, branch_col: str):
        return pmod(xxhash64(product_col, branch_col), lit(7)) == 0

    invoices = tables["invoice_lines"]
    training_tables = tables.replacing(
        invoice_lines=invoices.where(~is_held_out(*KEY)),
        stock_balances=tables["stock_balances"].where(
            ~is_held_out("product", "branch")
        ),
    )
    holdout_keys = set(
        collect_sorted_rows(invoices.where(is_held_out(*KEY)).select(*KEY).distinct())
    )
    recommended = collect_sorted_rows(
        assortment_recommendations(spark, training_tables), *KEY
    )

    baseline_precision = len(holdout_keys) / np.prod(
        invoices.agg(*map(count_distinct, KEY)).first()
    )
    assert (
        len(holdout_keys.intersection(recommended)) / len(recommended)
        > 10 * baseline_precision
    )


def test_recommendation_scores_match_similarity_weighted_votes(spark, messy_data):
    assortments = defaultdict(set)
    for branch, code in query_duckdb(
        messy_data,
        """SELECT branch_code, product_code FROM invoice_lines
           WHERE quantity_invoiced > 0 AND DATE '2025-09-01' - invoice_date BETWEEN 1 AND 180
             AND product_code IS NOT NULL AND branch_code IS NOT NULL""",
    ):
        assortments[branch].add(code)
    in_stock = query_duckdb(
        messy_data,
        "SELECT branch, product FROM stock_balances GROUP BY ALL HAVING sum(physical) > 0",
    )
    active_products = query_duckdb(
        messy_data,
        "SELECT default_code FROM product_master GROUP BY ALL HAVING count(replaced_by) = 0",
    )

    expected = defaultdict(float)
    for branch, codes in assortments.items():
        peers = [
            ((len(codes & peer_codes) / len(codes | peer_codes)) ** 3, peer_codes)
            for peer, peer_codes in assortments.items()
            if peer != branch
        ]
        for weight, peer_codes in peers:
            for code in peer_codes - codes:
                if (
                    weight
                    and (code,) in active_products
                    and (branch, code) not in in_stock
                ):
                    expected[branch, code] += weight / sum(
                        weight for weight, _ in peers
                    )
    actual = collect_sorted_rows(
        assortment_recommendations(spark, messy_data),
        "branch_code",
        "product_code",
        "score",
    )
    assert actual and {row[:2]: row[2] for row in actual} == pytest.approx(
        dict(expected)
    )


def test_recommendations_favour_similar_branches_and_exclude_stocked_or_replaced_products(
    spark, tmp_path
):
    assortments = {
        "own": "abcd",
        "twin": "abcdxsr?",
        "distant": "ayz",
        "unrelated": "q",
    }
    folder = write_extract(
        tmp_path,
        invoice_lines=[
            (0, code, branch, "2025-08-01", 6)
            for branch, codes in assortments.items()
            for code in codes
        ],
        product_master=[
            {"default_code": code, "replaced_by": "x" if code == "r" else None}
            for code in "abcdxyzqsr"
        ],
        stock_balances=[("s", "own", "branch", 0, 1)],
    )
    result = assortment_recommendations(spark, folder).where(
        col("branch_code") == "own"
    )
    assert collect_sorted_rows(result, "rank", "product_code", "peer_quantity_30d") == [
        (1, "x", 1),
        (2, "y", 1),
        (3, "z", 1),
    ]

"""Test that each correction's predicted impact matches its actual effect on the inventory report."""

from __future__ import annotations

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import fields

from stocklens import Corrections
from stocklens.plans.quality.report_audit import correction_impact
from stocklens.plans.report.mart import inventory_report


def test_impact_counts_match_changed_report_keys(spark, messy_data):
    def collect_rows_by_key(corrections: Corrections) -> dict[tuple, Counter]:
        rows_by_key = defaultdict(Counter)
        for row in (
            inventory_report(spark, messy_data, corrections=corrections)
            .drop("row_number")
            .collect()
        ):
            rows_by_key[row.branch_code, row.product_code][row] += 1
        return rows_by_key

    names = [field.name for field in fields(Corrections)]
    with ThreadPoolExecutor() as pool:
        baseline, *corrected = pool.map(
            collect_rows_by_key,
            [Corrections(), *(Corrections(**{name: True}) for name in names)],
        )
    impact = correction_impact(spark, messy_data).collect()

    assert {row.branch_code: row.report_keys for row in impact} == Counter(
        branch for branch, _ in baseline
    )
    for name, report in zip(names, corrected):
        changed_by_branch = Counter(
            key[0] for key in baseline if report[key] != baseline[key]
        )
        assert (
            changed_by_branch
            and {row.branch_code: row[name] for row in impact if row[name]}
            == changed_by_branch
        ), name

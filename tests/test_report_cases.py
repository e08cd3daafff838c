"""Tests for the inventory report against hand-calculated results. Each product represents one test case."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import date, datetime

import pytest

from stocklens import Corrections
from stocklens.plans.report.mart import inventory_report
from stocklens.plans.report.movements import (
    last_receipt_from_moves,
    last_sale_from_moves,
)
from tests.support import collect_sorted_rows, write_extract

AS_OF = date(2024, 3, 31)

STOCKED_PRODUCTS = [
    "P_TRANSFER",
    "P_MONTH_END",
    "P_UNDELIVERED",
    "P_EARLY",
    "P_LATE",
    "P_UNSHIFTED",
    "P_SHARED",
    "P_UNSOLD",
]
PRODUCT_CODES = [
    *STOCKED_PRODUCTS,
    *(
        "P_FULL",
        "P_STAGED",
        "P_BOTH_VIEWS",
        "P_NO_BRANCH",
        "P_MOVED",
        "P_EDGES",
        "P_CANCELLED",
        "P_RETURNED",
    ),
    *("M_STAGED", "M_STOCKED", "P_NO_CATEGORY"),
]
# Every product exists in both ERP systems, with different IDs.
A_ID = {code: product_id for product_id, code in enumerate(PRODUCT_CODES)}
B_ID = {code: product_id for product_id, code in enumerate(reversed(PRODUCT_CODES))}

TRANSIT, QC, ADJUSTMENT, VIRTUAL_ADJUSTMENT, VIRTUAL_QC, UNFLAGGED, NOWHERE = range(
    1, 8
)
SUPPLIERS, BUYERS, SHELF = 8, 9, 20

PURCHASES = {
    "PO1": (["P_FULL"], ["2024-02-27 18:00"]),
    "PO2": (["P_UNDELIVERED"], []),
    "PO3": (["P_EARLY"], ["2024-03-01 16:59:59"]),
    "PO4": (["P_LATE"], ["2024-03-01 17:00"]),
    "PO5": (["P_SHARED", "P_UNSOLD"], ["2024-03-01", "2024-03-09"]),
}
TRANSFERS = [
    ("P_FULL", "received", "2024-03-05"),
    ("P_FULL", "shipped", "2024-03-29"),
    ("P_TRANSFER", "shipped", "2024-03-29"),
    ("P_TRANSFER", "received", "2024-03-20"),
    ("P_TRANSFER", None, "2024-03-25"),
]
QUANTS = [
    ("P_FULL", TRANSIT, 5),
    ("P_FULL", TRANSIT, 7),
    ("P_FULL", QC, 4),
    ("P_STAGED", ADJUSTMENT, 1),
    ("P_STAGED", VIRTUAL_ADJUSTMENT, 2),
    ("P_STAGED", VIRTUAL_QC, 4),
    ("P_STAGED", UNFLAGGED, 8),
    ("P_BOTH_VIEWS", TRANSIT, 3),
    ("P_NO_BRANCH", NOWHERE, 9),
    ("M_STAGED", QC, 4),
    ("M_STOCKED", QC, 4),
]
MOVES = [
    ("P_FULL", SUPPLIERS, SHELF, "2024-02-10 09:00"),
    ("P_FULL", SHELF, BUYERS, "2024-03-15 10:00"),
    ("P_TRANSFER", SUPPLIERS, SHELF, "2024-03-10"),
    ("P_MONTH_END", SUPPLIERS, SHELF, "2024-03-02"),
    ("P_UNDELIVERED", SUPPLIERS, SHELF, "2024-03-10 09:00"),
    ("P_UNSHIFTED", SUPPLIERS, SHELF, "2024-03-01 17:00"),
    ("P_MOVED", SUPPLIERS, SHELF, "2024-03-01"),
]
INVOICES = {
    "P_FULL": {
        "2024-03-30": 14,
        "2024-03-20": 28,
        "2024-03-01": 18,
        "2024-01-31": 120,
        "2024-01-01": 90,
        "2023-10-03": 90,
        "2023-10-02": 500,
    },
    "P_TRANSFER": {"2024-03-01": 1},
    "P_MONTH_END": {"2024-02-28": 1},
    "P_EDGES": dict.fromkeys(
        ["2024-03-23", "2024-03-24", "2024-03-30", "2024-03-31", "2024-04-01"], 7
    ),
    "P_CANCELLED": {"2024-03-28": "0.1", "2024-03-29": "1.2", "2024-03-30": "-1.3"},
    "P_RETURNED": {"2024-03-01": -60},
}


def build_case_tables() -> dict[str, list]:
    orders = list(enumerate(PURCHASES.items()))
    return {
        "erp_branches": [(1, "a", "B1"), (2, "b", "B1"), (1, "b", "B9")],
        "erp_products": [
            (ids[code], erp, code)
            for erp, ids in (("a", A_ID), ("b", B_ID))
            for code in PRODUCT_CODES
        ],
        "stock_locations": [
            {"location_id": TRANSIT, "erp": "a", "branch_id": 1, "is_transit_to": True},
            {"location_id": NOWHERE, "erp": "a", "is_transit_so": True},
            *(
                {
                    "location_id": location_id,
                    "erp": "a",
                    "branch_id": 1,
                    "location_usage": usage,
                    flag: True,
                }
                for location_id, usage, flag in [
                    (QC, "internal", "is_staging_qc"),
                    (ADJUSTMENT, "internal", "is_staging_adjustment"),
                    (VIRTUAL_ADJUSTMENT, "inventory", "is_staging_adjustment"),
                    (VIRTUAL_QC, "inventory", "is_staging_qc"),
                ]
            ),
            (UNFLAGGED, "a", 1),
            (SUPPLIERS, "b"),
            (BUYERS, "b"),
            (SHELF, "b", 2),
        ],
        "product_master": [
            (
                code,
                None if code == "P_NO_CATEGORY" else "Hardware",
                "Fasteners",
                '"Bolt 2""',
            )
            for code in PRODUCT_CODES
        ],
        "stock_balances": [
            *(
                (code, "B1", "branch", 0, 0)
                for code in [*STOCKED_PRODUCTS, "M_STOCKED", "P_NO_CATEGORY"]
            ),
            ("P_FULL", "B1", "branch", 90, 120),
            ("P_BOTH_VIEWS", "B1", "dc", 10, 10),
            ("P_BOTH_VIEWS", "B1", "branch", 20, 20),
            ("P_RETURNED", "B1", "branch", 10, 10),
        ],
        "open_purchases": [("P_FULL", "B1", 30)],
        "stock_quants": [
            (n, A_ID[code], location_id, quantity)
            for n, (code, location_id, quantity) in enumerate(QUANTS)
        ],
        "order_headers": [
            *((n, "purchase", name) for n, (name, _) in orders),
            *(
                (n, "transfer", None, status, None, None, 1, None, eta)
                for n, (_, status, eta) in enumerate(TRANSFERS)
            ),
        ],
        "order_lines": [
            *(
                (A_ID[code], "purchase", n, A_ID[code], 1)
                for n, (_, (codes, _)) in orders
                for code in codes
            ),
            *(
                (n, "transfer", n, A_ID[code])
                for n, (code, _, _) in enumerate(TRANSFERS)
            ),
        ],
        "stock_pickings": [
            (100, "PO2", "assigned", "2024-03-20"),
            *(
                (10 * n + k, name, "done", done_at)
                for n, (name, (_, times)) in orders
                for k, done_at in enumerate(times)
            ),
        ],
        "stock_moves": [
            (n, B_ID[code], *move) for n, (code, *move) in enumerate(MOVES)
        ],
        "invoice_lines": [
            (0, code, "B1", *line)
            for code, lines in INVOICES.items()
            for line in lines.items()
        ],
    }


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> dict[str | None, list[dict]]:
    """Report rows sorted by row_number, keyed by the single correction enabled (None for no corrections)."""
    folder = write_extract(tmp_path_factory.mktemp("cases"), **build_case_tables())

    def run_report(correction: str | None) -> list[dict]:
        corrections = Corrections(**{correction: True} if correction else {})
        rows = inventory_report(spark, folder, AS_OF, corrections=corrections).collect()
        return sorted((row.asDict() for row in rows), key=lambda row: row["row_number"])

    variants = [None, *asdict(Corrections())]
    with ThreadPoolExecutor(len(variants)) as pool:
        return dict(zip(variants, pool.map(run_report, variants)))


@pytest.fixture
def shown(reports):
    def get_product_values(
        code: str, *columns: str, correction: str | None = None
    ) -> list[tuple]:
        return [
            tuple(row[name] for name in columns)
            for row in reports[correction]
            if row["product_code"] == code
        ]

    return get_product_values


def test_product_with_data_in_every_source(reports):
    (row,) = (row for row in reports[None] if row["product_code"] == "P_FULL")
    assert list(row.items()) == [
        ("branch_code", "B1"),
        ("product_code", "P_FULL"),
        ("product_name", "Bolt 2"),
        ("product_category", "Hardware"),
        ("product_sub_category", "Fasteners"),
        ("physical_stock_quantity", 120),
        ("sale_stock_quantity", 90),
        ("staging_quantity", 4),
        ("in_transit_quantity", 12),
        ("purhase_order_quantity", 30),
        ("average_sale_7day_quantity", 2),
        ("average_sale_14day_quantity", 3),
        ("average_sale_30day_quantity", 2),
        ("average_sale_60day_quantity", 3),
        ("average_sale_90day_quantity", 3),
        ("average_sale_180day_quantity", 2),
        ("last_purchase_order_date", datetime(2024, 2, 28)),
        ("last_sale_order_date", datetime(2024, 3, 30)),
        ("last_transfer_order_date", None),
        ("lead_time_so_po_in_day", -2),
        ("lead_time_po_so_in_day", "2"),
        ("stock_condition", "old stock"),
        ("sale_condition", "sales"),
        ("day_of_inventory", 40),
        ("day_of_supply", 30),
        ("day_of_supply_with_overflow", 30),
        ("row_number", 7),
    ]


def test_transfer_date_is_null_unless_corrected(shown):
    columns = ("last_transfer_order_date", "stock_condition")
    assert shown("P_TRANSFER", *columns) == [(None, "old stock")]
    assert shown("P_TRANSFER", *columns, correction="arrived_transfers") == [
        (datetime(2024, 3, 20), "new stock")
    ]


def test_lead_times_use_day_of_month_difference_unless_corrected(shown):
    columns = ("lead_time_so_po_in_day", "lead_time_po_so_in_day")
    assert shown("P_MONTH_END", *columns) == [(-26, "26")]
    assert shown("P_MONTH_END", *columns, correction="elapsed_lead_times") == [
        (3, "-3")
    ]


def test_internal_location_filter_applies_only_to_adjustments_unless_corrected(shown):
    assert shown("P_STAGED", "staging_quantity") == [(5,)]
    assert shown("P_STAGED", "staging_quantity", correction="internal_staging") == [
        (1,)
    ]


def test_undelivered_order_nulls_last_purchase_date_unless_corrected(shown):
    column = "last_purchase_order_date"
    assert shown("P_UNDELIVERED", column) == [(None,)]
    assert shown("P_UNDELIVERED", column, correction="ignore_null_dates") == [
        (datetime(2024, 3, 10, 9),)
    ]


def test_key_in_both_stock_views_has_two_rows_unless_corrected(shown):
    columns = ("physical_stock_quantity", "in_transit_quantity")
    assert shown("P_BOTH_VIEWS", *columns) == [(10, 3), (20, 3)]
    assert shown("P_BOTH_VIEWS", *columns, correction="sum_on_hand") == [(30, 3)]


@pytest.mark.parametrize(
    ("correction", "affected"),
    [
        ("arrived_transfers", {"P_FULL", "P_TRANSFER"}),
        ("elapsed_lead_times", {"P_FULL", "P_MONTH_END"}),
        ("internal_staging", {"P_STAGED"}),
        ("ignore_null_dates", {"P_UNDELIVERED"}),
        ("sum_on_hand", {"P_BOTH_VIEWS"}),
    ],
)
def test_correction_changes_only_expected_products(reports, correction, affected):
    before, after = (
        {tuple(row.values())[:-1] for row in reports[variant]}
        for variant in (None, correction)
    )
    assert {product_code for _, product_code, *_ in before ^ after} == affected


def test_null_branch_has_zero_quantity_and_sorts_last(shown, reports):
    assert shown("P_NO_BRANCH", "branch_code", "in_transit_quantity", "row_number") == [
        (None, 0, len(reports[None]))
    ]


def test_only_erp_a_receipt_times_are_shifted_and_truncated_to_day(shown):
    assert shown("P_EARLY", "last_purchase_order_date") == [(datetime(2024, 3, 1),)]
    assert shown("P_LATE", "last_purchase_order_date") == [(datetime(2024, 3, 2),)]
    assert shown("P_UNSHIFTED", "last_purchase_order_date") == [
        (datetime(2024, 3, 1, 17),)
    ]


def test_non_merchandise_staging_and_stock_moves_add_no_report_rows(shown):
    assert shown("M_STAGED") == shown("P_MOVED") == []
    assert shown("M_STOCKED", "staging_quantity") == [(4,)]


def test_report_date_cutoff_applies_to_sales_windows_but_not_last_sale(shown):
    assert shown("P_EDGES", "average_sale_7day_quantity", "last_sale_order_date") == [
        (2, datetime(2024, 4, 1))
    ]


def test_returns_cancel_sales_exactly(shown):
    columns = (
        "average_sale_60day_quantity",
        "sale_condition",
        "day_of_supply",
        "day_of_supply_with_overflow",
    )
    assert shown("P_CANCELLED", *columns) == [(0, "no sales", None, 9_999_999)]


def test_net_returns_give_negative_days_of_supply(shown):
    columns = (
        "sale_condition",
        "day_of_inventory",
        "day_of_supply",
        "day_of_supply_with_overflow",
    )
    assert shown("P_RETURNED", *columns) == [("no sales", -10, -10, -10)]


def test_missing_sale_is_reported_as_no_po(shown):
    assert shown("P_UNSOLD", "lead_time_so_po_in_day", "lead_time_po_so_in_day") == [
        (None, "no po")
    ]


def test_products_in_same_order_share_latest_receipt_date(shown):
    column = "last_purchase_order_date"
    assert (
        shown("P_SHARED", column)
        == shown("P_UNSOLD", column)
        == [(datetime(2024, 3, 9),)]
    )


def test_drop_shipment_counts_as_receipt_and_sale_with_null_branch(spark, tmp_path):
    moves = [(1, 1, SUPPLIERS, BUYERS, "2024-03-01 17:00", None, "cancel")]
    folder = write_extract(tmp_path, erp_products=[(1, "b", "P1")], stock_moves=moves)
    for job in (last_receipt_from_moves, last_sale_from_moves):
        assert collect_sorted_rows(job(spark, folder)) == [
            ("P1", None, datetime(2024, 3, 1, 17))
        ]


def test_uncategorized_products_are_excluded_without_row_number_gaps(shown, reports):
    assert shown("P_NO_CATEGORY") == []
    assert [row["row_number"] for row in reports[None]] == list(
        range(1, len(reports[None]) + 1)
    )

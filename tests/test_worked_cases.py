"""One small boundary-value test case per job, with hand-calculated expected results.

The report date is 2025-09-01, a Monday. All data is synthetic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from stocklens.config import DEFAULT_AS_OF
from stocklens.jobs import discover_jobs
from stocklens.plans.stock.tree import location_tree_stock
from tests.support import assert_same_rows, write_extract

# Product IDs 1 and 2 map to P1 and P2 in both ERP systems. Locations 1 to 3 belong to branches B1 to B3.
CODE_TABLES = {
    "erp_products": [
        (product_id, erp, f"P{product_id}") for erp in "ab" for product_id in (1, 2)
    ],
    "erp_branches": [
        (branch_id, erp, f"B{branch_id}") for erp in "ab" for branch_id in (1, 2, 3)
    ],
    "stock_locations": [
        (location_id, erp, location_id, None, None, "internal")
        for erp in "ab"
        for location_id in (1, 2, 3)
    ],
}
TOOL_PRODUCTS = [("P1", "Tools", None, None, 2), ("P2", "Tools")]
CASES: dict[str, tuple] = {}


def register_case(
    job_name: str,
    columns: str,
    expected: list[tuple],
    options: dict | None = None,
    **tables: list,
) -> None:
    tables |= {name: rows + tables.get(name, []) for name, rows in CODE_TABLES.items()}
    CASES[job_name] = (columns.split(), expected, options or {}, tables)


def days_ago(days: int) -> date:
    return DEFAULT_AS_OF - timedelta(days=days)


def sales(
    *days_and_units: tuple,
    product: str = "P1",
    branch: str | None = "B1",
    system: str = "erp_b",
) -> list[tuple]:
    return [
        (0, product, branch, days_ago(days), units, system, days_ago(days))
        for days, units in days_and_units
    ]


def stock(
    units: object, product: str = "P1", branch: str = "B1", view: str = "branch"
) -> tuple:
    return product, branch, view, units, units


def moves(*days_and_units: tuple) -> list[tuple]:
    """Build stock moves for P1 at B1: receipts for positive units and shipments for negative units."""
    return [
        (
            move_id,
            1,
            *((8, 1) if units > 0 else (1, 9)),
            days_ago(days),
            abs(units),
            "done",
        )
        for move_id, (days, units) in enumerate(days_and_units)
    ]


def make_location(
    location_id: int,
    branch: int | None = 1,
    usage: str = "internal",
    erp: str = "a",
    **columns: object,
) -> dict:
    return {
        "location_id": location_id,
        "erp": erp,
        "branch_id": branch,
        "location_usage": usage,
        **columns,
    }


def purchase(
    order_id: int, status: str, ordered_at: object = None, eta: object = None
) -> tuple:
    return order_id, "purchase", f"PO{order_id}", status, 7, None, None, ordered_at, eta


def transfer(
    order_id: int,
    status: str,
    source_id: int,
    dest_id: int,
    ordered_at: object = None,
    eta: object = None,
) -> tuple:
    return order_id, "transfer", None, status, None, source_id, dest_id, ordered_at, eta


def make_order_line(
    line_id: int,
    order_type: str,
    order_id: int,
    ordered_qty: int,
    received_qty: int | None = None,
) -> tuple:
    return line_id, order_type, order_id, 1, 1, ordered_qty, received_qty


# P1 sells 1 unit a day. The 10 on hand last until the day-10 delivery, but all 15 run out before the day-16 delivery.
register_case(
    "run_out_dates",
    "product_code branch_code run_out_date next_arrival_date",
    [
        ("P1", "B1", days_ago(-15), days_ago(-16)),
        ("P2", "B1", days_ago(-1000), None),
        ("P2", "B2", None, None),
    ],
    invoice_lines=sales((60, 60))
    + sales((1, 60), product="P2")
    + sales((1, "0.0001"), product="P2", branch="B2"),
    stock_balances=[stock(10), stock(1000, "P2"), stock(10**9, "P2", "B2")],
    order_headers=[
        purchase(1, "purchase", eta=days_ago(-10)),
        purchase(2, "purchase", eta=days_ago(-16)),
    ],
    order_lines=[
        make_order_line(1, "purchase", 1, 5),
        make_order_line(2, "purchase", 2, 99),
    ],
)
# Two units ship daily for 20 days, followed by a 10-day stockout with a single shipment of 3 units.
register_case(
    "lost_sales_estimate",
    "product_code branch_code stocked_days empty_days daily_rate lost_quantity",
    [
        ("P1", "B1", 20, 10, 2, 17),
        ("P1", "B2", 0, 5, 2, 9),
        ("P2", "B1", 0, 180, None, None),
    ],
    stock_moves=moves((31, 40), *((days, -2) for days in range(11, 31)), (4, -3))
    + [(90, 1, 2, 9, days_ago(5), 1, "done"), (91, 2, 1, 9, days_ago(180), 17, "done")],
)
register_case(
    "launch_adjusted_rates",
    "product_code days_on_sale avg_day_60 avg_day_since_launch",
    [("P1", 10, -10 / 60, 1)],
    invoice_lines=sales((20, -20), (10, 10), (0, 99))
    + sales((60, 1), (5, 1), product="P2"),
)
# Two keys appear only because of staged stock outside internal locations; one has zero quantity.
register_case(
    "correction_impact",
    "branch_code report_keys internal_staging sum_on_hand",
    [("B1", 1, 1, 0), ("B2", 1, 0, 1), (None, 1, 1, 0)],
    product_master=TOOL_PRODUCTS,
    stock_locations=[
        make_location(4, 1, "view", is_staging_qc=True),
        make_location(5, None, "view", is_staging_qc=True),
    ],
    stock_quants=[(1, 1, 4, 0), (2, 1, 5, 3)],
    stock_balances=[stock(1, branch="B2")] * 2,
)
register_case(
    "invoice_code_repairs",
    "product_code line_count suggested_code",
    [(" p1", 2, "P1"), ("P2 ", 1, None)],
    product_master=[*TOOL_PRODUCTS, ("p2",)],
    invoice_lines=sales((1, 1))
    + sales((1, 1), (2, 1), product=" p1")
    + sales((1, 1), product="P2 "),
)
register_case(
    "invoice_load_delays",
    "median_days most_days line_count late_lines",
    [(0, 9, 4, 2)],
    invoice_lines=[
        (delay, "P1", "B1", days_ago(20), 1, "erp_a", days_ago(20 - delay))
        for delay in (-2, 0, 1, 9)
    ],
)
register_case(
    "source_overlap_invoices",
    "pair_count double_counted_quantity",
    [(2, 10)],
    invoice_lines=[
        (n, "P1", "B1", days_ago(9), 5, "legacy" if n < 3 else "erp_a")
        for n in (1, 1, 1, 2, 3, 4, 5)
    ],
)
register_case(
    "on_hand_reconciliation",
    "branch_code difference finding",
    [("B2", 4, "view_only"), ("B3", -1, "quants_only")],
    stock_balances=[stock("0.3"), stock(4, branch="B2")],
    stock_quants=[(1, 1, 1, "0.1"), (2, 1, 1, "0.2"), (3, 1, 3, 1)],
)
register_case(
    "transit_reconciliation",
    "shipped_quantity transit_quantity finding",
    [(5, 4, "differs")],
    stock_locations=[
        make_location(4, is_transit_to=True),
        make_location(5, is_transit_so=True),
    ],
    stock_quants=[(1, 1, 4, 4), (2, 1, 5, 1)],
    order_headers=[transfer(1, "shipped", 2, 1), transfer(2, "done", 2, 1)],
    order_lines=[
        make_order_line(1, "transfer", 1, 5),
        make_order_line(2, "transfer", 2, 50),
    ],
)
register_case(
    "open_purchase_reconciliation",
    "reported_quantity awaited_quantity difference",
    [(5, 6, -1)],
    open_purchases=[("P1", "B1", 5)],
    order_headers=[purchase(1, "purchase")],
    order_lines=[
        make_order_line(1, "purchase", 1, 10, 4),
        make_order_line(2, "purchase", 1, 1, 2),
    ],
)
register_case(
    "invoice_shipment_reconciliation",
    "month_start difference running_difference",
    [(date(2025, 7, 1), -5, -5), (date(2025, 8, 1), 5, 0)],
    stock_moves=moves((32, -5)),
    invoice_lines=sales((31, 5)) + sales((31, 9), system="erp_a"),
)
register_case(
    "report_exclusions",
    "product_code reason hidden_physical",
    [
        ("P1", "movements_only", 0),
        ("P8", "not_in_master", 2),
        ("P9", "no_category", 3),
        (None, "no_product_code", 1),
    ],
    product_master=[*TOOL_PRODUCTS, ("P9",)],
    stock_moves=moves((1, 1)),
    stock_balances=[stock(1, None), stock(2, "P8"), stock(3, "P9"), stock(4, "P2")],
)
register_case(
    "report_key_fanout",
    "balance_rows purchase_rows master_rows report_rows overstated_physical",
    [(2, 0, 3, 6, 14)],
    product_master=[*TOOL_PRODUCTS, TOOL_PRODUCTS[0], TOOL_PRODUCTS[0], ("P1",)],
    stock_balances=[stock(3), stock(4), stock(1, "P2")],
)
register_case(
    "slow_mover_ranking",
    "product_code supply_days slow_rank",
    [("P1", 8, 3), ("P2", 8, 2), ("P3", 9_999_999, 1)],
    stock_balances=[stock(1), stock(2, "P2"), stock(1, "P3"), stock(0, "P4")],
    invoice_lines=sales((60, 7))
    + sales((1, 15), product="P2")
    + sales((61, 5), (1, -1), product="P3"),
)
register_case(
    "dead_stock",
    "branch_code idle_days stock_value selling_branches",
    [("B1", 181, 6, 1)],
    product_master=TOOL_PRODUCTS,
    stock_balances=[stock(3), stock(3, branch="B2")],
    invoice_lines=sales((181, 1), (5, -1), (0, 1)) + sales((180, 1), branch="B2"),
)
register_case(
    "network_stock",
    "dc_physical branch_physical stocked_branches top_branch top_physical",
    [(2, 7, 2, "B10", 5)],
    stock_balances=[
        stock(2, branch="B2", view="dc"),
        stock(3, branch="B2"),
        stock(5, branch="B10"),
        stock(-1),
    ],
)
register_case(
    "stock_rollup",
    "rollup_level branch_code stocked_products day_of_inventory",
    [
        *((level, "B1", 1, 30) for level in ("branch", "branch_category")),
        *((level, "B2", 1, None) for level in ("branch", "branch_category")),
        *((level, None, 1, 40) for level in ("category", "total")),
    ],
    product_master=TOOL_PRODUCTS,
    stock_balances=[stock(3), stock(1, branch="B2"), stock(9, "P9")],
    invoice_lines=sales((60, 6), (61, 6)),
)
# Locations 4 and 5 form a cycle. Location 6 is a child of 5 and the parent of 7 and 8.
register_case(
    "location_tree_stock",
    "location_id ancestor_count subtree_locations quant_count product_ids quantity",
    [
        *((location_id, 0, 1, 0, 0, 0) for location_id in (1, 2, 3)),
        *((location_id, 1, 5, 4, 2, 6) for location_id in (4, 5)),
        (6, 2, 3, 3, 1, 3),
        (7, 3, 1, 1, 1, 1),
        (8, 3, 1, 2, 1, 2),
    ],
    stock_locations=[
        make_location(child, parent_id=parent)
        for child, parent in {4: 5, 5: 4, 6: 5, 7: 6, 8: 6}.items()
    ],
    stock_quants=[
        (1, 1, 7, 1),
        (2, 1, 8, 2),
        (3, None, 8, None),
        (4, 2, 4, 3),
        (5, 1, 99, 50),
    ],
)
register_case(
    "stock_aging",
    "age_band quant_count stock_value uncosted_quants",
    [("unknown", 1, 2, 0), ("up_to_30", 2, 6, 1), ("up_to_60", 1, 2, 0)],
    product_master=TOOL_PRODUCTS,
    stock_quants=[
        (1, 1, 1, 3, days_ago(30)),
        (2, 2, 1, 1, days_ago(-1)),
        (3, 1, 1, 1, days_ago(31)),
        (4, 1, 1, 1),
        (5, 1, 1, 0),
    ],
)
register_case(
    "staging_breakdown",
    "staging_reason quant_count product_ids quantity",
    [("qc", 2, 1, 1), ("rma", 2, 1, 1)],
    stock_locations=[
        make_location(
            4,
            1,
            "view",
            is_staging_qc=True,
            is_staging_rma=True,
            is_staging_adjustment=True,
        )
    ],
    stock_quants=[(1, 1, 4, 3), (2, None, 4, -2)],
)
register_case(
    "cycle_count_sample",
    "branch_code draw_number eligible_quants",
    [("B1", 1, 50), ("B2", 1, 51), ("B2", 2, 51)],
    stock_quants=[
        (quant_id, 1, 1 if quant_id <= 50 else 2, quant_id) for quant_id in range(102)
    ],
)
register_case(
    "category_sales_growth",
    "month_start growth year_to_date",
    [
        (date(2024, 8, 1), None, 4),
        (date(2024, 12, 1), None, 5),
        (date(2025, 8, 1), 0.5, 6),
    ],
    product_master=TOOL_PRODUCTS,
    invoice_lines=sales((366, 4), (244, 1), (1, 6), (0, 9)),
)
register_case(
    "seasonal_indices",
    "month_of_year daily_rate seasonal_index",
    [(month, 1, 731 / 57) if month == 2 else (month, 0, 0) for month in range(1, 13)],
    product_master=TOOL_PRODUCTS,
    invoice_lines=sales((200, 57), (732, 5), branch=None),
)
register_case(
    "top_sellers",
    "sales_rank product_code category_share",
    [(rank, code, 1 / 11) for rank, code in enumerate("ABCDEFGHIJ", 1)],
    product_master=[(code, "Tools") for code in "ABCDEFGHIJK"],
    invoice_lines=[
        row for code in "KJIHGFEDCBA" for row in sales((30, 2), product=code)
    ]
    + sales((31, 9), product="K"),
)
register_case(
    "abc_classification",
    "product_code cumulative_share abc_class",
    [("X", 0.8, "A"), ("Y", 0.95, "B"), ("Z", 1, "C")],
    product_master=[
        (code, None, None, None, cost)
        for code, cost in {"X": 80, "Y": 15, "Z": 5}.items()
    ],
    invoice_lines=[
        row for code in "XYZ" for row in sales((365, 1), (366, 7), product=code)
    ],
)
register_case(
    "return_rates",
    "product_code return_rate category_return_rate",
    [("P1", 0.25, 0.75), ("P2", None, 0.75)],
    product_master=TOOL_PRODUCTS,
    invoice_lines=sales((180, 4), (1, -1), (181, 4)) + sales((1, -2), product="P2"),
)
register_case(
    "weekly_demand_series",
    "week_start quantity average_4_weeks",
    [
        (days_ago(35), 8, 8),
        (days_ago(28), 4, 6),
        (days_ago(21), 0, 4),
        (days_ago(14), 0, 3),
        (days_ago(7), 0, 1),
    ],
    invoice_lines=sales((29, 8), (28, 4), (0, 9)),
)
# Weekly demands of 3 and 17 have mean 10 and variance 49, so the squared CV (0.49) is not below the threshold.
register_case(
    "demand_patterns",
    "product_code average_interval squared_variation demand_pattern",
    [("P1", 26, 0.49, "lumpy"), ("P2", 1.3, 0, "smooth")],
    invoice_lines=sales((7, 3), (8, 17), (20, -1))
    + sales(*((7 * week, 2) for week in range(1, 41)), product="P2"),
)
register_case(
    "demand_trend",
    "product_code weekly_mean weekly_slope r_squared",
    [("P1", 51, 2, 1), ("P2", 0, 0, None)],
    invoice_lines=sales(*((364 - 7 * week, 2 * week) for week in range(52)))
    + sales((1, 0), product="P2"),
)
# Selling 5 units on 12 of 60 days gives a mean of 1 and a standard deviation of 2, so the spike threshold is 9.
register_case(
    "demand_spikes",
    "product_code quantity prior_mean prior_stddev",
    [("P2", 9.0001, 1, 2)],
    invoice_lines=[
        row
        for code, latest_units in {"P1": 9, "P2": "9.0001"}.items()
        for row in sales(
            *((days, 5) for days in range(50, 62)), (1, latest_units), product=code
        )
    ],
)
register_case(
    "stock_ledger",
    "branch_code ledger_date quantity_in quantity_out closing_balance",
    [
        ("B1", days_ago(3), 0, 2, -2),
        ("B1", days_ago(1), 5, 1, 2),
        ("B2", days_ago(1), 1, 0, 1),
    ],
    stock_moves=[
        *moves((3, -2), (1, 5)),
        (7, 1, 1, 2, days_ago(1), 1, "done"),
        (8, 1, 1, 1, days_ago(2), 9, "done"),
    ],
)
register_case(
    "stockout_spells",
    "start_date restocked_date days_out lowest_balance",
    [(days_ago(9), days_ago(5), 4, -1), (days_ago(1), None, 1, 0)],
    stock_moves=moves((10, 2), (9, -2), (8, -1), (7, 1), (5, 3), (1, -3), (0, 9)),
)
register_case(
    "inventory_turnover",
    "average_stock days_in_stock issued_quantity turnover",
    [(5, 90, 12, 2.4)],
    stock_moves=moves((300, 15), (181, -5), (90, -12)),
)
register_case(
    "fifo_holding_time",
    "matched_quantity average_holding_days remaining_quantity oldest_remaining_date",
    [(4, (0 + 2 * 10 + 4) / 4, 1, days_ago(14))],
    stock_moves=moves((22, -1), (20, 3), (14, 2), (10, -3)),
)
register_case(
    "receipt_to_first_sale",
    "previous_sale_date next_sale_date wait_days",
    [(days_ago(12), days_ago(10), 0), (days_ago(10), None, None)],
    stock_moves=moves((10, 1), (9, 1)),
    invoice_lines=sales((12, 1), (10, 1), (5, -1)),
)
register_case(
    "month_end_stock_statement",
    "branch_code month_start opening_value purchase_value sale_value transfer_value loss_value"
    " closing_value uncosted_moves",
    [
        ("B1", date(2025, 6, 1), 0, 20, -2, 0, 0, 18, 1),
        ("B1", date(2025, 7, 1), 18, 0, 0, 0, 0, 18, 0),
        ("B1", date(2025, 8, 1), 18, 0, 0, -6, -4, 8, 0),
        ("B2", date(2025, 8, 1), 0, 0, 0, 6, 0, 6, 0),
    ],
    product_master=TOOL_PRODUCTS,
    stock_locations=[make_location(4, None, "inventory", "b")],
    stock_moves=moves((70, 10), (63, -1), (0, 9))
    + [
        (5, 2, 8, 1, days_ago(70), 1, "done"),
        (6, 1, 1, 2, days_ago(31), 3, "done"),
        (7, 1, 1, 4, days_ago(1), 2, "done"),
    ],
)
register_case(
    "backorder_chains",
    "root_picking_id picking_count chain_depth open_pickings span_days",
    [(1, 4, 2, 1, 1)],
    stock_pickings=[
        (1, "PO1", "done", "2025-01-01 23:59", 99),
        (2, None, "done", "2025-01-02 00:01", 1),
        (3, None, "cancel", "2025-03-01", 1),
        (4, None, None, None, 3),
        (5, None, "done", None, 6),
        (6, None, "done", None, 5),
    ],
)
register_case(
    "supplier_lead_times",
    "received_orders mean_days median_days p90_days on_time_share",
    [(2, 4, 2, 6, 0.5)],
    order_headers=[
        purchase(order_id, "done", days_ago(10), days_ago(8)) for order_id in (1, 2, 3)
    ],
    stock_pickings=[
        (1, "PO1", "done", f"{days_ago(8)} 23:00"),
        (2, "PO2", "done", days_ago(4)),
        (3, "PO3", "done", days_ago(11)),
    ],
)
register_case(
    "supplier_fill_rates",
    "finished_orders complete_orders missing_quantity fill_rate",
    [(2, 1, 3, 0.85)],
    order_headers=[purchase(1, "done"), purchase(2, "done")],
    order_lines=[
        make_order_line(1, "purchase", 1, 5, 8),
        make_order_line(2, "purchase", 1, 5, 2),
        make_order_line(3, "purchase", 2, 10, 10),
    ],
)
register_case(
    "overdue_inbound",
    "order_count open_quantity most_days_late",
    [(1, 5, 1)],
    order_headers=[
        purchase(1, "purchase", eta="2025-08-31 23:59:59"),
        purchase(2, "purchase", eta=days_ago(0)),
    ],
    order_lines=[
        make_order_line(1, "purchase", 1, 5, 2),
        make_order_line(2, "purchase", 1, 2),
        make_order_line(3, "purchase", 2, 9),
    ],
)
register_case(
    "supply_vs_demand",
    "branch_code gap_quantity verdict",
    [("B1", 0, "covered"), ("B2", 0, "covered_by_inbound"), ("B3", -5, "short")],
    invoice_lines=[
        row for branch in ("B1", "B2", "B3") for row in sales((60, 5), branch=branch)
    ],
    stock_balances=[stock(5), stock(4, branch="B2")],
    open_purchases=[("P1", "B2", 1)],
)
register_case(
    "reorder_points",
    "daily_mean daily_stddev lead_days reorder_point reorder_now",
    [(2, 0, 2.5, 5, False)],
    invoice_lines=sales(*((days, 2) for days in range(1, 92))),
    stock_balances=[stock(5)],
    order_headers=[
        purchase(1, "cancel", "2025-01-01", "2025-01-03 12:00"),
        purchase(2, "done", days_ago(1), days_ago(1)),
    ],
    order_lines=[
        make_order_line(1, "purchase", 1, 1),
        make_order_line(2, "purchase", 2, 1),
    ],
)
# Opening stock is 3, based on 5 units sold in 60 days. The 5 ordered in week 2 arrive in week 4 and are held for 7 days.
register_case(
    "reorder_policy_backtest",
    "demand_quantity lost_quantity short_days order_count average_stock",
    [(4, 1, 1, 1, (3 + 7 * 5) / 28)],
    {"weeks": 4, "cover_days": [30]},
    invoice_lines=sales((29, 5), (27, 4), (20, -2)) + sales((29, 5), product="P2"),
)
register_case(
    "rebalancing_transfers",
    "from_branch to_branch quantity",
    [("B2", "B1", 3), ("B3", "B1", 2), ("B3", "B4", 1)],
    stock_balances=[stock(-4), stock(3, branch="B3"), stock(3, branch="B2")],
    invoice_lines=sales((1, 5)) + sales((1, 2), branch="B4"),
)
register_case(
    "transfer_routes",
    "from_branch to_branch total_hours legs direct_hours",
    [("B1", "B2", 2, 1, 2), ("B2", "B3", 3, 1, 3), ("B1", "B3", 5, 1, 5)],
    order_headers=[
        transfer(order_id, "done", *lane, "2025-01-01", f"2025-01-01 {eta}")
        for order_id, (*lane, eta) in enumerate(
            [(1, 2, "01:01"), (1, 2, "09:00"), (2, 3, "03:00"), (1, 3, "05:00")]
        )
    ],
)
register_case(
    "reversed_transfers",
    "order_line_id days_kept",
    [(1, 30)],
    order_headers=[
        transfer(1, "done", 1, 2, days_ago(101), days_ago(100)),
        transfer(2, "done", 2, 1, days_ago(70), days_ago(69)),
        transfer(3, "done", 1, 2, days_ago(38), days_ago(37)),
    ],
    order_lines=[
        make_order_line(order_id, "transfer", order_id, 1) for order_id in (1, 2, 3)
    ],
)
register_case(
    "product_identity_clusters",
    "erp product_id lead_product_id cluster_size",
    [
        *((erp, 1, 1, 4) for erp in "ab"),
        *((erp, 2, 2, 2) for erp in "ab"),
        *(("b", product_id, 1, 4) for product_id in (3, 4)),
        *(("b", product_id, product_id, 1) for product_id in (5, 6)),
    ],
    erp_products=[
        (3, "b", " p1 ", "123"),
        (4, "b", None, "123"),
        (5, "b", " ", ""),
        (6, "b", "", ""),
    ],
)
register_case(
    "successor_demand",
    "product_code current_code hops family_sold_180d",
    [("P1", "P9", 2, 5), ("P2", "P9", 1, 5), ("P3", None, None, None)],
    product_master=[
        {"default_code": f"P{old}", "replaced_by": f"P{new}"}
        for old, new in [(1, 2), (2, 9), (3, 3)]
    ],
    invoice_lines=sales((180, 2), (181, 9)) + sales((1, 3), product="P2"),
)
# The only backtest case has a forecast origin of 1 August, 14 days after the first sale.
register_case(
    "horizon_backtest",
    "horizon_days case_count forecast_quantity mean_absolute_error",
    [
        (7, 1, 0, 10),
        (14, 1, 90, 80),
        (30, 1, 42, 32),
        (60, 1, 21, 11),
        (90, 1, 14, 4),
        (180, 1, 7, 3),
    ],
    invoice_lines=sales((45, 42), (31, 10), (1, 99)),
)
register_case(
    "intermittent_demand_forecast",
    "demand_days smoothed_size smoothed_gap",
    [(3, 10.9, 11)],
    invoice_lines=sales((31, 10), (21, 20), (15, 1), (15, -1), (1, 10))
    + sales((1, 1), product="P2"),
)
register_case(
    "sales_rate_backfill",
    "as_of avg_day_30 avg_day_60",
    [(date(2025, 8, 1), 1, 0.5), (days_ago(0), 0, 1.5)],
    invoice_lines=[
        (1, "P1", "B1", days_ago(32), 30, None, "2025-07-31 23:59"),
        (2, "P1", "B1", days_ago(32), 60, None, days_ago(31)),
    ],
)
register_case(
    "lead_times",
    "last_po_date lead_time_so_po_in_day elapsed_days",
    [(datetime(2025, 8, 2), -29, 2)],
    stock_moves=moves((30, 1), (32, -1)),
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Map each selected job to a future of its rows. Jobs run concurrently, as small jobs leave most cores idle."""
    jobs = discover_jobs()
    folder = tmp_path_factory.mktemp("cases")

    def run_job(name: str) -> list:
        columns, _, options, tables = CASES[name]
        return (
            jobs[name](spark, write_extract(folder / name, **tables), **options)
            .select(*columns)
            .collect()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), CASES[name][1])


def test_location_tree_aggregates_deep_chain_under_large_cycle(spark, tmp_path):
    size = 300
    cycle = [
        make_location(location_id, parent_id=(location_id + 1) % size)
        for location_id in range(size)
    ]
    chain = [
        make_location(location_id, parent_id=location_id - 1)
        for location_id in range(size, 2 * size)
    ]
    quants = [
        (location_id, location_id % 7, location_id, 1)
        for location_id in range(2 * size)
    ]
    result_df = location_tree_stock(
        spark,
        write_extract(tmp_path, stock_locations=cycle + chain, stock_quants=quants),
    )

    def make_expected_row(location_id: int) -> tuple:
        ancestor_count, subtree_size = (
            (size - 1, 2 * size)
            if location_id < size
            else (location_id, 2 * size - location_id)
        )
        return (
            location_id,
            ancestor_count,
            subtree_size,
            subtree_size,
            min(subtree_size, 7),
            subtree_size,
        )

    assert_same_rows(result_df.collect(), map(make_expected_row, range(2 * size)))

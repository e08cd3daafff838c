"""Check that the replenishment plan is feasible, meets forecast demand and minimises cost."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from stocklens import Extract
from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.quantities import TICKS_PER_UNIT
from stocklens.operators.allocation import solve_min_cost_flow
from stocklens.operators.weekly_network import solve_min_cost_steps
from stocklens.plans.supply.network_plan import (
    network_replenishment_plan,
    plan_steps,
    compute_weekly_balances,
)
from tests.support import query_duckdb, make_df, collect_sorted_rows, write_extract

WEEKS = 8


@pytest.fixture
def plan(spark, tmp_path):
    """Return a helper that computes non-hold plan steps from net arrivals per branch and week, offers and lanes."""

    def run_planner(balances: dict[str, list[int]], offers=(), lanes=()) -> list[tuple]:
        folder = write_extract(
            tmp_path,
            supplier_prices=[(n, "P1", n, *offer) for n, offer in enumerate(offers)],
            freight_rates=[(n, *lane) for n, lane in enumerate(lanes)],
            planning_costs=[(1, "P1", 2, "0.1", 100)],
        )
        rows = [
            ("P1", branch, week, net)
            for branch, nets in balances.items()
            for week, net in enumerate(nets)
        ]
        balances_df = make_df(
            spark, rows, "product_code string, branch_code string, week int, ticks long"
        )
        steps_df = plan_steps(
            Extract.from_folder(spark, folder),
            balances_df,
            weeks=len(rows) // len(balances),
        )
        return collect_sorted_rows(
            steps_df.filter("action <> 'hold'"),
            "action",
            "week",
            "from_branch",
            "to_branch",
            "ticks",
        )

    return run_planner


@pytest.mark.parametrize("seed", range(5))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng, slack_node = random.Random(seed), 7
    for _ in range(20):
        supplies = rng.sample([-2, -2, -1, 0, 0, 1, 2, 3], slack_node)
        arcs = [
            (*ends, rng.randint(3, 12))
            for node in range(slack_node)
            for ends in ((slack_node, node), (node, slack_node))
        ]
        arcs += [
            (*rng.sample(range(slack_node), 2), rng.choice([0, 1, 1, 2, 5, 9]))
            for _ in range(15)
        ]
        distance = np.where(np.eye(slack_node + 1), 0, np.inf)
        for tail, head, cost in arcs:
            distance[tail, head] = min(distance[tail, head], cost)
        for via in range(slack_node + 1):
            distance = np.minimum(distance, distance[:, [via]] + distance[via])

        def compute_assignment_cost(sources: tuple) -> float:
            surplus = {
                node: supplies[node] - sources.count(node) for node in supply_nodes
            }
            disposal_cost = sum(
                units * distance[node, slack_node] if units >= 0 else np.inf
                for node, units in surplus.items()
            )
            return distance[sources, demand_nodes].sum() + disposal_cost

        supply_nodes = [node for node, supply in enumerate(supplies) if supply > 0]
        demand_nodes = [
            node for node, supply in enumerate(supplies) for _ in range(-supply)
        ]
        flows, net_outflow = (
            solve_min_cost_flow(*map(np.array, zip(*arcs)), supplies),
            Counter(),
        )
        for arc, flow in flows.items():
            net_outflow.update({arcs[arc][0]: flow, arcs[arc][1]: -flow})
        assert (
            min(flows.values()) > 0
            and [net_outflow[node] for node in range(slack_node)] == supplies
        )
        min_cost = min(
            map(
                compute_assignment_cost,
                product([*supply_nodes, slack_node], repeat=len(demand_nodes)),
            )
        )
        assert sum(flow * arcs[arc][2] for arc, flow in flows.items()) == min_cost


def test_uses_stock_and_open_orders_before_purchasing(plan):
    assert plan({"BR1": [2, -5, 0]}, offers=[("BR1", 1, 10)]) == [
        ("purchase", 0, None, "BR1", 3)
    ]


def test_reports_shortage_when_supply_cannot_arrive_in_time(plan):
    lanes = [("BR2", "BR1", 1, 1), ("BR2", "BR1", 0, -1), ("BR2", "BR1", None, 0)]
    steps = plan(
        {"BR1": [-2, -2], "BR2": [9, 0]},
        offers=[("BR1", 5, 10), ("BR1", 0, -1)],
        lanes=lanes,
    )
    assert steps == [("shortage", 0, None, "BR1", 2), ("transfer", 0, "BR2", "BR1", 2)]


def test_transfers_stock_when_source_branch_can_replenish_in_time(plan):
    steps = plan(
        {"BR1": [-1, -1], "BR2": [1, -1]},
        [("BR1", 1, 10), ("BR2", 1, 10)],
        lanes=[("BR2", "BR1", 0, 1)],
    )
    assert steps == [
        ("purchase", 0, None, "BR1", 1),
        ("purchase", 0, None, "BR2", 1),
        ("transfer", 0, "BR2", "BR1", 1),
    ]


def test_routes_purchases_via_distribution_centre_when_cheaper_and_lead_time_allows(
    plan,
):
    offers = [("BR1", 1, 14), ("DC1", 1, 10), ("DC2", 1, 10)]
    lanes = [("DC1", "BR1", 1, 1), ("DC2", "BR1", 1, "1.5")]
    steps = plan({"BR1": [0, -1, -1]}, offers, lanes)
    assert steps == [
        ("purchase", 0, None, "BR1", 1),
        ("purchase", 0, None, "DC1", 1),
        ("transfer", 1, "DC1", "BR1", 1),
    ]


def test_prefers_cheaper_supplier_when_lead_time_allows(plan):
    steps = plan({"BR1": [0, -1, -2]}, offers=[("BR1", 1, 12), ("BR1", 2, 10)])
    assert steps == [("purchase", 0, None, "BR1", 1), ("purchase", 0, None, "BR1", 2)]


def test_schedules_open_purchases_by_eta_and_preserves_fractional_quantities(
    spark, tmp_path
):
    folder = write_extract(
        tmp_path,
        erp_products=[(1, "a", "P1")],
        erp_branches=[(1, "a", "BR1")],
        order_headers=[
            {
                "order_id": n,
                "order_type": "purchase",
                "order_status": "purchase",
                "eta": eta,
            }
            for n, eta in enumerate(["2025-09-01", "2025-11-10"])
        ],
        order_lines=[(0, "purchase", 0, 1, 1, 100), (1, "purchase", 1, 1, 1, 1)],
        open_purchases=[("P1", "BR1", 101)],
        stock_balances=[("P1", "BR1", "branch", "0.5")],
        invoice_lines=[(1, "P1", "BR1", "2025-08-20", 60)],
        supplier_prices=[(1, "P1", 1, "BR1", 0, 1)],
        planning_costs=[(1, "P1", 1, 2, 100)],
    )
    on_hand = [100.5 - 7 * week for week in range(WEEKS, 0, -1)]
    steps = network_replenishment_plan(spark, folder, weeks=WEEKS)
    assert collect_sorted_rows(steps, "action", "quantity", "cost") == [
        ("hold", units, 2 * units) for units in on_hand
    ]


def test_solver_scales_to_hundreds_of_branches_per_product():
    rng = random.Random(1)
    branches = [f"B{n}" for n in range(320)]
    lanes = [
        (src, dst, rng.randint(0, 2), rng.random())
        for src in branches
        for dst in rng.sample(branches, 4)
    ]
    balances = [
        {
            "branch_code": branch,
            "week": week,
            "ticks": rng.randint(0, 60) * (week == 0) - rng.randint(1, 9),
        }
        for branch in branches
        for week in range(WEEKS)
    ]
    offers = [
        {"branch_code": branch, "lead_weeks": 2, "unit_price": 5.0, "supplier_id": 1}
        for branch in branches[:9]
    ]
    cost_params = {
        "offers": offers,
        "weight_kg": 1.0,
        "holding_cost": 0.05,
        "shortage_cost": 20.0,
    }
    start = time.process_time()
    steps = list(
        solve_min_cost_steps({"balances": balances, **cost_params}, lanes, WEEKS)
    )
    assert time.process_time() - start < 10
    assert {step[0] for step in steps} >= {"purchase", "transfer", "hold"}


@pytest.mark.parametrize("data", ["sample_data", "messy_data"])
def test_plan_satisfies_weekly_flow_conservation(spark, request, data):
    folder = request.getfixturevalue(data)
    net_changes = defaultdict(lambda: np.zeros(WEEKS + 1, np.int64))
    for row in compute_weekly_balances(
        Extract.from_folder(spark, folder), DEFAULT_AS_OF, WEEKS
    ).collect():
        net_changes[row.product_code, row.branch_code][row.week] += int(row.ticks)

    lanes = set(
        query_duckdb(
            folder,
            "SELECT from_branch, to_branch, lead_weeks FROM freight_rates WHERE cost_per_kg >= 0",
        )
    )
    offers_sql = "SELECT product_code, supplier_id, to_branch, lead_weeks, min(unit_price)::DOUBLE FROM supplier_prices"
    prices = {
        offer[:4]: offer[4]
        for offer in query_duckdb(
            folder, f"{offers_sql} WHERE unit_price >= 0 GROUP BY ALL"
        )
    }
    units_by_action = Counter()
    for step in network_replenishment_plan(spark, folder, weeks=WEEKS).collect():
        week, arrival_week = (
            (start - DEFAULT_AS_OF).days // 7
            for start in (step.week_start, step.arrival_week_start)
        )
        assert (
            0 <= week <= arrival_week <= WEEKS - (step.action != "hold")
            and step.quantity > 0
        )
        net_changes[step.product_code, step.to_branch][arrival_week] += round(
            step.quantity * TICKS_PER_UNIT
        )
        if step.from_branch is not None:
            net_changes[step.product_code, step.from_branch][week] -= round(
                step.quantity * TICKS_PER_UNIT
            )
        if step.action == "transfer":
            assert (step.from_branch, step.to_branch, arrival_week - week) in lanes
        if step.action == "purchase":
            price = prices[
                step.product_code, step.supplier_id, step.to_branch, arrival_week - week
            ]
            assert step.cost == pytest.approx(step.quantity * price)
        units_by_action[step.action] += step.quantity

    assert not any(weekly[:WEEKS].any() for weekly in net_changes.values())
    assert units_by_action["transfer"] > 0 and units_by_action["purchase"] > 0
    assert units_by_action["shortage"] < 0.25 * (
        units_by_action.total() - units_by_action["hold"]
    )


def test_empty_input_returns_empty_plan(spark, empty_data):
    assert network_replenishment_plan(spark, empty_data).collect() == []

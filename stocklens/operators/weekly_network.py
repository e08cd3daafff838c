"""Single-product supply planning as a time-expanded network: one node per branch and week, one arc per action."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
from pyspark import cloudpickle

from stocklens.operators.allocation import solve_min_cost_flow

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_COLUMNS = (
    "action string, supplier_id long, from_branch string, to_branch string, week int, arrival_week int,"
    " unit_cost double, ticks double"
)

# Costs are scaled to this maximum and rounded to integers so the solver can compare them exactly.
_COST_RESOLUTION = 2**40
_OFFER_TERMS = itemgetter("branch_code", "lead_weeks", "unit_price", "supplier_id")


def solve_min_cost_steps(
    product: Mapping, lanes: Sequence[tuple[str, str, int, float]], weeks: int
) -> Iterator[tuple]:
    """Yield the minimum-cost steps that net a product's `balances` to zero, as rows matching `STEP_COLUMNS`.

    `product` must also contain `offers`, `weight_kg`, `holding_cost` and `shortage_cost`. Each lane is
    a tuple of (origin branch, destination branch, lead time in weeks, cost per kilogram).
    """
    offers = product["offers"] or []
    holding_cost = product["holding_cost"]
    product_branches = {row["branch_code"] for row in (*product["balances"], *offers)}
    branches = sorted(product_branches.union(*(lane[:2] for lane in lanes)))
    node_offsets = {branch: index * weeks for index, branch in enumerate(branches)}
    slack_node = len(branches) * weeks

    # Each arc is (tail, head, *step), where step describes the action that flow on the arc represents.
    arcs = []
    for branch, offset in node_offsets.items():
        for week in range(weeks):
            arcs.append(
                (
                    slack_node,
                    offset + week,
                    "shortage",
                    None,
                    None,
                    branch,
                    week,
                    week,
                    product["shortage_cost"],
                )
            )
            arcs.append(
                (
                    offset + week,
                    slack_node,
                    "hold",
                    None,
                    branch,
                    branch,
                    week,
                    weeks,
                    holding_cost * (weeks - week),
                )
            )
    for branch, lead_weeks, price, supplier in map(_OFFER_TERMS, offers):
        for due_week in range(lead_weeks, weeks):
            arcs.append(
                (
                    slack_node,
                    node_offsets[branch] + due_week,
                    "purchase",
                    supplier,
                    None,
                    branch,
                    due_week - lead_weeks,
                    due_week,
                    price,
                )
            )
    for origin, destination, lead_weeks, cost_per_kg in (
        *lanes,
        *((branch, branch, 1, 0.0) for branch in branches),
    ):
        action = "hold" if origin == destination else "transfer"
        cost = cost_per_kg * product["weight_kg"] + holding_cost * lead_weeks
        tail = node_offsets[origin]
        head = node_offsets[destination] + lead_weeks
        for week in range(weeks - lead_weeks):
            arcs.append(
                (
                    tail + week,
                    head + week,
                    action,
                    None,
                    origin,
                    destination,
                    week,
                    week + lead_weeks,
                    cost,
                )
            )

    supplies = [0] * slack_node
    for balance in product["balances"]:
        supplies[node_offsets[balance["branch_code"]] + balance["week"]] = int(
            balance["ticks"]
        )
    tails, heads, costs = (
        np.array([arc[field] for arc in arcs]) for field in (0, 1, -1)
    )
    # Add 1 to each cost to break ties in favour of fewer steps.
    costs = (
        np.rint(costs * (_COST_RESOLUTION / (costs.max() or 1))).astype(np.int64) + 1
    )
    for arc_index, flow in solve_min_cost_flow(tails, heads, costs, supplies).items():
        yield *arcs[arc_index][2:], float(flow)

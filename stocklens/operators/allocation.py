"""Uncapacitated minimum-cost flow solver using the network simplex method."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_min_cost_flow(
    tails: np.ndarray, heads: np.ndarray, costs: np.ndarray, supplies: Sequence[int]
) -> dict[int, int]:
    """Return the optimal non-zero flows by arc. Each node's net outflow equals its supply (negative for demand).

    Costs must be non-negative integers. An artificial root node, numbered `len(supplies)`, can
    supply or absorb any amount. For every other node i, arc 2i must run from the root to i and
    arc 2i + 1 from i to the root.
    """
    tree = _SpanningTree(tails.tolist(), heads.tolist(), costs.tolist(), supplies)
    while True:
        potentials = np.array(tree.prices)
        savings = potentials[heads] - potentials[tails] - costs
        candidate_arcs = np.flatnonzero(savings > 0)
        if not len(candidate_arcs):
            return {arc: flow for arc, flow in zip(tree.arcs, tree.flows) if flow}
        for arc in candidate_arcs[
            np.argsort(-savings[candidate_arcs], kind="stable")
        ].tolist():
            tree.try_arc(arc)


class _SpanningTree:
    """The simplex basis: tree arcs indexed by their child node, and the node potentials (`prices`)."""

    def __init__(
        self,
        tails: list[int],
        heads: list[int],
        costs: list[int],
        supplies: Sequence[int],
    ):
        self.tails = tails
        self.heads = heads
        self.costs = costs
        root = len(supplies)
        self.arcs = [2 * node + (supply > 0) for node, supply in enumerate(supplies)]
        self.flows = [abs(supply) for supply in supplies]
        self.prices = [-costs[arc] if arc % 2 else costs[arc] for arc in self.arcs] + [
            0
        ]
        self.parents = [root] * root
        self.depths = [1] * root + [0]
        self.children = [set() for _ in supplies] + [set(range(root))]

    def try_arc(self, arc: int) -> None:
        """If the arc has negative reduced cost, push the maximum flow around its cycle and pivot it into the tree."""
        tail, head = self.tails[arc], self.heads[arc]
        saving = self.prices[head] - self.prices[tail] - self.costs[arc]
        if saving <= 0:
            return
        tail_path, head_path = self._paths_up(tail, head)
        cycle = [
            (node, self.heads[self.arcs[node]] == node) for node in reversed(tail_path)
        ]
        cycle += [(node, self.tails[self.arcs[node]] == node) for node in head_path]
        # On ties, the first blocking arc leaves the basis, which prevents cycling.
        leaving = min(
            (node for node, is_forward in cycle if not is_forward),
            key=self.flows.__getitem__,
        )
        flow = self.flows[leaving]
        for node, is_forward in cycle:
            self.flows[node] += flow if is_forward else -flow

        path, parent, potential_delta = (
            (tail_path, head, saving)
            if leaving in tail_path
            else (head_path, tail, -saving)
        )
        for node in path[: path.index(leaving) + 1]:
            self.children[self.parents[node]].remove(node)
            self.children[parent].add(node)
            self.parents[node], parent = parent, node
            self.arcs[node], arc = arc, self.arcs[node]
            self.flows[node], flow = flow, self.flows[node]
        subtree = [path[0]]
        for node in subtree:
            self.prices[node] += potential_delta
            self.depths[node] = self.depths[self.parents[node]] + 1
            subtree.extend(self.children[node])

    def _paths_up(self, u: int, v: int) -> tuple[list[int], list[int]]:
        """Return the paths from `u` and `v` up to, but excluding, their lowest common ancestor."""
        u_path, v_path = [], []
        while u != v:
            if self.depths[u] >= self.depths[v]:
                u_path.append(u)
                u = self.parents[u]
            else:
                v_path.append(v)
                v = self.parents[v]
        return u_path, v_path

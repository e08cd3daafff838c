"""Graph algorithms for any depth: chain resolution, cycle detection, connected components and shortest paths.

Each iteration at least doubles the distance covered, so the iteration count is logarithmic in the
longest path. All inputs may contain cycles. Each iteration is materialized to the shared folder,
which truncates lineage and avoids recomputing earlier iterations after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from stocklens.functions.quantities import coalesce_zero
from stocklens.operators.joins import fits_broadcast, salted_lookup_join
from stocklens.operators.measures import union_by_name
from stocklens.sources.workspace import materialize

# When the edges can be broadcast, this many jumps per iteration cost little more than one.
_BROADCAST_JUMPS = 7


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow (`node`, `target`) edges, at most one per node, to their terminal nodes by pointer jumping.

    Returns `node`, `end` and `hops` for each source node whose chain terminates. Nodes on a cycle,
    or leading into one, are excluded.
    """
    jump_exprs = [
        coalesce("onward_target", "target").alias("target"),
        (col("hops") + coalesce_zero("onward_hops")).alias("hops"),
        coalesce("onward_ended", lit(True)).alias("ended"),
    ]
    pending = materialize(
        edges.select("node", "target", lit(1).alias("hops"), lit(False).alias("ended"))
    )
    resolved: list[DataFrame] = []
    while True:
        successors = union_by_name(pending, *resolved).toDF(
            "target", "onward_target", "onward_hops", "onward_ended"
        )
        for _ in range(_BROADCAST_JUMPS if fits_broadcast(successors) else 1):
            pending = salted_lookup_join(pending, successors, "target").select(
                "node", *jump_exprs
            )
        updated = materialize(pending)
        resolved.append(updated.filter("ended"))
        pending = updated.filter(~col("ended"))
        # Each iteration resolves the pending nodes closest to a terminal node. If there are none, only cycles remain.
        if resolved[-1].isEmpty() or pending.isEmpty():
            return union_by_name(*resolved).select(
                "node", col("target").alias("end"), "hops"
            )


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle of (`node`, `target`) edges, with the cycle's smallest node as `loop`."""
    unresolved = edges.join(resolve_chain_ends(edges), "node", "left_anti")
    walks = materialize(unresolved.select("node", "target", col("node").alias("loop")))
    # A walk longer than the node count ends on its cycle, and covers the whole cycle if it starts on it.
    for _ in range(walks.count().bit_length()):
        extended = salted_lookup_join(
            walks, walks.toDF("target", "onward_target", "onward_loop"), "target"
        )
        walks = materialize(
            extended.select("node", "onward_target", least("loop", "onward_loop")).toDF(
                *walks.columns
            )
        )
    return walks.join(
        walks.select("target").distinct().toDF("node"), "node", "left_semi"
    ).select("node", "loop")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes connected by (`node`, `other`) edges with the smallest node in their component.

    Returns `node` and `component`, excluding the smallest nodes themselves. Each iteration links
    every node to its smallest neighbour and contracts the resulting trees to their roots. The only
    per-node aggregate needed is a minimum, so high-degree nodes do not cause skew.
    """
    edges = _canonicalize_edges(edges)
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        roots = resolve_chain_ends(
            edges.groupBy("node").agg(F.min("other").alias("target"))
        ).select("node", "end")
        contractions.append(roots.toDF("node", "target"))
        degrees = {
            endpoint: edges.groupBy(endpoint).count() for endpoint in ("node", "other")
        }
        for endpoint, counts in degrees.items():
            edges = salted_lookup_join(
                edges, roots.toDF(endpoint, "end"), endpoint, counts=counts
            )
            edges = edges.withColumn(endpoint, coalesce("end", endpoint)).drop("end")
        edges = _canonicalize_edges(edges)
    labels = (
        contractions[0]
        if len(contractions) == 1
        else resolve_chain_ends(union_by_name(*contractions)).drop("hops")
    )
    return labels.toDF("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost`, and the fewest `legs` at that cost, for all connected pairs of nodes.

    `edges` must have one row per (`origin`, `destination`), with a positive `cost`. A prefix of a
    shortest path is also a shortest path, so each iteration only extends the paths that have the
    maximum number of legs reachable so far.
    """
    frontier = materialize(
        edges.select("origin", "destination", "cost", lit(1).alias("legs"))
    )
    paths, max_legs = frontier, 1
    while not frontier.isEmpty():
        suffixes = paths.toDF(
            "destination", "onward_destination", "onward_cost", "onward_legs"
        )
        extended = frontier.join(suffixes, "destination").select(
            "origin",
            col("onward_destination").alias("destination"),
            (col("cost") + col("onward_cost")).alias("cost"),
            (col("onward_legs") + max_legs).alias("legs"),
        )
        paths = materialize(
            union_by_name(paths, extended.filter(col("origin") != col("destination")))
            .groupBy("origin", "destination")
            .agg(F.min(struct("cost", "legs")).alias("best"))
            .select("origin", "destination", "best.*")
        )
        max_legs *= 2
        frontier = paths.filter(col("legs") == max_legs)
    return paths


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and deduplicate."""
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return materialize(oriented.filter(col("node") != col("other")).distinct())

"""Aggregations and lowest common ancestors for trees of any depth, without a full closure table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_first,
    col,
    explode,
    lit,
    when,
)

from stocklens.functions.quantities import coalesce_zero
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls, aggregate_by_key
from stocklens.operators.ranking import with_running_total
from stocklens.sources.workspace import materialize


class Forest:
    """Trees given as an acyclic adjacency list: one row per `node` with its `parent`, null for a root.

    Uses binary lifting, storing only the ancestors 1, 2, 4, ... levels above each node. Each query
    takes one join per jump table, so its cost is logarithmic in the depth.
    """

    def __init__(self, nodes: DataFrame):
        self.nodes = materialize(nodes.select("node", "parent"))
        self._jumps: list[DataFrame] = []
        jump = drop_nulls(self.nodes, "parent").toDF("node", "ancestor")
        while not jump.isEmpty():
            self._jumps.append(jump)
            doubled = lookup_join(
                jump, jump.toDF("ancestor", "onward"), "ancestor", "inner"
            )
            jump = materialize(doubled.select("node", col("onward").alias("ancestor")))

    def subtree_sums(self, *measures: DataFrame) -> DataFrame:
        """Sum the measures over each `node` and its descendants."""
        sums = aggregate_by_key(*measures, key=["node"])
        for jump in self._jumps:
            targets = explode(array_compact(array("node", "ancestor")))
            sums = aggregate_by_key(
                lookup_join(sums, jump, "node")
                .withColumn("node", targets)
                .drop("ancestor"),
                key=["node"],
            )
        return materialize(sums)

    def path_sums(self, measures: DataFrame) -> DataFrame:
        """Sum the measures over each `node` and its ancestors. `measures` must have one row per node."""
        sums = materialize(measures)
        for jump in self._jumps:
            ancestor_sums = lookup_join(
                jump, sums.withColumnRenamed("node", "ancestor"), "ancestor", "inner"
            )
            sums = materialize(
                aggregate_by_key(sums, ancestor_sums.drop("ancestor"), key=["node"])
            )
        return sums

    def depth_first_steps(self) -> DataFrame:
        """Return a `step` per `node` whose path sums give a preorder numbering, so each subtree is contiguous."""
        sizes = self.subtree_sums(self.nodes.select("node", lit(1).alias("size")))
        sibling_order = [asc_nulls_first("parent"), asc("node")]
        offsets = with_running_total(
            self.nodes.join(sizes, "node"), "size", sibling_order
        )
        offsets = materialize(
            offsets.selectExpr("node", "parent", "running_total - size AS before")
        )
        first_child_offsets = offsets.groupBy("parent").agg(
            F.min("before").alias("before_eldest")
        )
        step = col("before") - coalesce_zero("before_eldest") + 1
        return lookup_join(offsets, first_child_offsets, "parent").select(
            "node", step.alias("step")
        )

    def common_ancestors(self, df: DataFrame, preorder: DataFrame) -> DataFrame:
        """Replace each row's `node` with the lowest common ancestor of that node and the one numbered `earlier`.

        `preorder` holds each node's depth-first `number`, which for a row's node must be greater than
        `earlier`. Rows whose two nodes are in different trees are dropped.
        """
        ancestor_numbers = preorder.select(col("node").alias("ancestor"), "number")
        for jump in reversed(self._jumps):
            candidates = lookup_join(
                df, materialize(lookup_join(jump, ancestor_numbers, "ancestor")), "node"
            )
            lifted_node = when(
                col("number") > col("earlier"), col("ancestor")
            ).otherwise(col("node"))
            df = candidates.withColumn("node", lifted_node).drop("ancestor", "number")
        parents = lookup_join(df, drop_nulls(self.nodes, "parent"), "node", "inner")
        return parents.drop("node", "earlier").withColumnRenamed("parent", "node")

"""Stock rollups over the warehouse location hierarchy.

Unlike sums, distinct product counts are not additive. To roll them up, each product's locations
are sorted in depth-first order. Each location contributes +1, and the lowest common ancestor of
each consecutive pair contributes -1. These sum to exactly 1 over any subtree containing the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from stocklens.functions.quantities import coalesce_zero, cast_decimals_to_double
from stocklens.operators.codes import SYSTEM_A
from stocklens.operators.forest import Forest
from stocklens.operators.graphs import find_cycle_nodes
from stocklens.operators.joins import lookup_join, lookup_join_measures
from stocklens.operators.measures import drop_nulls, aggregate_by_key
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize


def location_tree_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stock for every subtree of system A's location hierarchy, from bins up to whole sites.

    Locations whose parent references form a cycle all belong to each other's subtrees.
    """
    tables = open_extract(spark, source)
    locations = _collapse_cycles(
        tables["stock_locations"].filter(col("erp") == SYSTEM_A)
    )
    nodes = locations.groupBy("node", "parent").agg(count("*").alias("locations"))
    forest = Forest(nodes)
    node_sizes = nodes.drop("parent")
    path_sums = forest.path_sums(
        forest.depth_first_steps().join(node_sizes, "node")
    ).toDF("node", "number", "at_or_above")

    quants = tables["stock_quants"].select(
        "location_id", "product_id", lit(1).alias("quant_count"), "quantity"
    )
    node_quants = lookup_join_measures(
        quants, locations.drop("parent"), "location_id", ["product_id"], "inner"
    )
    node_stock = materialize(aggregate_by_key(node_quants, key=["product_id", "node"]))
    subtree_sums = forest.subtree_sums(
        node_sizes,
        node_stock.withColumn(
            "product_ids", col("product_id").isNotNull().cast("long")
        ).drop("product_id"),
        _compute_double_count_corrections(
            node_stock, forest, path_sums.select("node", "number")
        ),
    )
    return cast_decimals_to_double(
        lookup_join(
            lookup_join(locations, path_sums, "node"), subtree_sums, "node"
        ).select(
            "location_id",
            (col("at_or_above") - 1).cast("int").alias("ancestor_count"),
            col("locations").alias("subtree_locations"),
            *(
                coalesce_zero(name).alias(name)
                for name in ("quant_count", "product_ids", "quantity")
            ),
        )
    )


def _collapse_cycles(locations: DataFrame) -> DataFrame:
    """Map each location to a `node` and its `parent`, collapsing each cycle into a single root node."""
    nodes = locations.select(
        col("location_id").alias("node"), col("parent_id").alias("target")
    )
    valid_targets = nodes.select("node").toDF("target")
    edges = materialize(
        lookup_join(nodes, valid_targets, "target", "left_semi").select(
            "node", "target"
        )
    )
    cycle_nodes = materialize(find_cycle_nodes(edges))
    annotated_nodes = lookup_join(
        lookup_join(nodes.select("node"), edges, "node"), cycle_nodes, "node"
    )
    return materialize(
        lookup_join(
            annotated_nodes, cycle_nodes.toDF("target", "target_loop"), "target"
        ).select(
            col("node").alias("location_id"),
            coalesce("loop", "node").alias("node"),
            when(col("loop").isNull(), coalesce("target_loop", "target")).alias(
                "parent"
            ),
        )
    )


def _compute_double_count_corrections(
    node_stock: DataFrame, forest: Forest, dfs_order: DataFrame
) -> DataFrame:
    """Return negative `product_ids` counts at the lowest common ancestors of each product's consecutive nodes."""
    indexed_stock = lookup_join(drop_nulls(node_stock, "product_id"), dfs_order, "node")
    # Each window partition has at most one row per location.
    previous_index = lag("number").over(
        Window.partitionBy("product_id").orderBy("number")
    )
    consecutive_pairs = drop_nulls(
        indexed_stock.withColumn("earlier", previous_index), "earlier"
    ).groupBy("node", "earlier")
    return forest.common_ancestors(
        consecutive_pairs.agg((-count("*")).alias("product_ids")), dfs_order
    )

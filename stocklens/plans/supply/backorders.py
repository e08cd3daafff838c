"""Backorder chains created by successive partial deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from stocklens.functions.dates import days_between
from stocklens.operators.graphs import resolve_chain_ends
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls
from stocklens.sources.extract import Source, open_extract


def backorder_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the picking count and fulfilment span in days for each document with backorders.

    Chains may branch and have any depth. Pickings whose backorder references form a cycle are excluded.
    """
    state = col("picking_state")
    pickings = open_extract(spark, source)["stock_pickings"].select(
        col("picking_id").alias("node"),
        col("backorder_id").alias("target"),
        "origin",
        when(state.isin("done", "cancel"), 0).otherwise(1).alias("open"),
        when(state == "done", col("date_done")).alias("done"),
    )
    edges = lookup_join(
        drop_nulls(pickings, "target"),
        pickings.select("node").toDF("target"),
        "target",
        "left_semi",
    )
    backorders = (
        resolve_chain_ends(edges)
        .join(pickings, "node")
        .groupBy(col("end").alias("node"))
        .agg(
            count("*").alias("backorders"),
            F.max("hops").alias("chain_depth"),
            F.sum("open").alias("open_backorders"),
            F.min("done").alias("first_done"),
            F.max("done").alias("last_done"),
        )
    )
    chains = backorders.join(pickings, "node").select(
        col("node").alias("root_picking_id"),
        "origin",
        (col("backorders") + 1).alias("picking_count"),
        "chain_depth",
        (col("open_backorders") + col("open")).alias("open_pickings"),
        least("first_done", "done").alias("first_done"),
        greatest("last_done", "done").alias("last_done"),
    )
    return chains.withColumn("span_days", days_between("first_done", "last_done"))

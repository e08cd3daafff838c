"""Analysis of stock transfers between branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklens.functions.dates import cast_to_date, days_between
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators import orders
from stocklens.operators.codes import SYSTEM_A, product_codes
from stocklens.operators.graphs import shortest_paths
from stocklens.operators.joins import lookup_join
from stocklens.operators.orders import LANE_KEY
from stocklens.operators.timeline import with_nearest_event_days
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize


def transfer_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fastest route between each pair of branches using historical transfer lanes.

    Each lane is weighted by the median planned hours of its arrived transfers. `direct_hours` is the
    transit time of the direct lane between the pair.
    """
    lanes_df = materialize(orders.transfer_lanes(open_extract(spark, source)))
    routes_df = shortest_paths(lanes_df.toDF("origin", "destination", "cost")).toDF(
        *LANE_KEY, "total_hours", "legs"
    )
    return routes_df.join(
        lanes_df.withColumnRenamed("hours", "direct_hours"), list(LANE_KEY), "left"
    )


def reversed_transfers(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Find transfer lines whose product was ordered in the reverse direction within `days` days of arrival.

    Both transfers could have been avoided. Only transfers that arrived are considered.
    """
    tables = open_extract(spark, source)
    tables.open(*orders.ORDER_TABLES)
    lines_df = lookup_join(
        orders.lines(tables, orders.TRANSFER),
        orders.arrived_transfers(tables),
        "order_id",
        "inner",
    )
    join_keys = ["product_code", *LANE_KEY]
    lines_df = lookup_join(
        lines_df, product_codes(tables, SYSTEM_A), "product_id", "inner"
    )
    lines_df = materialize(
        lines_df.select(
            "order_line_id", *join_keys, "ordered_quantity", "ordered_at", "eta"
        )
    )

    reversed_df = lines_df.select(
        "product_code", *reversed(LANE_KEY), "ordered_at"
    ).toDF(*join_keys, "ordered_at")
    matched_df = with_nearest_event_days(
        lines_df, "eta", reversed_df, "ordered_at", join_keys
    ).select(
        "order_line_id",
        *join_keys,
        "ordered_quantity",
        cast_to_date("eta").alias("arrival_date"),
        days_between("eta", "next_event_day").alias("days_kept"),
    )
    return cast_decimals_to_double(matched_df.filter(col("days_kept") <= days))

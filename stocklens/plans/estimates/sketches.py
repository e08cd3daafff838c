"""Approximate distinct counts, quantiles, frequent items and set overlaps with bounded error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    xxhash64,
)

from stocklens.config import COVER_HORIZON, DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import safe_divide
from stocklens.operators.cover import stock_and_sales
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import (
    group_by_shard,
    drop_null_keys,
    drop_nulls,
    rollup_level,
)
from stocklens.operators.products import categorised_products
from stocklens.operators.sales import filter_recent_lines, filter_sale_lines
from stocklens.operators.similarity import estimate_branch_similarity
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The quantile rank error is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (10, 50, 90, 99)
# Tracking this many items keeps the count error below 0.03% of a branch's invoice lines.
TRACKED_PRODUCTS = 10_000


def approx_active_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products sold per branch and month, with subtotals and a grand total.

    Persists one sketch per branch and month. Totals are computed from the stored sketches alone, and
    dashboards can merge them for any other grouping with ``hll_union_agg``.
    """
    sales = drop_nulls(
        filter_sale_lines(open_extract(spark, source)["invoice_lines"]),
        *KEY,
        "invoice_date",
    )
    shard_sketches = group_by_shard(
        sales, "branch_code", trunc("invoice_date", "month").alias("month_start")
    ).agg(
        count("*").alias("line_count"),
        # Hash first because the sketch ignores empty strings, which are valid product codes.
        hll_sketch_agg(xxhash64("product_code"), DISTINCT_PRECISION).alias("products"),
    )
    monthly_sketches = shard_sketches.groupBy("branch_code", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_union_agg("products").alias("products"),
    )
    stored_sketches = SnapshotTable(
        spark, target or make_unique_path(spark, "active_products")
    ).replace(monthly_sketches)
    totals = stored_sketches.cube("branch_code", "month_start").agg(
        rollup_level("branch", "month"),
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("products")).alias("active_products"),
    )
    return totals.select(
        "rollup_level", "branch_code", "month_start", "line_count", "active_products"
    )


def approx_cover_quantiles(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate days-of-supply percentiles per category, for setting slow-mover thresholds."""
    tables = open_extract(spark, source)
    active_stock = stock_and_sales(tables, as_of).filter(
        (col("sales_stock") > 0) & (col("sold_60d") > 0)
    )
    active_stock = lookup_join(
        active_stock,
        categorised_products(tables["product_master"]),
        "product_code",
        "inner",
    )
    supply_days = safe_divide(col("sales_stock") * COVER_HORIZON, "sold_60d")
    quantiles = percentile_approx(
        supply_days, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return active_stock.groupBy("product_category").agg(
        count("*").alias("key_count"),
        *(
            quantiles[index].alias(f"p{percentile}_days")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, min_support: float = 0.01
) -> DataFrame:
    """Find products that appear on at least a `min_support` fraction of a branch's all-time invoice lines.

    The threshold is lowered by 10% so that estimation error cannot cause false negatives.
    """
    threshold = min_support * 0.9
    max_items_tracked = max(TRACKED_PRODUCTS, int(100 / min_support))
    shard_sketches = group_by_shard(
        drop_null_keys(open_extract(spark, source)["invoice_lines"]), "branch_code"
    ).agg(
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(product_code, {max_items_tracked})").alias(
            "sketch"
        ),
    )
    branch_top_k = shard_sketches.groupBy("branch_code").agg(
        F.sum("lines").alias("branch_lines"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {int(2 / threshold)})"
        ).alias("leaders"),
    )
    top_products = inline("leaders").alias("product_code", "estimated_lines")
    is_frequent = col("estimated_lines") >= col("branch_lines") * threshold
    return branch_top_k.select("branch_code", top_products, "branch_lines").filter(
        is_frequent
    )


def approx_branch_overlap(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Estimate pairwise branch similarity by products sold, to find transfer destinations for slow-moving stock."""
    return estimate_branch_similarity(
        filter_sale_lines(
            filter_recent_lines(
                open_extract(spark, source)["invoice_lines"], as_of, days
            )
        )
    )

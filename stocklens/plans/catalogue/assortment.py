"""Recommendations for extending each branch's product assortment."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_list,
    desc,
    inline,
    row_number,
    signum,
    sort_array,
    struct,
    transform,
)

from stocklens.config import DEFAULT_AS_OF, KEY
from stocklens.functions.quantities import coalesce_zero, safe_divide
from stocklens.operators.balances import stock_measures
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls, aggregate_by_key, union_by_name
from stocklens.operators.products import deduplicate_products
from stocklens.operators.sales import sales_measures, filter_sale_lines
from stocklens.operators.similarity import estimate_branch_similarity
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize

# Similarities are raised to this power so that a few very similar branches outweigh many dissimilar ones.
SIMILARITY_EXPONENT = 3


def assortment_recommendations(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    days: int = 180,
    top: int = 20,
) -> DataFrame:
    """Recommend products that a branch does not carry but its most similar branches sell.

    A branch carries a product if it has stock or sold it in the last `days` days. Branch similarity
    is based on the overlap in products sold. `score` is the similarity-weighted share of other
    branches that sold the product, and `peer_quantity_30d` is those branches' weighted average sales
    per 30 days. Products that are missing from the product master or have a successor are excluded.
    """
    tables = open_extract(spark, source)
    sales_and_stock = aggregate_by_key(
        sales_measures(filter_sale_lines(tables["invoice_lines"]), as_of, days, "sold"),
        stock_measures(tables["stock_balances"], "physical_stock"),
    )
    assortment = materialize(
        sales_and_stock.filter((col("sold") > 0) | (col("physical_stock") > 0))
    )
    sales = drop_nulls(assortment, "sold").select(*KEY, "sold")

    current_products = deduplicate_products(
        tables["product_master"], "product_category", "replaced_by"
    ).filter("replaced_by IS NULL")
    weights = _compute_peer_weights(sales)
    peer_sales = lookup_join(
        sales.repartition("product_code").join(current_products, "product_code"),
        weights,
        "branch_code",
        "inner",
    )

    def sum_elementwise(array_col: Column, weight_col: Column | None = None) -> Column:
        return vector_to_array(Summarizer.sum(array_to_vector(array_col), weight_col))

    # Sum the selling branches' weight vectors per product to avoid cross joining sales with branches.
    product_scores = peer_sales.groupBy("product_code", "product_category").agg(
        sum_elementwise(col("weights")).alias("votes"),
        sum_elementwise(transform("weights", signum)).alias("peers"),
        sum_elementwise(col("weights"), col("sold").cast("double")).alias(
            "weighted_sales"
        ),
    )
    branches = weights.agg(sort_array(collect_list("branch_code"))).scalar()
    candidates = (
        product_scores.join(
            assortment.groupBy("product_code").agg(
                collect_list("branch_code").alias("carriers")
            ),
            "product_code",
        )
        .withColumn("branch_code", branches)
        .select(
            "product_code",
            "product_category",
            "carriers",
            inline(arrays_zip("branch_code", "votes", "peers", "weighted_sales")),
        )
        .filter((col("votes") > 0) & ~array_contains("carriers", col("branch_code")))
        .withColumns(
            {
                "score": F.round("votes", 9),
                "selling_peers": F.round("peers").cast("long"),
                "peer_quantity_30d": F.round(
                    safe_divide("weighted_sales", col("votes") * days) * 30, 4
                ),
            }
        )
    )

    rank_window = Window.partitionBy("branch_code").orderBy(
        desc("score"), desc("peer_quantity_30d"), "product_code"
    )
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    top_products = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top
    )
    return top_products.select(
        "branch_code",
        "rank",
        "product_code",
        "product_category",
        "score",
        "selling_peers",
        "peer_quantity_30d",
    )


def _compute_peer_weights(sales: DataFrame) -> DataFrame:
    """Return each branch's peer weights for all target branches in code order, normalized to sum to 1 per target."""
    pairs = estimate_branch_similarity(sales)
    self_pairs = sales.selectExpr(
        "branch_code", "branch_code AS advised", "0D AS similarity"
    ).distinct()
    peers = union_by_name(
        self_pairs,
        pairs.toDF(*self_pairs.columns),
        pairs.toDF("advised", "branch_code", "similarity"),
    )
    raw_weight = col("similarity") ** SIMILARITY_EXPONENT
    peers = peers.withColumn(
        "weight",
        coalesce_zero(
            safe_divide(
                raw_weight, F.sum(raw_weight).over(Window.partitionBy("advised"))
            )
        ),
    )
    ordered_weights = sort_array(collect_list(struct("advised", "weight")))["weight"]
    return materialize(
        peers.groupBy("branch_code").agg(ordered_weights.alias("weights"))
    )

"""Product entity resolution across the two ERP systems and along successor chains."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    struct,
    when,
)

from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.quantities import coalesce_zero, cast_decimals_to_double
from stocklens.functions.text import normalize_product_code
from stocklens.operators.graphs import resolve_chain_ends, connected_components
from stocklens.operators.joins import lookup_join
from stocklens.operators.measures import drop_nulls
from stocklens.operators.products import deduplicate_products
from stocklens.operators.sales import product_sales
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize


def product_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster records that refer to the same product, including duplicates that exact code matching misses.

    Records are linked if they share a barcode or a code, ignoring leading and trailing spaces and
    ASCII case in codes. Each cluster is a connected component of these links.
    """
    records = open_extract(spark, source)["erp_products"].withColumns(
        {
            "code": concat(lit("code "), normalize_product_code("default_code")),
            "barcode": concat(lit("barcode "), nullif("barcode", lit(""))),
        }
    )
    # Link codes that share a barcode to their minimum code, giving one edge per code instead of one per pair.
    min_codes = (
        drop_nulls(records, "barcode", "code")
        .groupBy("barcode")
        .agg(F.min("code").alias("other"))
    )
    record_id = concat_ws(" ", lit("record"), "erp", "product_id")
    nodes = materialize(
        lookup_join(records, min_codes, "barcode").select(
            "erp",
            "product_id",
            "default_code",
            coalesce("code", "other", "barcode", record_id).alias("node"),
            "other",
        )
    )
    components = connected_components(nodes.select("node", "other"))
    members = lookup_join(nodes, components, "node").withColumn(
        "cluster", coalesce("component", "node")
    )

    code_variants = members.groupBy("cluster", "default_code").agg(
        F.min(struct("erp", "product_id")).alias("lead"), count("*").alias("records")
    )
    clusters = code_variants.groupBy("cluster").agg(
        F.min("lead")["erp"].alias("lead_erp"),
        F.min("lead")["product_id"].alias("lead_product_id"),
        F.sum("records").alias("cluster_size"),
        count("default_code").alias("code_spellings"),
    )
    return lookup_join(
        members.select("erp", "product_id", "cluster"), clusters, "cluster"
    ).drop("cluster")


def successor_demand(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up replaced products' 180-day sales to their current successor so it does not appear slow-moving.

    Products whose successor chain contains a cycle get a null current code and family total.
    """
    tables = open_extract(spark, source)
    products = deduplicate_products(tables["product_master"], "replaced_by")
    successors = resolve_chain_ends(
        drop_nulls(products, "replaced_by").toDF("node", "target")
    )
    is_current = col("replaced_by").isNull()
    resolved = materialize(
        products.join(
            successors.withColumnRenamed("node", "product_code"), "product_code", "left"
        )
        .join(
            product_sales(tables["invoice_lines"], as_of, 180, "sold"),
            "product_code",
            "left",
        )
        .select(
            "product_code",
            when(is_current, col("product_code"))
            .otherwise(col("end"))
            .alias("current_code"),
            when(is_current, 0).otherwise(col("hops")).alias("hops"),
            coalesce_zero("sold").alias("own_sold_180d"),
        )
    )
    family_totals = resolved.groupBy("current_code").agg(
        F.sum("own_sold_180d").alias("family_sold_180d")
    )
    return cast_decimals_to_double(
        lookup_join(resolved, family_totals, "current_code").select(
            *resolved.columns, "family_sold_180d"
        )
    )

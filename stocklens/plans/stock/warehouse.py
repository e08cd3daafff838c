"""Warehouse stock reports based on system A's quants (stock records)."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    sha2,
    substring,
    when,
)

from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.dates import days_between
from stocklens.functions.locations import STAGING_REASONS, is_internal, is_staged_for
from stocklens.functions.quantities import (
    from_ticks,
    ticks,
    total,
    cast_decimals_to_double,
)
from stocklens.operators.balances import quants_at
from stocklens.operators.codes import SYSTEM_A, locations, product_codes
from stocklens.operators.joins import lookup_join, lookup_join_measures, with_size_stats
from stocklens.operators.measures import drop_nulls, aggregate_by_key
from stocklens.operators.products import deduplicate_products
from stocklens.operators.ranking import quantiles_from_counts, with_row_number
from stocklens.sources.extract import Source, open_extract

# Inclusive upper bounds of the age buckets, in days.
AGE_BUCKET_BOUNDS = (30, 60, 90, 180)


def stock_aging(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the quantity and cost of stock in internal locations by branch, category and age bucket.

    Quants with no unit cost are excluded from `stock_value` and counted in `uncosted_quants`.
    """
    tables = open_extract(spark, source)
    quants = quants_at(tables, is_internal()).filter(col("quantity") > 0)
    quants = quants.select(
        "product_id",
        "branch_code",
        _age_bucket(as_of).alias("age_band"),
        lit(1).alias("quants"),
        "quantity",
    )
    products = deduplicate_products(
        tables["product_master"], "product_category", "unit_cost"
    )
    measures = lookup_join_measures(
        quants,
        product_codes(tables, SYSTEM_A),
        "product_id",
        ["branch_code", "age_band"],
    )
    quants = aggregate_by_key(measures, key=["product_code", "branch_code", "age_band"])
    return cast_decimals_to_double(
        lookup_join(quants, products, "product_code")
        .groupBy("branch_code", "product_category", "age_band")
        .agg(
            F.sum("quants").alias("quant_count"),
            F.sum("quantity").alias("quantity"),
            from_ticks(total(ticks("quantity") * ticks("unit_cost")), power=2).alias(
                "stock_value"
            ),
            total("quants", col("unit_cost").isNull()).alias("uncosted_quants"),
        )
    )


def staging_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate staged stock by branch and reason. A quant counts once for each of its location's reasons."""
    tables = open_extract(spark, source)
    reasons = explode(
        array(*(when(is_staged_for(reason), reason) for reason in STAGING_REASONS))
    )
    location_reasons = locations(tables, SYSTEM_A).select(
        "location_id", "branch_code", reasons.alias("staging_reason")
    )
    return cast_decimals_to_double(
        lookup_join(
            tables["stock_quants"],
            drop_nulls(location_reasons, "staging_reason"),
            "location_id",
            "inner",
        )
        .groupBy("branch_code", "staging_reason")
        .agg(
            count("*").alias("quant_count"),
            count_distinct("product_id").alias("product_ids"),
            total("quantity").alias("quantity"),
            F.min("in_date").alias("oldest_in_date"),
        )
    )


def cycle_count_sample(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, one_in: int = 50
) -> DataFrame:
    """Sample one in `one_in` of each branch's stock records, rounded up, for a physical count.

    Sampling is deterministic so auditors can reproduce it: the quants with the lowest SHA-256 of
    ``<as_of>:<quant_id>`` are selected. A first pass counts quants by hash prefix to find where each
    branch's sample size is reached, so only the quants up to that cutoff need to be sorted.
    """
    quants = quants_at(
        open_extract(spark, source), is_internal() & col("branch_code").isNotNull()
    )
    sample_hash = sha2(
        concat(lit(f"{as_of.isoformat()}:"), col("quant_id").cast("string")), 256
    )
    eligible = quants.filter(col("quantity") != 0).withColumn("ticket", sample_hash)

    hash_prefix = substring("ticket", 1, 3)
    cutoffs = quantiles_from_counts(
        eligible.groupBy("branch_code", hash_prefix.alias("block")).count(),
        ["branch_code"],
        "block",
        {"last_block": Fraction(1, one_in)},
        F.sum("count").alias("eligible_quants"),
    )
    detail_cols = ("eligible_quants", "location_id", "product_id", "quantity")
    candidates = lookup_join(
        eligible, with_size_stats(cutoffs), "branch_code", "inner"
    ).filter(hash_prefix <= col("last_block"))
    candidates = candidates.select("quant_id", "branch_code", "ticket", *detail_cols)
    sample = with_row_number(
        candidates,
        "draw_number",
        [asc("ticket"), asc("quant_id")],
        within="branch_code",
    )
    sample = sample.filter((col("draw_number") - 1) * one_in < col("eligible_quants"))
    return cast_decimals_to_double(
        sample.select("quant_id", "branch_code", "draw_number", *detail_cols)
    )


def _age_bucket(as_of: date) -> Column:
    age_days = days_between("in_date", lit(as_of))
    bucket = when(age_days.isNull(), "unknown")
    for limit in AGE_BUCKET_BOUNDS:
        bucket = bucket.when(age_days <= limit, f"up_to_{limit}")
    return bucket.otherwise(f"over_{AGE_BUCKET_BOUNDS[-1]}")

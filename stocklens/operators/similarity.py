"""Pairwise similarity of branch product assortments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    explode,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from stocklens.operators.measures import group_by_shard, drop_null_keys
from stocklens.operators.ranking import with_row_number

# Theta sketches of 2^12 hashes are exact for smaller assortments; otherwise the error is within about 0.01.
PRODUCT_SKETCH_PRECISION = 12


def estimate_branch_similarity(df: DataFrame) -> DataFrame:
    """Estimate the Jaccard `similarity` of the product sets of each branch pair, lower branch code first.

    Each branch is first aggregated into one fixed-size sketch. Only sketches are compared, so a
    product sold at every branch adds no pairwise work.
    """
    sketch = theta_sketch_agg(xxhash64("product_code"), PRODUCT_SKETCH_PRECISION).alias(
        "range"
    )
    partial_sketches = group_by_shard(drop_null_keys(df), "branch_code").agg(sketch)
    sketches = partial_sketches.groupBy("branch_code").agg(
        theta_union_agg("range", PRODUCT_SKETCH_PRECISION).alias("range")
    )
    sketches = with_row_number(sketches, "number", [asc("branch_code")])

    second_sketches = sketches.filter(col("number") > 1).toDF(
        "second_branch", "second_range", "second_number"
    )
    pairs = second_sketches.withColumn(
        "number", explode(sequence(lit(1), col("second_number") - 1))
    )
    pairs = pairs.join(sketches.toDF("first_branch", "first_range", "number"), "number")
    intersection_size = theta_sketch_estimate(
        theta_intersection("first_range", "second_range")
    )
    # A union large enough to hold both sketches retains the same hash sample as their intersection.
    union_size = theta_sketch_estimate(
        theta_union("first_range", "second_range", PRODUCT_SKETCH_PRECISION + 2)
    )
    return pairs.select(
        "first_branch",
        "second_branch",
        least(intersection_size / union_size, lit(1.0)).alias("similarity"),
    )

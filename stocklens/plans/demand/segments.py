"""Product segmentation by seasonal demand, using k-means on month-of-year sales profiles."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    lit,
    trunc,
)

from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.dates import add_months
from stocklens.functions.quantities import safe_divide, total
from stocklens.operators.joins import lookup_join, with_size_stats
from stocklens.operators.measures import drop_nulls
from stocklens.operators.sales import filter_recent_lines, filter_sale_lines
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize

MONTHS = range(1, 13)
SHARE_COLUMNS = [f"share_{month}" for month in MONTHS]


def seasonal_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    segments: int = 5,
    min_months: int = 18,
) -> DataFrame:
    """Cluster products sold in at least `min_months` of the last 24 months, so buyers can plan by segment.

    `distance` is the squared Euclidean distance from a product's profile to its segment's centroid.
    """
    profiles = materialize(
        _build_seasonal_profiles(
            open_extract(spark, source)["invoice_lines"], as_of, min_months
        )
    )
    # Round so that proportional sales give identical feature vectors despite floating-point error.
    points = profiles.withColumn(
        "features", array(*(F.round(share, 9) for share in SHARE_COLUMNS))
    )
    # Cap k at the number of distinct points: Spark's k-means fails without k distinct initial centroids.
    k = points.select("features").distinct().limit(segments).count()
    if k < 2:
        assignments = points.withColumn("segment", lit(1))
    else:
        points = points.withColumn("features", array_to_vector(col("features")))
        model = KMeans(k=k, initSteps=k, seed=0, tol=1e-3).fit(points)
        assignments = model.transform(points).withColumn(
            "segment", col("prediction") + 1
        )

    centroids = with_size_stats(
        assignments.groupBy("segment").agg(
            *(avg(share).alias(f"mean_{share}") for share in SHARE_COLUMNS)
        )
    )
    distance = sum((col(share) - col(f"mean_{share}")) ** 2 for share in SHARE_COLUMNS)
    return lookup_join(assignments, centroids, "segment").select(
        "product_code", "peak_month", "segment", distance.alias("distance")
    )


def _build_seasonal_profiles(
    invoices: DataFrame, as_of: date, min_months: int
) -> DataFrame:
    """Return `peak_month` and month-of-year sales shares for products sold in at least `min_months` months."""
    sales = filter_sale_lines(
        filter_recent_lines(invoices, as_of, (as_of - add_months(as_of, -24)).days)
    )
    monthly = drop_nulls(sales, "product_code").groupBy(
        "product_code", trunc("invoice_date", "month").alias("month")
    )
    month_totals = array(
        *(total("sold", F.month("month") == month) for month in MONTHS)
    )
    products = (
        monthly.agg(F.sum("quantity_invoiced").alias("sold"))
        .groupBy("product_code")
        .agg(
            count("*").alias("months"),
            F.sum("sold").alias("sold"),
            month_totals.alias("by_month"),
        )
    )
    return products.filter(col("months") >= min_months).select(
        "product_code",
        array_position("by_month", array_max("by_month"))
        .cast("int")
        .alias("peak_month"),
        *(
            safe_divide(col("by_month")[index], "sold").alias(share)
            for index, share in enumerate(SHARE_COLUMNS)
        ),
    )

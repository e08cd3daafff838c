"""Deduplicate and validate the invoice feed, which three source systems deliver with duplicates and missing values."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, trunc, when

from stocklens.config import KEY
from stocklens.functions.dates import days_between
from stocklens.functions.quantities import (
    clamp_non_negative,
    total,
    cast_decimals_to_double,
)
from stocklens.functions.text import normalize_product_code
from stocklens.operators.joins import (
    lookup_join,
    with_size_stats,
    repeat_rows,
    find_unmatched,
)
from stocklens.operators.measures import drop_nulls
from stocklens.operators.portions import compute_partition_count, preaggregate_hot_rows
from stocklens.operators.products import deduplicate_products
from stocklens.operators.ranking import quantiles_from_counts
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path

_PARTITION_COLUMNS = ("destination", "invoice_month")


class InvoiceStore:
    """The invoice fact and quarantine tables, published together so that they always reconcile.

    They are stored as the ``destination=fact`` and ``destination=quarantine`` partitions of one table.
    Facts are further partitioned by invoice month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def load(self, invoices: DataFrame, product_master: DataFrame) -> None:
        """Overwrite both tables with the given invoice lines, each tagged with its validation `outcome`."""
        # Pre-aggregate heavily duplicated lines into a single row to avoid skew.
        lines = preaggregate_hot_rows(invoices)
        # The unmatched codes are usually small enough to broadcast, even when the product master is not.
        codes = invoices.select("product_code").distinct()
        unmatched_codes = with_size_stats(
            find_unmatched(codes, deduplicate_products(product_master), "product_code")
        )
        flagged = lookup_join(
            lines, unmatched_codes.withColumn("unknown", lit(True)), "product_code"
        )
        # Range partitioning co-locates the remaining duplicates and limits the output partitions per task.
        deduplicated = (
            _with_partition_columns(
                flagged.withColumn("outcome", _validation_outcome())
            )
            .repartitionByRange(
                compute_partition_count(invoices),
                *_PARTITION_COLUMNS,
                *invoices.columns,
            )
            .groupBy(*_PARTITION_COLUMNS, *invoices.columns, "outcome")
            .agg((F.sum("copies") - 1).alias("repeats"))
            .select(*invoices.columns, "repeats", "outcome", *_PARTITION_COLUMNS)
        )
        with self.table.replacing(deduplicated.schema) as snapshot_path:
            deduplicated.write.partitionBy(*_PARTITION_COLUMNS).parquet(snapshot_path)
            written = invoices.sparkSession.read.schema(deduplicated.schema).parquet(
                snapshot_path
            )
            duplicates = _with_partition_columns(
                repeat_rows(written, "repeats").withColumn("outcome", lit("repeat"))
            )
            duplicates.write.mode("append").partitionBy(*_PARTITION_COLUMNS).parquet(
                snapshot_path
            )

    def facts(self) -> DataFrame:
        return self._read("fact").drop("outcome")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine").drop("invoice_month")

    def _read(self, destination: str) -> DataFrame:
        return (
            self.table.read()
            .filter(col("destination") == destination)
            .drop("destination", "repeats")
        )


def invoice_fact_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the invoice feed into fact and quarantine tables, and summarize all rows written.

    Among identical rows, one is validated and the rest are marked "repeat". A line is "loaded" if it has a
    product, branch, date and quantity and its product is in the product master; otherwise its outcome names
    the first failed check. Returns the line count and quantity per source system and outcome.
    """
    tables = open_extract(spark, source)
    store = InvoiceStore(spark, target or make_unique_path(spark, "invoice_facts"))
    store.load(tables["invoice_lines"], tables["product_master"])
    by_outcome = store.table.read().groupBy("data_type", "outcome")
    return cast_decimals_to_double(
        by_outcome.agg(
            count("*").alias("line_count"), total("quantity_invoiced").alias("quantity")
        )
    )


def source_overlap_invoices(
    spark: SparkSession,
    source: Source,
    old_system: str = "legacy",
    new_system: str = "erp_a",
) -> DataFrame:
    """Count invoice lines delivered by both a system and its successor, and sum the double-counted quantity.

    Lines are matched one-to-one on key, date and quantity.
    """
    match_columns = [*KEY, "invoice_date", "quantity_invoiced"]
    is_old = col("data_type") == old_system
    is_new = col("data_type") == new_system
    lines = open_extract(spark, source)["invoice_lines"].filter(is_old | is_new)
    pair_count = least(count_if(is_old), count_if(is_new)).alias("pairs")

    # The systems overlapped only briefly, so find those dates first to avoid shuffling all other lines.
    overlap_dates = with_size_stats(
        lines.groupBy("invoice_date")
        .agg(pair_count)
        .filter("pairs > 0")
        .select("invoice_date")
    )
    candidates = lookup_join(
        drop_nulls(lines, *match_columns), overlap_dates, "invoice_date", "left_semi"
    )
    match_counts = (
        candidates.select("line_id", "data_type", *match_columns)
        .distinct()
        .groupBy(*match_columns)
        .agg(pair_count)
    )
    return cast_decimals_to_double(
        match_counts.filter("pairs > 0")
        .groupBy(*KEY, "invoice_date")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum(col("pairs") * col("quantity_invoiced")).alias(
                "double_counted_quantity"
            ),
        )
    )


def invoice_code_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoiced product codes missing from the product master, with their sales and a suggested code.

    A code is suggested only if exactly one master code matches, ignoring case and leading or trailing spaces.
    """
    tables = open_extract(spark, source)
    products = deduplicate_products(tables["product_master"])
    sales_by_product = (
        drop_nulls(tables["invoice_lines"], "product_code")
        .groupBy("product_code")
        .agg(
            count("*").alias("line_count"), total("quantity_invoiced").alias("quantity")
        )
    )
    unmatched_codes = find_unmatched(sales_by_product, products, "product_code")
    normalized_code = normalize_product_code("product_code").alias("normal")
    suggestions = products.groupBy(normalized_code).agg(
        when(count("*") == 1, F.min("product_code")).alias("suggested_code")
    )
    return cast_decimals_to_double(
        lookup_join(
            unmatched_codes.select("*", normalized_code), suggestions, "normal"
        ).drop("normal")
    )


def invoice_load_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the days from invoice date to warehouse load, per source system and invoice month.

    Short-window sales rates are understated until late lines arrive. Negative delays are clamped to 0.
    """
    lines = drop_nulls(open_extract(spark, source)["invoice_lines"], "invoice_date")
    month = trunc("invoice_date", "month").alias("month_start")
    delay = clamp_non_negative(days_between("invoice_date", "loaded_at")).alias("delay")
    return quantiles_from_counts(
        lines.groupBy("data_type", month, delay).count(),
        ["data_type", "month_start"],
        "delay",
        {
            "median_days": Fraction(1, 2),
            "p99_days": Fraction(99, 100),
            "most_days": Fraction(1),
        },
        total("count").alias("line_count"),
        total("count", col("delay") > 0).alias("late_lines"),
    )


def _with_partition_columns(lines: DataFrame) -> DataFrame:
    is_loaded = col("outcome") == "loaded"
    return lines.withColumns(
        {
            "destination": when(is_loaded, "fact").otherwise("quarantine"),
            "invoice_month": when(is_loaded, trunc("invoice_date", "month")),
        }
    )


def _validation_outcome() -> Column:
    def is_blank(name: str) -> Column:
        return col(name).isNull() | (col(name) == "")

    return (
        when(is_blank("product_code"), "no_product")
        .when(is_blank("branch_code"), "no_branch")
        .when(col("invoice_date").isNull(), "no_date")
        .when(col("quantity_invoiced").isNull(), "no_quantity")
        .when(col("unknown"), "unknown_product")
        .otherwise("loaded")
    )

"""Referential integrity checks that count the rows each lookup would drop or duplicate before a report run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stocklens.functions.quantities import total
from stocklens.operators.codes import SYSTEM_A, SYSTEM_B
from stocklens.operators.measures import drop_nulls, union_by_name
from stocklens.sources.extract import Extract, Source, open_extract
from stocklens.sources.schemas import SCHEMAS, TEXT
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import make_unique_path


@dataclass(frozen=True)
class ReferencedKey:
    """A column referenced by foreign keys. Its values should be unique within each value of `scope`."""

    table: str
    column: str
    scope: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references `target`, within the `erp` system if set and otherwise within the row's own scope."""

    table: str
    column: str
    target: ReferencedKey
    erp: str | None = None


PRODUCTS = ReferencedKey("erp_products", "product_id", scope="erp")
LOCATIONS = ReferencedKey("stock_locations", "location_id", scope="erp")
BRANCHES = ReferencedKey("erp_branches", "branch_id", scope="erp")
ORDERS = ReferencedKey("order_headers", "order_id", scope="order_type")
MASTER = ReferencedKey("product_master", "default_code")
REFERENCED_KEYS = (PRODUCTS, LOCATIONS, BRANCHES, ORDERS, MASTER)

FOREIGN_KEYS = (
    ForeignKey("stock_quants", "product_id", PRODUCTS, SYSTEM_A),
    ForeignKey("stock_quants", "location_id", LOCATIONS, SYSTEM_A),
    ForeignKey("stock_moves", "product_id", PRODUCTS, SYSTEM_B),
    ForeignKey("stock_moves", "location_id", LOCATIONS, SYSTEM_B),
    ForeignKey("stock_moves", "location_dest_id", LOCATIONS, SYSTEM_B),
    ForeignKey("order_lines", "product_id", PRODUCTS, SYSTEM_A),
    ForeignKey("order_lines", "order_id", ORDERS),
    ForeignKey("stock_locations", "branch_id", BRANCHES),
    ForeignKey("invoice_lines", "product_code", MASTER),
    ForeignKey("open_purchases", "product_code", MASTER),
    ForeignKey("stock_balances", "product", MASTER),
)

# A common join key for all foreign keys, so that one shuffle and one join validate them all.
_JOIN_KEY = ("target", "scope", "id", "code")


def input_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the rows per foreign key that are null, orphaned or match multiple rows, and store the results.

    Raises `SchemaMismatch` before counting if an input column is missing or has the wrong type.
    """
    tables = open_extract(spark, source)
    tables.open(*{key.table for key in (*FOREIGN_KEYS, *REFERENCED_KEYS)})
    fk_counts = (
        union_by_name(*(_select_foreign_keys(tables, fk) for fk in FOREIGN_KEYS))
        .groupBy("link", *_JOIN_KEY)
        .count()
    )
    referenced_counts = (
        union_by_name(
            *(_select_referenced_keys(tables, key) for key in REFERENCED_KEYS)
        )
        .groupBy(*_JOIN_KEY)
        .count()
    )
    referenced_counts = referenced_counts.toDF(
        *(f"own_{name}" for name in _JOIN_KEY), "matches"
    )
    joined = fk_counts.join(
        referenced_counts,
        [col(name).eqNullSafe(col(f"own_{name}")) for name in _JOIN_KEY],
        "left",
    )

    # Placeholder rows with a null count keep the foreign keys of empty tables in the results.
    placeholders = spark.range(0, len(FOREIGN_KEYS), 1, 1).select(
        col("id").cast("int").alias("link")
    )
    fk_name = lit([f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS])[col("link")]
    is_null = col("id").isNull() & col("code").isNull()
    results = (
        union_by_name(joined, placeholders)
        .groupBy(fk_name.alias("link_name"))
        .agg(
            total("count").alias("checked_rows"),
            total("count", is_null).alias("null_rows"),
            total("count", ~is_null & col("matches").isNull()).alias("orphan_rows"),
            total("count", col("matches") > 1).alias("ambiguous_rows"),
        )
    )
    return SnapshotTable(
        spark, target or make_unique_path(spark, "input_validation")
    ).replace(results)


def _select_foreign_keys(tables: Extract, fk: ForeignKey) -> DataFrame:
    join_columns = _join_key_columns(fk.target, fk.column, fk.erp)
    return tables[fk.table].select(
        lit(FOREIGN_KEYS.index(fk)).alias("link"), *join_columns
    )


def _select_referenced_keys(tables: Extract, target: ReferencedKey) -> DataFrame:
    return drop_nulls(tables[target.table], target.column).select(
        *_join_key_columns(target, target.column)
    )


def _join_key_columns(
    target: ReferencedKey, column: str, erp: str | None = None
) -> list[Column]:
    is_string_key = SCHEMAS[target.table][target.column].dataType == TEXT
    return [
        lit(REFERENCED_KEYS.index(target)).alias("target"),
        (col(target.scope) if target.scope and not erp else lit(erp))
        .cast("string")
        .alias("scope"),
        (lit(None) if is_string_key else col(column)).cast("long").alias("id"),
        (col(column) if is_string_key else lit(None)).cast("string").alias("code"),
    ]

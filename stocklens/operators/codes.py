"""Map ERP-specific ids to the product and branch codes shared by both systems.

A null or unknown id maps to a null code. Lookups never drop or duplicate rows unless requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stocklens.operators.joins import lookup_join, with_size_stats
from stocklens.sources.extract import Extract

# System A stores quants, orders and pickings. System B stores goods movements.
SYSTEM_A = "a"
SYSTEM_B = "b"

CODE_TABLES = ("erp_products", "erp_branches")


def product_codes(tables: Extract, erp: str) -> DataFrame:
    products = tables["erp_products"].filter(col("erp") == erp)
    return products.select("product_id", col("default_code").alias("product_code"))


def is_merchandise(tables: Extract) -> Column:
    return col("product_code").startswith(tables.conventions.merchandise_prefix)


def merchandise_codes(tables: Extract, erp: str) -> DataFrame:
    return product_codes(tables, erp).filter(is_merchandise(tables))


def branch_codes(
    tables: Extract, erp: str, id_col: str = "branch_id", code_col: str = "branch_code"
) -> DataFrame:
    branches = tables["erp_branches"].filter(col("erp") == erp)
    return branches.select(
        col("branch_id").alias(id_col), col("branch_code").alias(code_col)
    )


def locations(tables: Extract, erp: str) -> DataFrame:
    """Return an ERP system's locations with their usage, flags and `branch_code`."""

    def build_locations() -> DataFrame:
        erp_locations = (
            tables["stock_locations"]
            .filter(col("erp") == erp)
            .drop("erp", "parent_id", "location_name")
        )
        return with_size_stats(
            lookup_join(erp_locations, branch_codes(tables, erp), "branch_id").drop(
                "branch_id"
            )
        )

    return tables.derived(
        f"locations of {erp}", ["stock_locations", "erp_branches"], build_locations
    )


def location_branches(tables: Extract, erp: str) -> DataFrame:
    return locations(tables, erp).select("location_id", "branch_code")

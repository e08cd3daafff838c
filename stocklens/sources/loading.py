"""Ingest ERP relations into an extract so that jobs do not need to query the live databases."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from stocklens.functions.quantities import total
from stocklens.operators.portions import flag_duplicates
from stocklens.sources.relations import RELATIONS, Relation, extract_from_relations
from stocklens.sources.schemas import REPORT_TABLES, SCHEMAS, SchemaMismatch
from stocklens.sources.tables import SnapshotTable

_MANIFEST_SCHEMA = "table_name string, source_part string, row_count long, distinct_rows long, null_values long"


def load_extract(
    spark: SparkSession, catalog_names: Mapping[str, str], target: str
) -> DataFrame:
    """Write the twelve report tables from the eighteen `RELATIONS`, given the catalog name of each.

    `target` can then be used as the source of any job. A rerun replaces all tables atomically, and an
    interrupted run leaves the previous snapshot intact. A missing relation, missing column or wrong
    column type raises `SchemaMismatch` before anything is written.

    Returns a manifest computed from the written tables, with one row per relation: `table_name`,
    `source_part`, `row_count`, `distinct_rows` and `null_values` (the null count across all columns).
    """
    tables = extract_from_relations(
        spark,
        {relation: _read(spark, relation, catalog_names) for relation in RELATIONS},
    )
    tables.open()
    with SnapshotTable(spark, target).replacing(
        StructType.fromDDL(_MANIFEST_SCHEMA), dict(catalog_names)
    ) as folder:

        def copy_table(name: str) -> DataFrame:
            tables[name].write.parquet(f"{folder}/{name}.parquet")
            return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

        # Copy tables concurrently, since most are too small to saturate the cluster on their own.
        with ThreadPoolExecutor(len(REPORT_TABLES)) as pool:
            manifest_df = _build_manifest(
                dict(zip(REPORT_TABLES, pool.map(copy_table, REPORT_TABLES)))
            )
        manifest_df.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read(
    spark: SparkSession, relation: str, catalog_names: Mapping[str, str]
) -> DataFrame:
    if relation not in catalog_names:
        raise SchemaMismatch(f"No catalog name is given for relation {relation}")
    try:
        return spark.table(catalog_names[relation])
    except AnalysisException as error:
        raise SchemaMismatch(
            f"Relation {relation} cannot be opened as {catalog_names[relation]}: {error}"
        ) from error


def _build_manifest(tables: Mapping[str, DataFrame]) -> DataFrame:
    def profile_relation(relation: Relation) -> DataFrame:
        df, source_part = tables[relation.table], None
        for column, source_part in relation.tags.items():
            df = df.filter(col(column) == source_part)
        null_count = sum(
            col(name).isNull().cast("long") for name in relation.columns.values()
        )
        return flag_duplicates(df.select(*relation.columns.values())).agg(
            lit(relation.table).alias("table_name"),
            lit(source_part).cast("string").alias("source_part"),
            total("copies").alias("row_count"),
            count_if(~col("is_repeat")).alias("distinct_rows"),
            total(null_count * col("copies")).alias("null_values"),
        )

    with ThreadPoolExecutor(len(RELATIONS)) as pool:
        return reduce(
            DataFrame.unionByName, pool.map(profile_relation, RELATIONS.values())
        )

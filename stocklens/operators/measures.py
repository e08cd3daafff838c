"""Aggregate measures from multiple sources by key, using one shuffle instead of a join per source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id, lit, spark_partition_id
from pyspark.sql.types import NumericType

from stocklens.config import KEY

_SKETCH_SHARDS = 256


class PartialMeasures:
    """Measure rows that may be partially aggregated.

    The producer decides how much to pre-aggregate, so the rows can only be read through
    `aggregate_by_key`, which returns the same result regardless.
    """

    def __init__(self, df: DataFrame):
        self._rows = df

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PartialMeasures:
        """Apply a transformation that is independent of the aggregation level, such as dropping a column."""
        return PartialMeasures(func(self._rows))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(
    *sources: DataFrame | PartialMeasures, key: Sequence[str] = KEY
) -> DataFrame:
    """Union the sources and return one row per key: sum numbers, take the latest dates and OR the flags.

    A measure is null for keys missing from its source, and null keys are grouped like any other value.
    This replaces aggregating each source and joining the results. Map-side aggregation means a hot
    key shuffles one row per task, and duplicate keys in one source never fan out another. The
    result can be passed back in to merge new rows incrementally.
    """
    df = union_by_name(
        *(
            source._rows if isinstance(source, PartialMeasures) else source
            for source in sources
        )
    )
    agg_exprs = [
        (F.sum if isinstance(field.dataType, NumericType) else F.max)(field.name).alias(
            field.name
        )
        for field in df.schema
        if field.name not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs) if agg_exprs else df.distinct()


def group_by_shard(df: DataFrame, *group_cols: Column | str) -> GroupedData:
    """Group by `group_cols` and a shard ID to build partial sketches, which the caller merges per group.

    Every task emits one sketch per group. Merging by shard first prevents a single reducer from
    receiving a sketch from every task of a very large scan.
    """
    return df.withColumn("shard", spark_partition_id() % _SKETCH_SHARDS).groupBy(
        *group_cols, "shard"
    )


def drop_nulls(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in cols))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null product code or branch code."""
    return drop_nulls(df, *KEY)


def rollup_level(first_label: str, second_label: str) -> Column:
    """Return an aggregate expression that labels each row of a two-column cube with its grouping level."""
    return lit([f"{first_label}_{second_label}", first_label, second_label, "total"])[
        grouping_id()
    ].alias("rollup_level")

"""Helpers for running streaming queries that write to keyed tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.types import DateType, StructType

from stocklens.functions.quantities import integer_divide
from stocklens.operators.measures import aggregate_by_key
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.tables import TOMBSTONE_COLUMN, KeyedTable
from stocklens.sources.workspace import cached, make_unique_path

# Maximum number of files per micro-batch, so that a backlog is processed incrementally.
FILES_PER_BATCH = 1000
# Maximum number of range predicates used to scan a table for one batch's values.
_SCAN_RANGES = 64

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """A streaming job's inputs, along with its tables and checkpoint under `target`."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        target: str | None,
        files_per_batch: int,
        interval: str | None,
        as_of: date | None = None,
    ):
        self.spark = spark
        self.inputs = open_extract(spark, source)
        self.target = target or make_unique_path(spark, "stream")
        if as_of:
            # Windowed totals for one report date cannot be reused for another.
            self.target = f"{self.target}/as_of={as_of.isoformat()}"
        self.files_per_batch = files_per_batch
        self.trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def feed(self, name: str) -> DataFrame:
        return self.inputs.feed(name, self.files_per_batch)

    def table(self, name: str, key: Sequence[str], schema: StructType) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.target}/{name}", key, schema)

    def process(
        self, stream: DataFrame, apply_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `apply_batch` on each micro-batch. An interrupted batch is replayed on restart with the same id."""
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .trigger(**self.trigger)
        )
        unset_configs = [
            name for name in _STATE_SETTINGS if self.spark.conf.get(name, None) is None
        ]
        try:
            for name in unset_configs:
                self.spark.conf.set(name, _STATE_SETTINGS[name])
            query = writer.option(
                "checkpointLocation", f"{self.target}/progress"
            ).start()
        finally:
            for name in unset_configs:
                self.spark.conf.unset(name)
        query.awaitTermination()

    def maintain(
        self, name: str, key: Sequence[str], aggregate: DataFrame
    ) -> DataFrame:
        """Upsert the changed keys of a streaming aggregate into a table, and return the table.

        Spark's state store holds the running totals, so the table receives full values rather than
        deltas and replaying a batch is idempotent.
        """
        table = self.table(name, key, aggregate.drop(TOMBSTONE_COLUMN).schema)
        self.process(aggregate, lambda changes, _: table.upsert(changes))
        return table.read()


def build_range_filter(batch: DataFrame, col_name: str) -> Column:
    """Build a data-skipping predicate that covers a batch's values in a date or integer column.

    It uses several narrow ranges, so that one old value does not force a scan of everything after it.
    """
    column = col(col_name)
    ordinal = (
        unix_date(column) if batch.schema[col_name].dataType == DateType() else column
    )
    min_ordinal, max_ordinal = batch.agg(F.min(ordinal), F.max(ordinal)).first()
    if min_ordinal is None:
        return lit(False)
    bucket = integer_divide(
        ordinal - min_ordinal, lit((max_ordinal - min_ordinal) // _SCAN_RANGES + 1)
    )
    ranges: dict[int, tuple] = {}
    for bucket_id, lower, upper in sorted(
        batch.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    ):
        # Merge adjacent buckets into one range.
        ranges[bucket_id] = (ranges.pop(bucket_id - 1, (lower,))[0], upper)
    return reduce(
        operator.or_,
        (column.between(lit(lower), lit(upper)) for lower, upper in ranges.values()),
    )


def merge_into(
    table: KeyedTable, df: DataFrame, metadata: Mapping | None = None
) -> None:
    """Merge `df` with matching stored rows using `aggregate_by_key`. Other keys are not shuffled or written."""
    with cached(df) as changes:
        existing = table.read(among=changes.select(*table.key))
        table.upsert(
            aggregate_by_key(existing, changes, key=table.key).to(table.schema),
            metadata,
        )

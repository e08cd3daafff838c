"""Versioned result tables, stored as plain Parquet folders with atomic commits.

Every write goes to a new folder under ``<table>/data``. It is committed by a small numbered file in
``<table>/versions`` that records the new folder, the earlier folders that are still active, and
the job's progress metadata (`notes`). An interrupted run therefore leaves the table unchanged, and
readers never see a mix of two runs. Nothing is overwritten or deleted: `unused_folders` lists the
folders that a retention job can remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, split_part
from pyspark.sql.types import StructType

from stocklens.sources import files

# Optional boolean column in the changes passed to `KeyedTable.upsert`. True marks the row's key for deletion.
TOMBSTONE_COLUMN = "withdrawn"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schema: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class _VersionedFolder:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._declared_schema = schema
        commit_path = files.find_last_match(spark, f"{path}/versions/*.json")
        self._version = (
            _Version(**json.loads(files.read_text(spark, commit_path)))
            if commit_path
            else _Version()
        )

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def notes(self) -> Mapping:
        """Metadata recorded with the latest commit."""
        return self._version.notes

    @property
    def schema(self) -> StructType:
        if self._declared_schema is not None and not self.exists:
            return self._declared_schema.toNullable()
        return StructType.fromJson(self._published().schema).toNullable()

    def unused_folders(self) -> list[str]:
        """List the data folders left by superseded versions and uncommitted writes."""
        active_folders = {
            part.partition("/")[0] for part in self._version.parts.values()
        }
        folder_names = files.list_matching_names(self.spark, self._location("*"))
        return [
            self._location(name) for name in folder_names if name not in active_folders
        ]

    def _location(self, part: str) -> str:
        return f"{self.path}/data/{part}"

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(self._location(part))
        return part

    def _publish(
        self, parts: dict[str, str], schema: StructType, notes: Mapping | None
    ) -> None:
        version = _Version(
            self._version.number + 1, parts, schema.jsonValue(), dict(notes or {})
        )
        commit_path = f"{self.path}/versions/{version.number:010d}.json"
        files.create_text(self.spark, commit_path, json.dumps(asdict(version)))
        self._version = version
        _log.info(
            "Published version %d of %s %s",
            version.number,
            self.path,
            version.notes or "",
        )

    def _published(self) -> _Version:
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return self._version


class SnapshotTable(_VersionedFolder):
    """A table that is fully replaced on every run."""

    @property
    def folder(self) -> str:
        """Path of the current snapshot, for tools that read the files directly."""
        return self._location(self._published().parts["snapshot"])

    @contextmanager
    def replacing(
        self, schema: StructType, notes: Mapping | None = None
    ) -> Iterator[str]:
        """Yield an empty staging folder and commit it as the new snapshot if the block succeeds."""
        part = uuid.uuid4().hex
        yield self._location(part)
        self._publish({"snapshot": part}, schema, notes)

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Write `df` as the new snapshot and return the stored data."""
        self._publish({"snapshot": self._write(df)}, df.schema, notes)
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def expose_as(self, view_name: str) -> None:
        """Create or replace a catalog view over the current snapshot, for dashboards that connect through SQL."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{self.folder}`"
        )


class DatedTable(_VersionedFolder):
    """A date-partitioned table that supports overwriting individual partitions."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path)
        self.date_column = date_column

    @property
    def dates(self) -> set[date]:
        """The committed partition dates, including those with no rows."""
        return set(map(date.fromisoformat, self.notes.get("dates", [])))

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for the given dates with `df`, leaving all other partitions unchanged."""
        target_days = {day.isoformat() for day in dates}
        # Partition by a copy of the date column so the original stays in the data files and folders
        # from different runs can be read in one scan.
        part = self._write(df.withColumn("day", col(self.date_column)), ["day"])
        written_partitions = set(
            files.list_matching_names(self.spark, self._location(f"{part}/day=*"))
        )
        parts = {
            day: folder
            for day, folder in self._version.parts.items()
            if day not in target_days
        }
        parts |= {
            day: f"{part}/day={day}"
            for day in target_days
            if f"day={day}" in written_partitions
        }
        self._publish(
            parts,
            df.schema,
            {"dates": sorted(target_days.union(self.notes.get("dates", [])))},
        )

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        parts = [
            part
            for day, part in self._version.parts.items()
            if first <= date.fromisoformat(day) <= last
        ]
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._location, parts))


class KeyedTable(_VersionedFolder):
    """A merge-on-read table that supports upserts and deletes by key.

    An upsert writes only the changed keys, as a delta layer that supersedes their older rows. Compaction
    is tiered: every `merge_at` layers are merged into one, as are every `merge_at` merged layers, and so on.
    This keeps reads fast on a long-lived table while limiting write amplification.

    A key may have multiple rows, and key comparison is null-safe. If `schema` is provided, the
    table reads as empty until the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        merge_at: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.merge_at = merge_at

    def replace(self, df: DataFrame, notes: Mapping | None = None) -> None:
        self._publish({"1": self._write(df)}, df.schema, notes)

    def upsert(self, changes_df: DataFrame, notes: Mapping | None = None) -> None:
        """Insert or replace all rows for the keys in `changes_df`. This operation is idempotent."""
        layer = max(map(int, self._version.parts), default=0) + 1
        self._publish(
            self._version.parts | {str(layer): self._write(changes_df)},
            changes_df.drop(TOMBSTONE_COLUMN).schema,
            notes,
        )
        compaction_span = 1
        while layer % (compaction_span * self.merge_at) == 0:
            compaction_span *= self.merge_at
        if compaction_span > 1:
            self._merge(first=layer - compaction_span + 1, last=layer)

    def read(
        self, key_filter: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows. `key_filter` is an optional predicate on the key, pushed down to every layer.

        If `among` is given, each layer is semi-joined to it, so unmatched rows are not shuffled as long as
        it can be broadcast. It must only contain columns whose values never change for a key across upserts.
        """
        return (
            _drop_tombstones(self._newest_rows(1, key_filter, among))
            if self.exists
            else create_empty_df(self.spark, self.schema)
        )

    def _merge(self, first: int, last: int) -> None:
        latest_df = self._newest_rows(first)
        older_layers = {
            layer: part
            for layer, part in self._version.parts.items()
            if int(layer) < first
        }
        # Tombstones must be retained while older layers may still contain the deleted rows.
        compacted_part = self._write(
            (
                latest_df if older_layers else _drop_tombstones(latest_df)
            ).repartitionByRange(*self.key)
        )
        self._publish(
            older_layers | {str(last): compacted_part}, self.schema, self.notes
        )

    def _newest_rows(
        self,
        first_layer: int,
        key_filter: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        layer_by_part = {
            part: int(layer)
            for layer, part in self._version.parts.items()
            if int(layer) >= first_layer
        }

        def scan_layers(parts: Sequence[str], layer: Column) -> DataFrame:
            layers_df = self.spark.read.schema(
                self.schema.add(TOMBSTONE_COLUMN, "boolean")
            ).parquet(*map(self._location, parts))
            return _filter_by_keys(
                layers_df.withColumn("_layer", layer).filter(
                    lit(True) if key_filter is None else key_filter
                ),
                among,
            )

        base_part, *delta_parts = layer_by_part
        df = scan_layers([base_part], lit(layer_by_part[base_part]))
        if delta_parts:
            # Read all delta layers in one scan, deriving each file's layer number from its parent folder.
            layer_map = create_map(
                *(
                    lit(value)
                    for part in delta_parts
                    for value in (part, layer_by_part[part])
                )
            )
            changes_df = scan_layers(
                delta_parts,
                layer_map[split_part(col("_metadata.file_path"), lit("/"), lit(-2))],
            )
            latest_layers_df = (
                changes_df.groupBy(*self.key)
                .agg(F.max("_layer").alias("_layer"))
                .alias("newest")
            )
            superseded_conditions = [
                col(f"stored.{name}").eqNullSafe(col(f"newest.{name}"))
                for name in self.key
            ]
            superseded_conditions.append(col("stored._layer") < col("newest._layer"))
            df = (
                df.unionByName(changes_df)
                .alias("stored")
                .join(latest_layers_df, superseded_conditions, "left_anti")
            )
        return df.drop("_layer")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    if keys_df is None:
        return df
    join_conditions = [
        col(f"layer.{name}").eqNullSafe(col(f"wanted.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("layer").join(keys_df.alias("wanted"), join_conditions, "left_semi")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(TOMBSTONE_COLUMN)

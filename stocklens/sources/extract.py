"""Access to a run's input tables, independent of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stocklens.config import Conventions
from stocklens.sources import files
from stocklens.sources.schemas import (
    REPORT_TABLES,
    SCHEMAS,
    SchemaMismatch,
    conform_to_schema,
)
from stocklens.sources.tables import SnapshotTable


class Extract:
    """Provides input tables by name, loading each once and validating it against its declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        conventions: Conventions = Conventions(),
    ):
        self.spark = spark
        self.conventions = conventions
        self._load = loader
        self._opened: dict[str, DataFrame] = {}
        self._derived: dict[tuple, DataFrame] = {}

    @staticmethod
    def from_folder(
        spark: SparkSession, folder: str, conventions: Conventions = Conventions()
    ) -> Extract:
        """Create an extract from Parquet files or folders named ``<table>.parquet``. All support streaming reads.

        If the folder is a `load_extract` target, the latest snapshot is read.
        """
        snapshot = SnapshotTable(spark, folder)
        return _FolderExtract(
            spark, snapshot.folder if snapshot.exists else folder, conventions
        )

    @staticmethod
    def from_catalog(
        spark: SparkSession, database: str, conventions: Conventions = Conventions()
    ) -> Extract:
        """Create an extract from the tables or views of a catalog database. Tables support streaming reads."""
        return _CatalogExtract(spark, database, conventions)

    @staticmethod
    def from_frames(
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        conventions: Conventions = Conventions(),
    ) -> Extract:
        """Create an extract from DataFrames (streaming ones for `feed`). Only the tables a job reads are required."""
        return Extract(spark, frames.__getitem__, conventions)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                df = self._load(name)
            except (AnalysisException, KeyError) as error:
                reason = (
                    f"no DataFrame is given for {error}"
                    if isinstance(error, KeyError)
                    else error
                )
                raise SchemaMismatch(
                    f"Input table {name} cannot be opened: {reason}"
                ) from error
            self._opened[name] = conform_to_schema(name, df)
        return self._opened[name]

    def open(self, *names: str) -> None:
        """Open the named tables (by default, the report tables) concurrently, since opening is I/O-bound."""
        with ThreadPoolExecutor(len(SCHEMAS)) as pool:
            list(
                pool.map(
                    self.__getitem__,
                    [
                        name
                        for name in names or REPORT_TABLES
                        if name not in self._opened
                    ],
                )
            )

    def feed(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a table as a streaming DataFrame."""
        if not self[name].isStreaming:
            raise ValueError(
                f"Input table {name} is neither in a folder nor given as a stream"
            )
        return self[name]

    def replacing(self, **overrides: DataFrame) -> Extract:
        """Return a new extract with the given tables overridden."""
        extract = Extract(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            self.conventions,
        )
        extract._derived = self._derived
        return extract

    def current(self, name: str) -> DataFrame:
        """Reload a table to get its current state rather than its state when first opened."""
        return Extract(self.spark, self._load)[name]

    def derived(
        self, label: str, source_tables: Sequence[str], build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the memoized result of `build`, rebuilding it only if a source table has been replaced."""
        cache_key = (label, *(self[name] for name in source_tables))
        if cache_key not in self._derived:
            self._derived[cache_key] = build()
        return self._derived[cache_key]


class _CatalogExtract(Extract):
    def __init__(self, spark: SparkSession, database: str, conventions: Conventions):
        super().__init__(
            spark, lambda name: spark.table(f"{database}.{name}"), conventions
        )
        self._database = database

    def feed(self, name: str, files_per_batch: int) -> DataFrame:
        self.open(name)
        return conform_to_schema(
            name,
            _create_stream_reader(self.spark, files_per_batch).table(
                f"{self._database}.{name}"
            ),
        )

    def current(self, name: str) -> DataFrame:
        self.open(name)
        self.spark.catalog.refreshTable(f"{self._database}.{name}")
        return super().current(name)


class _FolderExtract(Extract):
    def __init__(self, spark: SparkSession, folder: str, conventions: Conventions):
        super().__init__(
            spark,
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet"),
            conventions,
        )
        self._folder = folder

    def feed(self, name: str, files_per_batch: int) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        is_folder = files.is_folder(self.spark, path)
        if not is_folder or files.find_last_match(self.spark, f"{path}/[^._]*"):
            self.open(name)
        reader = _create_stream_reader(self.spark, files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.schema(SCHEMAS[name]).parquet(
            path if is_folder else f"{self._folder}/{{{name}.parquet}}"
        )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # The default maxFileAge skips late-arriving files modified more than a week before the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


# Input type accepted by every job: an extract or the path to an extract folder.
Source = Extract | str


def open_extract(spark: SparkSession, source: Source) -> Extract:
    return source if isinstance(source, Extract) else Extract.from_folder(spark, source)

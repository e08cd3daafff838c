"""Incremental intraday refresh of the inventory mart from invoices loaded since it was built.

The mart's rows are stored alongside the exact per-key summary they were derived from. The invoice
table is read as a file stream, so each file is ingested once regardless of its timestamps. Each
micro-batch is stored as a separate summary under its batch ID. A refresh merges the new batches
into the per-key summary and upserts only the rows of the affected keys.

A refresh commits the summary last, together with its batch count. If it fails earlier, the count
is unchanged, so the retry starts from the same summary and overwrites the same rows. Every line is
therefore counted exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict
from datetime import date, datetime, timedelta
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stocklens.config import DEFAULT_AS_OF, KEY, Corrections
from stocklens.functions.dates import timestamp_ntz_literal
from stocklens.functions.quantities import cast_decimals_to_double
from stocklens.operators.joins import null_safe_join
from stocklens.operators.measures import aggregate_by_key
from stocklens.operators.position import summarize_invoices, summarize_by_key
from stocklens.operators.report import report_rows
from stocklens.sources.extract import Extract, Source, open_extract
from stocklens.sources.schemas import SCHEMAS
from stocklens.sources.tables import KeyedTable, SnapshotTable, create_empty_df
from stocklens.sources.workspace import make_unique_path, materialize
from stocklens.streaming.runner import StreamRun

_ALL_FILES = 2**31 - 1


class RefreshableMart:
    """Report rows for `as_of`, without row numbers, stored in a folder and refreshed from later invoice loads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        corrections: Corrections = Corrections(),
    ):
        self.folder = folder
        self.rows = KeyedTable(spark, f"{folder}/rows", KEY)
        self.summary = KeyedTable(spark, f"{folder}/summary", KEY)
        self.as_of = as_of
        self.corrections = corrections
        self._edition = {"as_of": as_of.isoformat(), "corrections": asdict(corrections)}

    @property
    def is_built(self) -> bool:
        """Whether the latest build completed and used the same `as_of` date and corrections."""
        metadata = self.summary.notes
        return metadata.get("edition") == self._edition and metadata[
            "build"
        ] == self.rows.notes.get("build")

    def build(self, tables: Extract, loaded_before: date | datetime) -> None:
        """Rebuild the mart from invoice lines loaded before `loaded_before`, leaving the rest for the next refresh."""
        metadata = {
            "edition": self._edition,
            "build": uuid.uuid4().hex,
            "batches": 0,
            "refresh": 0,
        }
        self._take_in(tables, metadata["build"], loaded_before)
        tables_without_invoices = tables.replacing(
            invoice_lines=create_empty_df(tables.spark, SCHEMAS["invoice_lines"])
        )
        base_summary = summarize_by_key(
            tables_without_invoices, self.as_of, self.corrections
        )
        self.summary.replace(
            aggregate_by_key(
                base_summary, *self._batches(metadata["build"], "built_in", first=0)
            ),
            metadata,
        )
        rows = report_rows(tables, self.summary.read(), self.corrections)
        self.rows.replace(
            rows.withColumns({"refresh_action": lit("kept"), "refresh": lit(0)}),
            metadata,
        )

    def refresh(self, tables: Extract) -> None:
        """Merge unprocessed invoice lines into the mart, regardless of their invoice dates and load times.

        The invoice table must be append-only. The other tables must be unchanged since the build;
        a new snapshot of them requires a rebuild.
        """
        if not self.is_built:
            raise FileNotFoundError(
                f"{self.rows.path} must be built for {self.as_of} before it can be refreshed"
            )
        metadata = dict(self.summary.notes)
        self._take_in(tables, metadata["build"])
        batches = self._batches(metadata["build"], "arrived", first=metadata["batches"])
        if not batches:
            return
        metadata |= {
            "batches": metadata["batches"] + len(batches),
            "refresh": metadata["refresh"] + 1,
        }

        updates = (
            batches[0] if len(batches) == 1 else materialize(aggregate_by_key(*batches))
        )
        existing = self.summary.read(among=updates.select(*KEY))
        merged = materialize(
            aggregate_by_key(existing.withColumn("was_listed", col("listed")), updates)
        )

        action = (
            when(col("was_listed"), "updated")
            .otherwise("inserted")
            .alias("refresh_action")
        )
        actions = merged.select(*KEY, action, lit(metadata["refresh"]).alias("refresh"))
        self.rows.upsert(
            null_safe_join(
                report_rows(tables, merged, self.corrections), actions, KEY, "inner"
            ),
            metadata,
        )
        self.summary.upsert(merged.to(self.summary.schema), metadata)

    def read(self) -> DataFrame:
        """Return the mart's rows. `refresh_action` shows whether the latest refresh kept, updated or inserted each."""
        rows = self.rows.read()
        action = when(
            col("refresh") == self.rows.notes["refresh"], col("refresh_action")
        ).otherwise("kept")
        return rows.withColumn("refresh_action", action).drop("refresh")

    def _take_in(
        self,
        tables: Extract,
        build_id: str,
        loaded_before: date | datetime | None = None,
    ) -> None:
        """Ingest and summarize new invoice files, storing lines loaded before `loaded_before` separately."""
        run = StreamRun(
            tables.spark,
            tables,
            f"{self.folder}/invoices/{build_id}",
            _ALL_FILES,
            interval=None,
        )

        def write_batch(lines: DataFrame, batch_id: int) -> None:
            splits = {"arrived": lines}
            if loaded_before:
                is_initial_load = (
                    col("loaded_at") < timestamp_ntz_literal(loaded_before)
                ) & col("loaded_at").isNotNull()
                splits = {
                    "built_in": lines.filter(is_initial_load),
                    "arrived": lines.filter(~is_initial_load),
                }
            for kind, split_lines in splits.items():
                self._batch(build_id, kind, batch_id).replace(
                    summarize_invoices(split_lines, self.as_of)
                )

        run.process(run.feed("invoice_lines"), write_batch)

    def _batch(self, build_id: str, kind: str, batch_id: int) -> SnapshotTable:
        return SnapshotTable(
            self.rows.spark, f"{self.folder}/invoices/{build_id}/{kind}/{batch_id}"
        )

    def _batches(self, build_id: str, kind: str, first: int) -> list[DataFrame]:
        batches = (self._batch(build_id, kind, batch_id) for batch_id in count(first))
        return [
            batch.read() for batch in takewhile(lambda batch: batch.exists, batches)
        ]


def inventory_mart_refresh(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
    corrections: Corrections = Corrections(),
    open_days: int = 7,
) -> DataFrame:
    """Merge new and late-arriving invoices into the stored mart, giving the same result as a full rebuild.

    If no mart exists for `as_of`, first build one from the lines loaded more than `open_days`
    days before that date.
    """
    tables = open_extract(spark, source)
    mart = RefreshableMart(
        spark, target or make_unique_path(spark, "inventory_mart"), as_of, corrections
    )
    if not mart.is_built:
        mart.build(tables, loaded_before=as_of - timedelta(days=open_days))
    mart.refresh(tables)
    return cast_decimals_to_double(mart.read())

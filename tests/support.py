"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocklens.crosscheck import build_sql
from stocklens.sources import files, schemas

_PARSERS = {
    schemas.QUANTITY: lambda value: Decimal(str(value)),
    schemas.DAY: lambda value: date.fromisoformat(str(value)),
    schemas.TIMESTAMP: lambda value: datetime.fromisoformat(str(value)),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

# Force large-table query plans on small inputs by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an input table in Arrow from dicts or from tuples in column order. Omitted columns are null."""
    schema = schemas.SCHEMAS[table_name]
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row))
        for row in rows
    ]
    for record in records:
        for column, value in record.items():
            if value is not None and (parse := _PARSERS.get(schema[column].dataType)):
                record[column] = parse(value)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_extract(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to a directory and return its path. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in schemas.SCHEMAS.keys() | tables.keys():
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Atomically append a Parquet part file to an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    temp_path = table_dir / ".arriving"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet")


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of known size, from tuples and a schema such as ``"id long, name string"``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in schemas.SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the input tables in a directory and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls last."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets. Doubles use a relative tolerance, so zeros must match exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), (
        list(set(actual) - set(expected))[:5],
        list(set(expected) - set(actual))[:5],
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that columns, types and rows match the named reference SQL query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert_same_rows(df.collect(), rows)
    return len(rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def fail_before_publish(table: str, after: int = 0) -> AbstractContextManager:
    """Inject a failure after a table's data is written but before it is published.

    `table` is the table's directory name, and `after` is the number of writes that succeed first.
    """
    return _inject_publish_failure(table, after, published=False)


def fail_after_publish(table: str) -> AbstractContextManager:
    """Inject a failure immediately after a table is published, before any other state is recorded."""
    return _inject_publish_failure(table, after=0, published=True)


@contextmanager
def _inject_publish_failure(table: str, after: int, published: bool) -> Iterator[None]:
    create_text = files.create_text
    write_counter = itertools.count()

    def create_text_with_failure(spark: SparkSession, path: str, text: str) -> None:
        should_fail = f"/{table}/versions/" in path and next(write_counter) == after
        if published or not should_fail:
            create_text(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(
        files, "create_text", create_text_with_failure
    ), pytest.raises(Exception, match="by the test"):
        yield


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-10)
    return found == wanted

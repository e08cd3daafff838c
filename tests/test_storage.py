"""Tests for table storage, CSV I/O and the shared working directory."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col, expr

from stocklens.sources import files
from stocklens.sources.tables import DatedTable, KeyedTable, SnapshotTable
from stocklens.sources.text_files import read_csv, write_csv
from stocklens.sources.workspace import materialize, scratch_folder, get_shared_folder
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def test_replace_overwrites_entire_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    first_folder = table.folder
    table.replace(spark.range(5, 7), {"run": 2})

    reopened = SnapshotTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(5,), (6,)]
    assert reopened.notes == {"run": 2}
    assert reopened.unused_folders() == [first_folder]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        SnapshotTable(spark, str(tmp_path)).replace(failing_df)
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
    ]


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = SnapshotTable(spark, str(tmp_path))
    second_writer = SnapshotTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [(0,)]


def test_replace_preserves_unrelated_files_in_target(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        SnapshotTable(spark, str(tmp_path)).read()


def test_snapshot_can_be_queried_through_view(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for row_count in (1, 2):
        table.replace(spark.range(row_count))
        table.expose_as("default.current_rows")
        assert spark.table("default.current_rows").count() == row_count


def test_replace_dates_overwrites_only_specified_partitions(spark, tmp_path):
    may, june, july = (date(2025, month, 1) for month in (5, 6, 7))
    table = DatedTable(spark, str(tmp_path), "as_of")
    table.replace_dates(
        make_df(spark, [(may, 1), (june, 2), (july, 3)], "as_of date, n int"),
        [may, june, july],
    )
    table.replace_dates(make_df(spark, [(june, 20)], "as_of date, n int"), [june, july])

    reopened = DatedTable(spark, str(tmp_path), "as_of")
    assert reopened.dates == {may, june, july}
    assert collect_sorted_rows(reopened.read()) == [(may, 1), (june, 20)]
    assert collect_sorted_rows(reopened.read(first=july)) == []


def test_upserts_and_compaction_match_reference_dict(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for _ in range(11):
        changes = []
        for code in rng.sample([None, *"abcdef"], rng.randrange(5)):
            expected[code] = rng.choices(range(3), k=rng.randrange(3))
            changes += [(code, value, None) for value in expected[code]] or [
                (code, None, True)
            ]
        table = KeyedTable(spark, str(tmp_path), ["code"], merge_at=2)
        table.upsert(
            make_df(spark, changes, "code string, value int, withdrawn boolean")
        )
        assert_same_rows(
            table.read().collect(),
            [(code, value) for code in expected for value in expected[code]],
        )

    assert_same_rows(
        table.read(col("code") == "a").collect(),
        [("a", value) for value in expected["a"]],
    )
    assert len(list((tmp_path / "data").iterdir())) - len(table.unused_folders()) == 3


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    # Synthetic edge cases designed to break CSV writers and readers.
    strings = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "\\N",
        "null",
        "a\nb",
        "a\r\nb",
    ]
    strings += [
        "\r",
        "\n",
        "#",
        "\t",
        "\ufeffmark",
        "a\x00b",
        "灰色 🔨",
        "(none)",
        "a/b=c%",
        "..",
    ]
    rows = [
        (text, text, Decimal("-0.0001"), 1 / 3, datetime(2025, 3, 9, 2, 30, 0, 1))
        for text in strings
    ]
    rows += [(None,) * 5, ("long", "y" * 100_000, None, 1e300, None)]
    source_df = make_df(
        spark,
        rows,
        "code string, name string, exact decimal(38,4), rate double, at timestamp_ntz",
    )

    write_csv(source_df, str(tmp_path / "files"), split_by="code", label="part")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "files"), source_df.schema).collect(), rows
    )
    assert len(list((tmp_path / "files").glob("part=*"))) == len(strings) + 1


def test_materialize_writes_to_shared_folder_and_prevents_recomputation(spark):
    materialized_df = materialize(spark.range(50).select(expr("uuid()").alias("token")))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.repartition(3)
    )


def test_shared_folder_must_be_configured_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_scratch_folder_is_deleted_on_exit_and_results_remain_readable(spark):
    with scratch_folder(spark) as scratch:
        result = materialize(materialize(spark.range(3), scratch).filter("id > 0"))
        assert files.is_folder(spark, scratch)
    assert not files.is_folder(spark, scratch)
    assert collect_sorted_rows(result) == [(1,), (2,)]

"""Test each pipeline stage on synthetic documents with known defects and on edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, concat, length, lit, when

import corpus_pipeline
from stocklens.llm.documents import stored
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.test_quality import generate_examples

CONFLICTING_COLUMNS = [
    "score",
    "fingerprint",
    "copies",
    "kept",
    "n_removed",
    "contaminated",
    "n_tokens",
    "cluster_id",
]
HIGH_QUALITY_DOCS = {
    doc_id: text for doc_id, text, label in generate_examples(range(160)) if label
}
BENCHMARK_ITEM = HIGH_QUALITY_DOCS[17][:150]


def write_tables(spark, folder, rows, labels, items) -> str:
    source = when(col("doc_id") % 7 > 0, concat(lit("site"), col("doc_id") % 7))
    columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": length("text").cast("long"),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(columns),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_stages(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
        yield docs


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(
    spark, tmp_path
):
    training_examples = list(generate_examples(range(1000, 1400)))
    rows = [
        *((doc_id, HIGH_QUALITY_DOCS[doc_id]) for doc_id in (15, 17, 18, 19, 39)),
        (40, training_examples[0][1]),
        (41, HIGH_QUALITY_DOCS[18]),
        (42, HIGH_QUALITY_DOCS[19].replace(" ", "  ", 1)),
        (43, f"{HIGH_QUALITY_DOCS[58]} {HIGH_QUALITY_DOCS[39]}"),
        (44, f"{HIGH_QUALITY_DOCS[15]} {HIGH_QUALITY_DOCS[39]}"),
        *((doc_id, text) for doc_id, text, _ in training_examples),
    ]
    folder = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, label) for doc_id, _, label in training_examples],
        [(1, BENCHMARK_ITEM)],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 1000")
    *filtered, layout = run_stages(spark, docs, folder)

    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [sorted(row.doc_id for row in result.collect()) for result in filtered] == [
        [15, 17, 18, 19, 39, 41, 42, 43, 44],
        [15, 17, 18, 19, 39, 43, 44],
        [15, 17, 18, 19, 39, 43],
        [15, 18, 19, 39, 43],
    ]
    expected_texts = {
        doc_id: HIGH_QUALITY_DOCS[doc_id] for doc_id in (15, 18, 19, 39)
    } | {43: HIGH_QUALITY_DOCS[58]}
    assert set(collect_multiset(filtered[-1], "doc_id", "text", "n_chars")) == {
        (n, text, len(text)) for n, text in expected_texts.items()
    }
    assert {row.doc_id for row in layout.collect()} == expected_texts.keys()


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path,
        edge_case_rows(),
        labels=[(None, 1), (1, None)],
        items=[(None, None)],
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), *CONFLICTING_COLUMNS
    )
    quality_filtered, deduplicated, trimmed, decontaminated, layout = run_stages(
        spark, docs, folder
    )

    assert collect_multiset(quality_filtered) == collect_multiset(docs)
    assert collect_multiset(
        deduplicated.filter("doc_id IN (4, 5, 6, 13)"), "doc_id"
    ) == {(4,): 1, (13,): 1}
    assert collect_multiset(trimmed.filter("doc_id IN (4, 7)"), "text", "n_chars") == {
        (None, None): 1,
        ("one", 3): 1,
    }
    assert (
        collect_multiset(decontaminated) == collect_multiset(trimmed)
        and decontaminated.dtypes == docs.dtypes
    )
    assert set(collect_multiset(decontaminated, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
    assert collect_multiset(
        layout.filter("token_start = 0"), "doc_id"
    ) == collect_multiset(decontaminated, "doc_id")


def test_empty_tables_produce_empty_layout(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_resume_reruns_only_stale_stages(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], set()

    def make_drop_stage(doc_id):
        def stage(spark, docs, folder):
            started_stages.append(doc_id)
            if doc_id in failing_stages:
                raise InterruptedError
            return docs.filter(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    def run_and_collect_ids(folder, resume):
        started_stages.clear()
        results = corpus_pipeline.run_pipeline(
            spark, folder, str(tmp_path / "target"), resume
        )
        return [sorted(row.doc_id for row in df.collect()) for df in results.values()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in (0, 1, 2)]
    )
    old_source, new_source = (
        write_tables(
            spark, tmp_path / str(size), [(n, "") for n in range(size)], [], []
        )
        for size in (4, 5)
    )
    assert run_and_collect_ids(old_source, resume=True) == [[1, 2, 3], [2, 3], [3]]

    failing_stages.add(1)
    with pytest.raises(InterruptedError):
        run_and_collect_ids(new_source, resume=True)
    failing_stages.clear()
    assert run_and_collect_ids(new_source, resume=True) == [
        [1, 2, 3, 4],
        [2, 3, 4],
        [3, 4],
    ] and started_stages == [1, 2]
    assert (
        run_and_collect_ids(new_source, resume=True)[-1] == [3, 4]
        and started_stages == []
    )
    assert run_and_collect_ids(new_source, resume=False)[-1] == [
        3,
        4,
    ] and started_stages == [0, 1, 2]

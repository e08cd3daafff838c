"""Five-stage pipeline that turns raw documents into a training sequence layout.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the same columns as its input. Nulls, empty and
long texts, ties, duplicate rows and empty tables are handled as documented by each stage's operator.
Extra columns pass through unchanged regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from stocklens.llm.decontamination import mark_contamination
from stocklens.llm.documents import freeing_shuffles, read_table, stored
from stocklens.llm.quality import score_quality
from stocklens.llm.queries import train_quality_model, build_sequence_layout
from stocklens.llm.simhash import drop_near_duplicates
from stocklens.llm.substring_dedup import remove_repeated_passages
from stocklens.session import build_session
from stocklens.sources.tables import SnapshotTable
from stocklens.sources.workspace import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Keep all if there are no labels."""
    return (
        score_quality(_wrap_input_row(docs), train_quality_model(spark, sf_dir))
        .filter("score >= 0.5")
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur in a document with a smaller ID, and drop fully duplicated documents.

    Documents with no words removed are returned unchanged, even if their text is null or empty.
    """
    deduped_df = remove_repeated_passages(_wrap_input_row(docs), window_words=50)
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("n_removed") == 0, col("row")).otherwise(updated_row)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`. Null and empty texts are kept."""
    flagged_df = mark_contamination(
        _wrap_input_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a position in a sequence. Empty texts use no space."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory.

    Only the sequence layout is retained after the call. Use `run_pipeline` to also persist the texts it references.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(last_stage(spark, docs, sf_dir))


def run_pipeline(
    spark: SparkSession, sf_dir: str, target: str, resume: bool = False
) -> dict[str, DataFrame]:
    """Run all stages, write each result to a `SnapshotTable` at `<target>/<stage>`, and return them by stage name.

    The second-to-last table holds the texts that the layout references. With `resume`, a stage is
    skipped if its table was built from the current snapshot of the previous stage, so an interrupted
    run continues where it stopped. The tables in `sf_dir` must not have changed between runs.
    """
    docs = read_table(spark, sf_dir, "documents")
    upstream_path = sf_dir
    results = {}
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{target}/{name}")
        if not (resume and table.notes.get("made_from") == upstream_path):
            stage_df = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                table.replace(stage_df, {"made_from": upstream_path})
        results[name] = docs = table.read()
        upstream_path = table.folder
    return results


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="folder that gets one table per stage"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last stage that finished"
    )
    args = parser.parse_args()
    for name, df in run_pipeline(
        build_session(), args.source, args.target, args.resume
    ).items():
        print(f"{name}: {df.count()} rows")


def _wrap_input_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the full input in a `row` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()

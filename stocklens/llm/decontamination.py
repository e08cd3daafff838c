"""Benchmark contamination detection using approximate passage matching."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    sort_array,
    struct,
)

from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    stored,
    text_as_valid_utf8,
    with_struct_fields,
    join_findings,
)
from stocklens.llm.qgram_filter import PassageIndex
from stocklens.operators.measures import union_by_name
from stocklens.operators.ranking import with_row_number

# Maximum passages per index. A full index uses about 40 MB per task.
PASSAGES_PER_INDEX = 25_000

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int>>"
_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark items. Lengths are in characters of normalized text.

    Each item is split into passages of `passage_chars` with a stride of `step_chars`; a shorter item
    is a single passage. A document matches an item if it contains any of its passages with at most
    `error_rate` edits per character. Items shorter than `min_chars` are skipped to avoid false positives.
    """

    passage_chars: int = 96
    step_chars: int = 32
    min_chars: int = 32
    error_rate: float = 0.1

    def __post_init__(self) -> None:
        if (
            min(self.passage_chars, self.step_chars, self.min_chars) < 1
            or not 0 <= self.error_rate < 0.5
        ):
            raise ValueError("Lengths must be positive and the error rate in [0, 0.5)")

    def passages(self, text: str) -> list[str]:
        text = normalize_text(text)
        last_start = max(len(text) - self.passage_chars, 0)
        starts = (
            [*range(0, last_start, self.step_chars), last_start]
            if len(text) >= self.min_chars
            else []
        )
        return [text[start : start + self.passage_chars] for start in starts]


def normalize_text(text: str) -> str:
    """Lowercase the text, collapse each run of non-alphanumeric ASCII characters to one space, and trim."""
    return b" ".join(
        text.lower().encode().translate(_SEPARATORS_TO_SPACE).split()
    ).decode()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    index_passages: int = PASSAGES_PER_INDEX,
) -> DataFrame:
    """Search the full text of each document for items from a benchmark (`item_id`, `text`).

    Adds `contaminated`, the sorted matching `item_ids`, and `min_edits`, the minimum edit distance of
    any matched passage. A passage shared by several items matches all of them. The corpus is scanned
    once per `index_passages` passages; this setting does not affect the result.

    Null and empty texts are never flagged, and null and empty items match nothing. IDs may be null or
    non-unique, and duplicate rows get identical results. An empty corpus gives an empty result, an empty
    benchmark gives no matches, and output columns overwrite existing columns of the same name.
    """
    passages_col = map_blocks(
        lambda items: [config.passages(item) for item in items],
        "array<string>",
        text_as_valid_utf8(),
    )
    passages_df = benchmark.withColumn("passages", passages_col).select(
        "item_id", explode("passages").alias("passage")
    )
    passages_df = stored(
        passages_df.select("passage", col("item_id").cast("long")).distinct()
    )
    if passages_df.count() <= index_passages:
        return with_struct_fields(
            docs, _match_passages(passages_df, config.error_rate), _summarize_matches
        )

    # Run the scans sequentially so that each task holds only one index in memory at a time.
    match_dfs = [
        stored(
            docs.select(
                *document_key(),
                _match_passages(block_df, config.error_rate).alias("matches"),
            ).select(*DOCUMENT_KEY, explode("matches").alias("match"))
        )
        for block_df in _split_into_blocks(passages_df, index_passages)
    ]
    findings_df = (
        union_by_name(*match_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("match").alias("found"))
    )
    return join_findings(docs, stored(findings_df), _summarize_matches)


def _split_into_blocks(passages_df: DataFrame, block_size: int) -> Iterator[DataFrame]:
    numbered_df = with_row_number(
        passages_df, "number", [col("passage"), col("item_id")]
    )
    for offset in range(0, passages_df.count(), block_size):
        yield numbered_df.filter(col("number").between(offset + 1, offset + block_size))


def _match_passages(block_df: DataFrame, error_rate: float) -> Column:
    """Index a bounded block of passages and return each text's matching items with their minimum edit distances."""
    item_ids_by_passage = defaultdict(list)
    for row in block_df.select("passage", "item_id").collect():
        item_ids_by_passage[row.passage].append(row.item_id)
    if not item_ids_by_passage:
        return array().cast(_MATCHES_SCHEMA)
    passages, item_ids = zip(*item_ids_by_passage.items())
    index = PassageIndex(passages, error_rate)

    def find_matches(texts: Sequence[str]) -> list[list[tuple]]:
        min_edits: list[dict] = [{} for _ in texts]
        for text_idx, passage_idx, edits in index.occurrences(
            [normalize_text(text) for text in texts]
        ):
            for item_id in item_ids[passage_idx]:
                min_edits[text_idx][item_id] = min(
                    edits, min_edits[text_idx].get(item_id, edits)
                )
        return [list(edits_by_item.items()) for edits_by_item in min_edits]

    return map_blocks(find_matches, _MATCHES_SCHEMA, text_as_valid_utf8())


def _summarize_matches(matches: Column) -> Column:
    matches = coalesce(matches, array().cast(_MATCHES_SCHEMA))
    return struct(
        (size(matches) > 0).alias("contaminated"),
        sort_array(array_distinct(matches["item_id"])).alias("item_ids"),
        array_min(matches["edits"]).alias("min_edits"),
    )

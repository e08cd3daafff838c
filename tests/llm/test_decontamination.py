"""Test the q-gram filter against brute-force alignment of every passage with every text."""

from __future__ import annotations

import random

import pytest

from stocklens.llm.decontamination import mark_contamination
from stocklens.llm.qgram_filter import PassageIndex
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def corrupt_text(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", f"y{text[pos]}"]) + text[pos + 1 :]
    return text


def best_occurrences(index, texts):
    return {
        (text_idx, passage_idx): edits
        for text_idx, passage_idx, edits in sorted(
            index.occurrences(texts), reverse=True
        )
    }


@pytest.mark.parametrize(
    ("alphabet", "error_rate"),
    [("abcdé😀", 0.1), ("ab", 0.1), ("abcd", 0.25), ("abcd", 0.0)],
)
def test_filter_has_no_false_negatives_or_false_positives(alphabet, error_rate):
    rng = random.Random(7)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = ["a" * 40, *(random_string(20, 70) for _ in range(7))]
    corrupted_passages = (
        corrupt_text(
            rng.choice(passages), rng.randint(0, 1 + int(70 * error_rate)), rng
        )
        for _ in range(90)
    )
    texts = [
        "",
        *(
            random_string(0, 30 * (n % 2)) + text + random_string(0, 15 * (n % 3))
            for n, text in enumerate(corrupted_passages)
        ),
    ]
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= int(len(passage) * error_rate)
    }
    assert len(expected) > 30
    assert best_occurrences(PassageIndex(passages, error_rate), texts) == expected


def test_finds_passages_at_any_offset_in_long_and_repetitive_texts():
    passage = generate_text(1, 30)[:90]
    index = PassageIndex([passage, "z" * 90], 0.1)
    for offset in range(65_250, 65_550, 7):
        assert best_occurrences(index, ["-" * offset + passage]) == {(0, 0): 0}
    assert best_occurrences(index, ["z" * 70_000]) == {(0, 1): 0}


@pytest.mark.parametrize("index_passages", [1000, 6])
def test_detects_exact_fuzzy_and_partial_matches(spark, index_passages):
    long_item = generate_text(50, 60)
    short_item = generate_text(51, 9)
    items = [
        (1, long_item),
        (2, short_item),
        (3, short_item),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, generate_text(52, 12)),
    ]
    injected_rows = [
        (1001, f"{generate_text(60, 20_000)} {long_item}"),
        (1002, short_item.upper().replace(" ", ",\n")),
        (
            1003,
            f"{generate_text(61, 40)} {long_item[100:240]} {short_item[:20]}xx{short_item[22:]}",
        ),
        (1004, f"{short_item[:20]}xx{short_item[22:]}"),
        (1005, generate_text(52, 12)),
        (1006, long_item[:60]),
    ]
    rows = [*edge_case_rows(), *injected_rows, injected_rows[1]]
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "item_id", "matches"
    )
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string").coalesce(1), "passage"
    )
    marked = mark_contamination(
        docs, benchmark, index_passages=index_passages
    ).collect()
    assert len(marked) == len(rows)
    assert sorted(
        (row.doc_id, row.item_ids, row.min_edits) for row in marked if row.contaminated
    ) == [
        (1001, [1], 0),
        (1002, [2, 3], 0),
        (1002, [2, 3], 0),
        (1003, [1, 2, 3], 0),
        (1004, [2, 3], 2),
        (1005, [None], 0),
    ]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(
        [(1, generate_text(1, 30))], "item_id long, text string"
    ).coalesce(1)
    assert mark_contamination(documents(spark, []), benchmark).count() == 0
    row = mark_contamination(
        documents(spark, [(1, generate_text(1, 30))]), benchmark.limit(0)
    ).first()
    assert (row.contaminated, row.item_ids, row.min_edits) == (False, [], None)

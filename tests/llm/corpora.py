"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "pu", "ra", "sé", "ti", "vo", "zü", "an", "or"]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, long and periodic texts, a shared passage, and duplicate texts, ids and rows."""
    original = generate_text(1, 400)
    passage = generate_text(2, 90)
    return [
        (1, original),
        (2, original),
        (3, original.replace(" ", " \n\t")),
        (4, None),
        (5, ""),
        (6, " \r\n"),
        (7, "one"),
        (8, "a" * 700),
        (9, "ha " * 300),
        (10, "ha " * 55),
        (11, f"{generate_text(3, 30_000)} {passage}"),
        (12, f"{generate_text(4, 70)} {generate_text(5, 9)} {generate_text(4, 70)}"),
        (13, generate_text(6, 80)),
        (13, generate_text(6, 80)),
        (14, generate_text(7, 80)),
        (14, f"{generate_text(7, 80)} {generate_text(8, 60)}"),
        (15, "No break\x1cand\x00null É 😀 " * 30),
        (None, f"{generate_text(9, 60)} {passage}"),
        (None, generate_text(9, 60)),
        (None, None),
        (-5, apply_random_edits(original, 0, 1)),
        *((100 + n, apply_random_edits(original, n, 1 + n % 4)) for n in range(25)),
        *(
            (
                200 + n,
                f"{generate_text(200 + n, n)} {passage} {generate_text(300 + n, 40)}",
            )
            for n in range(40)
        ),
        *((400 + n, generate_text(400 + n, 45 + n)) for n in range(10)),
    ]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df, *names: str):
    """Add string columns with the given names, plus names that the operators use internally."""
    internal_names = [
        "doc",
        "text_hash",
        "found",
        "row",
        "key",
        "bucket",
        "count",
        "start",
        "label",
        "odd.name",
    ]
    return df.withColumns({name: lit("mine") for name in [*internal_names, *names]})


def collect_multiset(df, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )

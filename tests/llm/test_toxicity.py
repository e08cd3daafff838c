"""Test fuzzy lexicon matching against a reference edit distance, and toxicity scoring on synthetic insults."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm.lexicon import LETTERS_PER_EDIT, FuzzyLexicon
from stocklens.llm.toxicity import SEED_TERMS, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

INVENTED_INSULTS = ["grumbax", "snorkly", "blatwig", "fudd"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for index, source_char in enumerate(source, 1):
        prev_row, row = row, [index]
        for column, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[column] + (source_char != target_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def generate_examples(ids):
    for doc_id in ids:
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 30 + doc_id % 50).split()
        for _ in range(0 if doc_id % 5 else rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(INVENTED_INSULTS))
        yield doc_id, " ".join(words), int(doc_id % 5 == 0)


def fit(spark, rows):
    train_df = spark.createDataFrame(
        rows, "doc_id long, text string, label int"
    ).coalesce(2)
    return fit_toxicity_model(train_df.drop("label"), train_df.drop("text"))


def score_texts(spark, model, *texts):
    return (
        score_toxicity(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit(spark, [])


@settings(max_examples=200, deadline=None)
@given(
    terms=st.sets(st.text("abé", min_size=1, max_size=11), max_size=8),
    words=st.lists(st.text("abé", max_size=12), max_size=20),
    max_edits=st.integers(0, 2),
)
def test_lexicon_matches_nearest_term_within_edit_limit(terms, words, max_edits):
    lexicon = FuzzyLexicon(terms, max_edits)
    for word in [
        *words,
        *(f"{term[1:]}a" for term in terms),
        *(term[:-1] for term in terms),
    ]:
        distances = [(edit_distance(word, term), term) for term in terms]
        candidates = [
            (edits, term)
            for edits, term in distances
            if edits <= min(max_edits, len(term) // LETTERS_PER_EDIT)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_stem_requires_exact_prefix_match():
    lexicon = FuzzyLexicon(["grumb*", "grumpy"])
    matches = [
        lexicon.match(word)
        for word in ("grumb", "grumbling", "grombling", "grum", "grompy")
    ]
    assert matches == [(0, "grumb*"), (0, "grumb*"), None, None, (1, "grumpy")]


def test_flags_misspelled_insults_but_not_benign_words(spark, untrained):
    toxic, benign = score_texts(
        spark,
        untrained,
        "You stupd IDI0T, you are a morron",
        "You lose the lower laser",
    )
    assert [(hit.term, hit.edits) for hit in toxic.hits] == [
        ("stupid", 1),
        ("idiot", 1),
        ("moron", 1),
    ]
    assert toxic.score > 0.5 > benign.score
    assert benign.hits == []


def test_flags_insults_obfuscated_with_symbols(spark, untrained):
    (obfuscated,) = score_texts(spark, untrained, "You st*pid, p@thetic lo$er")
    assert [(hit.term, hit.edits) for hit in obfuscated.hits] == [
        ("stupid", 1),
        ("pathetic", 1),
        ("loser", 1),
    ]
    assert obfuscated.score > 0.5


def test_quoted_insults_are_not_scored_as_toxic(spark, untrained):
    toxic, *mentions = score_texts(
        spark,
        untrained,
        '"Well," you stupid idiot, "go."',
        'The note read "you stupid idiot" and was removed.',
        "> you stupid idiot\nPlease do not write like this.",
        "They called him a stupid idiot.",
    )
    assert toxic.score > 0.5
    assert all(len(mention.hits) == 2 and mention.score < 0.5 for mention in mentions)


def test_learns_toxic_terms_but_not_benign_words_from_duplicated_text(spark):
    duplicated_text = f"{generate_text(9000, 60)} grumbax snorkly blatwig"
    model = fit(
        spark,
        [
            *generate_examples(range(600)),
            *((9000 + n, f"{duplicated_text} {n}", 1) for n in range(25)),
            (None, None, 1),
        ],
    )
    learned_prefixes = {
        term.rstrip("*")[:5] for term in model.terms.keys() - SEED_TERMS
    }
    assert learned_prefixes == {insult[:5] for insult in INVENTED_INSULTS}

    held_out_rows = list(generate_examples(range(1000, 1200)))
    scored = score_texts(spark, model, *(text for _, text, _ in held_out_rows))
    assert [int(row.score >= 0.5) for row in scored] == [
        label for _, _, label in held_out_rows
    ]


def test_learns_stem_only_from_multiple_variants(spark):
    def make_insults(doc_id):
        return (
            f" disgusting worthless snork{['ly', 'er', 'ish', 'ed'][doc_id % 4]}"
            if doc_id % 5 == 0
            else ""
        )

    model = fit(
        spark,
        [
            (n, generate_text(n, 40) + make_insults(n), int(n % 5 == 0))
            for n in range(400)
        ],
    )
    benign, toxic = score_texts(
        spark,
        model,
        "Your disguise is worth your while, and worthy of you",
        "You snorking snorkface",
    )
    assert benign.hits == [] and benign.score < 0.5
    assert [hit.term for hit in toxic.hits] == [
        "snork*",
        "snork*",
    ] and toxic.score > 0.5


def test_handles_edge_cases_empty_input_and_conflicting_columns(spark, untrained):
    rows = [*edge_case_rows(), (999, f"{generate_text(1, 50_000)} you worthless scum")]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "hits"), untrained
    ).collect()
    assert len(scored) == len(rows)
    assert [(row.doc_id, row.label) for row in scored if not 0 < row.score < 0.5] == [
        (999, "mine")
    ]
    assert score_toxicity(documents(spark, []), untrained).count() == 0

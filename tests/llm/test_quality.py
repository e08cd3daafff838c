"""Test the quality classifier against the closed-form posterior and on held-out data."""

from __future__ import annotations

import numpy as np
import pytest

from stocklens.llm.examples import sample_labelled_texts
from stocklens.llm.quality import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.corpora import (
    collect_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic low-quality text: all caps, repeated words and runs of symbols.
CORRUPTIONS = [
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} " * 9,
    lambda word: f"{word}###",
]


def generate_examples(ids):
    for doc_id in ids:
        text = ". ".join(
            generate_text(doc_id * 100 + n, 5 + n % 7).capitalize()
            for n in range(3 + doc_id % 20)
        )
        if doc_id % 4:
            yield doc_id, text, 1
        else:
            yield doc_id, " ".join(map(CORRUPTIONS[doc_id % 3], text.split())), 0


def make_docs_and_labels(spark, rows):
    df = spark.createDataFrame(
        list(rows), "doc_id long, text string, label int"
    ).coalesce(2)
    return df.drop("label"), df.drop("text")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        *make_docs_and_labels(spark, generate_examples(range(200))),
        pooling=0.3,
        shrinkage=0.1,
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, model):
    class_features = [
        np.array(
            [
                extract_text_features(text.encode())
                for _, text, label in generate_examples(range(200))
                if label == class_label
            ]
        )
        for class_label in (0, 1)
    ]
    covariances = [np.cov(features.T, bias=True) for features in class_features]
    pooled = sum(covariances) / 2

    def log_joint(text, label):
        covariance = 0.9 * (0.7 * covariances[label] + 0.3 * pooled) + 0.1 * np.diag(
            np.diag(pooled).clip(1e-4)
        )
        centered = extract_text_features((text or "").encode()) - class_features[
            label
        ].mean(axis=0)
        mahalanobis = centered @ np.linalg.inv(covariance) @ centered
        return (
            np.log(len(class_features[label]) + 1)
            - (mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )

    scored = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows()), "score"), model
    ).collect()
    assert len(scored) == len(edge_case_rows())
    for row in scored:
        log_negative = log_joint(row.text, 0)
        log_positive = log_joint(row.text, 1)
        assert row.score == pytest.approx(
            np.exp(log_positive - np.logaddexp(log_negative, log_positive)), abs=1e-6
        )


def test_classifies_held_out_documents(spark, model):
    held_out = list(generate_examples(range(1000, 1100)))
    scores = dict(
        score_quality(make_docs_and_labels(spark, held_out)[0], model)
        .select("doc_id", "score")
        .collect()
    )
    assert [int(scores[doc_id] >= 0.5) for doc_id, _, _ in held_out] == [
        label for _, _, label in held_out
    ]
    assert score_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], 0.5),
        ([(1, "a", 1), (2, None, 1)], 0.75),
        ([(1, "same", 0), (2, "same", 1)], 0.5),
    ],
    ids=["no labels", "one class", "no variance"],
)
def test_uninformative_labels_fall_back_to_prior(spark, rows, expected):
    assert fit_quality_model(*make_docs_and_labels(spark, rows)).probabilities(
        [b"", b"any text"]
    ) == pytest.approx([expected] * 2)


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "x"), *((n, "x") for n in range(10))])
    )
    labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    assert collect_multiset(sample_labelled_texts(docs, labels), "doc_id", "label") == {
        (3, 1): 1,
        (4, 0): 1,
        (5, 0): 1,
    }
    assert sample_labelled_texts(docs, labels, max_examples=2).count() == 2

"""Text quality classification with regularized quadratic discriminant analysis (Friedman, 1989).

Each class is modeled as a Gaussian over eleven text features. No feature depends on a vocabulary,
so one model works for any language with space-delimited words.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from stocklens.llm.arrays import logistic
from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import text_bytes
from stocklens.llm.examples import MAX_EXAMPLES, sample_labelled_texts

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
_CLASS_OF_BYTE = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    int,
)

# Smoothing terms added to the denominators to avoid extreme ratios on very short texts.
_PRIOR_BYTES = 40
_PRIOR_WORDS = 6
_PRIOR_LINES = 2
# Variance floor that prevents a constant feature from making a covariance matrix singular.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. The covariance is stored as a Cholesky factor, computed once at fit time."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return (
            -0.5 * np.square(whitened).sum(axis=0)
            - np.log(np.diag(self.cholesky)).sum()
        )


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of label 1 and the Gaussians for labels 0 and 1 (None if either had no examples)."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            features = np.array([extract_text_features(text) for text in texts])
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return logistic(log_odds)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.01,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model on at most `max_examples` labels (`doc_id`, `label`), where 1 is high quality and 0 is low.

    Each class covariance is blended with the pooled covariance (the mean of the two) with weight
    `pooling`, then shrunk toward the pooled diagonal with weight `shrinkage`. Only aggregated
    moments are collected to the driver. If either class has no examples, the model predicts the
    prior probability for every text, which is 0.5 when there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_moments(sample_labelled_texts(docs, labels, max_examples))
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)

    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = covariances.mean(axis=0)
    diagonal = np.diag(np.maximum(np.diag(pooled), _MIN_VARIANCE))
    regularized = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled
    ) + shrinkage * diagonal
    low_quality, high_quality = map(Gaussian, means, np.linalg.cholesky(regularized))
    return QualityModel(prior_log_odds, (low_quality, high_quality))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is high quality. Requires no shuffle.

    The score depends only on the text, so identical texts and duplicate rows get identical scores.
    Null text is scored as an empty string. Empty input returns an empty DataFrame, and an existing
    `score` column is overwritten.
    """
    return docs.withColumn(
        "score", map_blocks(model.probabilities, "double", text_bytes())
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return arcsine-transformed ratios and log-transformed sizes, which are closer to Gaussian than raw values."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    uppercase, digits, periods, punctuation, symbols = _CLASS_OF_BYTE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    n_bytes = len(text) + _PRIOR_BYTES
    n_words = len(words) + _PRIOR_WORDS
    n_lines = len(lines) + _PRIOR_LINES
    consecutive_repeats = sum(map(operator.eq, words, words[1:]))
    ratios = [
        *(
            count / n_bytes
            for count in (uppercase, digits, periods, punctuation, symbols)
        ),
        consecutive_repeats / n_words,
        (len(words) - len(set(words))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    sizes = [n_words, n_bytes / n_words, n_words / n_lines]
    return np.concatenate([np.arcsin(np.sqrt(ratios)), np.log(sizes)])


def _compute_moments(examples_df: DataFrame) -> np.ndarray:
    """Sum the outer products of x = (1, features) per label. The result includes the count and feature sums."""
    dim = 1 + len(extract_text_features(b""))

    def compute_outer_products(texts: list[bytes]) -> list[np.ndarray]:
        rows = (np.append(1.0, extract_text_features(text)) for text in texts)
        return [np.outer(row, row).ravel() for row in rows]

    products_df = examples_df.select(
        "label",
        map_blocks(compute_outer_products, "array<double>", text_bytes()).alias(
            "products"
        ),
    )
    sums_df = (
        products_df.select("label", posexplode("products"))
        .groupBy("label", "pos")
        .sum("col")
    )
    moments = np.zeros((2, dim * dim))
    for label, pos, total in sums_df.collect():
        moments[label, pos] = total
    return moments.reshape(2, dim, dim)

"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

A text's evidence is the sum over its hits of the product of three factors: the term's precision, an
edit-distance penalty, and a context multiplier for quoted or targeted usage. Logistic regression
maps the evidence and the text's length to a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    substring,
    transform,
)

from stocklens.llm.arrays import logistic
from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import stored, text_as_valid_utf8, with_struct_fields
from stocklens.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from stocklens.llm.lexicon import STEM_WILDCARD, FuzzyLexicon

# Common English insults used to seed the lexicon.
SEED_TERMS = (
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)
# Benign words at edit distance 1 from a seed term.
SEED_ALLOWLIST = frozenset(
    "boron closer idiom laser loner looser lose loses lover lower maroon mormon morn poser".split()
)
# Markers of reported speech or word mentions, and second-person words, in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    """said says wrote called quote quoted word term sagte schrieb nannte wort
    disait écrit mot dijo escribió palabra""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú usted eres".split()
)

# Symbols used to obfuscate letters, as in "st*pid", are not word boundaries.
_WORD_PATTERN = re.compile(r"\w+(?:[*@$]\w+)*")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,300}"|“[^”\n]{1,300}”|„[^“\n]{1,300}“|«[^»\n]{1,300}»|^>.*',
    re.MULTILINE,
)

_CONTEXT_WORDS = 4
# Multipliers applied to a hit's evidence.
_PER_EDIT = 0.5
_IF_QUOTED = 0.15
_IF_REPORTED = 0.4
_IF_ADDRESSED = 2.0

_STEM_LETTERS, _LEAST_WORDS_PER_STEM = 5, 3
# A learned term must exceed this precision and occur in toxic examples that few higher-ranked terms cover.
_LEAST_PRECISION = 0.75
_LEAST_UNEXPLAINED = 2
_TERMS_TO_EXPLAIN = 3
_MAX_CANDIDATES, _MAX_HARMLESS = 10_000, 100_000
# One in N examples is held out to fit the weights, using a lexicon trained on the rest.
_CALIBRATION_SHARE = 4
# Prior weights for the intercept, log(1 + evidence) and log(1 + words). One plain hit scores below 0.5.
_PRIOR_WEIGHTS = (-7.0, 8.0, 0.0)

_RESULT_SCHEMA = (
    "struct<score: double, evidence: double,"
    " hits: array<struct<position: long, word: string, term: string, edits: int, context: double>>>"
)


class Hit(NamedTuple):
    position: int
    word: str
    term: str
    edits: int
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with their precision, an allowlist of similar benign words, and the logistic weights."""

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    max_edits: int = 1
    weights: tuple[float, float, float] = _PRIOR_WEIGHTS


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_edits: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labels (`doc_id`, `label`), where 1 means toxic.

    The seed terms are extended with words that predict toxicity and with stems shared by such words.
    Fuzzy matches that occur mostly in clean examples are allowlisted. Without labels, the model uses
    the seed terms and the prior weights.
    """
    examples = stored(sample_labelled_texts(docs, labels, max_examples))
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_SHARE)) == 0
    seed_model = ToxicityModel(
        dict.fromkeys(seed_terms, 1.0), SEED_ALLOWLIST, max_edits
    )
    weights = _calibrate_weights(
        examples.filter(is_holdout),
        _learn_vocabulary(seed_model, examples.filter(~is_holdout)),
    )
    return replace(_learn_vocabulary(seed_model, examples), weights=weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, with its `evidence` and `hits`.

    Requires no shuffle. Only the text is read, so other columns are unconstrained, and identical
    texts and duplicate rows get identical results. Null and empty texts have no hits. Empty input
    gives an empty result, and existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs,
        map_blocks(
            _ToxicityScanner(model).results, _RESULT_SCHEMA, text_as_valid_utf8()
        ),
    )


@dataclass
class _ToxicityScanner:
    """Applies a model within a task, building the lexicon automaton lazily on the executor."""

    model: ToxicityModel

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.model.terms, self.model.max_edits)

    def results(self, texts: Sequence[str]) -> list[tuple]:
        scans = [self._scan(text) for text in texts]
        scores = logistic(
            np.array(
                [_build_features(evidence, n_words) for evidence, n_words, _ in scans]
            )
            @ self.model.weights
        )
        return [
            (score, evidence, hits) for score, (evidence, _, hits) in zip(scores, scans)
        ]

    def predictors(self, texts: Sequence[str]) -> list[list[float]]:
        return [
            _build_features(evidence, n_words)
            for evidence, n_words, _ in map(self._scan, texts)
        ]

    def near_misses(self, words: Sequence[str]) -> list[bool]:
        return [
            match is not None and match.edits > 0
            for match in map(self.lexicon.match, words)
        ]

    def _scan(self, text: str) -> tuple[float, int, list[Hit]]:
        text = text.lower()
        words = _WORD_PATTERN.findall(text)
        hits = list(self._hits(text, words))
        return (
            sum(
                self.model.terms[hit.term] * _PER_EDIT**hit.edits * hit.context
                for hit in hits
            ),
            len(words),
            hits,
        )

    def _hits(self, text: str, words: Sequence[str]) -> Iterator[Hit]:
        candidates = set(words) - self.model.harmless
        matches = {
            word: match
            for word, match in zip(candidates, map(self.lexicon.match, candidates))
            if match
        }
        if not matches:
            return
        quoted_positions = _find_quoted_positions(text)
        for position, word in enumerate(words):
            if word in matches:
                edits, term = matches[word]
                yield Hit(
                    position,
                    word,
                    term,
                    edits,
                    _context_score(words, position, position in quoted_positions),
                )


def _find_quoted_positions(text: str) -> set[int]:
    positions: set[int] = set()
    char_offset = word_offset = 0
    for quotation in _QUOTATION_PATTERN.finditer(text):
        word_offset += len(_WORD_PATTERN.findall(text, char_offset, quotation.start()))
        positions.update(
            range(word_offset, word_offset + len(_WORD_PATTERN.findall(quotation[0])))
        )
        char_offset = quotation.start()
    return positions


def _context_score(words: Sequence[str], position: int, is_quoted: bool) -> float:
    """Return a hit's context multiplier: below 1 if quoted or reported, above 1 if aimed at the reader."""
    before = words[max(position - _CONTEXT_WORDS, 0) : position]
    after = words[position + 1 : position + 1 + _CONTEXT_WORDS]
    is_reported = not _REPORTING_WORDS.isdisjoint(before)
    if is_quoted or is_reported:
        return (_IF_QUOTED if is_quoted else 1.0) * (
            _IF_REPORTED if is_reported else 1.0
        )
    return 1.0 if _SECOND_PERSON_WORDS.isdisjoint([*before, *after]) else _IF_ADDRESSED


def _build_features(evidence: float, n_words: int) -> list[float]:
    return [1.0, math.log1p(evidence), math.log1p(n_words)]


def _learn_vocabulary(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    base_rate = examples.agg(avg("label")).first()[0] or 0
    if not 0 < base_rate < 1:
        return model
    count_exprs = F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    counts = stored(_explode_terms(examples).groupBy("term").agg(*count_exprs))
    learned = _select_covering_terms(
        _filter_enriched_terms(counts, base_rate),
        _explode_terms(examples.filter("label = 1")),
    )
    model = replace(
        model, terms={**model.terms, **_expand_narrow_stems(learned, counts)}
    )
    return replace(model, harmless=model.harmless | _learn_allowlist(counts, model))


def _explode_terms(examples: DataFrame) -> DataFrame:
    terms = map_blocks(
        lambda texts: [_extract_words_and_stems(text) for text in texts],
        "array<string>",
        text_as_valid_utf8(),
    )
    return examples.withColumn("terms", terms).select(
        "doc_id", "label", explode("terms").alias("term")
    )


def _extract_words_and_stems(text: str) -> list[str]:
    words = set(_WORD_PATTERN.findall(text.lower()))
    return [
        *words,
        *{
            word[:_STEM_LETTERS] + STEM_WILDCARD
            for word in words
            if len(word) >= _STEM_LETTERS
        },
    ]


def _filter_enriched_terms(counts: DataFrame, base_rate: float) -> DataFrame:
    """Return terms significantly overrepresented in toxic examples, correcting for multiple testing."""
    toxic, clean = col("toxic"), col("clean")
    precision = (toxic + 0.5) / (toxic + clean + 1)
    log_likelihood_ratio = toxic * log(precision / base_rate) + clean * log(
        (1 - precision) / (1 - base_rate)
    )
    scored = counts.select(
        "term", precision.alias("precision"), log_likelihood_ratio.alias("surprise")
    )
    n_tests = counts.filter(toxic >= _LEAST_UNEXPLAINED).count()
    high_precision = scored.filter(col("precision") > max(_LEAST_PRECISION, base_rate))
    significant = high_precision.filter(col("surprise") > math.log1p(n_tests))
    return significant.orderBy(desc("surprise"), "term").limit(_MAX_CANDIDATES)


def _select_covering_terms(
    candidates: DataFrame, toxic_occurrences: DataFrame
) -> dict[str, float]:
    """Greedily select candidates in rank order, keeping those that add coverage of toxic examples.

    This excludes the ordinary words of a toxic document that has many near-duplicates.
    """
    postings = (
        toxic_occurrences.join(broadcast(candidates), "term")
        .groupBy(*candidates.columns)
        .agg(collect_set("doc_id"))
    )
    terms, coverage = {}, Counter()
    for term, precision, _, doc_ids in sorted(
        postings.collect(), key=lambda row: (-row.surprise, row.term)
    ):
        if (
            sum(coverage[doc_id] < _TERMS_TO_EXPLAIN for doc_id in doc_ids)
            >= _LEAST_UNEXPLAINED
        ):
            terms[term] = precision
            coverage.update(doc_ids)
    return terms


def _expand_narrow_stems(
    terms: Mapping[str, float], counts: DataFrame
) -> dict[str, float]:
    """Replace stems shared by few toxic words with those words, so "worthless" alone does not flag "worthy"."""
    stem = concat(substring("term", 1, _STEM_LETTERS), lit(STEM_WILDCARD))
    words = (
        counts.filter("toxic > clean")
        .filter(~col("term").endswith(STEM_WILDCARD))
        .withColumn("stem", stem)
    )
    words_per_stem = count("*").over(Window.partitionBy("stem"))
    words = words.filter(col("stem").isin(list(terms))).withColumn(
        "family", words_per_stem
    )
    stem_by_word = dict(
        words.filter(col("family") < _LEAST_WORDS_PER_STEM)
        .select("term", "stem")
        .collect()
    )
    expanded_terms = {
        word: terms[narrow_stem] for word, narrow_stem in stem_by_word.items()
    }
    return expanded_terms | {
        term: terms[term] for term in terms.keys() - stem_by_word.values()
    }


def _learn_allowlist(counts: DataFrame, model: ToxicityModel) -> set[str]:
    benign_words = counts.filter(
        (col("clean") > col("toxic")) & ~col("term").endswith(STEM_WILDCARD)
    )
    fuzzy_matches = benign_words.filter(
        map_blocks(_ToxicityScanner(model).near_misses, "boolean", col("term"))
    )
    return {
        row.term
        for row in fuzzy_matches.orderBy(desc("clean"), "term").take(_MAX_HARMLESS)
    }


def _calibrate_weights(
    examples: DataFrame, model: ToxicityModel
) -> tuple[float, float, float]:
    """Fit a logistic regression on binned features, with a unit Gaussian prior centred on the model's weights."""
    features = examples.withColumn(
        "x",
        map_blocks(
            _ToxicityScanner(model).predictors, "array<double>", text_as_valid_utf8()
        ),
    )
    bins = (
        features.groupBy(transform("x", lambda value: F.round(value, 1)), "label")
        .count()
        .collect()
    )
    if not bins:
        return model.weights
    x, labels, counts = map(np.array, zip(*sorted(bins)))
    weights = prior = np.array(model.weights)

    def loss(w: np.ndarray) -> float:
        return (
            counts @ (np.logaddexp(0, x @ w) - labels * (x @ w))
            + np.square(w - prior).sum() / 2
        )

    for _ in range(50):
        probabilities = logistic(x @ weights)
        gradient = x.T @ (counts * (probabilities - labels)) + weights - prior
        hessian = (x.T * (counts * probabilities * (1 - probabilities))) @ x + np.eye(
            len(prior)
        )
        newton_step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
    return tuple(weights.tolist())

"""Detect license notices and SPDX tags in documents with a single Aho-Corasick pass over the normalized text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import text_bytes, with_struct_fields
from stocklens.llm.license_expressions import (
    RESTRICTION_SCORES,
    evaluate,
    get_parsed_prefix,
)

# Maps each notice phrase to its license family.
NOTICES = {
    "public domain": "public-domain",
    "cc0": "public-domain",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "apache license": "apache",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "reserved",
}

_SPDX_TAG = "spdx license identifier"
# A word is a run of ASCII letters, digits and non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_EXPRESSION_PATTERN = re.compile(
    rb"[ \t]*:?[ \t]*((?:(?!spdx-license-identifier)[\w.:+() \t-])*)", re.IGNORECASE
)

_RESULT_SCHEMA = (
    "struct<n_words: long, notices: array<struct<word: long, phrase: string, license: string>>,"
    " tags: array<struct<word: long, expression: string, restriction: double, licenses: array<string>>>,"
    " licenses: array<string>, restriction: double>"
)


class _Notice(NamedTuple):
    word: int
    phrase: str
    license: str


class _SpdxTag(NamedTuple):
    word: int
    expression: str
    restriction: float
    licenses: list[str]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find all occurrences of the notice phrases and evaluate all SPDX tags in each document.

    Matching is case-insensitive for ASCII, and any non-alphanumeric ASCII character is a word
    delimiter. Adds `n_words`, `notices` and `tags` (each match with its starting word index), the
    detected `licenses`, and their maximum `restriction` score, from 0 to 1. A notice nested in a
    longer notice or in a tag's expression is reported but excluded from the score. A text with no
    matches scores 0, which does not imply permission to use it.

    Requires no shuffle. Results depend only on `text`, which is scanned in full, so duplicate rows
    get identical results. Null and empty texts have zero words. Empty input returns an empty
    DataFrame, and existing columns with the output names are overwritten.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, _SPDX_TAG):
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_join_words(words), (phrase, len(words)))
    automaton.make_automaton()
    scan_col = map_blocks(
        lambda texts: [_scan(text, automaton, notices) for text in texts],
        _RESULT_SCHEMA,
        text_bytes(),
    )
    return with_struct_fields(docs, scan_col)


def _join_words(words: Sequence[bytes]) -> str:
    """Join words with spaces, pad both ends with a space, and decode to one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, family_by_phrase: Mapping[str, str]
) -> tuple:
    words = text.translate(_NORMALIZATION_TABLE).split()
    matches = sorted(
        _find_phrase_matches(_join_words(words), automaton),
        key=lambda match: (match[0], -match[1]),
    )
    tags = list(
        _parse_spdx_tags(
            text,
            [(start, stop) for start, stop, phrase in matches if phrase == _SPDX_TAG],
        )
    )
    expression_word_counts = {
        tag.word: len(_WORD_PATTERN.findall(get_parsed_prefix(tag.expression).encode()))
        for tag in tags
    }

    notices = []
    restrictions = [tag.restriction for tag in tags]
    covered_end = 0
    for start, stop, phrase in matches:
        if phrase == _SPDX_TAG:
            covered_end = stop + expression_word_counts[start]
        else:
            notices.append(_Notice(start, phrase, family_by_phrase[phrase]))
            if stop > covered_end:
                restrictions.append(
                    RESTRICTION_SCORES.get(
                        family_by_phrase[phrase], RESTRICTION_SCORES["unknown"]
                    )
                )
                covered_end = stop
    licenses = {notice.license for notice in notices}.union(
        *(tag.licenses for tag in tags)
    )
    return len(words), notices, tags, sorted(licenses), max(restrictions, default=0.0)


def _find_phrase_matches(
    normalized_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str]]:
    """Yield (start word index, exclusive stop word index, phrase) for each match."""
    prev_end = stop = 0
    for end, (phrase, n_words) in automaton.iter(normalized_text):
        stop += normalized_text.count(" ", prev_end, end)
        prev_end = end
        yield stop - n_words, stop, phrase


def _parse_spdx_tags(
    text: bytes, tag_spans: Sequence[tuple[int, int]]
) -> Iterator[_SpdxTag]:
    """Parse each tag's expression from the raw text, since normalization strips parentheses and dots."""
    word_matches = _WORD_PATTERN.finditer(text)
    n_consumed = 0
    for start, stop in tag_spans:
        last_word = next(islice(word_matches, stop - n_consumed - 1, None))
        n_consumed = stop
        expression = (
            _EXPRESSION_PATTERN.match(text, last_word.end())[1].decode().strip()
        )
        yield _SpdxTag(start, expression, *evaluate(expression))

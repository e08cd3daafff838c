"""Count tokens using a byte-level BPE vocabulary in tiktoken's file format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame

from stocklens.llm.blocks import map_blocks
from stocklens.llm.documents import text_as_valid_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Byte-level BPE splits text with this pattern before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_MAX_RUN_CHARS = 20_000
_LONG_RUN_PATTERN = re.compile(
    rf"((?<!\S)\S{{{_MAX_RUN_CHARS},}}|(?<!\s)\s{{{_MAX_RUN_CHARS},}})"
)


def with_token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, or 0 if the text is null or empty.

    `vocabulary_path` is a file on the driver and defaults to `DEFAULT_VOCABULARY` in TOKENIZER_DIR.
    The tokenizer cannot handle arbitrarily long words or whitespace, so runs of 20,000 characters or
    more are counted in chunks of that length.
    """
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a vocabulary file, or set TOKENIZER_DIR to the folder that holds the default one"
        )
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return docs.withColumn(
        "n_tokens",
        map_blocks(
            _TokenCounter(path.read_bytes()).counts, "long", text_as_valid_utf8()
        ),
    )


@dataclass
class _TokenCounter:
    vocabulary: bytes

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.vocabulary.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def counts(self, texts: Sequence[str]) -> list[int]:
        return [
            sum(
                len(self.encoding.encode_ordinary(chunk))
                for chunk in _split_long_runs(text)
            )
            for text in texts
        ]


def _split_long_runs(text: str) -> list[str]:
    if len(text) < _MAX_RUN_CHARS:
        return [text]
    segments = _LONG_RUN_PATTERN.split(text)
    regular_segments = segments[::2]
    long_runs = segments[1::2]
    return regular_segments + [
        run[offset : offset + _MAX_RUN_CHARS]
        for run in long_runs
        for offset in range(0, len(run), _MAX_RUN_CHARS)
    ]

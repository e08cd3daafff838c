"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's fuzzy indices identify
the codewords that it and its 23 single-bit neighbours decode to: six if the word is at distance 3 from
its codeword, otherwise one. Two words within distance 2 are neighbours or have a common neighbour,
so they always share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word, repeating the index if the word has only one."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a per-syndrome lookup table of XOR masks that map a word to the codewords its neighbours decode to."""
    correctable_errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(4)
            for bits in combinations(range(WORD_BITS), weight)
        ]
    )
    errors_by_syndrome = correctable_errors[
        np.argsort(_compute_syndromes(correctable_errors))
    ]
    bit_masks = 1 << np.arange(WORD_BITS)
    neighbour_patterns = (
        bit_masks
        ^ errors_by_syndrome[
            np.arange(len(errors_by_syndrome))[:, None] ^ _compute_syndromes(bit_masks)
        ]
    )
    return np.array(
        [np.resize(np.unique(patterns), 6) for patterns in neighbour_patterns], np.int32
    )


_ERROR_PATTERNS = _build_error_patterns()

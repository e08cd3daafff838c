"""Restriction scoring for licences and SPDX expressions such as `MIT OR (GPL-2.0 WITH X-exception)`."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Scores by licence family, from most permissive to most restrictive.
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "isc": 0.1,
    "mit": 0.1,
    "bsd": 0.1,
    "apache": 0.15,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "unknown": 0.95,
    "reserved": 1.0,
}
# SPDX identifiers that do not begin with the name of their family.
_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# Multiplier applied to a known licence's restriction score when it has a WITH exception.
_EXCEPTION_FACTOR = 0.7

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.:+-]*)")


class LicenseTerms(NamedTuple):
    """The effective restriction score and the licence families that apply."""

    restriction: float
    licenses: list[str]


def evaluate(expression: str) -> LicenseTerms:
    """Return the most permissive terms an expression allows. Malformed input is treated as an unknown licence.

    OR selects the more permissive operand, AND applies both, and WITH attaches an exception and has
    the highest precedence. Parsing is case-insensitive and ignores trailing text.
    """
    operands: list[LicenseTerms] = []
    try:
        for token in _to_postfix(_tokenize(expression.lower())):
            if token in _PRECEDENCE:
                right, left = operands.pop(), operands.pop()
                operands.append(_apply_operator(token, left, right))
            else:
                operands.append(_get_license_terms(token))
    except ValueError:
        return _get_license_terms("unknown")
    return operands.pop()


def get_parsed_prefix(expression: str) -> str:
    """Return the text through the last identifier that `evaluate` parses, or an empty string if malformed."""
    try:
        num_tokens = len(list(_to_postfix(_tokenize(expression.lower()))))
    except ValueError:
        return ""
    end_offsets = [
        match.end()
        for match in _TOKEN_PATTERN.finditer(expression.lower())
        if match[1] not in "()"
    ]
    return expression[: end_offsets[num_tokens - 1]]


def _get_license_terms(identifier: str) -> LicenseTerms:
    prefixes = [
        prefix
        for prefix in (*RESTRICTION_SCORES, *_ALIASES)
        if f"{identifier.rstrip('+')}-".startswith(f"{prefix}-")
    ]
    longest_prefix = max(prefixes, key=len, default="unknown")
    family = _ALIASES.get(longest_prefix, longest_prefix)
    return LicenseTerms(RESTRICTION_SCORES[family], [family])


def _apply_operator(
    operator: str, left: LicenseTerms, right: LicenseTerms
) -> LicenseTerms:
    if operator == "or":
        return min(left, right)
    if operator == "and":
        return LicenseTerms(
            max(left.restriction, right.restriction),
            sorted({*left.licenses, *right.licenses}),
        )
    return (
        left
        if "unknown" in left.licenses
        else LicenseTerms(left.restriction * _EXCEPTION_FACTOR, left.licenses)
    )


def _tokenize(expression: str) -> Iterator[str]:
    position = 0
    while match := _TOKEN_PATTERN.match(expression, position):
        position = match.end()
        yield match[1].rstrip(".-")


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert tokens to postfix order with the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression.
    """
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"A licence is missing before {token}")
            if token == "(":
                operator_stack.append(token)
            else:
                expects_operand = False
                yield token
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and "(" in operator_stack:
            yield from iter(operator_stack.pop, "(")
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is unfinished")
    yield from reversed(operator_stack)

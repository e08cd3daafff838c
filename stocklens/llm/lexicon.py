"""Fuzzy lexicon lookup that tolerates misspellings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# Trailing wildcard that marks a term as a stem. Stems match by exact prefix, with no edits allowed.
STEM_WILDCARD = "*"
# One edit is allowed per this many characters of a term.
LETTERS_PER_EDIT = 5

_MAX_CACHED_STATES = 100_000


class Match(NamedTuple):
    edits: int
    term: str


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None
    # Maximum edit distance allowed by any term in this subtree.
    budget: int = 0


@dataclass(eq=False, slots=True)
class _AutomatonState:
    edits: frozenset[tuple[_TrieNode, int]]
    stem: str | None
    match: Match | None
    moves: dict[str, _AutomatonState | None] = field(default_factory=dict)


class FuzzyLexicon:
    """A Levenshtein automaton intersected with a trie of terms.

    Each state holds the trie nodes reachable within the edit budget for the input consumed so far,
    with their minimum edit distances. States are built lazily and cached, so once the cache is warm
    a lookup costs one transition per character regardless of the number of terms.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1) -> None:
        self._max_edits = max_edits
        self._root = _TrieNode()
        for term in terms:
            self._add(term)
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the match with the smallest edit distance, if any, breaking ties alphabetically."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            if char not in state.moves:
                state.moves[char] = self._step(state, char)
            state = state.moves[char]
            if state is None:
                return None
        return state.match

    def _budget(self, term: str) -> int:
        return (
            0
            if term.endswith(STEM_WILDCARD)
            else min(self._max_edits, len(term) // LETTERS_PER_EDIT)
        )

    def _add(self, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(STEM_WILDCARD):
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        for node in path:
            node.budget = max(node.budget, self._budget(term))
        if term.endswith(STEM_WILDCARD):
            path[-1].stem = term
        else:
            path[-1].term = term

    def _forget_states(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)], None)

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState | None:
        insertions = [(node, edits + 1) for node, edits in state.edits]
        child_transitions = [
            (child, edits + (label != char))
            for node, edits in state.edits
            for label, child in node.children.items()
        ]
        return self._state(insertions + child_transitions, state.stem)

    def _state(
        self, frontier: list[tuple[_TrieNode, int]], stem: str | None
    ) -> _AutomatonState | None:
        """Return the state for `frontier` and all nodes reachable from it by deletions, or None for a dead state."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier.extend((child, edits + 1) for child in node.children.values())
        stem = next(
            (node.stem for node, edits in min_edits.items() if node.stem and not edits),
            stem,
        )
        if not min_edits and not stem:
            return None

        key = (frozenset(min_edits.items()), stem)
        if key not in self._states:
            candidates = [
                Match(edits, node.term)
                for node, edits in min_edits.items()
                if node.term
            ]
            matches = [
                match for match in candidates if match.edits <= self._budget(match.term)
            ] + ([Match(0, stem)] if stem else [])
            self._states[key] = _AutomatonState(*key, min(matches, default=None))
        return self._states[key]

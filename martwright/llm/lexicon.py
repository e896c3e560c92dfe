"""Fuzzy-match words against the terms of a lexicon (based on Schulz and Mihov, 2002).

Terms are stored in a trie, which is intersected with a word's Levenshtein automaton one character at a time. Each
product state is the set of reachable trie nodes with their minimum edit distances. States and transitions are cached,
so words with a common prefix share the work, and most words are rejected after two or three lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from martwright.llm.tasks import MemoCache

# Suffix that marks a term as a stem. Stems match by exact prefix, with no edits allowed.
WILDCARD = "*"

_TRANSITION_CACHE_SIZE = 50_000


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if term.endswith(WILDCARD) or len(term) < 5 else 1 if len(term) < 9 else 2


def allowed_stem_edits(word: str, stem: str) -> int:
    """Return a word's maximum edit distance. Unrelated words share suffixes, so a second edit requires a long stem."""
    return min(allowed_edits(word), max(allowed_edits(stem.removesuffix(WILDCARD)), 1))


class _TrieNode:
    """Trie node for a prefix. ``budget`` is the maximum edit distance allowed by any term with that prefix."""

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.budget = 0
        self.word: str | None = None
        self.stem: str | None = None


_State = frozenset[tuple[_TrieNode, int]]


class Lexicon:
    """Matcher for lowercase words and stems. ``budgets`` overrides the default ``allowed_edits`` per term."""

    def __init__(
        self, terms: Iterable[str], budgets: Mapping[str, int] | None = None
    ) -> None:
        root = _TrieNode()
        self._budgets = {
            term: (budgets or {}).get(term, allowed_edits(term)) for term in terms
        }
        for term, max_edits in self._budgets.items():
            path = [root]
            for char in term.removesuffix(WILDCARD):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.budget = max(node.budget, max_edits)
            if term.endswith(WILDCARD):
                path[-1].stem = term
            else:
                path[-1].word = term
        self._start = _expand_deletions([(root, 0)])
        self._steps = MemoCache(_advance_state, _TRANSITION_CACHE_SIZE)

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return (term, edit distance) for every term that matches the word within its edit budget."""
        state, results = self._start, []
        for char in word:
            state, stems = self._steps[state, char]
            if not state:
                return results
            results += stems
        return results + [
            (node.word, edits)
            for node, edits in state
            if node.word and edits <= self._budgets[node.word]
        ]


def _advance_state(move: tuple[_State, str]) -> tuple[_State, list[tuple[str, int]]]:
    """Consume a character as an insertion, match or substitution. Return the next state and any completed stems."""
    state, char = move
    candidates = [(node, edits + 1) for node, edits in state]
    candidates += [
        (child, edits + (label != char))
        for node, edits in state
        for label, child in node.children.items()
    ]
    next_state = _expand_deletions(candidates)
    return next_state, [
        (node.stem, 0) for node, edits in next_state if node.stem and not edits
    ]


def _expand_deletions(candidates: list[tuple[_TrieNode, int]]) -> _State:
    """Add nodes reachable by deleting characters from a term, and prune those that exceed their edit budget."""
    min_edits: dict[_TrieNode, int] = {}
    while candidates:
        node, edits = candidates.pop()
        if edits < min_edits.get(node, node.budget + 1):
            min_edits[node] = edits
            candidates += [
                (child, edits + 1)
                for child in node.children.values()
                if edits < child.budget
            ]
    return frozenset(min_edits.items())

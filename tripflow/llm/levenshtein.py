"""Fuzzy-match words against a lexicon by intersecting Levenshtein automata with a trie.

Each word has a nondeterministic automaton whose states are (characters consumed, edits made). States with the same
edit count are packed into one bitmask (Wu and Manber, "Fast Text Searching Allowing Errors", 1992), so transitions
are vectorised across words. A trie branch is pruned for a word once its automaton has no active states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

MAX_EDITS = 2
# The term length, the allowed edits and the start state must fit in a 32-bit state mask.
LONGEST_TERM = 31 - MAX_EDITS


class Match(NamedTuple):
    word: str
    term: str
    edits: int


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly, as almost any edit gives another word."""
    return 0 if len(term) < 5 else 1 if len(term) < 8 else MAX_EDITS


@dataclass
class _TrieNode:
    """A trie node. ``most_edits`` is the largest edit distance allowed for any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    most_edits: int = 0


class LexiconTrie:
    """A trie for fuzzy lookup of terms with 1 to ``LONGEST_TERM`` characters."""

    def __init__(self, terms: Iterable[str]) -> None:
        self._root = _TrieNode()
        self._longest_word = 0
        for term in terms:
            if not 0 < len(term) <= LONGEST_TERM:
                raise ValueError(
                    f"A term must have 1 to {LONGEST_TERM} characters: {term!r}"
                )
            node = self._root
            for character in term:
                node = node.children.setdefault(character, _TrieNode())
                node.most_edits = max(node.most_edits, allowed_edits(term))
            node.term = term
            self._longest_word = max(
                self._longest_word, len(term) + allowed_edits(term)
            )

    def matches(self, words: Iterable[str]) -> Iterator[Match]:
        """Yield every word-term pair within the term's edit limit, along with its edit distance."""
        words = [word for word in words if 0 < len(word) <= self._longest_word]
        if not words:
            return
        lengths = np.fromiter(map(len, words), np.int64)
        char_masks = _CharacterMasks(words, lengths)
        accept_masks = (1 << lengths).astype(np.uint32)
        valid_masks = accept_masks | (accept_masks - 1)
        initial_states = np.stack(
            [valid_masks & ((2 << edits) - 1) for edits in range(MAX_EDITS + 1)]
        )
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active_ids, states = stack.pop()
            if node.term:
                is_accepted = (
                    states[: allowed_edits(node.term) + 1] & accept_masks[active_ids]
                    != 0
                )
                for index in np.flatnonzero(is_accepted[-1]):
                    yield Match(
                        words[active_ids[index]],
                        node.term,
                        int(is_accepted[:, index].argmax()),
                    )
            active_masks = valid_masks[active_ids]
            for character, child in node.children.items():
                next_states = (
                    _step(
                        states[: child.most_edits + 1],
                        char_masks[character][active_ids],
                    )
                    & active_masks
                )
                if (still_active := np.flatnonzero(next_states[-1] != 0)).size:
                    stack.append(
                        (
                            child,
                            active_ids[still_active],
                            next_states.take(still_active, axis=1),
                        )
                    )


class _CharacterMasks(dict[str, np.ndarray]):
    """A lazy mapping from each character to per-word bitmasks of the states entered by consuming it."""

    def __init__(self, words: Sequence[str], lengths: np.ndarray) -> None:
        super().__init__()
        self._codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self._owners = np.repeat(np.arange(len(words)), lengths)
        self._bits = 2 << (
            np.arange(len(self._codes)) - (np.cumsum(lengths) - lengths)[self._owners]
        )

    def __missing__(self, character: str) -> np.ndarray:
        indices = np.flatnonzero(self._codes == ord(character))
        self[character] = np.bincount(
            self._owners[indices], self._bits[indices], self._owners[-1] + 1
        ).astype(np.uint32)
        return self[character]


def _step(states: np.ndarray, char_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one term character, applying match, deletion, substitution and insertion transitions."""
    next_states = (states << 1) & char_masks
    for edits in range(1, len(states)):
        next_states[edits] |= states[edits - 1] | (
            (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states

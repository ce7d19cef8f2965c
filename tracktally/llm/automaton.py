"""Fuzzy-match words against a lexicon with one transition table lookup per character.

The DFA is the determinized product of the lexicon's trie and a Levenshtein automaton. Each state is
a set of trie nodes with the minimum edit distance to each. States are built lazily, so only those
reached by words in the corpus are created.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracktally.llm.batches import code_points

# The state cache is reset above this size. This affects performance but not results.
_MAX_STATES = 100_000

_START_STATE = 0


class Term(NamedTuple):
    """A lexicon entry. A stem matches any word that has it as a prefix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


class LexiconAutomaton:
    """Matches each word to its closest term. Ties prefer whole-word terms, then earlier terms."""

    def __init__(self, terms: Sequence[Term]):
        alphabet = sorted({char for term in terms for char in term.text})
        # Symbol 0 represents every character outside the lexicon's alphabet.
        self._symbol_of = np.zeros(ord(max(alphabet, default="\0")) + 2, np.int32)
        self._symbol_of[[ord(char) for char in alphabet]] = np.arange(len(alphabet)) + 1
        self._symbols = len(alphabet) + 1
        self._terms = list(terms)
        self._children: list[dict[int, int]] = [{}]
        self._ending: list[list[int]] = [[]]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._budget = [max((term.max_edits for term in terms), default=0)]
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._forget()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (-1 if none) and the edit distance for each word."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        codepoints, offsets = code_points(words)
        symbols = self._symbol_of.take(codepoints, mode="clip")
        lengths = np.diff(offsets)
        states = np.full(len(words), _START_STATE)
        active = np.flatnonzero(lengths)
        depth = 0
        while len(active):
            transitions = (
                states[active] * self._symbols + symbols[offsets[active] + depth]
            )
            for transition in np.unique(
                transitions[self._table[transitions] < 0]
            ).tolist():
                next_state = self._step(*divmod(transition, self._symbols))
                self._table[transition] = next_state
            states[active] = self._table[transitions]
            depth += 1
            active = active[self._in_trie[states[active]] & (lengths[active] > depth)]
        edits, _, term_indices = np.array(self._accepted)[states].T
        return term_indices, edits

    def _insert(self, number: int, term: Term) -> None:
        node = 0
        for char in term.text:
            symbol = int(self._symbol_of[ord(char)])
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._ending.append([])
                self._budget.append(0)
            node = self._children[node][symbol]
            self._budget[node] = max(self._budget[node], term.max_edits)
        self._ending[node].append(number)

    def _forget(self) -> None:
        self._states, self._numbers, self._accepted = [], {}, []
        self._table, self._in_trie = np.full(self._symbols, -1, np.int32), np.zeros(
            1, bool
        )
        self._state([(0, 0)], None)

    def _step(self, state: int, symbol: int) -> int:
        """Return the state after consuming a symbol as an insertion, match or substitution."""
        nodes, costs, best_stem = self._states[state]
        frontier = []
        for node, edits in zip(nodes, costs):
            if edits < self._budget[node]:
                frontier.append((node, edits + 1))
                frontier += [
                    (child, edits + (label != symbol))
                    for label, child in self._children[node].items()
                ]
            elif symbol in self._children[node]:
                frontier.append((self._children[node][symbol], edits))
        return self._state(frontier, best_stem)

    def _state(self, frontier: list[tuple[int, int]], best_stem: tuple | None) -> int:
        """Get or create the state for ``frontier`` and all nodes reachable from it by deletions.

        ``best_stem`` is the best prefix match so far, which stays valid for any remaining input.
        """
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        matches = [best_stem] if best_stem else []
        for node, edits in min_edits.items():
            for term_index in self._ending[node]:
                if edits <= self._terms[term_index].max_edits:
                    matches.append((edits, self._terms[term_index].is_stem, term_index))
        nodes = tuple(sorted(min_edits))
        best_stem = min((match for match in matches if match[1]), default=None)
        key = (nodes, bytes(min_edits[node] for node in nodes), best_stem)
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(key)
            self._accepted.append(min(matches, default=(0, False, -1)))
            if len(self._states) > len(self._in_trie):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, -1)]
                )
                self._in_trie = np.tile(self._in_trie, 2)
            self._in_trie[self._numbers[key]] = bool(nodes)
        return self._numbers[key]

"""Fuzzy word lookup in a lexicon."""

from collections.abc import Iterable

# Reset the automaton's cache once it exceeds this many states, to bound memory usage.
MAX_STATES = 50_000

_DEAD, _START = 0, 1


class FuzzyLexicon:
    """The intersection of a lexicon's trie with the Levenshtein automaton for `max_edits`.

    A state is the set of trie nodes reachable from the input prefix, each with its minimum edit
    distance. States and transitions are built lazily and cached, so once the cache is warm a word
    costs one lookup per character, and most words are rejected after three or four.

    With `swaps`, a transposition of adjacent characters counts as one edit instead of two.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1, swaps: bool = False):
        self._most_edits = max_edits
        self._children: list[dict[str, int]] = [{}]
        self._terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            self._terms[node] = term
        self._detours: dict[tuple[int, str], list[int]] = {}
        if swaps:
            self._add_detours()
        self._restart()

    def _add_detours(self) -> None:
        """Add a transposition node for each pair of consecutive trie edges."""
        for node, children in enumerate(list(self._children)):
            for first, child in children.items():
                for second, grandchild in self._children[child].items():
                    self._detours.setdefault((node, second), []).append(
                        len(self._children)
                    )
                    self._children.append({first: grandchild})

    def _restart(self) -> None:
        self._numbers, self._reached, self._moves, self._matches = {}, [], [], []
        self._state_of([])
        self._state_of([(0, 0)])

    def _state_of(self, pending: list[tuple[int, int]]) -> int:
        """Return the state id for the closure of (node, edits) pairs under deletions from terms."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._most_edits + 1):
                min_edits[node] = edits
                pending += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        closure = tuple(sorted(min_edits.items()))
        if closure not in self._numbers:
            self._numbers[closure] = len(self._reached)
            self._reached.append(closure)
            self._moves.append({})
            self._matches.append(
                {self._terms[n]: e for n, e in closure if n in self._terms}
            )
        return self._numbers[closure]

    def _move(self, state: int, char: str) -> int:
        pending = []
        for node, edits in self._reached[state]:
            pending.append((node, edits + 1))
            pending += [
                (swap_node, edits + 1)
                for swap_node in self._detours.get((node, char), ())
            ]
            for expected, child in self._children[node].items():
                pending.append((child, edits + (expected != char)))
        next_state = self._moves[state][char] = self._state_of(pending)
        return next_state

    def matches(self, word: str) -> dict[str, int]:
        """Return all terms within the edit limit of `word`, mapped to their edit distances."""
        if len(self._moves) > MAX_STATES:
            self._restart()
        state, transitions = _START, self._moves
        for char in word:
            cached_state = transitions[state].get(char)
            state = self._move(state, char) if cached_state is None else cached_state
            if state == _DEAD:
                break
        return self._matches[state]

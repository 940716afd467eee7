"""A word-level suffix automaton for finding repeated substrings in a set of passages."""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as parallel lists indexed by state.

    `moves` holds a state's transitions by word, `links` its suffix link and `lengths` the length
    of its longest string. `repeated` is the length of the longest suffix of that string that
    occurs more than once.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    repeated: list[int]

    @classmethod
    def build(
        cls, passages: Iterable[tuple[Sequence[Hashable], int]]
    ) -> "SuffixAutomaton":
        """Build an automaton from (words, occurrence count) pairs."""
        automaton = cls([{}], [-1], [0], [])
        prefix_counts = []
        state = ROOT
        for passage_index, (words, copies) in enumerate(passages):
            for word in words:
                state = automaton._extend(state, word)
                prefix_counts.append((state, copies))
            # The index is a separator that never equals a word, so matches cannot span passages.
            state = automaton._extend(state, passage_index)
        automaton._mark_repeats(prefix_counts)
        return automaton

    def _extend(self, state: int, word: Hashable) -> int:
        transitions, links, lengths, _ = self
        new_state = len(transitions)
        transitions.append({})
        links.append(ROOT)
        lengths.append(lengths[state] + 1)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        next_state = links[new_state] = transitions[state][word]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            links.append(links[next_state])
            lengths.append(lengths[state] + 1)
            links[next_state] = links[new_state] = clone
            while state >= 0 and transitions[state][word] == next_state:
                transitions[state][word] = clone
                state = links[state]
        return new_state

    def _mark_repeats(self, prefix_counts: list[tuple[int, int]]) -> None:
        _, links, lengths, repeated = self
        counts = [0] * len(links)
        for state, copies in prefix_counts:
            counts[state] = copies
        states_by_length = sorted(range(1, len(links)), key=lengths.__getitem__)
        for state in reversed(states_by_length):
            counts[links[state]] += counts[state]
        repeated.extend([0] * len(links))
        for state in states_by_length:
            repeated[state] = (
                lengths[state] if counts[state] > 1 else repeated[links[state]]
            )

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest match ending at each word that occurs at least twice."""
        transitions, links, lengths, repeated = self
        state, length, match_lengths = ROOT, 0, []
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(word, ROOT)
            length = length + 1 if state != ROOT else 0
            match_lengths.append(min(length, repeated[state]))
        return match_lengths

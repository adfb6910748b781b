"""A generalised suffix automaton over words, based on Blumer et al., "Complete Inverted Files" (1987)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in the text and ``offset`` in the sequence with index ``sequence``."""

    start: int
    length: int
    sequence: int
    offset: int


class SuffixAutomaton:
    """Matches any word-level substring of the indexed sequences, in time linear in the text length."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        prefixes = []
        for seq_id, words in enumerate(sequences):
            state = _ROOT
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, seq_id, end))
        # End positions (endpos) per state. A prefix shares its end with all its suffixes, so follow the suffix links.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, seq_id, end in prefixes:
            while state != _ROOT:
                self._ends[state].append((seq_id, end))
                state = self._links[state]

    def matching_statistics(
        self, words: Iterable[bytes], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each word's one-based position, with the length and state of the longest match ending there.

        Positions where that match is shorter than ``min_length`` are skipped.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        vocabulary = transitions[_ROOT]
        state = length = 0
        for position, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_length:
                yield position, length, state

    def maximal_matches(self, words: Iterable[bytes], min_length: int) -> list[Match]:
        """Return all maximal matches of at least ``min_length`` words between the text and the indexed sequences."""
        lengths: dict[tuple[int, int, int], int] = {}
        for position, length, state in self.matching_statistics(words, min_length):
            length_by_end: dict[tuple[int, int], int] = {}
            while length >= min_length:
                for end in self._ends[state]:
                    length_by_end.setdefault(end, length)
                state = self._links[state]
                length = self._longest[state]
            for (seq_id, end), match_length in length_by_end.items():
                lengths[position - match_length, seq_id, end - match_length] = (
                    match_length
                )
        return sorted(
            Match(start, length, seq_id, offset)
            for (start, seq_id, offset), length in lengths.items()
        )

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``word``, cloning a state if needed."""
        target = self._moves[source][word]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[source] + 1
        )
        self._links[target] = clone
        while source >= 0 and self._moves[source][word] == target:
            self._moves[source][word] = clone
            source = self._links[source]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

"""Generalized suffix automaton that accepts every substring (consecutive words) of a set of sequences.

It is built in linear time and has fewer than two states per word (Blumer et al., "The Smallest Automaton
Recognizing the Subwords of a Text", 1985). Each state represents substrings with the same set of end positions, and
its suffix link points to the state of their longest suffix that also ends at other positions.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Stores each state's transitions (``moves``), suffix ``link`` and longest substring length in words (``depth``)."""

    def __init__(self, sequences: Iterable[Iterable[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = self._extend(state, word)

    def matches(
        self, words: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each position, if at least ``min_length`` long."""
        moves = self.moves
        link = self.link
        depth = self.depth
        state = length = 0
        for end, word in enumerate(words, 1):
            while (
                next_state := moves[state].get(word, ROOT)
            ) == ROOT and state != ROOT:
                state = link[state]
                length = depth[state]
            if next_state != ROOT:
                state, length = next_state, length + 1
                if length >= min_length:
                    yield end, length, state

    def windows(self, sequence: Iterable[Hashable], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` words in a sequence the automaton was built from."""
        state = ROOT
        for end, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.depth[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, ROOT, self.depth[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the successor of ``state`` on ``word``, cloning it if its depth is not ``depth[state] + 1``."""
        successor = self.moves[state][word]
        if self.depth[successor] == self.depth[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.link[successor], self.depth[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(word) == successor:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, moves: dict[Hashable, int], link: int, depth: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1

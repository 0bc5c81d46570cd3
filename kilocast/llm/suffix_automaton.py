"""A generalized suffix automaton (Blumer et al. 1987) that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """Suffix automaton over token ``sequences``. The number of states is less than twice the total token count.

    Attributes:
        places: For each state, the occurrences of its substrings as (sequence index, exclusive end position).
        endings: For each state, the indices of the complete sequences that are suffixes of its longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._arcs: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        prefixes = []
        for seq_index, sequence in enumerate(sequences):
            state = ROOT_STATE
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_index, end))
        self.places: list[list[tuple[int, int]]] = [[] for _ in self._arcs]
        for state, seq_index, end in prefixes:
            for suffix in self._suffixes(state):
                self.places[suffix].append((seq_index, end))
        full_matches = [
            [
                seq_index
                for seq_index, _ in occurrences
                if len(sequences[seq_index]) == length
            ]
            for occurrences, length in zip(self.places, self._lengths)
        ]
        states = range(len(self._arcs))
        self.endings = [
            [
                seq_index
                for suffix in self._suffixes(state)
                for seq_index in full_matches[suffix]
            ]
            for state in states
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring ending at each token that occurs in any sequence."""
        transitions = self._arcs
        suffix_links = self._links
        lengths = self._lengths
        state, length = ROOT_STATE, 0
        for token in tokens:
            while state != ROOT_STATE and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _suffixes(self, state: int) -> Iterator[int]:
        while state != ROOT_STATE:
            yield state
            state = self._links[state]

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` followed by ``token``."""
        if token in self._arcs[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, ROOT_STATE, self._lengths[state] + 1)
        while state >= ROOT_STATE and token not in self._arcs[state]:
            self._arcs[state][token] = new_state
            state = self._links[state]
        if state >= ROOT_STATE:
            self._links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self._arcs[state][token]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self._arcs[target]), self._links[target], self._lengths[state] + 1
        )
        self._links[target] = clone
        while state >= ROOT_STATE and self._arcs[state].get(token) == target:
            self._arcs[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._arcs.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._arcs) - 1

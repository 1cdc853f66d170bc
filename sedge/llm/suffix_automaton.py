"""A generalised suffix automaton: the minimal automaton that accepts every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Built online (Blumer et al. 1985) over sequences of non-negative tokens, with a unique separator after each.

    A state represents the substrings that share the same end positions. Its suffix link points to the state of
    the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        state, prefixes = 0, []
        for seq_idx, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, seq_idx, end))
            state = self._extend(state, -1 - seq_idx)

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, seq_idx, end in prefixes:
            for suffix in self._suffixes(state):
                self._places[suffix].append((seq_idx, end))

        full_matches: dict[int, list[tuple[int, int]]] = {}
        for seq_idx, sequence in enumerate(sequences):
            *_, (state, _) = self.matching_statistics(sequence)
            full_matches.setdefault(state, []).append((seq_idx, len(sequence)))
        self._wholes = [
            [
                match
                for suffix in self._suffixes(state)
                for match in full_matches.get(suffix, ())
            ]
            for state in range(len(self._moves))
        ]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest substring ending there that occurs in a sequence."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def places(self, state: int) -> list[tuple[int, int]]:
        """Return the end positions of a state's substrings as (sequence index, end) pairs."""
        return self._places[state]

    def completed(self, state: int, length: int) -> list[int]:
        """Return the indices of the sequences that occur in full as a suffix of the match."""
        return [
            seq_idx
            for seq_idx, seq_length in self._wholes[state]
            if seq_length <= length
        ]

    def _suffixes(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self._links[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state < 0:
            return new_state
        next_state = self._links[new_state] = self._moves[state][token]
        if self._longest[next_state] > self._longest[state] + 1:
            clone = self._add_state(
                self._longest[state] + 1,
                self._links[next_state],
                dict(self._moves[next_state]),
            )
            self._links[next_state] = self._links[new_state] = clone
            while state >= 0 and self._moves[state].get(token) == next_state:
                self._moves[state][token] = clone
                state = self._links[state]
        return new_state

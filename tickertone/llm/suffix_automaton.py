"""A generalised suffix automaton for substring matching against multiple sequences."""

from collections.abc import Iterable, Iterator, Sequence

_NO_STATE = -1


class SuffixAutomaton:
    """Each state represents the substrings with the same set of end positions. State 0 is the empty string."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._shorter, self._longest = [_NO_STATE], [0]
        end_positions = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                end_positions.append((state, sequence_idx, end))

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, end in end_positions:
            while state:
                self._places[state].append((sequence_idx, end))
                state = self._shorter[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest input suffix found in any indexed sequence."""
        transitions, state, length = self._moves, 0, 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = self._shorter[state]
                length = self._longest[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map (sequence index, end position) to the longest matching suffix length, if it is at least ``min_length``."""
        match_lengths = {}
        while state and length >= min_length:
            for position in self._places[state]:
                match_lengths.setdefault(position, length)
            state = self._shorter[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._moves[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state != _NO_STATE and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._shorter[state]
        if state != _NO_STATE:
            self._shorter[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._shorter[target], self._longest[state] + 1
        )
        self._shorter[target] = clone
        while state != _NO_STATE and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._shorter[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._shorter.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

"""A generalised suffix automaton: the minimal automaton that recognises all substrings of a set of sequences.

Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987.
"""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """State 0 is the empty string. Every other state represents substrings with the same set of end positions.

    ``endings[state]`` lists those positions as (sequence index, exclusive end offset) pairs.
    ``completed[state]`` lists the sequences that are a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.completed: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                self.endings[state].append((sequence_index, end))
                if end == len(sequence):
                    self.completed[state].append(sequence_index)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.completed[state] += self.completed[self._links[state]]
        for state in reversed(states_by_length):
            self.endings[self._links[state]] += self.endings[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each symbol."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._moves[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning if needed."""
        target = self._moves[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

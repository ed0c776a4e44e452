"""An Aho-Corasick automaton that finds the tokens ending at each position of a word or a batch of words."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_CODE_POINT_BITS = 21


class SuffixAutomaton:
    """Token matcher over code points. States are token prefixes, and state 0 is the empty prefix.

    The tokens ending in a state form a linked list: start at ``longest[state]`` and follow ``shorter[token]`` until -1.
    Every input character must itself be a token.
    """

    def __init__(self, vocabulary: dict[str, int]):
        prefixes = sorted(
            {token[:end] for token in vocabulary for end in range(len(token) + 1)},
            key=len,
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        self._edges = {-1: 0}
        self._fallback = [0]
        longest = [-1]
        self.shorter = np.full(max(vocabulary.values()) + 1, -1)
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in prefix_to_state:
                suffix = suffix[1:]
            self._edges[
                prefix_to_state[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            ] = len(longest)
            self._fallback.append(prefix_to_state[suffix])
            suffix_token_id = longest[prefix_to_state[suffix]]
            longest.append(vocabulary.get(prefix, suffix_token_id))
            if prefix in vocabulary:
                self.shorter[vocabulary[prefix]] = suffix_token_id
        self.longest = np.array(longest)
        self._edge_index, self._fallback_array = pd.Index(list(self._edges)), np.array(
            self._fallback
        )

    def states(self, code_points: Iterable[int]) -> Iterator[int]:
        """Yield the state after each code point of a single word."""
        state = 0
        for code_point in code_points:
            while state and state << _CODE_POINT_BITS | code_point not in self._edges:
                state = self._fallback[state]
            state = self._edges[state << _CODE_POINT_BITS | code_point]
            yield state

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next states for a batch of words, consuming one code point per word."""
        next_states = self._edge_index.get_indexer(
            states << _CODE_POINT_BITS | code_points
        )
        unmatched = np.flatnonzero(next_states < 0)
        if len(unmatched):
            if not states[unmatched].all():
                raise KeyError("a letter is not in the vocabulary")
            next_states[unmatched] = self.advance(
                self._fallback_array[states[unmatched]], code_points[unmatched]
            )
        return next_states

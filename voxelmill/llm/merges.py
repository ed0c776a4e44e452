"""Byte-pair encoding of words by dynamic programming over their prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's text yields the same two tokens. Each prefix of a word therefore has exactly one possible last token: the
vocabulary entry that ends there and is compatible with the last token of the preceding prefix. A suffix automaton
lists the entries that end at each position, and backtracking through the last tokens gives the encoding. The running
time is linear in the word length.

Prefixes of the same word depend on each other, but words are independent, so each step is vectorised across all words
in a batch.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from voxelmill.llm.suffixes import SuffixAutomaton

# Longer words are too rare to benefit from vectorisation, and are faster to encode one character at a time.
_BATCHED_LETTERS = 96

_MAX_CACHED_CHECKS = 1 << 16
_NO_MERGE_RANK = 1 << 62


class MergeTable:
    """A BPE vocabulary and its merge rules, ordered by rank."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        self._size = max(vocabulary.values()) + 1
        self._made_by: list[tuple[int, int, int]] = [(-1, -1, -1)] * self._size
        self._rank: dict[int, int] = {}
        reachable = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        merge_inputs = set()
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # If a merge's inputs can never be adjacent, its output token is unreachable.
            if (
                first in reachable
                and second in reachable
                and self.compatible(left, right)
            ):
                if token in merge_inputs:
                    raise ValueError(
                        f"the token {first + second!r} is merged further before it is made"
                    )
                reachable[first + second] = token
                self._made_by[token] = rank, left, right
                self._rank[left * self._size + right] = rank
            merge_inputs.update((left, right))
        self._automaton = SuffixAutomaton(reachable)
        self._length = np.zeros(self._size, np.int64)
        self._length[list(reachable.values())] = list(map(len, reachable))
        self._made_at, self._left_part, self._right_part = np.array(
            self._made_by
        ).T.copy()
        # Looking up a pair with no merge rule returns index -1, which selects the trailing sentinel rank.
        self._pairs, self._pair_ranks = pd.Index(list(self._rank)), np.array(
            [*self._rank.values(), _NO_MERGE_RANK]
        )

    def compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = _NO_MERGE_RANK
        while self._rank.get(left * self._size + right, rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._made_by[left]
            right_rank, right_prefix, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one across the boundary takes priority.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids. All of its characters must be in the vocabulary."""
        last_tokens = self._last_tokens(list(map(ord, word)))
        return [last_tokens[end] for end in self._token_ends(last_tokens)][::-1]

    def encode_all(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` and return the flattened token ids and their per-word offsets."""
        last_tokens = np.empty(len(code_points), np.int32)
        is_token_end = np.zeros(len(code_points), bool)
        starts, stops = offsets[:-1], offsets[1:]
        is_long = stops - starts > _BATCHED_LETTERS
        for start, stop in zip(starts[is_long], stops[is_long]):
            last_tokens[start:stop] = word_last_tokens = self._last_tokens(
                code_points[start:stop].tolist()
            )
            is_token_end[start:stop][self._token_ends(word_last_tokens)] = True
        is_batched = ~is_long & (stops > starts)
        starts = starts[is_batched]
        ends = stops[is_batched] - 1
        self._fill_last_tokens(last_tokens, code_points, starts, ends)
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._length[last_tokens[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        end_positions = np.flatnonzero(is_token_end)
        return last_tokens[end_positions], np.searchsorted(end_positions, offsets)

    def _last_tokens(self, code_points: list[int]) -> list[int]:
        """Return the last token of each prefix of a word."""
        last_tokens = []
        length = self._length.item
        automaton = self._automaton
        compatible = lru_cache(_MAX_CACHED_CHECKS)(self.compatible)
        for end, token in enumerate(
            map(automaton.longest.item, automaton.states(code_points))
        ):
            while length(token) <= end and not compatible(
                last_tokens[end - length(token)], token
            ):
                token = automaton.shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _token_ends(self, last_tokens: list[int]) -> list[int]:
        """Backtrack through ``last_tokens`` and return the word's token end positions in reverse order."""
        ends, end = [], len(last_tokens) - 1
        while end >= 0:
            ends.append(end)
            end -= self._length.item(last_tokens[end])
        return ends

    def _fill_last_tokens(
        self,
        last_tokens: np.ndarray,
        code_points: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Vectorised, in-place ``_last_tokens`` for the words spanning ``positions`` to ``ends`` (inclusive)."""
        states = np.zeros(len(positions), np.int64)
        prefix_len = 1
        while len(positions):
            states = self._automaton.advance(states, code_points[positions])
            pending = positions
            tokens = self._automaton.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                non_initial = np.flatnonzero(self._length[tokens] < prefix_len)
                pending = pending[non_initial]
                tokens = tokens[non_initial]
                incompatible = self._clashing(
                    last_tokens[pending - self._length[tokens]].astype(np.int64), tokens
                )
                pending = pending[incompatible]
                tokens = self._automaton.shorter[tokens[incompatible]]
            active = np.flatnonzero(positions < ends)
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            prefix_len = prefix_len + 1

    def _clashing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the token pairs that are not ``compatible``."""
        incompatible = np.zeros(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = _NO_MERGE_RANK
        while len(pair_indices):
            incompatible[pair_indices] = has_conflict = (
                self._pair_ranks[self._pairs.get_indexer(left * self._size + right)]
                < rank_limit
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            pending = np.flatnonzero(~has_conflict & (undo_left | (right_rank >= 0)))
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[pending]
            left = np.where(undo_left, self._right_part[left], left)[pending]
            right = np.where(undo_left, right, self._left_part[right])[pending]
            pair_indices = pair_indices[pending]
        return incompatible

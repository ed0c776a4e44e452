"""Split texts at boundaries that no token spans, so the pieces can be deduplicated and encoded independently.

A *safe boundary* comes just before a separator: either whitespace that follows a non-whitespace character, or a
punctuation mark that follows an ASCII letter.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from voxelmill.llm.batches import to_binary_array, flatten_bytes, release_memory

_WHITE_SPACE = frozenset(filter(str.isspace, map(chr, range(0x10000))))

_MEMO_BYTES = 12 << 20

_Value = TypeVar("_Value")


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded texts: text ``i`` consists of the ``distinct`` pieces at ``order[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


def split_pieces(texts: pa.Array, separators: str) -> Pieces:
    """Split ``texts`` at every safe boundary before one of the ASCII ``separators``."""
    data, text_offsets = flatten_bytes(texts)
    separator_offsets = np.flatnonzero(_char_mask(separators, data))
    padded = np.pad(data, (2, 0))
    second_prev_byte = padded[separator_offsets]
    prev_byte = padded[separator_offsets + 1]
    is_whitespace_start = (
        _char_mask(string.whitespace, data[separator_offsets])
        & ~_build_whitespace_suffix_table()[second_prev_byte, prev_byte]
    )
    is_piece_start = np.zeros(len(data) + 1, bool)
    is_piece_start[separator_offsets] = is_whitespace_start | _char_mask(
        string.ascii_letters, prev_byte
    )
    is_piece_start[text_offsets] = True
    piece_offsets = np.flatnonzero(is_piece_start)
    encoded = to_binary_array(data, piece_offsets).dictionary_encode()
    return Pieces(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


def safe_separators(tokenizer: tokenizers.Tokenizer) -> str:
    """Return which of space, line feed, comma and full stop the tokenizer never merges with the preceding text."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or _WHITE_SPACE & set(token.content) for token in added_tokens
    ):
        return ""

    def is_safe_boundary(prev_char: str, separator: str) -> bool:
        text = f"{prev_char}{separator}a"
        normalised = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        _, (_, first_word_end) = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)[0]
        return first_word_end == 1 and not any(
            separator in token.content for token in added_tokens
        )

    spaces = [
        space
        for space in " \n"
        if all(is_safe_boundary(prev_char, space) for prev_char in "a1.'")
    ]
    return "".join(spaces + [mark for mark in ",." if is_safe_boundary("a", mark)])


class PieceCache:
    """Arrow-backed cache of the result of ``work`` for each piece. It is cleared when it exceeds its memory limit."""

    def __init__(self):
        self._known = pa.array([], pa.string())
        self._results = []

    def __call__(
        self, distinct_pieces: pa.Array, work: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if sum(array.nbytes for array in (self._known, *self._results)) > _MEMO_BYTES:
            self._known, self._results = self._known[:0], []
        # Build the hash table from the batch, since it is the smaller side.
        batch_indices = (
            pc.index_in(self._known, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        results = pa.concat_arrays([*self._results, work(new_pieces)])
        self._known, self._results = pa.concat_arrays([self._known, new_pieces]), [
            results
        ]
        return results.take(cache_indices)


def cache_per_worker(
    spark: SparkSession, make: Callable[[], _Value]
) -> Callable[[], _Value]:
    """Wrap ``make`` so that each Python worker calls it once per job instead of once per task.

    A worker reuses its copy of a broadcast variable across a job's tasks, so a broadcast list can cache the result.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> _Value:
        if not cache.value:
            cache.value.append(make())
            release_memory()
        return cache.value[0]

    return get_or_create


def _char_mask(characters: str, data: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode())).take(data)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table that flags the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, _WHITE_SPACE):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table

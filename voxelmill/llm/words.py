"""Vectorised word tokenisation and hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voxelmill.llm.batches import counts_to_offsets, flatten_bytes, counts_to_indices

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Lowercased words from a batch of texts, stored as UTF-8 byte spans."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on whitespace."""
        return cls._split(texts, string.whitespace, r"[^\P{Z} ]")

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenise into runs of Unicode letters, marks and digits."""
        separators = "".join(
            character for character in map(chr, range(128)) if not character.isalnum()
        )
        return cls._split(texts, separators, r"[^\pL\pM\pN\x00-\x7f]")

    @classmethod
    def _split(
        cls, texts: pa.Array, ascii_separators: str, separator_pattern: str
    ) -> "Words":
        lowered = pc.utf8_lower(
            pc.replace_substring_regex(texts, separator_pattern, " ")
        )
        data, offsets = flatten_bytes(lowered)
        data = np.insert(data, offsets[1:], ord(" "))
        is_word_byte = ~np.isin(np.arange(256), list(ascii_separators.encode()))
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            data,
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def stems(self, indices: np.ndarray, length: int) -> "Words":
        """Return the first ``length`` bytes of the words at ``indices``, as the words of a single text."""
        return Words(
            self.data,
            self.starts[indices],
            np.minimum(self.lengths[indices], length),
            np.array([len(indices)]),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        n_chunks = (self.lengths + 7) // 8
        word, chunk = counts_to_indices(n_chunks)
        values = (
            uint64_view[self.starts[word] + 8 * chunk]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word] - 8 * chunk, 8)]
        )
        return np.add.reduceat(
            mix64(values + (chunk + 1).astype(np.uint64) * HASH_INCREMENT),
            counts_to_offsets(n_chunks)[:-1],
        )

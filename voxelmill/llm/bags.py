"""Bags (multisets) of word shingles, with BagMinHash signatures and exact overlap counts.

BagMinHash (Ertl, 2018) assigns a rate-1 Poisson process to each shingle and each level 1, 2, 3... of its count, seeded
by both. Each point maps to one signature slot, and each slot keeps the earliest point among the levels present in
the bag. The probability that two bags match in a slot is then exactly their weighted Jaccard similarity.

Levels are expanded lazily. A single process represents a range of levels with their combined rate, and is
split in half only when its next point is early enough to affect the signature.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from voxelmill.llm.batches import counts_to_offsets, counts_to_indices
from voxelmill.llm.words import HASH_INCREMENT, Words, mix64

_SHINGLE_BITS = 48
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Bags:
    """The distinct ``shingles`` of up to 65,536 texts and their ``counts``, sorted by text index (``owners``)."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Bags":
        """Build bags of ``width``-word shingles. A shorter or empty text produces a single shingle."""
        words = Words.between_spaces(texts)
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            windows *= HASH_INCREMENT
            windows += padded[offset : offset + len(windows)]
        sizes = np.maximum(words.per_text - width + 1, 1)
        bag_ids, positions = counts_to_indices(sizes)
        hashes = mix64(
            windows[counts_to_offsets(words.per_text + width)[bag_ids] + positions]
        ) >> (64 - _SHINGLE_BITS)
        keys, counts = np.unique(
            bag_ids.astype(np.uint64) << _SHINGLE_BITS | hashes, return_counts=True
        )
        return cls(
            (keys >> _SHINGLE_BITS).astype(np.int64),
            keys & (2**_SHINGLE_BITS - 1),
            counts,
            sizes,
        )

    def elements(self) -> np.ndarray:
        """Return one hash per shingle occurrence, ordered by bag, so that set overlap equals multiset overlap."""
        shingle_idx, occurrence = counts_to_indices(self.counts)
        return (
            self.shingles[shingle_idx] + occurrence.astype(np.uint64) * HASH_INCREMENT
        )

    def signatures(self, num_slots: int) -> np.ndarray:
        """Compute a BagMinHash signature of ``num_slots`` values for each bag, one per row."""
        min_times = np.full((len(self.sizes), num_slots), np.inf)
        # By this horizon, 95% of bags have every slot filled, so later points cannot change them. Retry the rest.
        horizons = num_slots * (np.log(num_slots) + 3) / self.sizes
        while (unfilled := np.isinf(min_times).any(axis=1)).any():
            mask = unfilled[self.owners]
            processes = _init_dyadic_processes(
                self.owners[mask], self.shingles[mask], self.counts[mask]
            )
            _record_points(
                _split_to_single_levels(processes, horizons), horizons, min_times
            )
            horizons = horizons * 2
        # Drop the low bits, since logarithm results may differ slightly between processors.
        return min_times.view(np.uint64) >> 16


def pairwise_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the ``Bags.elements`` shared by each pair of distinct bags."""
    order = np.argsort(elements)
    bag_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    doc_freqs = np.diff(
        np.flatnonzero(np.concatenate([[True], np.diff(elements[order]) != 0, [True]]))
    )
    bag_ids = bag_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = max(_MATRIX_CELLS // len(sizes), 1)
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), chunk_size):
        columns, _ = counts_to_indices(doc_freqs[start : start + chunk_size])
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[bag_ids[offsets[start] : offsets[start] + len(columns)], columns] = 1
        overlaps += incidence @ incidence.T
    return overlaps


class _Processes(NamedTuple):
    """Poisson processes covering ``width`` levels each, of which the first ``reach`` are present in bag ``owner``."""

    owner: np.ndarray
    width: np.ndarray
    reach: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _exponential_wait_time(state: np.ndarray) -> np.ndarray:
    """Sample a rate-1 exponential waiting time from the upper 44 bits of the RNG state."""
    return -np.log(((state >> 20).view(np.int64) + 0.5) * 2.0**-44)


def _init_dyadic_processes(
    bag_ids: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> _Processes:
    """Create a top-level process for each dyadic level range (1, 2, 3-4, 5-8...) up to each shingle's count."""
    shingle_idx, exponent = counts_to_indices(np.frexp(counts - 1)[1] + 1)
    offset = (1 << exponent) >> 1
    width = np.maximum(offset, 1)
    state = mix64(
        shingles[shingle_idx] + (exponent + 1).astype(np.uint64) * HASH_INCREMENT
    )
    return _Processes(
        bag_ids[shingle_idx],
        width,
        counts[shingle_idx] - offset,
        state,
        _exponential_wait_time(state) / width,
    )


def _split_to_single_levels(processes: _Processes, horizons: np.ndarray) -> _Processes:
    """Split processes into single levels, pruning those past the time horizon or above the shingle's count."""
    leaves = []
    while len(processes.owner):
        processes = processes.where(
            (processes.reach > 0) & (processes.time <= horizons[processes.owner])
        )
        leaves.append(processes.where(processes.width == 1))
        owner, width, reach, state, time = processes.where(processes.width > 1)
        # Assign the pending point to either half with equal probability. The other half has had no point so far,
        # so its waiting time starts now.
        half = width // 2
        is_upper = (state & 1).view(np.int64)
        new_state = mix64(~state)
        child = _Processes(
            owner, half, reach - half * is_upper, mix64(state + HASH_INCREMENT), time
        )
        sibling = _Processes(
            owner,
            half,
            reach - half * (1 - is_upper),
            new_state,
            time + _exponential_wait_time(new_state) / half,
        )
        processes = _concat_processes([child, sibling])
    return _concat_processes(leaves)


def _record_points(
    processes: _Processes, horizons: np.ndarray, min_times: np.ndarray
) -> None:
    """Run single-level processes to the horizon, updating ``min_times``. The low 20 state bits select the slot."""
    num_slots = min_times.shape[1]
    row_offset = processes.owner * num_slots
    limit = horizons[processes.owner]
    state = processes.state
    time = processes.time
    while len(row_offset):
        np.minimum.at(
            min_times.reshape(-1),
            row_offset + ((state & 0xFFFFF) * num_slots >> 20).view(np.int64),
            time,
        )
        state = mix64(state + HASH_INCREMENT)
        time = time + _exponential_wait_time(state)
        active = np.flatnonzero(time <= limit)
        row_offset = row_offset[active]
        limit = limit[active]
        state = state[active]
        time = time[active]

"""Helpers for converting text and row groups between Spark's Arrow batches and NumPy."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 128


def sanitize_text(text: Column) -> Column:
    """Prepare a text column for Arrow by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def balanced_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices of roughly equal total size, each at most ``limit`` plus one item."""
    if not len(sizes):
        return []
    ends = np.cumsum(sizes, dtype=np.int64)
    targets = np.linspace(0, ends[-1], int(ends[-1] // limit) + 2)[1:-1]
    split_points = np.unique([0, *np.searchsorted(ends, targets, "right"), len(sizes)])
    return [slice(start, stop) for start, stop in pairwise(split_points.tolist())]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches roughly evenly by the byte size of ``column``, since Spark sizes them by row count."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        yield from (batch[row_slice] for row_slice in balanced_slices(sizes, limit))
        release_memory()


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one per value of the integer column ``key``. The caller must limit group sizes."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        ):
            if pending and keys[start] != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            current_key = keys[start]
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused, so the Arrow and NumPy allocators would otherwise each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets delimiting its values."""
    _, offset_buffer, data = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between consecutive ``offsets``, or from matrix rows."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to the offsets delimiting them."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of consecutive groups, return each item's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]

"""Block-wise slab processing to limit memory use, since each double-precision copy is four times the slab's size."""

from collections.abc import Iterator

_BLOCK_VALUES = 1 << 18


def iter_block_slices(n_rows: int, width: int, min_rows: int = 1) -> Iterator[slice]:
    """Split ``n_rows`` rows of ``width`` values into small slices, with a step of at least ``min_rows``.

    Empty input yields one empty block.
    """
    block_size = max(_BLOCK_VALUES // max(width, 1), min_rows, 1)
    return (
        slice(start, start + block_size)
        for start in range(0, max(n_rows, 1), block_size)
    )

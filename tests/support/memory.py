"""Helpers for measuring a function's Python and NumPy memory allocations."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(function: Callable, *args, **kwargs) -> tuple[object, int]:
    """Call the function and return its result and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return function(*args, **kwargs), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

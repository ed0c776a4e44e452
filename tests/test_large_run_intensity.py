"""Tests that intensity metrics for a long run on a large grid are exact and use less memory than the slab."""

import numpy as np
import pytest

from tests.support.memory import measure_peak_memory
from voxelmill.operators import intensity


@pytest.fixture(scope="module")
def slab() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    series = rng.integers(0, 4096, (1500, 5000), np.int16)
    series[:200] = 0
    return series, rng.random(5000) < 0.8


def test_masked_histogram_does_not_copy_slab(slab):
    series, brain_mask = slab
    histogram, peak_bytes = measure_peak_memory(
        intensity.masked_histogram, series, brain_mask
    )
    levels, counts = np.unique(series[:, brain_mask], return_counts=True)
    assert np.array_equal(histogram["levels"], levels[1:]) and np.array_equal(
        histogram["counts"], counts[1:]
    )
    assert peak_bytes < series.nbytes / 2


@pytest.mark.parametrize("against", ["previous", "middle"])
def test_measure_changes_does_not_copy_slab(slab, against):
    series, brain_mask = slab
    result, peak_bytes = measure_peak_memory(
        intensity.measure_changes, series, brain_mask, None, against=against
    )
    values = series[:, brain_mask].astype(np.int64)
    changes = np.diff(values, axis=0) if against == "previous" else values - values[750]
    assert np.array_equal(result["squares"], np.square(changes).sum(axis=1))
    assert peak_bytes < series.nbytes / 2

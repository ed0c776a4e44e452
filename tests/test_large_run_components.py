"""Tests that a long run on a large grid is factorised and projected without a float64 copy of its slab."""

import numpy as np
import pytest

from tests.support.memory import measure_peak_memory
from voxelmill.operators import components


@pytest.fixture(scope="module")
def slab() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the series, its mask and the centred in-mask values. The drift rate varies across the slab."""
    rng = np.random.default_rng(0)
    drift = np.outer(np.arange(400), np.linspace(0, 2, 16384))
    series = (drift + rng.integers(0, 50, drift.shape)).astype(np.int16)
    mask = rng.random(16384) < 0.9
    return series, mask, series[:, mask] - series[:, mask].mean(axis=0)


def test_large_slab_factor_preserves_gram_matrix(slab):
    series, mask, centred = slab
    result, peak_bytes = measure_peak_memory(components._factor_slab, series, mask)
    common_course = centred.mean(axis=1)
    residuals = centred - common_course[:, None]
    assert result["n"] == mask.sum() and result["factor"].shape == (400, 400)
    assert np.allclose(result["common_course"], common_course, rtol=0, atol=1e-10)
    gram = residuals @ residuals.T
    assert np.allclose(
        result["factor"].T @ result["factor"], gram, rtol=0, atol=1e-12 * gram.max()
    )
    assert peak_bytes < centred.nbytes / 2


def test_large_slab_projection_preserves_voxel_order(slab):
    series, mask, centred = slab
    common_course = centred.mean(axis=1)
    time_courses = np.linalg.qr(np.random.default_rng(1).normal(size=(400, 3)))[0].T
    result, peak_bytes = measure_peak_memory(
        components._project_slab, series, mask, common_course, time_courses
    )
    assert np.allclose(
        result["maps"],
        time_courses @ (centred - common_course[:, None]),
        rtol=0,
        atol=1e-9,
    )
    assert peak_bytes < centred.nbytes / 2

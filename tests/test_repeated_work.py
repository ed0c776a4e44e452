"""Tests that expensive intermediate results are computed once and that reusing them does not change the output."""

import numpy as np
import pytest

from tests.support.awkward_study import head
from voxelmill.functions import resampling, rigid
from voxelmill.plans.stored_images import image_store_analyses


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a module's function and return a list that collects the positional arguments of each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_fine_pose_search_reuses_sample_from_coarse_pose_evaluation(monkeypatch):
    target = head((6, 8, 7)).astype(np.float32)
    calls = record_calls(monkeypatch, rigid, "interpolate")
    assert rigid.estimate_poses(target[None], target, 3.0)["converged"].all()
    assert sum(images.shape[1:] == target.shape for images, _ in calls) == 4


def test_poses_match_with_and_without_cached_products(monkeypatch):
    target = head((8, 10, 9)).astype(np.float32)
    images = np.array(
        [head(target.shape, shift=(offset, -0.3, 0.2)) for offset in (0.1, 0.6)],
        np.float32,
    )
    poses_with_cache = rigid.estimate_poses(images, target, 3.0)["poses"]
    monkeypatch.setattr(rigid, "_MAX_PRODUCTS", 0)
    assert poses_with_cache.any(axis=1).all()
    np.testing.assert_allclose(
        rigid.estimate_poses(images, target, 3.0)["poses"], poses_with_cache, atol=1e-7
    )


def test_warp_caches_grid_coordinates(monkeypatch):
    image = np.arange(30.0).reshape(1, 2, 3, 5)
    calls = record_calls(monkeypatch, np, "indices")
    for _ in range(3):
        np.testing.assert_array_equal(
            resampling.warp(image, np.eye(4), (2, 3, 5)), image
        )
    assert len(calls) <= 1


@pytest.mark.parametrize("shape", [(4, 5, 3), (2, 1, 3)])
def test_gradients_match_numpy(shape):
    image = np.random.default_rng(0).random(shape, np.float32)
    expected = [
        np.gradient(image, axis=axis) if shape[axis] > 1 else 0 * image
        for axis in (2, 1, 0)
    ]
    np.testing.assert_array_equal(
        resampling.gradients(image), np.reshape(expected, (3, -1)), strict=True
    )

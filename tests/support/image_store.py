"""Helpers for generating random volumes and checking the contents of an image store."""

import numpy as np

from voxelmill.plans.image_store import ImageStore


def random_volumes(seed: int, n_volumes: int, nz: int = 4) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 4096, (n_volumes, nz, 3, 5))


def index_by_volume(rows: list[dict]) -> dict[tuple, dict]:
    return {(row["session_id"], row["run"], row["t"]): row for row in rows}


def assert_stored_rows_equal(store: ImageStore, expected: list[dict]) -> None:
    actual = store.volumes().toArrow().to_pylist()
    assert index_by_volume(actual) == index_by_volume(expected) and len(actual) == len(
        index_by_volume(expected)
    )

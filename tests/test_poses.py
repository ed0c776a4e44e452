"""Tests for pose RMS displacement against hand-computed values and transformed points within a sphere."""

from math import pi, sin, sqrt

import numpy as np
import pytest

from tests.support.awkward_study import head, volume_rows
from tests.support.tables import as_pandas, write_study
from voxelmill.plans.images import realign_volumes
from voxelmill.plans.outliers import pose_rms_outliers
from voxelmill.protocol import MOTION_PARAMETERS
from voxelmill.sinks.store import Store


def make_pose_rows(run: str, *overrides: dict) -> list[dict]:
    zero_pose = dict.fromkeys(MOTION_PARAMETERS, 0.0)
    return [
        {"session_id": 1, "run": run, "t": t} | zero_pose | override
        for t, override in enumerate(overrides)
    ]


def moved(points: np.ndarray, pose: np.ndarray) -> np.ndarray:
    angle = np.linalg.norm(pose[:3])
    axis = pose[:3] / angle
    projection = np.outer(points @ axis, axis)
    return (
        projection
        + (points - projection) * np.cos(angle)
        + np.cross(axis, points) * np.sin(angle)
        + pose[3:]
    )


def test_rms_for_pure_translation_and_pure_rotation(spark, tmp_path):
    rows = make_pose_rows("Rest", *[{}] * 5, {"tx": 3.0, "tz": 4.0}) + make_pose_rows(
        "GNG1", {}, {"ry": 0.1}, {"ry": 0.1 - 2 * pi}
    )
    rows += make_pose_rows("GNG2", {"tx": None}, {}) + make_pose_rows("GNG3", {})
    data_dir = write_study(tmp_path / "data", {"motion_params": rows + rows[:2]})
    runs = (
        as_pandas(pose_rms_outliers(spark, data_dir, tmp_path))
        .sort_values("t")
        .groupby("run")
    )
    rest_run = runs.get_group("Rest")
    rotation_rms = 2 * sin(0.05) * 80 * sqrt(2 / 5)
    assert list(rest_run.fdrms) == list(rest_run.abs_rms) == [0] * 5 + [5] and list(
        rest_run.t[rest_run.is_outlier]
    ) == [5]
    assert list(runs.get_group("GNG1").fdrms) == pytest.approx([0, rotation_rms, 0])
    assert list(runs.get_group("GNG1").abs_rms) == pytest.approx([rotation_rms, 0, 0])
    assert runs.get_group("GNG2")[
        ["fdrms", "abs_rms", "cutoff"]
    ].isna().to_numpy().tolist() == [[0, 1, 1], [1, 0, 1]]
    (rms_path,) = tmp_path.glob("pose_rms/text/*/1/rest/Rest_rel.rms")
    assert list(np.loadtxt(rms_path)) == [0, 0, 0, 0, 5]
    assert Store(spark, tmp_path / "pose_rms").read("flagged").where(
        "run = 'Rest'"
    ).first().volumes == [5]


def test_rms_between_random_poses_matches_sampled_sphere(spark, tmp_path):
    poses = np.random.default_rng(0).normal(0, [1, 1, 1, 20, 20, 20], (2, 6))
    rows = make_pose_rows(
        "Rest", *(dict(zip(MOTION_PARAMETERS, pose)) for pose in poses)
    )
    _, actual = sorted(
        pose_rms_outliers(
            spark, write_study(tmp_path, {"motion_params": rows}), radius_mm=50
        ).collect()
    )
    points = np.mgrid[-50:51, -50:51, -50:51].reshape(3, -1).T
    sphere_points = points[np.linalg.norm(points, axis=1) <= 50]
    squared_distances = np.square(
        moved(sphere_points, poses[0]) - moved(sphere_points, poses[1])
    ).sum(axis=1)
    assert actual.fdrms == pytest.approx(sqrt(squared_distances.mean()), rel=1e-3)

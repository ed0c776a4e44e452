"""Tests for motion series against hand-computed values, principal components and motion job output files."""

import numpy as np
import pytest

from tests.support import brute_force
from voxelmill.operators import motion as operators
from voxelmill.plans import motion
from voxelmill.plans.outliers import fd_outliers

SCHEMA = "session_id int, run string, t int, " + ", ".join(
    f"{p} double" for p in brute_force.MOTION_PARAMETERS
)


def test_displacements_match_hand_computed_values(spark):
    poses = [
        (0, 0, 0, 0, 0, 0),
        (0.01, 0, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, -1),
        (0, 0, 0, 0, 0, 2),
    ]
    motion_df = spark.createDataFrame(
        [(1, "Rest", t, *map(float, pose)) for t, pose in enumerate(poses)], SCHEMA
    )
    runs_df = operators.by_run(motion_df)
    displacement_df = (
        operators.displacement(runs_df)
        .join(operators.framewise_displacement(runs_df), "t")
        .orderBy("t")
    )
    assert displacement_df.select(
        "abs_disp", "rel_disp", "fd", "is_outlier"
    ).collect() == [
        (0, None, 0, False),
        (1.5, 1.5, 1.5, False),
        (1, 0.5, 2.5, False),
        (2, 1, 3, True),
    ]


def test_framewise_displacement_is_null_after_missing_volume(spark):
    motion_df = spark.createDataFrame(
        [(1, "Rest", t, *[float(t)] * 6) for t in (0, 2, 3)], SCHEMA
    )
    displacement_df = operators.framewise_displacement(operators.by_run(motion_df))
    assert [row.fd for row in displacement_df.orderBy("t").collect()] == [0, None, 153]

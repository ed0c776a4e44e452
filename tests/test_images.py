"""Tests for slabs and for the images and matrices written by the imaging jobs."""

import numpy as np
import pytest
from tests.support.tables import setting
from voxelmill.operators import outliers as operators
from voxelmill.operators import slabs
from voxelmill.plans import images, outliers


def assert_images_equal(
    stored_df, expected, image_col="series", key_cols=("session_id", "run")
):
    volumes = slabs.to_volumes(stored_df, image_col, key_cols).collect()
    assert len(volumes) == sum(map(len, expected.values()))
    for row in volumes:
        assert np.allclose(row.vox, expected[row[:2]][row.t].ravel(), rtol=1e-6)


def test_intensity_spike_flags_current_and_next_volume(spark):
    steps = np.abs(np.diff([3.0, 1, 2, 696, 1])).tolist()
    runs_df = spark.createDataFrame(
        [(1, "Rest", 5, steps)], ["session_id", "run", "n_volumes", "steps"]
    )
    flags_df = (
        operators.flag_steps(runs_df, "change", threshold=100)
        .where("is_outlier")
        .selectExpr("*", "'fd' AS source")
    )
    matrix = (
        operators.spike_matrix(operators.run_outliers(runs_df, flags_df))
        .orderBy("t")
        .collect()
    )
    assert [row.matrix_line for row in matrix] == [
        "0\t0",
        "0\t0",
        "0\t0",
        "1\t0",
        "0\t1",
    ]
    assert {row.percent_outliers for row in matrix} == {40}

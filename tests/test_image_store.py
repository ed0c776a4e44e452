"""Tests for the image store, which is lossless, overwrites whole runs and serves analyses without shuffling images."""

import re

import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.awkward_study import volume_rows
from tests.support.tables import setting, write_study
from voxelmill.operators.slabs import SLAB_VOXELS_SETTING
from voxelmill.plans.models import first_level_glm
from voxelmill.plans.stored_images import (
    analyse_stored_images,
    image_store_analyses,
    load_image_store,
)

RUN = brute_force.RUN_KEY


def test_missing_store_raises_and_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_study(tmp_path / "data", {})
    with pytest.raises(FileNotFoundError):
        analyse_stored_images(spark, data_dir, tmp_path)
    assert image_store_analyses(spark, data_dir, tmp_path).isEmpty()

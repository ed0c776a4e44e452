"""Tests for the model jobs against per-voxel reference fits."""

import numpy as np
import pandas as pd

from tests.support import brute_force
from tests.support.tables import assert_same_rows
from voxelmill.operators import clusters


def test_irregular_and_tied_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            1,
            "GNG",
            contrast_no,
            int(x),
            int(y),
            int(z),
            float(x),
            float(rng.choice([2.3, 3, 4])),
        )
        for contrast_no, density in enumerate((0.03, 0.15, 0.6), 1)
        for x, y, z in np.argwhere(rng.random((30, 12, 9)) < density)
    ]
    maps = pd.DataFrame(rows, columns=[*brute_force.MAP_VOXEL_KEY, "cope", "tstat"])
    actual_df = clusters.describe_clusters(
        clusters.label_clusters(spark.createDataFrame(maps))
    )
    assert_same_rows(actual_df, brute_force.find_clusters(maps))

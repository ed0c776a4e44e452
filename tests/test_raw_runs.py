"""Tests for masks derived from a run's own image, and the pipeline from unaligned images to outlier regressors."""

import re

import numpy as np
import pytest
from tests.support.awkward_study import head, volume_rows
from tests.support.plans import capture_write_plans, count_column_scans
from tests.support.tables import as_pandas, setting, write_study
from voxelmill.operators.slabs import SLAB_VOXELS_SETTING, to_volumes
from voxelmill.plans.images import despike_about_trend, skull_strip_runs
from voxelmill.plans.raw_runs import (
    preprocess_raw_runs,
    preprocess_restless_runs,
    scanner_noise_beyond_margin,
)
from voxelmill.sinks.store import Store

SHAPE = (12, 16, 14)
IMAGE_SHUFFLE = r"partial_collect_set\(struct\([^)]*\b(?:vox|piece)#"


def test_skull_strip_fills_holes_and_keeps_first_component_on_tie(spark, tmp_path):
    image = np.zeros((5, 5, 9))
    image[1:4, 1:4, 1:4] = image[1:4, 1:4, 5:8] = 100
    image[2, 2, 2] = image[2, 2, 6] = 0
    data_dir = write_study(
        tmp_path, {"bold_volumes": volume_rows(1, "Rest", np.array([0 * image, image]))}
    )
    brain_df = skull_strip_runs(spark, data_dir).where("is_brain").select("x", "y", "z")
    assert set(brain_df.collect()) == {
        (x + 1, y + 1, z + 1) for x, y, z in np.ndindex(3, 3, 3)
    }


def test_preprocessing_flags_artifacts_reports_invalid_runs_and_skips_completed_tasks(
    spark, tmp_path, monkeypatch
):
    shifts = [(0, 0, 0)] * 20 + [(1.6, -1.2, 0.4)] * 10
    series = np.array(
        [head(SHAPE, shift, 0.7) for shift in shifts]
    ) + np.random.default_rng(0).normal(12, 2, (30, *SHAPE))
    series[8, 2] += 150
    rows = (
        volume_rows(1, "GNG1", series)
        + volume_rows(1, "GNG2", 0 * series[:2])
        + volume_rows(1, "Rest", series[:3])
    )
    rows[-1]["vox"].pop()
    data_dir = write_study(tmp_path / "data", {"raw_volumes": rows + rows[:4]})
    store = Store(spark, tmp_path / "raw_prepared")
    with setting(spark, SLAB_VOXELS_SETTING, 1000), capture_write_plans(
        monkeypatch
    ) as plans:
        volumes = as_pandas(preprocess_raw_runs(spark, data_dir, tmp_path)).sort_values(
            ["run", "t"]
        )
    shuffle_counts = {
        table: len(re.findall(IMAGE_SHUFFLE, plan)) for table, plan in plans.items()
    }
    assert {table: count for table, count in shuffle_counts.items() if count} == {
        "noise": 1,
        "realigned": 1,
        "images": 1,
    }
    assert len(volumes) == 35 and list(volumes.t[volumes.by_noise]) == [8]
    assert {20} <= set(volumes.t[volumes.by_fd]) <= {20, 21}
    flagged = volumes[volumes.by_fd | volumes.by_dvars | volumes.by_noise]
    assert (
        list(flagged.spike_no)
        == list(volumes.spike_no.dropna())
        == list(range(1, len(flagged) + 1))
    )
    assert dict(store.read("runs").select("run", "status").collect()) == {
        "GNG1": "ok",
        "GNG2": "blank",
        "Rest": "wrong_size",
    }
    (regressors_path,) = (tmp_path / "raw_prepared").glob(
        "text/*/1/gng/GNG1_outlier_regressors.txt"
    )
    assert list(np.loadtxt(regressors_path).argmax(axis=0)) == list(flagged.t)

    with capture_write_plans(monkeypatch) as plans:
        preprocess_raw_runs(spark, data_dir, tmp_path)
    assert not any(count_column_scans(plan, "vox") for plan in plans.values())

    write_study(data_dir, {"raw_volumes": volume_rows(1, "WMFaces2", series[:1])})
    assert preprocess_raw_runs(spark, data_dir, tmp_path).count() == 36
    assert spark.read.parquet(f"{store.path}/runs/batch=2").select(
        "run", "status"
    ).collect() == [("WMFaces2", "ok")]


def test_mask_margin_excludes_head_motion_from_noise_detection(spark, tmp_path):
    series = np.array([head(SHAPE, (0, 1.5 * (t == 20), 0), 0.6) for t in range(30)])
    series += np.random.default_rng(0).normal(12, 2, series.shape)
    series[8, 2] += 150
    data_dir = write_study(tmp_path, {"raw_volumes": volume_rows(1, "Rest", series)})

    def get_outlier_indices(**radii):
        return [
            row.t
            for row in scanner_noise_beyond_margin(spark, data_dir, **radii)
            .where("is_outlier")
            .collect()
        ]

    assert 20 in get_outlier_indices(
        erosion_mm=0, margin_mm=0
    ) and get_outlier_indices() == [8]

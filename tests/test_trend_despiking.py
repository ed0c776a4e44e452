"""Tests for trend-based despiking: the fit is optimal, spikes are clipped, and drift is preserved."""

import numpy as np
import pytest
from tests.support.awkward_study import volume_rows
from tests.support.tables import write_study
from voxelmill.operators.slabs import to_volumes
from voxelmill.plans.images import despike_about_trend, despike_voxels
from voxelmill.sinks.store import Store


def make_edge_case_series(n: int) -> np.ndarray:
    """Generate Gaussian noise, heavy-tailed noise, and series with many ties, whose optimal fits are not unique."""
    rng, t = np.random.default_rng(n), np.arange(n)
    noise_series = [
        *rng.normal(500, 9, (20, n)),
        *rng.standard_cauchy((20, n)).clip(-2000, 2000),
        *rng.random((60, n)) ** 2,
    ]
    return np.rint(
        np.column_stack(
            [
                *noise_series,
                0 * t,
                0 * t + 4095,
                t,
                t % 2,
                4095 * (t == 3),
                4095 * (t >= n // 2),
            ]
        )
    )


def test_clips_spike_masked_by_drift_and_leaves_short_runs_unchanged(spark, tmp_path):
    baseline = np.rint(500 + 4 * np.arange(60) + np.tile([-2, 1, 2, -1], 15))
    series = np.repeat(
        (baseline + 60 * (np.arange(60) == 20))[:, None, None, None], 2, axis=3
    )
    masks = [
        {"session_id": 1, "run": run, "roi": "brain", "weights": [1.0, 0.0]}
        for run in ("Rest", "GNG1")
    ]
    rows = (
        volume_rows(1, "Rest", series)
        + volume_rows(1, "GNG1", series[10:24])
        + volume_rows(1, "GNG2", series)
    )
    data_dir = write_study(
        tmp_path / "data", {"bold_volumes": rows, "run_masks": masks}
    )
    assert despike_voxels(spark, data_dir).where("run = 'Rest'").first().n_spikes == 0
    assert despike_about_trend(spark, data_dir, tmp_path).select(
        "run", "n_spikes"
    ).collect() == [("Rest", 1)]

    store = Store(spark, tmp_path / "trend_despiked")
    statuses = dict(store.read("runs").select("run", "status").collect())
    assert statuses == {"Rest": "ok", "GNG1": "too_short", "GNG2": "no_mask"}
    volumes = to_volumes(store.read("images")).orderBy("t").collect()
    rest_run, short_run = (
        np.array([row.vox for row in volumes if row.run == run])
        for run in ("Rest", "GNG1")
    )
    assert (
        np.argwhere(rest_run != series[:, 0, 0]).tolist() == [[20, 0]]
        and 0 < rest_run[20, 0] - baseline[20] < 15
    )
    assert (short_run == series[10:24, 0, 0]).all()

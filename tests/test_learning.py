"""Tests that the outputs of the ML and estimation jobs satisfy their expected properties."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.awkward_study import volume_rows
from tests.support.tables import as_pandas, setting, write_study
from voxelmill.operators import components, slabs
from voxelmill.plans import outliers, quality
from voxelmill.sinks.store import Store
from voxelmill.sources.study import Study


def non_gaussianity(maps):
    return ((np.log(np.cosh(maps)).mean(axis=1) - 0.3746) ** 2).sum()


def area_under_curve(scores, labels):
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_mixed_sources_are_recovered_across_slabs(spark, tmp_path):
    rng = np.random.default_rng(1)
    sources = np.vstack([rng.laplace(size=(2, 1000)), rng.uniform(-2, 2, (1, 1000))])
    series = 1000 + 30 * rng.normal(size=(40, 3)) @ sources
    data_dir = write_study(
        tmp_path,
        {"bold_volumes": volume_rows(1, "Rest", series.reshape(40, 10, 10, 10))},
    )
    with setting(spark, slabs.SLAB_VOXELS_SETTING, 300):
        slabs_df = slabs.to_slabs(Study(spark, data_dir)["bold_volumes"])
        slabs_df = slabs_df.selectExpr("*", "array_repeat(true, n_voxels) AS whole")
        (result,) = components.decompose(slabs_df, "whole", n_components=3).collect()
    assert result.converged
    assert (np.abs(np.corrcoef(sources, result.maps)[:3, 3:]).max(axis=1) > 0.98).all()
    reconstructed = np.transpose(result.courses) @ result.maps + np.reshape(
        result.common_course, (-1, 1)
    )
    assert np.abs(reconstructed - (series - series.mean(axis=0))).max() < 1


def test_noise_ica_detects_injected_scanner_spikes(spark, tmp_path):
    series = np.random.default_rng(2).normal(20, 2, (3, 90, 4, 6, 6))
    brain_mask = np.zeros((4, 6, 6))
    brain_mask[1:3, 2:4, 2:4] = 1
    series[0, 17, 2] += 150
    series[0, 60, 0, ::2] += 150
    series[1, 40] += 100
    series[2, 30, :, 2:4, 2:4] += 900
    runs = ["GNG1", "GNG2", "GNG3"]
    tables = {
        "bold_volumes": [
            row
            for run, image in zip(runs, series)
            for row in volume_rows(1, run, image)
        ],
        "run_masks": [
            {"session_id": 1, "run": run, "roi": "brain", "weights": brain_mask.ravel()}
            for run in runs
        ],
    }
    volumes_df = outliers.scanner_noise_ica(spark, write_study(tmp_path, tables))
    assert volumes_df.count() == 3 * 90
    assert set(volumes_df.where("is_outlier").select("run", "t").collect()) == {
        ("GNG1", 17),
        ("GNG1", 60),
        ("GNG2", 40),
    }


def test_noise_ica_detects_spikes_across_and_within_components_but_ignores_level_shift(
    spark, tmp_path
):
    series = np.random.default_rng(3).normal(20, 2, (3, 60, 8, 6, 6))
    brain_mask = np.zeros(8 * 6 * 6)
    for z in range(7):
        series[0, 5 + 8 * z, z] += 400 - 50 * z
    series[1, [10, 40], 3] += 200
    series[2, 45:, 3] += 200
    runs = ["GNG1", "GNG2", "GNG3"]
    tables = {
        "bold_volumes": [
            row
            for run, image in zip(runs, series)
            for row in volume_rows(1, run, image)
        ],
        "run_masks": [
            {"session_id": 1, "run": run, "roi": "brain", "weights": brain_mask}
            for run in runs
        ],
    }
    spikes_df = outliers.scanner_noise_ica(
        spark, write_study(tmp_path / "data", tables), tmp_path
    ).where("is_outlier")
    assert set(spikes_df.select("run", "t").collect()) == {
        *(("GNG1", t) for t in range(5, 60, 8)),
        ("GNG2", 10),
        ("GNG2", 40),
    }
    assert (
        len(
            Store(spark, tmp_path / "noise_ica")
            .read("components")
            .where("run = 'GNG1'")
            .first()
            .courses
        )
        == 7
    )


def test_quality_classifier_ranks_failed_runs_first_for_held_out_subjects(
    spark, data_root, tmp_path
):
    scores = as_pandas(
        quality.run_quality_classifier(spark, str(data_root / "sf0.1"), tmp_path)
    )
    assert scores.fail_score.between(0, 1).all()
    labelled = scores.dropna()
    auc = area_under_curve(labelled.fail_score, labelled.was_failed.astype(bool))
    assert auc >= 0.9
    reported_metrics = (
        Store(spark, tmp_path / "run_triage")
        .read("held_out_quality")
        .where("fold IS NULL")
        .first()
    )
    assert reported_metrics.auc == pytest.approx(auc, abs=1e-3)

    rescored = as_pandas(
        quality.score_new_runs(spark, str(data_root / "sf0.01"), tmp_path)
    )
    joined = rescored.merge(scores, on=brute_force.RUN_KEY)
    assert joined.fail_score_x.corr(joined.fail_score_y) > 0.95

"""Each task uses a single Python worker, so an executor needs no more workers than it has cores."""

import re

import numpy as np
import pytest

from tests.support.awkward_study import head, volume_rows
from tests.support.plans import get_final_plan, capture_write_plans
from tests.support.tables import write_study
from voxelmill.operators import outline, stripping
from voxelmill.plans import raw_runs
from voxelmill.sinks.store import materialise
from voxelmill.sources.study import Study


def workers_per_task(plan: str) -> int:
    """Return the maximum number of MapInArrow nodes chained in a query plan without a shuffle between them."""
    max_workers, ancestors = 0, []
    for indent, node in re.findall(r"(?m)^([ :+-]*)(.+)$", plan):
        ancestors = [entry for entry in ancestors if entry[0] < len(indent)]
        stage_workers = ancestors[-1][1] if ancestors and "Exchange" not in node else 0
        ancestors.append((len(indent), stage_workers + node.startswith("MapInArrow")))
        max_workers = max(max_workers, ancestors[-1][1])
    return max_workers


def test_outlines_from_brain_masks_use_one_worker_per_task(spark):
    schema = "session_id bigint, run string, nx int, ny int, nz int, voxel_mm double, mean_value array<double>"
    means_df = spark.createDataFrame(
        [(1, "Rest", 3, 1, 1, 3.0, [0.0, 9.0, 0.0])], schema
    )
    outlines_df = outline.body_outlines(
        stripping.compute_brain_masks(means_df), erosion_mm=0, margin_mm=0
    )
    assert workers_per_task(get_final_plan(outlines_df)) == 1
    assert outlines_df.first().is_body == [False, True, False]


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory) -> str:
    images = head((6, 12, 12)) + np.random.default_rng(0).integers(0, 9, (8, 6, 12, 12))
    return write_study(
        tmp_path_factory.mktemp("raw"), {"raw_volumes": volume_rows(1, "Rest", images)}
    )


def test_brain_masks_from_raw_volumes_use_one_worker_per_task(spark, raw_dir):
    masks_df = stripping.compute_brain_masks(
        stripping.compute_mean_images_from_volumes(Study(spark, raw_dir)["raw_volumes"])
    )
    assert workers_per_task(get_final_plan(masks_df)) == 1


def test_outline_job_outputs_use_at_most_one_worker_per_task(
    spark, raw_dir, monkeypatch
):
    with capture_write_plans(monkeypatch) as plans:
        raw_runs.body_outline_margin(spark, raw_dir)
    assert max(map(workers_per_task, plans.values())) == 1


def test_scanner_noise_job_computes_margin_with_one_worker_per_task(
    spark, raw_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        raw_runs,
        "materialise",
        lambda df: plans.append(get_final_plan(df)) or materialise(df),
    )
    raw_runs.scanner_noise_beyond_margin(spark, raw_dir)
    assert max(map(workers_per_task, plans)) == 1

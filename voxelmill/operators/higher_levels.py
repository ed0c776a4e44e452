"""Combine contrast maps across a session's runs (second level) and across subjects (group level)."""

from pyspark.sql import DataFrame

from voxelmill.functions.columns import (
    derive_columns,
    literals,
    lookup,
    aliased_columns,
)
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.shuffles import repartition_across_cores, merge_join
from voxelmill.operators.first_level import contrast_voxels
from voxelmill.protocol import RUN_KEY, TASK_KEY, TASK_RUN_COUNTS, TASK_RUNS

MAP_KEY = (*TASK_KEY, "contrast_no")
COMPARED_RUNS = tuple(run for run in TASK_RUNS if run.endswith(("1", "2")))

_VOXEL_KEY = (*MAP_KEY, "x", "y", "z")
_STATISTICS = ("cope", "varcope", "cope / sqrt(varcope) AS tstat", "dof")


def _voxels_by_task(maps: DataFrame) -> DataFrame:
    """Repartition first-level maps by task before exploding them, so later grouping within a task needs no shuffle."""
    return contrast_voxels(
        repartition_across_cores(derive_columns(maps, task=run_to_task()), *TASK_KEY),
        keep=["task"],
    )


def combine_runs(maps: DataFrame) -> DataFrame:
    """Compute fixed effects: the precision-weighted mean over a task's runs, for voxels present in every run."""
    aggregations = aliased_columns(
        n_runs="count(*)",
        cope="sum(cope / varcope) / sum(1 / varcope)",
        varcope="1 / sum(1 / varcope)",
        dof="int(sum(dof))",
    )
    voxels = _voxels_by_task(maps).groupBy(*_VOXEL_KEY).agg(*aggregations)
    return voxels.where(f"n_runs = {lookup('task', TASK_RUN_COUNTS)}").selectExpr(
        *_VOXEL_KEY, *_STATISTICS
    )


def compare_runs(maps: DataFrame) -> DataFrame:
    """Subtract a task's first run from its second, for voxels present in both."""
    aggregations = aliased_columns(
        n_runs="count(*)",
        cope="sum(if(endswith(run, '2'), cope, -cope))",
        varcope="sum(varcope)",
        dof="int(sum(dof))",
    )
    voxels = _voxels_by_task(maps.where(f"run IN ({literals(COMPARED_RUNS)})"))
    return (
        voxels.groupBy(*_VOXEL_KEY)
        .agg(*aggregations)
        .where("n_runs = 2")
        .selectExpr(*_VOXEL_KEY, *_STATISTICS)
    )


def incomplete_tasks(
    fit_report: DataFrame, required_runs: tuple[str, ...] = TASK_RUNS
) -> DataFrame:
    """List the ``required_runs`` that were not fitted, with the reason for each, per session and task."""
    expected_runs = (
        fit_report.select("session_id")
        .distinct()
        .selectExpr("*", f"explode(array({literals(required_runs)})) AS run")
    )
    unfitted_runs = expected_runs.join(fit_report, list(RUN_KEY), "left").where(
        "status IS DISTINCT FROM 'fitted'"
    )
    aggregations = aliased_columns(
        lacking="sort_array(collect_list(struct(run, coalesce(status, 'no_image') AS reason)))"
    )
    return (
        derive_columns(unfitted_runs, task=run_to_task())
        .groupBy(*TASK_KEY)
        .agg(*aggregations)
    )


def resample_to_grid(
    maps: DataFrame, runs: DataFrame, grid: tuple[int, int, int]
) -> DataFrame:
    """Resample ``cope`` to a common ``grid``, using the source voxel that contains each target voxel's centre.

    ``runs`` provides each run's ``subject_id`` and its map dimensions ``nx``, ``ny`` and ``nz``.
    """
    tasks = (
        derive_columns(runs, task=run_to_task())
        .select(*TASK_KEY, "subject_id", "nx", "ny", "nz")
        .distinct()
    )
    voxels = merge_join(maps, tasks, on=TASK_KEY, how="inner")
    for axis, size in zip("xyz", grid):
        start, end = (
            f"int((2L * ({axis} + {offset}) * {size} + n{axis} - 1) div (2 * n{axis}))"
            for offset in (0, 1)
        )
        source_voxels = voxels.where(f"{end} > {start}")
        voxels = source_voxels.selectExpr(
            "*", f"explode(sequence({start}, {end} - 1)) AS common_{axis}"
        )
    return voxels.selectExpr(
        "subject_id", *MAP_KEY, *(f"common_{axis} AS {axis}" for axis in "xyz"), "cope"
    )


def group_test(resampled_maps: DataFrame) -> DataFrame:
    """Run a one-sample t-test across subjects at every voxel of a common grid.

    Sessions are averaged per subject first, so subjects with multiple sessions count only once.
    """
    group_key = ["task", "contrast_no", "x", "y", "z"]
    subject_means = resampled_maps.groupBy(*group_key, "subject_id").agg(
        *aliased_columns(cope="avg(cope)")
    )
    aggregations = aliased_columns(
        n_subjects="count(*)",
        mean_cope="avg(cope)",
        tstat="CASE WHEN stddev_samp(cope) >= 1e-9 THEN avg(cope) / (stddev_samp(cope) / sqrt(count(*))) END",
    )
    return subject_means.groupBy(*group_key).agg(*aggregations)

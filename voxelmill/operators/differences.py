"""Differences between consecutive volumes, per slice and per volume: a standard diagnostic for scanner artefacts."""

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import sum_arrays, total
from voxelmill.functions.columns import derive_columns, aliased_columns, over
from voxelmill.functions.kernels import map_rows
from voxelmill.operators.slabs import SLAB_LAYOUT_COLUMNS
from voxelmill.protocol import RUN_KEY, VOLUME_KEY


def slice_series(slabs: DataFrame) -> DataFrame:
    """Return one row per run and slice ``z``, the input to this module's slice and volume summaries.

    ``means`` holds the slice's mean in each volume and ``diffs`` its mean squared difference for t >= 1.
    ``run_mean`` is the mean of the whole run, used to scale both.
    """
    output_schema = "means array<array<double>>, diffs array<array<double>>"
    slices = map_rows(
        slabs, _slice_means, output_schema, keep=SLAB_LAYOUT_COLUMNS
    ).selectExpr(
        *SLAB_LAYOUT_COLUMNS, "posexplode(arrays_zip(means, diffs)) AS (place, slice)"
    )
    columns = aliased_columns(
        z="int(first_voxel div (nx * ny)) + place",
        means="slice.means",
        diffs="slice.diffs",
        run_mean=f"avg({total('slice.means')} / size(slice.means)) {over(RUN_KEY)}",
    )
    return slices.select(*RUN_KEY, *columns)


def _slice_means(series: np.ndarray, nx: int, ny: int) -> dict:
    slices = series.astype(float).reshape(len(series), -1, nx * ny)
    return {
        "means": slices.mean(axis=2).T,
        "diffs": np.square(np.diff(slices, axis=0)).mean(axis=2).T,
    }


def slice_differences(slices: DataFrame) -> DataFrame:
    """Return the raw and scaled mean squared difference for each slice and t >= 1."""
    diffs = slices.selectExpr("*", "posexplode(diffs) AS (step, slice_diff)")
    return diffs.selectExpr(
        *RUN_KEY,
        "step + 1 AS t",
        "z",
        "slice_diff",
        "try_divide(slice_diff, run_mean) AS scaled_diff",
    )


def slice_profiles(slices: DataFrame) -> DataFrame:
    """Return each slice's minimum, mean and maximum scaled difference, and the volume where the maximum occurs."""
    columns = aliased_columns(
        min_scaled="try_divide(array_min(diffs), run_mean)",
        mean_scaled=f"try_divide({total('diffs')} / size(diffs), run_mean)",
        max_scaled="try_divide(array_max(diffs), run_mean)",
        worst_t="int(array_position(diffs, nullif(array_max(diffs), 0)))",
    )
    return slices.where("size(diffs) > 0").select(*RUN_KEY, "z", *columns)


def volume_differences(slices: DataFrame) -> DataFrame:
    """Return each volume's mean intensity and mean squared difference, both raw and scaled."""
    aggregations = aliased_columns(
        nz="count(*)",
        run_mean="max(run_mean)",
        means=sum_arrays("means"),
        diffs=sum_arrays("diffs"),
    )
    volumes = (
        slices.groupBy(*RUN_KEY)
        .agg(*aggregations)
        .selectExpr("*", "posexplode_outer(means) AS (t, summed)")
    )
    unscaled = derive_columns(
        volumes, global_mean="summed / nz", volume_diff="get(diffs, t - 1) / nz"
    )
    scaled_columns = aliased_columns(
        scaled_mean="try_divide(global_mean, run_mean)",
        scaled_diff="try_divide(volume_diff, run_mean)",
    )
    return unscaled.select(*VOLUME_KEY, "global_mean", "volume_diff", *scaled_columns)


def difference_images(slabs: DataFrame) -> DataFrame:
    """Return slabs whose ``series`` holds the squared differences between consecutive volumes."""
    return map_rows(
        slabs, _squared_differences, "series binary", keep=SLAB_LAYOUT_COLUMNS
    )


def _squared_differences(series: np.ndarray) -> dict | None:
    return (
        {"series": np.square(np.diff(series.astype(np.float32), axis=0))}
        if len(series) > 1
        else None
    )

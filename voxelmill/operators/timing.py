"""Temporal image operations: slice timing correction and concatenation of a task's runs."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import sum_arrays
from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.labels import run_to_task
from voxelmill.operators.slabs import SLAB_LAYOUT_COLUMNS, to_concatenated_slabs
from voxelmill.protocol import DUMMY_VOLUMES, RUN_KEY, SLICE_ORDER, TASK_KEY, VOLUME_KEY

SliceOrder = str | Sequence[int]


def compute_slice_delays(nz: int, order: SliceOrder = SLICE_ORDER) -> np.ndarray:
    """Return each slice's acquisition delay as a fraction of the repetition time (TR).

    ``order`` is ``ascending``, ``descending``, ``interleaved`` (even slices first), or the slice indices
    in acquisition order.
    """
    slices = np.arange(nz)
    named_orders = {
        "ascending": slices,
        "descending": slices[::-1],
        "interleaved": np.r_[slices[::2], slices[1::2]],
    }
    acquisition_order = named_orders.get(order, []) if isinstance(order, str) else order
    if sorted(acquisition_order) != list(slices):
        raise ValueError(f"{order!r} is not an order of {nz} slices")
    return np.argsort(acquisition_order) / nz


def correct_slice_timing(
    slabs: DataFrame, order: SliceOrder = SLICE_ORDER
) -> DataFrame:
    """Interpolate each slice to the start time of its volume. The first volume is unchanged."""
    output_schema = "series binary, sums array<double>, shifts array<double>"
    return map_rows(
        slabs,
        partial(_shift_slices, order=order),
        output_schema,
        keep=SLAB_LAYOUT_COLUMNS,
    )


def _shift_slices(
    series: np.ndarray,
    nx: int,
    ny: int,
    nz: int,
    first_voxel: int,
    *,
    order: SliceOrder,
) -> dict:
    delays = compute_slice_delays(nz, order)[
        (first_voxel + np.arange(series.shape[1])) // (nx * ny)
    ]
    values = series.astype(float)
    shift = delays * np.diff(values, axis=0, prepend=values[:1])
    values -= shift
    return {
        "series": values.astype(np.float32),
        "sums": values.sum(axis=1),
        "shifts": np.abs(shift).sum(axis=1),
    }


def summarise_timing_shifts(corrected: DataFrame) -> DataFrame:
    """Return each volume's mean intensity and mean absolute intensity change after ``correct_slice_timing``."""
    aggs = aliased_columns(
        n="max(nx * ny * nz)", sums=sum_arrays("sums"), shifts=sum_arrays("shifts")
    )
    volumes = (
        corrected.groupBy(*RUN_KEY)
        .agg(*aggs)
        .selectExpr("*", "posexplode_outer(sums) AS (t, summed)")
    )
    return volumes.select(
        *VOLUME_KEY,
        *aliased_columns(corrected_mean="summed / n", mean_abs_shift="shifts[t] / n"),
    )


def concatenate_task_runs(
    volumes: DataFrame, n_dummies: int = DUMMY_VOLUMES
) -> DataFrame:
    """Concatenate runs into slabs of one image per session and task, dropping dummy volumes and adding volume sums."""
    concatenated = to_concatenated_slabs(
        derive_columns(volumes.where(f"t >= {n_dummies}"), task=run_to_task()), TASK_KEY
    )
    return map_rows(
        concatenated,
        _with_sums,
        "series binary, sums array<bigint>",
        keep=concatenated.drop("series").columns,
    )


def build_merged_index(merged: DataFrame, n_dummies: int = DUMMY_VOLUMES) -> DataFrame:
    """Return the source run, original ``t`` and voxel sum of each volume from ``concatenate_task_runs``."""
    tasks = merged.groupBy(*TASK_KEY).agg(
        *aliased_columns(
            run="first(runs)", t="first(times)", vox_sum=sum_arrays("sums")
        )
    )
    volumes = tasks.selectExpr(
        *TASK_KEY, "posexplode(arrays_zip(run, t, vox_sum)) AS (merged_t, origin)"
    )
    is_run_start_sql = f"origin.t = {n_dummies} AS is_run_start"
    return volumes.selectExpr(
        *TASK_KEY,
        "merged_t",
        "origin.run",
        "origin.t",
        is_run_start_sql,
        "origin.vox_sum",
    )


def _with_sums(series: np.ndarray) -> dict:
    return {"series": series, "sums": series.sum(axis=1)}

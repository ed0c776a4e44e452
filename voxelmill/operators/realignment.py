"""Joint head motion and slice timing correction across all runs of a task.

Slice timing is corrected first, in scanner space. Each volume is then rigidly registered to the task's target volume,
which has the same timing correction, and resampled once. This is equivalent to interpolating in space and time at the
displaced position. Unlike the voxel-wise steps it needs whole volumes, so runs are chunked by time rather than space.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.labels import run_to_task
from voxelmill.functions.rigid import estimate_poses, realign_images
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators.slabs import GRID_COLUMNS
from voxelmill.operators.timing import SliceOrder, compute_slice_delays
from voxelmill.protocol import MOTION_PARAMETERS, RUN_KEY, SLICE_ORDER, VOLUME_KEY

CHUNK_VALUES = 1 << 21

_CHUNK_KEY = (*RUN_KEY, *GRID_COLUMNS, "chunk")
_TARGET_KEY = ("session_id", "task", *GRID_COLUMNS)
_METADATA_COLUMNS = ("t", "subject_id", "acquired_at")
_TARGET_VOLUMES = 3
_FITTED_VALUES = 1 << 17


def realign(
    volumes: DataFrame,
    order: SliceOrder = SLICE_ORDER,
    chunk_values: int = CHUNK_VALUES,
) -> DataFrame:
    """Return one row per volume with the realigned ``vox``, the head pose, the RMS residuals and a ``status``.

    The target is the median of the task's first three complete volumes, wherever they occur in its runs, which makes
    it robust to scanner spikes and leading blank volumes. Poses are relative to the target, about the grid centre.
    The status is ``ok``, ``not_converged`` or ``blank``. Blank (all-zero) volumes have no pose.
    """
    chunk_length = f"greatest(4, int({chunk_values} div (nx * ny * nz)))"
    # Replicate each chunk's last volume into the next chunk, which needs it to interpolate its first volume.
    chunked_volumes = volumes.selectExpr(
        "*",
        f"explode(sequence(int(t div {chunk_length}), int((t + 1) div {chunk_length}))) AS chunk",
    )
    # Filter null keys up front. The joins would infer these filters for the second pass only, preventing shuffle reuse.
    chunked_volumes = chunked_volumes.where(
        " AND ".join(f"{name} IS NOT NULL" for name in _CHUNK_KEY)
    )
    frame_aggs = aliased_columns(
        frames=f"sort_array(collect_set(struct({', '.join(_METADATA_COLUMNS)}, vox)))"
    )
    chunk_frames = chunked_volumes.groupBy(*_CHUNK_KEY).agg(*frame_aggs)
    chunks = derive_columns(
        chunk_frames,
        series="frames.vox",
        n_borrowed=f"int(frames[0].t < chunk * {chunk_length})",
    )

    candidates = map_rows(
        chunks,
        partial(_build_target_candidate, order=order),
        "quality int, target array<float>",
        keep=_CHUNK_KEY,
    )
    target_aggs = aliased_columns(target="min_by(target, struct(-quality, run, chunk))")
    targets = (
        derive_columns(candidates, task=run_to_task())
        .groupBy(*_TARGET_KEY)
        .agg(*target_aggs)
    )
    chunk_targets = merge_join(
        derive_columns(
            chunked_volumes.select(*_CHUNK_KEY).distinct(), task=run_to_task()
        ),
        targets,
        on=_TARGET_KEY,
    )

    output_schema = """
        vox array<array<smallint>>, poses array<array<double>>, converged array<boolean>,
        rms_before array<double>, rms_after array<double>"""
    joined = derive_columns(
        merge_join(chunks, chunk_targets, on=_CHUNK_KEY),
        **{name: f"frames.{name}" for name in _METADATA_COLUMNS},
    )
    passthrough_cols = [*RUN_KEY, *GRID_COLUMNS, "n_borrowed", *_METADATA_COLUMNS]
    realigned = map_rows(
        joined, partial(_realign_chunk, order=order), output_schema, passthrough_cols
    )
    metric_exprs = {
        name: f"poses[place][{index}]" for index, name in enumerate(MOTION_PARAMETERS)
    }
    metric_exprs |= {name: f"{name}[place]" for name in ("rms_before", "rms_after")}
    volume_cols = aliased_columns(
        **{name: f"{name}[place + n_borrowed]" for name in _METADATA_COLUMNS},
        **{name: f"nanvl({expr}, NULL)" for name, expr in metric_exprs.items()},
        status="if(isnan(rms_before[place]), 'blank', if(converged[place], 'ok', 'not_converged'))",
        vox="volume",
    )
    return realigned.selectExpr("*", "posexplode(vox) AS (place, volume)").select(
        *RUN_KEY, *GRID_COLUMNS, *volume_cols
    )


def pose_series(realigned: DataFrame) -> DataFrame:
    """Collect the poses from ``realign`` into one row per run, with six motion parameters per volume in ``points``."""
    points = collect_ordered(f"array({', '.join(MOTION_PARAMETERS)})", "t")
    return realigned.groupBy(*RUN_KEY).agg(*aliased_columns(points=points))


def find_failed_realignments(realigned: DataFrame) -> DataFrame:
    """Return the volumes from ``realign`` that have no pose or whose pose estimation did not converge."""
    return realigned.where("status != 'ok'").select(*VOLUME_KEY, "status")


def _correct_slice_timing(
    series: np.ndarray, shape: tuple[int, int, int], n_borrowed: int, order: SliceOrder
) -> np.ndarray:
    """Interpolate slices to their volume's start time and drop the overlap with the previous chunk.

    Missing (all-zero) slices are neither imputed nor used to interpolate the next volume.
    """
    values = series.astype(np.float32).reshape(-1, *shape)
    has_data = values.any(axis=(2, 3), keepdims=True)
    deltas = np.diff(values, axis=0) * (has_data[1:] & has_data[:-1])
    values[1:] -= compute_slice_delays(shape[0], order)[:, None, None] * deltas
    return values[n_borrowed:]


def _build_target_candidate(
    series: np.ndarray, n_borrowed: int, nx: int, ny: int, nz: int, *, order: SliceOrder
) -> dict | None:
    """Build a candidate target from the chunk's earliest volumes with the most non-empty slices.

    ``quality`` is the total number of non-empty slices in the selected volumes.
    """
    images = _correct_slice_timing(series, (nz, ny, nx), n_borrowed, order)
    n_slices = images.any(axis=(2, 3)).sum(axis=1)
    if not n_slices.any():
        return None
    selected_indices = np.flatnonzero(n_slices == n_slices.max())[:_TARGET_VOLUMES]
    return {
        "quality": n_slices[selected_indices].sum(),
        "target": np.median(images[selected_indices], axis=0).ravel(),
    }


def _realign_chunk(
    series: np.ndarray,
    target: np.ndarray | None,
    n_borrowed: int,
    nx: int,
    ny: int,
    nz: int,
    voxel_mm: float,
    *,
    order: SliceOrder,
) -> dict | None:
    images = _correct_slice_timing(series, (nz, ny, nx), n_borrowed, order)
    if not len(images):
        return None
    result = {
        "vox": np.zeros((len(images), images[0].size), np.int16),
        "poses": np.full((len(images), len(MOTION_PARAMETERS)), np.nan),
        "converged": np.zeros(len(images), bool),
        "rms_before": np.full(len(images), np.nan),
        "rms_after": np.full(len(images), np.nan),
    }
    nonblank_indices = np.flatnonzero(images.any(axis=(1, 2, 3)))
    batch_size = max(1, _FITTED_VALUES // images[0].size)
    for start in range(0, len(nonblank_indices), batch_size):
        batch_indices = nonblank_indices[start : start + batch_size]
        estimates = estimate_poses(
            images[batch_indices], target.reshape(nz, ny, nx), voxel_mm
        )
        estimates["vox"] = np.rint(
            realign_images(images[batch_indices], estimates["poses"], voxel_mm)
        )
        for name, values in estimates.items():
            result[name][batch_indices] = values
    return result

"""3-D maps that summarise each voxel's time series: temporal signal-to-noise ratio (tSNR) and variance."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.columns import aliased_columns
from voxelmill.functions.kernels import map_rows
from voxelmill.operators.slabs import SLAB_LAYOUT_COLUMNS, to_voxels
from voxelmill.protocol import RUN_KEY

TEMPORAL_MAPS = ("mean_value", "sd_value", "max_value", "tsnr")
VARIANCE_MAPS = ("time_variance", "step_variance", "worst_sq_diff")

# Voxels at or below this standard deviation are treated as constant and get a tSNR of 0.
_MIN_DEVIATION = 1e-3


def compute_temporal_maps(slabs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute each voxel's mean, population standard deviation, maximum and tSNR, and each slab's ``value_sum``."""
    maps_schema = "mean_value array<double>, sd_value array<double>, max_value array<int>, tsnr array<double>"
    return map_rows(
        slabs,
        _compute_temporal_stats,
        f"{maps_schema}, value_sum bigint",
        keep=[*SLAB_LAYOUT_COLUMNS, *keep],
    )


def compute_median_tsnr(brain_slabs: DataFrame) -> DataFrame:
    """Compute the median tSNR of each run's brain voxels."""
    voxels = to_voxels(
        compute_temporal_maps(brain_slabs, keep=["brain"]), "tsnr", inside="brain"
    )
    return voxels.groupBy(*RUN_KEY).agg(*aliased_columns(median_tsnr="median(tsnr)"))


def _compute_temporal_stats(series: np.ndarray) -> dict:
    mean = series.mean(axis=0)
    std = series.std(axis=0)
    tsnr = np.divide(mean, std, out=np.zeros_like(mean), where=std > _MIN_DEVIATION)
    maps = {
        "mean_value": mean,
        "sd_value": std,
        "max_value": series.max(axis=0),
        "tsnr": tsnr,
    }
    return maps | {"value_sum": series.sum(dtype=np.int64)}


def compute_variance_maps(slabs: DataFrame) -> DataFrame:
    """Compute temporal variance, volume-to-volume variance and the squared difference at each slice's largest change.

    Single-volume runs produce no maps. For two-volume runs, both variances are null.
    """
    output_schema = "time_variance array<double>, step_variance array<double>, worst_sq_diff array<bigint>"
    return map_rows(slabs, _compute_variances, output_schema, keep=SLAB_LAYOUT_COLUMNS)


def _compute_variances(series: np.ndarray, nx: int, ny: int) -> dict | None:
    n_steps = len(series) - 1
    if n_steps == 0:
        return None
    squared_diffs = np.square(np.diff(series.astype(float), axis=0))
    by_slice = squared_diffs.reshape(n_steps, -1, nx * ny)
    peak_steps = by_slice.sum(axis=2).argmax(axis=0)
    maps = {"worst_sq_diff": by_slice[peak_steps, np.arange(len(peak_steps))].ravel()}
    if n_steps > 1:
        maps["time_variance"] = series[1:].var(axis=0, ddof=1)
        maps["step_variance"] = squared_diffs.sum(axis=0) / (n_steps - 1)
    return maps

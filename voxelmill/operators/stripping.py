"""Skull stripping with brain masks derived from each functional run's own image.

Slabs are averaged over time before the shuffle, so only one 3-D image per run is assembled in a task. The brain
mask is the largest connected component of voxels above an intensity threshold, with holes filled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.columns import aliased_columns
from voxelmill.functions.kernels import (
    reduce_groups,
    reduce_consecutive_groups,
    map_rows,
    unmask,
)
from voxelmill.functions.neighbours import connected_parts
from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.operators.slabs import GRID_COLUMNS, SLAB_LAYOUT_COLUMNS
from voxelmill.protocol import RUN_KEY, VOLUME_KEY

# Foreground threshold, as a fraction of the range from the image's 2nd to its 98th percentile.
BRAIN_INTENSITY_FRACTION = 0.3
# This lower threshold also includes the low-intensity rim and any voxel that a moving head occupied for a while.
BODY_INTENSITY_FRACTION = 0.04


def compute_mean_images(slabs: DataFrame) -> DataFrame:
    """Return one row per run with its grid and its temporal mean image, ``mean_value``."""
    slab_means = map_rows(
        slabs,
        _compute_temporal_mean,
        "mean_value array<double>",
        keep=SLAB_LAYOUT_COLUMNS,
    )
    mean_images = slab_means.groupBy(*RUN_KEY, *GRID_COLUMNS).agg(
        *aliased_columns(mean_value=f"flatten({collect_ordered('mean_value', 'slab')})")
    )
    return mean_images.where("size(mean_value) = nx * ny * nz")


def compute_mean_images_from_volumes(
    volumes: DataFrame, duplicates: DataFrame | None = None
) -> DataFrame:
    """Compute the same result as ``compute_mean_images`` from the volumes of valid runs, using map-side partial sums.

    ``duplicates`` from ``intensity.find_duplicate_volumes`` are weighted so that each volume counts once. As long as
    that table is small enough for Spark to broadcast, only one partial sum is shuffled for each group of consecutive
    rows from a run.
    """
    if duplicates is not None:
        volumes = volumes.join(duplicates, list(VOLUME_KEY), "left")
    group_key = [*RUN_KEY, *GRID_COLUMNS]
    weighted_volumes = volumes.select(
        *group_key,
        "vox",
        *aliased_columns(
            share="1D" if duplicates is None else "1 / coalesce(copies, 1)"
        ),
    )
    partial_sums = reduce_consecutive_groups(
        weighted_volumes, group_key, _sum_volumes, "share double, summed array<double>"
    )
    return reduce_groups(
        partial_sums, group_key, _mean_from_partial_sums, "mean_value array<double>"
    )


def compute_brain_masks(
    mean_images: DataFrame, brightness: float = BRAIN_INTENSITY_FRACTION
) -> DataFrame:
    """Add the ``is_brain`` mask to the output of ``compute_mean_images``. It is all false if a run has no foreground.

    The input is repartitioned first, because kernels chained within one task each need their own Python worker.
    """
    runs = repartition_across_cores(mean_images, *RUN_KEY)
    return map_rows(
        runs,
        partial(_compute_brain_mask, brightness=brightness),
        "is_brain array<boolean>",
        keep=mean_images.columns,
    )


def to_run_masks(brain_masks: DataFrame) -> DataFrame:
    """Convert the output of ``compute_brain_masks`` to the ``run_masks`` schema."""
    return brain_masks.selectExpr(
        *RUN_KEY, "'brain' AS roi", "CAST(is_brain AS array<float>) AS weights"
    )


def strip(brain_slabs: DataFrame) -> DataFrame:
    """Set the voxels outside each slab's brain mask to 0."""
    return map_rows(
        brain_slabs, _strip_slab, "series binary", keep=[*SLAB_LAYOUT_COLUMNS, "brain"]
    )


def _compute_temporal_mean(series: np.ndarray) -> dict:
    return {"mean_value": series.mean(axis=0)}


def _sum_volumes(volumes: Iterator[dict]) -> dict:
    total_weight = weighted_sum = 0.0
    for volume in volumes:
        total_weight = total_weight + volume["share"]
        weighted_sum = weighted_sum + volume["share"] * volume["vox"]
    return {"share": total_weight, "summed": weighted_sum}


def _mean_from_partial_sums(parts: Iterator[dict]) -> dict:
    """Merge partial sums into a mean image.

    Both totals are whole numbers, so rounding removes any floating-point error from weighting and summation order.
    """
    total_weight = weighted_sum = 0.0
    for part in parts:
        total_weight = total_weight + part["share"]
        weighted_sum = weighted_sum + part["summed"]
    return {"mean_value": np.rint(weighted_sum) / round(total_weight)}


def _compute_brain_mask(
    mean_value: np.ndarray, nx: int, ny: int, nz: int, *, brightness: float
) -> dict:
    p2, p98 = np.percentile(mean_value, [2, 98])
    foreground = mean_value > p2 + brightness * (p98 - p2) + 1e-9
    if not foreground.any():
        return {"is_brain": foreground}
    foreground_labels = connected_parts(foreground.reshape(nz, ny, nx), by_faces=True)
    background = ~unmask(
        foreground_labels == np.bincount(foreground_labels).argmax(), foreground
    )
    on_border = np.ones((nz, ny, nx), bool)
    on_border[1:-1, 1:-1, 1:-1] = False
    background_labels = connected_parts(background.reshape(nz, ny, nx), by_faces=True)
    return {
        "is_brain": ~unmask(
            np.isin(
                background_labels, background_labels[on_border.ravel()[background]]
            ),
            background,
        )
    }


def _strip_slab(series: np.ndarray, brain: np.ndarray) -> dict:
    return {"series": series * brain}

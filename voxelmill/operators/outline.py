"""Compute the body outline with a safety margin, to exclude the moving edge of the head from noise detection.

The run's mask is eroded to a *core* to remove isolated bright voxels, then dilated by the margin to give the body
mask. Both radii are in millimetres along all three axes. They are applied to the run's single 3-D mask, so they work
across slab boundaries while the 4-D image stays partitioned into slabs.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.distances import distance_transform
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.operators.slabs import GRID_COLUMNS, join_to_slabs, replicate_per_slab
from voxelmill.protocol import BODY_EROSION_MM, BODY_MARGIN_MM, RUN_KEY

OUTLINE_MAPS = ("is_core", "distance_mm", "is_body")

# Treat a voxel exactly on the radius as inside it, regardless of floating-point rounding.
_TOLERANCE_MM = 1e-9


def body_outlines(
    brain_masks: DataFrame,
    erosion_mm: float = BODY_EROSION_MM,
    margin_mm: float = BODY_MARGIN_MM,
) -> DataFrame:
    """Compute ``OUTLINE_MAPS`` and the 2-D out-of-body mask ``beyond`` per run of ``stripping.compute_brain_masks``.

    The core is the mask eroded by ``erosion_mm``; only voxels inside the grid count as background.
    ``distance_mm`` is the distance from the core, or null if the core is empty. A voxel belongs to the body if the
    voxel at the same x and y in any slice is within ``margin_mm`` of the core.
    """
    schema = "is_core array<boolean>, distance_mm array<double>, is_body array<boolean>, beyond array<boolean>"
    # A separate stage reuses the Python workers that computed the masks instead of doubling the worker count.
    masks = repartition_across_cores(brain_masks, *RUN_KEY)
    return map_rows(
        masks,
        partial(_compute_outline, erosion_mm=erosion_mm, margin_mm=margin_mm),
        schema,
        [*RUN_KEY, *GRID_COLUMNS],
    )


def out_of_body_masks(outlines: DataFrame) -> DataFrame:
    """Return the inverted body masks in the ``run_masks`` schema."""
    weights_expr = "transform(is_body, inside -> float(NOT inside))"
    return outlines.select(
        *RUN_KEY, *aliased_columns(roi="'out_of_body'", weights=weights_expr)
    )


def with_outside_mask(slabs: DataFrame, outlines: DataFrame) -> DataFrame:
    """Add the out-of-body mask ``outside``. Only one slice is joined to each slab, then repeated locally."""
    joined = join_to_slabs(
        slabs, replicate_per_slab(outlines).select(*RUN_KEY, "slab", "beyond")
    )
    return derive_columns(
        joined, outside="flatten(array_repeat(beyond, int(n_voxels div (nx * ny))))"
    ).drop("beyond")


def unusable_outlines(outlines: DataFrame) -> DataFrame:
    """Return the runs with an unusable outline, with ``problem`` set to ``no_core`` or ``nothing_outside``."""
    problem_expr = "CASE WHEN distance_mm IS NULL THEN 'no_core' WHEN NOT array_max(beyond) THEN 'nothing_outside' END"
    return outlines.select(*RUN_KEY, *aliased_columns(problem=problem_expr)).where(
        "problem IS NOT NULL"
    )


def _compute_outline(
    is_brain: np.ndarray,
    nx: int,
    ny: int,
    nz: int,
    voxel_mm: float,
    *,
    erosion_mm: float,
    margin_mm: float
) -> dict:
    mask = is_brain.reshape(nz, ny, nx)
    core = mask & ~_is_within(distance_transform(~mask, voxel_mm), erosion_mm)
    distance = distance_transform(core, voxel_mm)
    body = _is_within(distance, margin_mm).any(axis=0).ravel()
    distance_mm = distance.ravel() if core.any() else None
    return {
        "is_core": core.ravel(),
        "distance_mm": distance_mm,
        "is_body": np.tile(body, nz),
        "beyond": ~body,
    }


def _is_within(distance: np.ndarray, radius_mm: float) -> np.ndarray:
    return np.isfinite(distance) & (distance <= radius_mm + _TOLERANCE_MM)

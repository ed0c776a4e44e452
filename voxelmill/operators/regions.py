"""Mask-based signal extraction: tissue means, the long-format voxel table and the signal outside the body."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import coordinates, indices, sum_arrays, total
from voxelmill.functions.columns import (
    derive_columns,
    literal,
    literals,
    aliased_columns,
    struct,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators.slabs import (
    SLAB_LAYOUT_COLUMNS,
    join_to_slabs,
    replicate_masks_per_slab,
)
from voxelmill.protocol import MASK_THRESHOLD, RUN_KEY, VOLUME_KEY

TISSUES = ("csf", "wm")
TISSUE_SUMS_SCHEMA = ", ".join(
    f"n_{roi} int, {roi}_sums array<double>" for roi in TISSUES
)


def tissue_sums(series: np.ndarray, csf: np.ndarray, wm: np.ndarray) -> dict:
    """Compute one slab's voxel counts and partial sums for both tissues, matching ``TISSUE_SUMS_SCHEMA``."""
    sums = {}
    for roi, mask in zip(TISSUES, (csf, wm)):
        sums |= {
            f"n_{roi}": mask.sum(),
            f"{roi}_sums": series[:, mask].sum(axis=1, dtype=float),
        }
    return sums


def tissue_aggregates() -> dict[str, str]:
    """Build expressions that aggregate a run's ``TISSUE_SUMS_SCHEMA`` columns into the mean series ``csf`` and ``wm``.

    A series is null if its mask is empty.
    """
    agg_exprs = {}
    for roi in TISSUES:
        mean_expr = (
            f"transform({sum_arrays(f'{roi}_sums')}, summed -> summed / sum(n_{roi}))"
        )
        agg_exprs |= {
            f"{roi}_voxels": f"int(sum(n_{roi}))",
            roi: f"CASE WHEN sum(n_{roi}) > 0 THEN {mean_expr} END",
        }
    return agg_exprs


def tissue_means(masked_slabs: DataFrame) -> DataFrame:
    """Compute the mean CSF and white matter series for each run. Slabs need both tissue masks."""
    slab_sums = map_rows(masked_slabs, tissue_sums, TISSUE_SUMS_SCHEMA, keep=RUN_KEY)
    return slab_sums.groupBy(*RUN_KEY).agg(*aliased_columns(**tissue_aggregates()))


def tissue_series(means: DataFrame) -> DataFrame:
    """Explode the output of ``tissue_means`` into one row per region and volume."""
    roi_structs = ", ".join(
        struct(roi=literal(roi), n_voxels=f"{roi}_voxels", series=roi)
        for roi in TISSUES
    )
    series = means.selectExpr(*RUN_KEY, f"inline(array({roi_structs}))")
    volumes = series.selectExpr("*", "posexplode(series) AS (t, mean_value)")
    return volumes.select(*RUN_KEY, "roi", "t", "n_voxels", "mean_value")


def unusable_masks(
    run_lengths: DataFrame, masks: DataFrame, rois: Sequence[str] = TISSUES
) -> DataFrame:
    """Find required masks that are ``missing``, ``wrong_size`` or ``empty`` for the runs in ``compute_run_lengths``."""
    required_masks = run_lengths.selectExpr(
        *RUN_KEY, "image_voxels", f"explode(array({literals(rois)})) AS roi"
    )
    mask_stats = masks.groupBy(*RUN_KEY, "roi").agg(
        *aliased_columns(length="max(size(weights))", peak="max(array_max(weights))")
    )
    problem_expr = f"""
        CASE WHEN length IS NULL THEN 'missing'
             WHEN length != image_voxels THEN 'wrong_size'
             WHEN peak < {literal(MASK_THRESHOLD)} THEN 'empty' END"""
    validation_results = merge_join(
        required_masks, mask_stats, on=[*RUN_KEY, "roi"]
    ).select(*RUN_KEY, "roi", *aliased_columns(problem=problem_expr))
    return validation_results.where("problem IS NOT NULL")


def brain_voxels(brain_slabs: DataFrame) -> DataFrame:
    """Explode slabs to long format: one row per volume and brain voxel, with its coordinates and ``intensity``."""
    volumes = brain_slabs.selectExpr(
        *SLAB_LAYOUT_COLUMNS, "brain", "posexplode_outer(series) AS (t, vox)"
    )
    voxels = volumes.selectExpr("*", "posexplode(brain) AS (place, member)").where(
        "member"
    )
    return voxels.select(
        *VOLUME_KEY,
        *aliased_columns(**coordinates("first_voxel + place"), intensity="vox[place]"),
    )


def centres_of_mass(voxels: DataFrame) -> DataFrame:
    """Compute each volume's voxel count, total intensity and intensity-weighted centroid from long-format voxels."""
    centre_exprs = {
        f"centre_{axis}": f"try_divide(sum(bigint({axis}) * intensity), sum(intensity))"
        for axis in "xyz"
    }
    return voxels.groupBy(*VOLUME_KEY).agg(
        *aliased_columns(n_voxels="count(*)", total="sum(intensity)", **centre_exprs)
    )


def with_outside_mask(slabs: DataFrame, masks: DataFrame) -> DataFrame:
    """Add an ``outside`` mask marking voxels whose (x, y) position is outside the brain in every slice."""
    slabs_with_brain = join_to_slabs(
        slabs, replicate_masks_per_slab(masks, "brain")
    ).where("size(brain) = nx * ny * nz")
    slice_mask_expr = f"transform({indices('nx * ny')}, xy -> NOT exists({indices('nz')}, z -> brain[xy + z * nx * ny]))"
    return derive_columns(
        slabs_with_brain,
        outside=f"flatten(array_repeat({slice_mask_expr}, int(n_voxels div (nx * ny))))",
    ).drop("brain")


def measure_outside_body(outside_slabs: DataFrame) -> DataFrame:
    """Apply each slab's ``outside`` mask and compute per-volume statistics within it."""
    output_schema = """
        series binary, n_outside int,
        sums array<bigint>, maxima array<int>, peak_sums array<bigint>, peak_slices array<int>"""
    return map_rows(
        outside_slabs,
        _restrict_to_outside,
        output_schema,
        keep=[*SLAB_LAYOUT_COLUMNS, "outside"],
    )


def _restrict_to_outside(
    series: np.ndarray, outside: np.ndarray, nx: int, ny: int, first_voxel: int
) -> dict:
    voxels_per_slice = nx * ny
    masked_series = series * outside
    slice_sums = masked_series.reshape(len(series), -1, voxels_per_slice).sum(axis=2)
    return {
        "series": masked_series,
        "n_outside": outside.sum(),
        "sums": slice_sums.sum(axis=1),
        "maxima": masked_series.max(axis=1),
        "peak_sums": slice_sums.max(axis=1),
        "peak_slices": first_voxel // voxels_per_slice + slice_sums.argmax(axis=1),
    }


def outside_signal(slab_metrics: DataFrame) -> DataFrame:
    """Aggregate the output of ``measure_outside_body`` into each volume's mean, maximum and brightest slice."""
    partials = slab_metrics.selectExpr(
        *RUN_KEY,
        "n_outside AS n",
        "posexplode(arrays_zip(sums, maxima, peak_sums, peak_slices)) AS (t, part)",
    )
    metric_exprs = {
        "outside_mean": "sum(part.sums) / sum(n)",
        "outside_max": "max(part.maxima)",
        "peak_z": "min(struct(-part.peak_sums AS dimness, part.peak_slices AS z)).z",
    }
    guarded_exprs = {
        name: f"CASE WHEN sum(n) > 0 THEN {expr} END"
        for name, expr in metric_exprs.items()
    }
    return partials.groupBy(*VOLUME_KEY).agg(
        *aliased_columns(n_outside="int(sum(n))", **guarded_exprs)
    )


def compare_masks(masks: DataFrame, supplied_masks: DataFrame) -> DataFrame:
    """Return each mask's voxel count, plus the voxel count and Dice overlap of the matching supplied mask, if any."""
    join_key = [*RUN_KEY, "roi"]
    binary_mask_expr = (
        f"transform(weights, weight -> int(weight >= {literal(MASK_THRESHOLD)}))"
    )
    binary_masks = masks.select(*join_key, *aliased_columns(ours=binary_mask_expr))
    supplied_binary_masks = supplied_masks.select(
        *join_key, *aliased_columns(theirs=binary_mask_expr)
    ).dropDuplicates(join_key)
    count_cols = aliased_columns(
        n_voxels=total("ours", "0"), n_supplied=total("theirs", "0")
    )
    overlap_cols = aliased_columns(
        n_shared=total("zip_with(ours, theirs, (a, b) -> a * b)", "0")
    )
    voxel_counts = merge_join(binary_masks, supplied_binary_masks, on=join_key).select(
        *join_key, *count_cols, *overlap_cols
    )
    return derive_columns(
        voxel_counts, dice="try_divide(2 * n_shared, n_voxels + n_supplied)"
    ).drop("n_shared")

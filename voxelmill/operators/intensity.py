"""Compute per-run intensity statistics and the volume-to-volume metrics normalised by them.

A run's *analysis mask* is its ``brain`` mask, if the slabs have one, restricted to the voxels whose temporal mean
is at least the run's robust threshold.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.blocks import iter_block_slices
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    aliased_columns,
)
from voxelmill.functions.histograms import HISTOGRAM, histogram, merge, quantiles
from voxelmill.functions.kernels import reduce_groups, reduce_consecutive_groups
from voxelmill.operators.passes import Pass, run_passes
from voxelmill.operators.slabs import GRID_COLUMNS
from voxelmill.protocol import RUN_KEY, VOLUME_KEY

# Per-slab partial aggregates and the totals from ``merge_slab_measures``. ``squares`` has one sum per volume.
MEASURES_SCHEMA = f"n_mask int, squares array<double>, {HISTOGRAM}"
TOTALS_SCHEMA = "n_mask int, brain_median double, squares array<double>"

# DVARS from t = 1, computed from the ``measure_changes`` totals (``TOTALS_SCHEMA``); null if the mask has no signal.
DVARS = "CASE WHEN brain_median != 0 THEN transform(squares, square -> 1000 / brain_median * sqrt(square / n_mask)) END"

_LEVELS = ("p2", "p98", "threshold")
_PERCENTILES_SCHEMA = (
    "n_values bigint, p2 double, p50 double, p98 double, threshold double"
)


def find_duplicate_volumes(volumes: DataFrame) -> DataFrame:
    """Return duplicate volume keys with their number of ``copies``, without reading image data."""
    return (
        volumes.groupBy(*VOLUME_KEY)
        .agg(*aliased_columns(copies="count(*)"))
        .where("copies > 1")
    )


def percentiles(volumes: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Compute ``p2``, ``p50``, ``p98`` and the robust ``threshold`` of each run's ``n_values`` non-zero values.

    Values are counted map-side, and volumes reported by ``find_duplicate_volumes`` are weighted to count once. As long
    as ``duplicates`` is small enough for Spark to broadcast, only histograms are shuffled.
    """
    weighted = volumes.join(duplicates, list(VOLUME_KEY), "left").select(
        *RUN_KEY, "vox", "copies"
    )
    partial_histograms = reduce_consecutive_groups(
        weighted,
        RUN_KEY,
        _volume_histogram,
        "levels array<double>, counts array<double>",
    )
    return reduce_groups(
        partial_histograms, RUN_KEY, percentiles_from_histograms, _PERCENTILES_SCHEMA
    ).where("n_values > 0")


def analysis_masks(slabs: DataFrame) -> DataFrame:
    """Return each slab's analysis ``mask``, the histogram of its non-zero values and the run's intensity levels."""
    schema = f"p2 double, p98 double, threshold double, mask array<boolean>, n_mask int, {HISTOGRAM}"
    return run_passes(
        _with_default_brain_mask(slabs),
        percentiles_pass(),
        Pass(_mask_with_levels, schema),
    )


def normalisation(masks: DataFrame) -> DataFrame:
    """Aggregate ``analysis_masks`` per run into intensity levels, mask size and masked median (null if all zero)."""
    totals = reduce_groups(
        masks.drop("mask"),
        [*RUN_KEY, *GRID_COLUMNS, *_LEVELS],
        partial(merge_slab_measures, names=["n_mask"]),
        TOTALS_SCHEMA,
    )
    return totals.select(
        *RUN_KEY,
        *_LEVELS,
        "n_mask",
        *aliased_columns(mask_fraction="n_mask / (nx * ny * nz)"),
        "brain_median",
    )


def dvars(slabs: DataFrame, use_analysis_mask: bool = True) -> DataFrame:
    """Compute DVARS per run as ``steps`` from t = 1: the RMS change within the mask, scaled by 1000 / median.

    Uses the analysis mask, or the supplied ``brain`` mask if ``use_analysis_mask`` is false.
    """
    return _squared_differences(slabs, "previous", use_analysis_mask).select(
        *RUN_KEY, *aliased_columns(steps=DVARS)
    )


def distance_from_middle(
    slabs: DataFrame, use_analysis_mask: bool, root: bool
) -> DataFrame:
    """Compute each volume's (root) mean squared distance from the run's middle volume, with its changes as ``steps``.

    The mask is selected as in ``dvars``.
    """
    mean_square_expr = "square / n_mask / (brain_median * brain_median)"
    distance_expr = f"sqrt({mean_square_expr})" if root else mean_square_expr
    totals = _squared_differences(slabs, "middle", use_analysis_mask)
    series = derive_columns_once(
        totals, ref_distance=f"transform(squares, square -> {distance_expr})"
    )
    steps_expr = "transform(slice(ref_distance, 2, size(ref_distance)), (next, t) -> abs(next - ref_distance[t]))"
    return series.select(*RUN_KEY, "ref_distance", *aliased_columns(steps=steps_expr))


def percentiles_pass() -> Pass:
    """Build the pass that computes the run's percentiles and robust ``threshold`` for subsequent passes."""
    return Pass(
        masked_histogram, HISTOGRAM, percentiles_from_histograms, _PERCENTILES_SCHEMA
    )


def masked_histogram(series: np.ndarray, brain: np.ndarray) -> dict:
    """Compute the histogram of the non-zero values within a mask."""
    return merge(
        histogram(values[values != 0]) for values in _brain_blocks(series, brain)
    )


def percentiles_from_histograms(parts: Iterable[dict]) -> dict:
    """Compute the percentiles and robust threshold from a run's partial histograms."""
    merged = merge(parts)
    rounded = merged | {"counts": np.rint(merged["counts"]).astype(np.int64)}
    p2, p50, p98 = quantiles(rounded, [0.02, 0.5, 0.98])
    threshold = None if p2 is None else p2 + 0.1 * (p98 - p2)
    return {
        "n_values": rounded["counts"].sum(),
        "p2": p2,
        "p50": p50,
        "p98": p98,
        "threshold": threshold,
    }


def measure_changes(
    series: np.ndarray,
    brain: np.ndarray,
    threshold: float | None,
    *,
    against: str = "previous",
) -> dict:
    """Compute a slab's ``MEASURES_SCHEMA`` row in the analysis mask, against the ``previous`` or ``middle`` volume."""
    return _measure_in_brain(
        series, _analysis_mask(series, brain, threshold), against=against
    )


def merge_slab_measures(
    parts: Iterator[dict], names: Collection[str] = ("n_mask", "squares")
) -> dict:
    """Sum the named measures of a run's slabs, merge their histograms and compute the median."""
    total = next(parts)
    for part in parts:
        merged = merge([total, part])
        total = {
            name: total[name] + part[name] for name in names if name not in merged
        } | merged
    return total | {"brain_median": quantiles(total, [0.5])[0]}


def _squared_differences(
    slabs: DataFrame, against: str, use_analysis_mask: bool
) -> DataFrame:
    """Compute the ``TOTALS_SCHEMA`` columns for each run with signal in its mask."""
    kernel = partial(
        measure_changes if use_analysis_mask else _measure_in_brain, against=against
    )
    measure_pass = Pass(kernel, MEASURES_SCHEMA, merge_slab_measures, TOTALS_SCHEMA)
    passes = [percentiles_pass(), measure_pass] if use_analysis_mask else [measure_pass]
    return run_passes(_with_default_brain_mask(slabs), *passes).where(
        "brain_median IS NOT NULL"
    )


def _with_default_brain_mask(slabs: DataFrame) -> DataFrame:
    return (
        slabs
        if "brain" in slabs.columns
        else derive_columns(slabs, brain="array_repeat(true, n_voxels)")
    )


def _volume_histogram(volumes: Iterator[dict]) -> dict:
    counts = np.zeros(1 << 16)
    for volume in volumes:
        volume_counts = np.bincount(volume["vox"].view(np.uint16))
        counts[: len(volume_counts)] += volume_counts / (volume["copies"] or 1)
    nonempty_bins = np.flatnonzero(counts[1:]) + 1
    levels = np.sort(nonempty_bins.astype(np.int16))
    return {"levels": levels, "counts": counts[levels]}


def _analysis_mask(
    series: np.ndarray, brain: np.ndarray, threshold: float | None
) -> np.ndarray:
    """Compute the analysis mask. An all-zero run has no threshold and no positive means, so its mask is empty."""
    means = series.mean(axis=0)
    return brain & (means > 0) & (means >= (threshold or 0) - 1e-9)


def _mask_with_levels(
    series: np.ndarray,
    brain: np.ndarray,
    p2: float | None,
    p98: float | None,
    threshold: float | None,
) -> dict:
    mask = _analysis_mask(series, brain, threshold)
    return masked_histogram(series, mask) | dict(
        mask=mask, n_mask=mask.sum(), p2=p2, p98=p98, threshold=threshold
    )


def _measure_in_brain(series: np.ndarray, brain: np.ndarray, *, against: str) -> dict:
    if against == "previous":
        current, baseline = series[1:], series[:-1]
    else:
        current = series
        baseline = np.broadcast_to(series[len(series) // 2], series.shape)
    pairs = zip(_brain_blocks(current, brain), _brain_blocks(baseline, brain))
    squares = np.concatenate(
        [np.square(np.subtract(*pair, dtype=float)).sum(axis=1) for pair in pairs]
    )
    return masked_histogram(series, brain) | {"n_mask": brain.sum(), "squares": squares}


def _brain_blocks(series: np.ndarray, brain: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over the values within a mask in blocks of volumes."""
    return (
        series[volume_slice, brain] for volume_slice in iter_block_slices(*series.shape)
    )

"""Preprocess runs for modeling, compute their nuisance signals, and build the preprocessing report.

Preprocessing takes one shuffle and two passes. The first pass computes each run's intensity thresholds. The second
masks, despikes and smooths each slab, and computes partial aggregates for DVARS and the tissue signals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import total
from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.histograms import HISTOGRAM, histogram, merge
from voxelmill.functions.kernels import reduce_groups, map_rows, unmask
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators import intensity, smoothing
from voxelmill.operators.despiking import (
    SPIKE_FROM,
    Despiker,
    column_medians,
    despike_series,
)
from voxelmill.operators.passes import Pass, run_passes
from voxelmill.operators.regions import (
    TISSUE_SUMS_SCHEMA,
    TISSUES,
    tissue_aggregates,
    tissue_sums,
)
from voxelmill.operators.slabs import to_voxels
from voxelmill.protocol import RUN_KEY, SMOOTHING_HALF_WIDTH_MM

IS_INTACT = "intact_voxels <=> image_voxels"

_COUNTS_SCHEMA = "n_brain int, n_despiked bigint, intact_voxels int"
_SIGNALS_SCHEMA = f"{intensity.MEASURES_SCHEMA}, {TISSUE_SUMS_SCHEMA}, {_COUNTS_SCHEMA}"


def prepare_slabs(
    halo_slabs: DataFrame,
    half_width_mm: float = SMOOTHING_HALF_WIDTH_MM,
    despike: Despiker = despike_series,
) -> DataFrame:
    """Compute the ``masked``, ``despiked`` and smoothed (``series``) images for slabs with a halo and all three masks.

    Each row also includes the partial aggregates for ``run_signals``. Images are null for runs without brain voxels.
    The smoothed image stays in double precision because models are fitted to it. Despiking runs in both passes, as
    recomputing it is cheaper than a shuffle.
    """
    thresholds_pass = Pass(
        partial(_slab_histograms, despike=despike),
        f"{HISTOGRAM}, despiked_levels array<double>, despiked_counts array<bigint>",
        _run_levels,
        "threshold double, brightness double",
    )
    output_schema = (
        f"{smoothing.SMOOTHED}, masked binary, despiked binary, {_SIGNALS_SCHEMA}"
    )
    prepare_slab = partial(_prepare_slab, half_width_mm=half_width_mm, despike=despike)
    return run_passes(halo_slabs, thresholds_pass, Pass(prepare_slab, output_schema))


def measure_slabs(masked_slabs: DataFrame) -> DataFrame:
    """Compute the partial aggregates for ``run_signals`` from the original image of slabs with all three masks."""
    return run_passes(
        masked_slabs, intensity.percentiles_pass(), Pass(_measure_slab, _SIGNALS_SCHEMA)
    )


def run_signals(slab_metrics: DataFrame) -> DataFrame:
    """Aggregate the output of ``prepare_slabs`` or ``measure_slabs`` by run.

    Returns DVARS (``steps``), the mean ``csf`` and ``wm`` time series, and summary counts. A time series is null if
    its mask is empty. ``intact_voxels`` is the number of image voxels covered by the slabs.
    """
    metric_names = [column.split()[0] for column in _SIGNALS_SCHEMA.split(",")]
    partials = slab_metrics.select(*RUN_KEY, "slab", *metric_names)
    output_schema = f"{intensity.TOTALS_SCHEMA}, {TISSUE_SUMS_SCHEMA}, {_COUNTS_SCHEMA}"
    totals = reduce_groups(
        partials,
        RUN_KEY,
        partial(intensity.merge_slab_measures, names=metric_names),
        output_schema,
        order=["slab"],
    )
    mean_exprs = {
        roi: f"if(n_{roi} > 0, transform({roi}_sums, summed -> summed / n_{roi}), NULL)"
        for roi in TISSUES
    }
    return totals.select(
        *RUN_KEY,
        "n_brain",
        "n_despiked",
        "intact_voxels",
        *aliased_columns(steps=intensity.DVARS, **mean_exprs),
    )


def despiked_tissue_means(masked_slabs: DataFrame) -> DataFrame:
    """Compute only the despiked tissue series, as in ``prepare_slabs``, and brain voxel count (``n_brain``) per run."""
    slab_sums = map_rows(
        masked_slabs, _despiked_sums, f"{TISSUE_SUMS_SCHEMA}, n_brain int", keep=RUN_KEY
    )
    return slab_sums.groupBy(*RUN_KEY).agg(
        *aliased_columns(**tissue_aggregates(), n_brain="sum(n_brain)")
    )


def residual_deviations(prepared_slabs: DataFrame) -> DataFrame:
    """Average the brain voxels' median absolute deviations in ``prepare_slabs`` output by run, as ``residual_mad``."""
    masked_slabs = prepared_slabs.where("masked IS NOT NULL")
    slab_sums = map_rows(
        masked_slabs, _summed_deviation, "deviation double", keep=[*RUN_KEY, "n_brain"]
    )
    return slab_sums.groupBy(*RUN_KEY).agg(
        *aliased_columns(residual_mad="sum(deviation) / sum(n_brain)")
    )


def preparation_report(nuisance: DataFrame, prepared_slabs: DataFrame) -> DataFrame:
    """Report each run's preprocessing metrics and whether it is valid for modeling (``status``).

    ``nuisance`` must have been built from ``run_signals(prepared_slabs)``.
    """
    # Every voxel has the same sample count, so total variance is the sum of within- and between-voxel variance.
    pooled_aggs = aliased_columns(
        pooled_mean="avg(smooth_mean)",
        pooled_sd="sqrt(avg(smooth_sd * smooth_sd) + var_pop(smooth_mean))",
    )
    pooled_stats = (
        to_voxels(prepared_slabs, *smoothing.SMOOTH_MAPS, inside="brain")
        .groupBy(*RUN_KEY)
        .agg(*pooled_aggs)
    )
    status_expr = f"""
        CASE WHEN NOT ({IS_INTACT}) THEN 'broken_image'
             WHEN n_brain = 0 THEN 'no_mask'
             WHEN NOT is_complete THEN 'incomplete_nuisance'
             ELSE 'ok' END"""
    metric_exprs = {
        "n_despiked": "n_despiked",
        **{f"mean_{roi}": f"{total(roi)} / n_volumes" for roi in TISSUES},
        "smooth_mean": "pooled_mean",
        "smooth_sd": "pooled_sd",
    }
    guarded_exprs = {
        name: f"CASE WHEN n_brain > 0 THEN {expr} END"
        for name, expr in metric_exprs.items()
    }
    runs = merge_join(
        derive_columns(nuisance, status=status_expr), pooled_stats, on=RUN_KEY
    )
    return runs.select(
        *RUN_KEY,
        "status",
        "n_volumes",
        *aliased_columns(n_outliers="size(spikes)", **guarded_exprs),
    )


def _slab_histograms(
    series: np.ndarray,
    brain: np.ndarray,
    halo_voxels: int,
    n_voxels: int,
    *,
    despike: Despiker,
) -> dict:
    interior = slice(halo_voxels, halo_voxels + n_voxels)
    despiked_hist = histogram(despike(series[:, interior][:, brain[interior]])[0])
    original_hist = intensity.masked_histogram(series[:, interior], brain[interior])
    return original_hist | {
        f"despiked_{name}": values for name, values in despiked_hist.items()
    }


def _run_levels(parts: Iterator[dict]) -> dict:
    original_hist = despiked_hist = histogram(np.empty(0))
    for part in parts:
        original_hist = merge([original_hist, part])
        despiked_hist = merge(
            [despiked_hist, {name: part[f"despiked_{name}"] for name in despiked_hist}]
        )
    return intensity.percentiles_from_histograms([original_hist]) | {
        "brightness": smoothing.brightness_of(despiked_hist)
    }


def _prepare_slab(
    series: np.ndarray,
    brain: np.ndarray,
    csf: np.ndarray,
    wm: np.ndarray,
    threshold: float | None,
    brightness: float | None,
    nx: int,
    ny: int,
    voxel_mm: float,
    halo_voxels: int,
    n_voxels: int,
    *,
    half_width_mm: float,
    despike: Despiker,
) -> dict:
    interior = slice(halo_voxels, halo_voxels + n_voxels)
    brain_values, spike_scores = despike(series[:, brain])
    despiked = unmask(brain_values, brain)[:, interior]
    signals = intensity.measure_changes(series[:, interior], brain[interior], threshold)
    signals |= tissue_sums(despiked, csf[interior], wm[interior])
    n_despiked = unmask((spike_scores > SPIKE_FROM).sum(axis=0), brain)[interior].sum()
    signals |= {
        "n_brain": brain[interior].sum(),
        "n_despiked": n_despiked,
        "intact_voxels": n_voxels,
    }
    if brightness is None:
        return signals | {"series": None, "brain": None}
    smoothed = smoothing.smooth_values(
        brain_values,
        brain.reshape(-1, ny, nx),
        interior,
        brightness,
        voxel_mm / half_width_mm,
    )
    return (
        signals
        | smoothed
        | {
            "masked": (series * brain)[:, interior],
            "despiked": despiked.astype(np.float32),
        }
    )


def _measure_slab(
    series: np.ndarray,
    brain: np.ndarray,
    csf: np.ndarray,
    wm: np.ndarray,
    threshold: float | None,
) -> dict:
    counts = {"n_brain": brain.sum(), "n_despiked": 0, "intact_voxels": len(brain)}
    return (
        intensity.measure_changes(series, brain, threshold)
        | tissue_sums(series, csf, wm)
        | counts
    )


def _despiked_sums(
    series: np.ndarray, brain: np.ndarray, csf: np.ndarray, wm: np.ndarray
) -> dict:
    return tissue_sums(unmask(despike_series(series[:, brain])[0], brain), csf, wm) | {
        "n_brain": brain.sum()
    }


def _summed_deviation(masked: np.ndarray, brain: np.ndarray) -> dict:
    brain_values = masked[:, brain]
    return {
        "deviation": column_medians(
            np.abs(brain_values - column_medians(brain_values))
        ).sum()
    }

"""Spatial independent component analysis of a run.

The first pass computes a triangular factor per slab and merges the factors to get the leading time courses
(a tall-and-skinny SVD). A second pass projects the slabs onto those time courses. Only the few resulting maps
are gathered in a single task, where they are rotated to maximise non-Gaussianity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from voxelmill.functions.blocks import iter_block_slices
from voxelmill.functions.columns import derive_columns, literal, aliased_columns
from voxelmill.functions.kernels import map_rows, unmask
from voxelmill.operators.despiking import MAD_TO_SD
from voxelmill.operators.passes import Pass, run_passes
from voxelmill.operators.slabs import GRID_COLUMNS, to_voxels
from voxelmill.protocol import NOISE_SPIKE_THRESHOLD, RUN_KEY, VOLUME_KEY

N_COMPONENTS = 5

# Directions with a smaller singular value carry no signal.
_MIN_SINGULAR_VALUE = 0.01
# Expected value of ln(cosh(x)) for a standard normal x.
_GAUSSIAN_LEVEL = 0.3746
_MAX_ITERATIONS, _TOLERANCE = 300, 1e-5
# Half-width, in volumes, of the rolling median used as a time course's baseline.
_NEIGHBOURS = 4
# Up to this many values, a single factorisation uses little memory and avoids merging several.
_BLOCK_VALUES = 1 << 20
_COURSES_SCHEMA = "common_course array<double>, courses array<array<double>>"


def decompose(
    slabs: DataFrame, inside: str, n_components: int | None = None, at_least: int = 1
) -> DataFrame:
    """Compute up to ``n_components`` independent ``maps`` and their time ``courses`` per run, within a mask.

    By default the number of components is estimated from the run's singular values. Each voxel's temporal mean and
    each volume's mean over the mask (returned as ``common_course``) are subtracted first. Maps have zero mean and
    unit variance within the ``inside`` mask. Runs with fewer than ``at_least`` signal dimensions are dropped.
    """
    reduction_pass = Pass(
        _factor_slab,
        "n int, common_course array<double>, factor array<array<double>>",
        partial(_leading_courses, most=n_components, least=at_least),
        _COURSES_SCHEMA,
    )
    maps_schema = f"inside array<boolean>, maps array<array<double>>, {_COURSES_SCHEMA}"
    rotation_pass = Pass(
        _project_slab, maps_schema, _rotate_run, f"{maps_schema}, converged boolean"
    )
    return run_passes(
        derive_columns(slabs, inside=inside), reduction_pass, rotation_pass
    )


def _centred_blocks(series: np.ndarray, inside: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the demeaned time series within a mask, in voxel blocks large enough to factorise efficiently."""
    voxel_indices = np.flatnonzero(inside)
    min_block_size = (
        len(voxel_indices)
        if len(voxel_indices) * len(series) <= _BLOCK_VALUES
        else len(series)
    )
    for block_slice in iter_block_slices(
        len(voxel_indices), len(series), min_block_size
    ):
        values = series[:, voxel_indices[block_slice]]
        yield values - values.mean(axis=0)


def _factor_slab(series: np.ndarray, inside: np.ndarray) -> dict | None:
    if not inside.any():
        return None
    merged = _merge_factors(
        _centre_on_common_course(block.T) for block in _centred_blocks(series, inside)
    )
    return merged | {"factor": _compress(merged["factor"])}


def _centre_on_common_course(voxels: np.ndarray) -> dict:
    common_course = voxels.mean(axis=0)
    return {
        "n": len(voxels),
        "common_course": common_course,
        "factor": voxels - common_course,
    }


def _compress(matrix: np.ndarray) -> np.ndarray:
    """Return a matrix with the same Gram matrix and no more rows than columns, using QR if needed."""
    return (
        np.linalg.qr(matrix, mode="r") if matrix.shape[0] > matrix.shape[1] else matrix
    )


def _merge_factors(parts: Iterator[dict]) -> dict:
    first = next(parts)
    n = first["n"]
    common_course = first["common_course"]
    factor = first["factor"]
    for part in parts:
        delta = part["common_course"] - common_course
        weight = part["n"] / (n + part["n"])
        factor = _compress(
            np.vstack([factor, part["factor"], np.sqrt(n * weight) * delta])
        )
        n = n + part["n"]
        common_course = common_course + weight * delta
    return {"n": n, "common_course": common_course, "factor": factor}


def _leading_courses(
    parts: Iterator[dict], *, most: int | None, least: int
) -> dict | None:
    merged = _merge_factors(parts)
    n = merged["n"]
    common_course = merged["common_course"]
    _, s, vt = np.linalg.svd(merged["factor"], full_matrices=False)
    rank = min(
        most or _estimate_rank(s, n, len(common_course)),
        np.count_nonzero(s >= _MIN_SINGULAR_VALUE),
    )
    if rank < max(least, 1):
        return None
    return {
        "common_course": common_course,
        "courses": vt[:rank] * s[:rank, None] / np.sqrt(n),
    }


def _estimate_rank(singular_values: np.ndarray, n_voxels: int, n_volumes: int) -> int:
    """Count the singular values above the hard threshold of Gavish and Donoho (2014), returning at least 1."""
    aspect_ratio = min(n_voxels, n_volumes) / max(n_voxels, n_volumes)
    threshold = np.polyval([0.56, -0.95, 1.82, 1.43], aspect_ratio) * np.median(
        singular_values[: min(n_voxels, n_volumes)]
    )
    return max(np.count_nonzero(singular_values > threshold), 1)


def _project_slab(
    series: np.ndarray,
    inside: np.ndarray,
    common_course: np.ndarray,
    courses: np.ndarray,
) -> dict:
    projection = courses / np.square(courses).sum(axis=1, keepdims=True)
    maps = np.hstack(
        [
            projection @ (block - common_course[:, None])
            for block in _centred_blocks(series, inside)
        ]
    )
    return {
        "inside": inside,
        "maps": maps,
        "common_course": common_course,
        "courses": courses,
    }


def _rotate_run(parts: Iterator[dict]) -> dict:
    parts = list(parts)
    whitened = np.hstack([part["maps"] for part in parts])
    inside = np.hstack([part["inside"] for part in parts])
    rotation, converged = _fit_ica_rotation(whitened)
    # Sort components by descending variance and flip signs so that each map has positive skew.
    rotation = rotation[
        np.argsort(-np.linalg.norm(rotation @ parts[0]["courses"], axis=1))
    ]
    rotation *= np.where(
        ((rotation @ whitened) ** 3).sum(axis=1, keepdims=True) < 0, -1, 1
    )
    return {
        "inside": inside,
        "maps": unmask(rotation @ whitened, inside),
        "courses": rotation @ parts[0]["courses"],
        "common_course": parts[0]["common_course"],
        "converged": converged,
    }


def _fit_ica_rotation(whitened: np.ndarray) -> tuple[np.ndarray, bool]:
    """Run squared symmetric FastICA (Miettinen et al. 2017), damping any step that would lower the score."""

    def non_gaussianity(maps: np.ndarray) -> np.ndarray:
        abs_maps = np.abs(maps)
        return (
            (abs_maps + np.log1p(np.exp(-2 * abs_maps))).mean(axis=1, keepdims=True)
            - np.log(2)
            - _GAUSSIAN_LEVEL
        )

    rotation = np.eye(len(whitened))
    contrasts = non_gaussianity(whitened)
    damping = 0.0
    for _ in range(_MAX_ITERATIONS):
        gradients = np.tanh(rotation @ whitened)
        curvature = 1 - np.square(gradients).mean(axis=1, keepdims=True)
        update = contrasts * (
            gradients @ whitened.T / whitened.shape[1] - curvature * rotation
        )
        u, _, vt = np.linalg.svd(update + damping * np.abs(update).max() * rotation)
        candidate = u @ vt
        candidate_contrasts = non_gaussianity(candidate @ whitened)
        score = np.square(contrasts).sum()
        candidate_score = np.square(candidate_contrasts).sum()
        if candidate_score > score:
            rotation = candidate
            contrasts = candidate_contrasts
            damping = damping / 2
        else:
            damping = max(4 * damping, 0.02)
        if abs(candidate_score - score) <= _TOLERANCE * score:
            return rotation, True
    return rotation, False


def loadings(components: DataFrame) -> DataFrame:
    """Explode the maps from ``decompose`` into one row per component and voxel."""
    maps = components.selectExpr(
        *RUN_KEY, *GRID_COLUMNS, "inside", "posexplode(maps) AS (number, loading)"
    )
    numbered = derive_columns(maps, component_no="number + 1")
    return to_voxels(
        numbered, "loading", inside="inside", key=[*RUN_KEY, "component_no"]
    )


def find_failed_decompositions(runs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``runs`` that had too little signal to be decomposed, or whose rotation did not converge."""
    failed = (
        runs.select(*RUN_KEY)
        .distinct()
        .join(components, list(RUN_KEY), "left")
        .where("converged IS NOT TRUE")
    )
    return failed.select(
        *RUN_KEY,
        *aliased_columns(
            reason="if(converged IS NULL, 'too_few_dimensions', 'not_converged')"
        ),
    )


def course_spikes(
    components: DataFrame, threshold: float = NOISE_SPIKE_THRESHOLD
) -> DataFrame:
    """Return the component with the largest absolute z-score at each volume, and flag spikes above ``threshold``.

    The baseline is a rolling median, so a sustained level shift is not flagged. The standard deviation is estimated
    from the median absolute deviation (MAD), which is robust to spikes.

    ``common_course`` is included as component 0, so that spikes affecting all voxels equally are also detected.
    """
    peaks = map_rows(
        components,
        _peak_scores,
        "component_no array<int>, peak_z array<double>",
        keep=RUN_KEY,
    )
    volumes = peaks.selectExpr(
        *RUN_KEY, "component_no", "posexplode(peak_z) AS (t, peak_z)"
    )
    is_outlier_sql = f"peak_z > {literal(float(threshold))} AS is_outlier"
    return volumes.selectExpr(
        *VOLUME_KEY, "component_no[t] AS component_no", "peak_z", is_outlier_sql
    )


def _peak_scores(common_course: np.ndarray, courses: np.ndarray) -> dict:
    series = np.vstack([common_course, courses])
    abs_deviations = np.abs(series - np.median(series, axis=1, keepdims=True))
    # The MAD is zero when most volumes are constant or blank, so use half the mean absolute deviation as a floor.
    robust_sd = np.maximum(
        MAD_TO_SD * np.median(abs_deviations, axis=1), abs_deviations.mean(axis=1) / 2
    )[:, None]
    padded = np.pad(series, ((0, 0), (_NEIGHBOURS, _NEIGHBOURS)), mode="median")
    baseline = np.median(
        sliding_window_view(padded, 2 * _NEIGHBOURS + 1, axis=1), axis=2
    )
    z_scores = np.abs(series - baseline) / np.where(robust_sd > 1e-9, robust_sd, np.inf)
    return {"component_no": z_scores.argmax(axis=0), "peak_z": z_scores.max(axis=0)}

"""First-level general linear model (GLM), fitted to every brain voxel of a run.

A run's task and nuisance regressors are replicated to its slabs, and each slab is fitted in one matrix product.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.arrays import coordinates
from voxelmill.functions.columns import derive_columns, aliased_columns
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.shuffles import merge_join
from voxelmill.operators.slabs import (
    SLAB_LAYOUT_COLUMNS,
    join_to_slabs,
    replicate_per_slab,
)
from voxelmill.protocol import REST, RUN_KEY

PREWHITENING_PASSES = 3

# Voxels with a smaller residual sum of squares, such as constant ones, have no usable variance.
_MIN_RESIDUAL = 0.01
# A standardised design is rank deficient if its ratio of smallest to largest singular value is at most this.
RANK_TOLERANCE = 1e-11
# Prewhitening needs one matrix per voxel; this limits the number of matrix elements in memory at once.
_PREWHITENING_ELEMENTS = 1 << 21


def nuisance_matrix(confounds: np.ndarray, spikes: np.ndarray) -> np.ndarray:
    """Build a run's nuisance regressors: its confounds, followed by one indicator column per spike."""
    return np.hstack([confounds, np.arange(len(confounds))[:, None] == spikes])


def standardise(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-constant columns centred and scaled to unit norm, with their mask and norms before scaling."""
    non_constant = np.ptp(columns, axis=0) > 0
    centred = columns[:, non_constant] - columns[:, non_constant].mean(axis=0)
    norms = np.linalg.norm(centred, axis=0)
    return centred / norms, non_constant, norms


def fit(
    brain_slabs: DataFrame,
    designs: DataFrame,
    nuisance: DataFrame,
    prewhiten: bool = False,
) -> DataFrame:
    """Fit the GLM to each task run. Per slab, ``cope`` and ``varcope`` hold one map per entry of ``contrast_nos``.

    Map values correspond to the flat voxel indices in ``places``. ``left_out`` lists the regressors dropped for being
    constant. A slab without maps has a ``problem``: ``no_log``, ``incomplete_nuisance``, ``no_task_column``,
    ``too_few_volumes``, ``rank_deficient`` or ``no_voxels``. With ``prewhiten``, each voxel is refitted using
    its own AR(1) coefficient ``rho`` (Prais and Winsten 1954).
    """
    runs = merge_join(nuisance.where(f"run != '{REST}'"), designs, on=RUN_KEY)
    output_schema = f"""
        problem string, left_out array<string>, dof int, contrast_nos array<int>, peak_t double, places array<int>,
        {"rho array<double>," if prewhiten else ""} cope array<array<double>>, varcope array<array<double>>"""
    slabs = join_to_slabs(brain_slabs, replicate_per_slab(runs, "image_voxels"))
    return map_rows(
        slabs,
        partial(_fit_slab, prewhiten=prewhiten),
        output_schema,
        keep=SLAB_LAYOUT_COLUMNS,
    )


def _fit_slab(
    series: np.ndarray,
    brain: np.ndarray,
    first_voxel: int,
    ev_names: np.ndarray | None,
    regressors: np.ndarray | None,
    weights: np.ndarray | None,
    confounds: np.ndarray,
    spikes: np.ndarray,
    *,
    prewhiten: bool,
) -> dict:
    if regressors is None:
        return {"problem": "no_log"}
    task_matrix, non_constant, norms = standardise(regressors.T)
    result = {"left_out": ev_names[~non_constant]}
    if not np.isfinite(confounds).all():
        return result | {"problem": "incomplete_nuisance"}
    if not non_constant.any():
        return result | {"problem": "no_task_column"}
    # Centring all columns and series replaces the intercept and costs one degree of freedom.
    design = np.hstack(
        [task_matrix, standardise(nuisance_matrix(confounds, spikes))[0]]
    )
    dof = design.shape[0] - design.shape[1] - 1
    if dof < 1:
        return result | {"problem": "too_few_volumes"}
    basis, s, vt = np.linalg.svd(design, full_matrices=False)
    if s[-1] <= RANK_TOLERANCE * s[0]:
        return result | {"problem": "rank_deficient"}
    contrast_indices = np.flatnonzero(weights[non_constant].any(axis=0))
    contrasts = (
        (weights[non_constant][:, contrast_indices].T / norms) @ vt.T[: len(norms)] / s
    )
    maps = _fit_voxels(series[:, brain], basis, contrasts, dof, prewhiten)
    if maps is None:
        return result | {"problem": "no_voxels"}
    voxel_indices = first_voxel + np.flatnonzero(brain)[maps.pop("usable")]
    result |= {
        "dof": dof,
        "contrast_nos": contrast_indices + 1,
        "peak_t": (maps["cope"] / np.sqrt(maps["varcope"])).max(),
    }
    return result | maps | {"places": voxel_indices}


def _fit_voxels(
    series: np.ndarray,
    basis: np.ndarray,
    contrasts: np.ndarray,
    dof: int,
    prewhiten: bool,
) -> dict | None:
    """Fit least squares on an orthonormal basis of the design. ``contrasts`` must be expressed in that basis."""
    centred = series - series.mean(axis=0)
    beta = basis.T @ centred
    residuals = centred - basis @ beta
    rss = np.square(residuals).sum(axis=0)
    usable = rss >= _MIN_RESIDUAL
    if not usable.any() or not len(contrasts):
        return None
    if not prewhiten:
        unscaled_variances = np.square(contrasts).sum(axis=1)
        varcope = np.outer(unscaled_variances, rss[usable] / dof)
        return {
            "usable": usable,
            "cope": contrasts @ beta[:, usable],
            "varcope": varcope,
        }
    voxel_indices = np.flatnonzero(usable)
    chunk_size = max(1, _PREWHITENING_ELEMENTS // basis.shape[1] ** 2)
    chunks = np.split(voxel_indices, range(chunk_size, len(voxel_indices), chunk_size))
    parts = [
        _refit_prewhitened(basis, contrasts, beta[:, chunk], residuals[:, chunk], dof)
        for chunk in chunks
    ]
    return {"usable": usable} | {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def _refit_prewhitened(
    basis: np.ndarray,
    contrasts: np.ndarray,
    beta: np.ndarray,
    ols_residuals: np.ndarray,
    dof: int,
) -> dict:
    """Solve each voxel's whitened normal equations for a correction to its OLS fit.

    The whitened Gram matrix is quadratic in rho, so the design matrix itself is never transformed.
    """
    basis = np.hstack([basis, np.full((len(basis), 1), len(basis) ** -0.5)])
    lagged = basis[1:].T @ basis[:-1]
    gram_terms = np.stack(
        [np.eye(basis.shape[1]), -(lagged + lagged.T), basis[1:-1].T @ basis[1:-1]]
    )
    moments = np.stack(
        [
            basis.T @ ols_residuals,
            -(basis[1:].T @ ols_residuals[:-1] + basis[:-1].T @ ols_residuals[1:]),
            basis[1:-1].T @ ols_residuals[1:-1],
        ]
    )
    residuals = ols_residuals
    for _ in range(PREWHITENING_PASSES):
        rho = (residuals[1:] * residuals[:-1]).sum(axis=0) / np.square(residuals).sum(
            axis=0
        )
        powers = np.vander(rho, 3, increasing=True)
        gram = np.tensordot(powers, gram_terms, 1)
        correction = np.linalg.solve(
            gram, np.einsum("vk,kpv->vp", powers, moments)[..., None]
        )[..., 0].T
        residuals = ols_residuals - basis @ correction
    rss = (1 - rho**2) * residuals[0] ** 2 + np.square(
        residuals[1:] - rho * residuals[:-1]
    ).sum(axis=0)
    padded_contrasts = np.pad(contrasts, ((0, 0), (0, 1)))
    unscaled_variances = np.einsum(
        "cp,vpc->cv", padded_contrasts, np.linalg.solve(gram, padded_contrasts.T)
    )
    return {
        "cope": contrasts @ (beta + correction[:-1]),
        "varcope": unscaled_variances * rss / dof,
        "rho": rho,
    }


def contrast_voxels(maps: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode the maps from ``fit`` into one row per run, contrast and fitted voxel, with the t statistic."""
    contrasts = maps.selectExpr(
        "*", "posexplode(contrast_nos) AS (number, contrast_no)"
    )
    value_columns = {"rho": "rho[member]"} if "rho" in maps.columns else {}
    value_columns |= {
        "cope": "cope[number][member]",
        "varcope": "varcope[number][member]",
    }
    exploded = contrasts.selectExpr("*", "posexplode(places) AS (member, place)")
    voxels = derive_columns(exploded, **coordinates("place"), **value_columns)
    stat_columns = [*value_columns, "cope / sqrt(varcope) AS tstat", "dof"]
    return voxels.selectExpr(
        *RUN_KEY, *keep, "contrast_no", "x", "y", "z", *stat_columns
    )


def fit_report(maps: DataFrame) -> DataFrame:
    """Summarise ``fit`` per run: status (``fitted`` or a problem), degrees of freedom, ``peak_t`` and ``left_out``."""
    aggregations = aliased_columns(
        status="if(any(problem IS NULL), 'fitted', max(problem))",
        dof="max(dof)",
        peak_t="max(peak_t)",
        left_out="first(left_out)",
    )
    return maps.groupBy(*RUN_KEY).agg(*aggregations)

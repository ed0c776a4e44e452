"""Affine registration into standard space.

Three transforms are estimated: run to structural image, structural image to study template, and study template
to standard template. They are composed so that each image is resampled only once. An ``affine`` here is a
4x4 matrix that maps voxel coordinates in the target space to voxel coordinates in the source image.

The two templates are broadcast because their size does not grow with the study.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voxelmill.functions.columns import (
    derive_columns,
    literal,
    literals,
    aliased_columns,
)
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.resampling import gradients, grid_points, warp
from voxelmill.functions.shuffles import repartition_across_cores, merge_join
from voxelmill.protocol import RUN_KEY, SESSION_KEY, STANDARD_TEMPLATE, STUDY_TEMPLATE

IMAGE_KEY = ("session_id", "image_name", "template_name")

_SHAPE = "array(nz, ny, nx)"
_TRANSFORM_SCHEMA = "affine array<array<double>>, converged boolean"
_MAX_ITERATIONS, _MIN_GAIN = 60, 1e-3


def register_structural_images(anatomy: DataFrame, templates: DataFrame) -> DataFrame:
    """Register each session's ``t1`` image to the study template.

    Returns the image as ``vox`` and ``shape``, and the template-to-image ``affine``. The ``status`` is ``ok``, or
    ``blank`` for a constant image, which has no transform.
    """
    images = derive_columns(
        _get_structural_images(anatomy),
        status=f"if({_is_constant('vox')}, 'blank', 'ok')",
    )
    image_pairs = _join_templates(
        images, _select_fixed_images(templates), STUDY_TEMPLATE
    )
    return map_rows(
        image_pairs,
        _register_image,
        _TRANSFORM_SCHEMA,
        keep=["session_id", "status", "vox", "shape"],
    )


def register_functional_images(mean_images: DataFrame, anatomy: DataFrame) -> DataFrame:
    """Register each run's image from ``compute_mean_images`` to the session's ``t1`` image.

    Returns the image as ``vox`` and ``shape``, and the T1-to-run ``affine``. All runs are retained, but those with
    a ``status`` of ``blank`` (constant image) or ``no_t1`` have no transform.
    """
    runs = repartition_across_cores(
        mean_images.selectExpr(*RUN_KEY, "mean_value AS vox", f"{_SHAPE} AS shape"),
        *SESSION_KEY,
    )
    t1_images = _get_structural_images(anatomy).where(f"NOT {_is_constant('vox')}")
    image_pairs = merge_join(
        runs,
        t1_images.selectExpr("session_id", "vox AS fixed", "shape AS fixed_shape"),
        on=SESSION_KEY,
    )
    status_expr = f"CASE WHEN {_is_constant('vox')} THEN 'blank' WHEN fixed IS NULL THEN 'no_t1' ELSE 'ok' END"
    return map_rows(
        derive_columns(image_pairs, status=status_expr),
        _register_image,
        _TRANSFORM_SCHEMA,
        keep=[*RUN_KEY, "status", "vox", "shape"],
    )


def register_templates(templates: DataFrame) -> DataFrame:
    """Return each template's image as ``fixed`` and ``fixed_shape``, with its ``affine`` to the study template."""
    study_template = templates.where(f"template_name = '{STUDY_TEMPLATE}'").selectExpr(
        "vox", f"{_SHAPE} AS shape"
    )
    image_pairs = _join_templates(
        study_template,
        _select_fixed_images(templates),
        STUDY_TEMPLATE,
        STANDARD_TEMPLATE,
    )
    return map_rows(
        image_pairs,
        _register_image,
        _TRANSFORM_SCHEMA,
        keep=["template_name", "fixed", "fixed_shape"],
    )


def resample_to_templates(
    structural: DataFrame, functional: DataFrame, templates: DataFrame, masks: DataFrame
) -> DataFrame:
    """Compose the transforms and resample each image onto both templates.

    Returns one row per session, ``image_name`` (``t1`` or a run label) and template, with a ``status``. Rows that are
    ``ok`` hold the resampled ``vox`` and brain ``mask``, the template-to-image ``affine`` and its ``inverse``, and
    whether all registrations ``converged``. ``cc`` is the correlation with the template, and ``dice`` is the overlap
    after thresholding each image at its own mean intensity.
    """
    registration_cols = ["status", "vox", "shape", "converged"]
    t1_images = structural.selectExpr(
        "session_id", "'t1' AS image_name", *registration_cols, "affine AS to_t1"
    )
    brain_masks = (
        masks.where("roi = 'brain'")
        .select(*RUN_KEY, "weights")
        .dropDuplicates(list(RUN_KEY))
    )
    runs = merge_join(
        functional.selectExpr(*RUN_KEY, *registration_cols, "affine AS to_run"),
        brain_masks,
        on=RUN_KEY,
    )
    runs = merge_join(
        runs,
        t1_images.selectExpr("session_id", "to_t1", "converged AS t1_converged"),
        on=SESSION_KEY,
    )
    images = runs.withColumnRenamed("run", "image_name").unionByName(
        t1_images, allowMissingColumns=True
    )
    template_transforms = register_templates(templates).withColumnsRenamed(
        {"affine": "to_study", "converged": "template_converged"}
    )
    transform_chains = _join_templates(
        images, template_transforms, STUDY_TEMPLATE, STANDARD_TEMPLATE
    )
    transform_chains = derive_columns(
        transform_chains,
        converged="converged AND t1_converged IS NOT FALSE AND template_converged",
    )
    output_schema = """
        nx int, ny int, nz int, vox array<float>, mask array<float>,
        affine array<array<double>>, inverse array<array<double>>, cc double, dice double"""
    return map_rows(
        transform_chains,
        _apply_transform_chain,
        output_schema,
        keep=[*IMAGE_KEY, "status", "converged"],
    )


def with_inverse_affine(transforms: DataFrame) -> DataFrame:
    """Add the ``inverse`` of each ``affine``, dropping the image columns and any rows without a transform."""
    passthrough_cols = [
        name for name in transforms.columns if name not in ("vox", "shape")
    ]
    return map_rows(
        transforms.where("affine IS NOT NULL"),
        _invert_affine,
        "inverse array<array<double>>",
        passthrough_cols,
    )


def build_alignment_report(
    registered: DataFrame, resampled_maps: DataFrame
) -> DataFrame:
    """Report the affine matrix and similarity metrics for each row of ``resample_to_templates``.

    Also includes each image's map count and peak effect from ``resample_maps``.
    """
    map_aggs = aliased_columns(n_maps="int(count(*))", peak_cope="max(peak_cope)")
    map_stats = (
        resampled_maps.withColumnRenamed("run", "image_name")
        .groupBy(*IMAGE_KEY)
        .agg(*map_aggs)
    )
    matrix_exprs = {
        f"m{row + 1}{column + 1}": f"affine[{row}][{column}]"
        for row in range(3)
        for column in range(4)
    }
    report_cols = aliased_columns(
        **matrix_exprs,
        cc="cc",
        dice="dice",
        n_maps="if(status = 'ok', coalesce(n_maps, 0), NULL)",
    )
    return registered.join(map_stats, list(IMAGE_KEY), "left").select(
        *IMAGE_KEY, "status", *report_cols, "peak_cope"
    )


def get_failed_registrations(registered: DataFrame) -> DataFrame:
    """Return the rows of ``resample_to_templates`` that were skipped or did not converge, with the ``reason``."""
    reason_cols = aliased_columns(reason="if(status = 'ok', 'not_converged', status)")
    return registered.where("converged IS NOT TRUE").select(*IMAGE_KEY, *reason_cols)


def resample_maps(
    maps: DataFrame, registered: DataFrame, template: str = STANDARD_TEMPLATE
) -> DataFrame:
    """Resample first-level maps onto a template's grid, preserving their layout for higher-level models.

    A template voxel gets a value if at least half its interpolation weight comes from fitted voxels. Values are
    averaged over fitted voxels only, to avoid attenuation at the edge of the brain. ``peak_cope`` is the largest
    absolute effect before this normalisation.
    """
    contrasts = derive_columns(
        maps.selectExpr("*", "posexplode(contrast_nos) AS (number, contrast_no)"),
        cope="cope[number]",
        varcope="varcope[number]",
    )
    array_cols = ("places", "cope", "varcope")
    concat_exprs = {
        name: f"flatten(collect_list(struct({', '.join(array_cols)})).{name})"
        for name in array_cols
    }
    map_aggs = aliased_columns(
        shape=f"first({_SHAPE})",
        dof="max(dof)",
        left_out="first(left_out)",
        **concat_exprs,
    )
    native_maps = (
        repartition_across_cores(contrasts, *RUN_KEY)
        .groupBy(*RUN_KEY, "contrast_no")
        .agg(*map_aggs)
    )
    transforms = registered.where(
        f"status = 'ok' AND template_name = {literal(template)}"
    )
    transforms = transforms.selectExpr(
        "session_id", "image_name AS run", "template_name", "nx", "ny", "nz", "affine"
    )
    joined = merge_join(native_maps, transforms, on=RUN_KEY, how="inner")
    joined = derive_columns(
        joined, problem="string(NULL)", contrast_nos="array(contrast_no)"
    )
    passthrough_cols = [
        *RUN_KEY,
        "template_name",
        "nx",
        "ny",
        "nz",
        "problem",
        "left_out",
        "dof",
        "contrast_nos",
    ]
    output_schema = """
        peak_t double, peak_cope double, places array<int>, cope array<array<double>>, varcope array<array<double>>"""
    return map_rows(joined, _resample_map, output_schema, passthrough_cols)


def resample_masks(
    masks: DataFrame, functional: DataFrame, min_peak_weights: Mapping[str, float]
) -> DataFrame:
    """Resample binary structural masks, one column per region, onto each run's grid as rows of ``run_masks``.

    A weight is the fraction of a voxel inside the region, scaled up if needed so that the maximum reaches the region's
    entry in ``min_peak_weights``. This ensures that a region thinner than the run's voxels, as CSF often is, still
    retains its highest-fraction voxels.
    """
    stacked_masks = masks.selectExpr(
        "session_id",
        f"array({', '.join(min_peak_weights)}) AS masks",
        f"{_SHAPE} AS mask_shape",
    )
    joined = merge_join(
        functional.where("status = 'ok'"), stacked_masks, on=SESSION_KEY, how="inner"
    )
    kernel = partial(
        _resample_masks, peak=np.array([[peak] for peak in min_peak_weights.values()])
    )
    resampled = map_rows(joined, kernel, "shares array<array<float>>", keep=RUN_KEY)
    stack_args = ", ".join(
        f"{literal(roi)}, shares[{index}]" for index, roi in enumerate(min_peak_weights)
    )
    return resampled.selectExpr(
        *RUN_KEY, f"stack({len(min_peak_weights)}, {stack_args}) AS (roi, weights)"
    )


def _select_fixed_images(templates: DataFrame) -> DataFrame:
    return templates.selectExpr(
        "template_name", "vox AS fixed", f"{_SHAPE} AS fixed_shape"
    )


def _join_templates(images: DataFrame, templates: DataFrame, *names: str) -> DataFrame:
    exploded = images.selectExpr(
        "*", f"explode(array({literals(names)})) AS template_name"
    )
    return exploded.join(broadcast(templates), "template_name")


def _get_structural_images(anatomy: DataFrame) -> DataFrame:
    images = anatomy.where("image_kind = 't1'").selectExpr(
        "session_id", "vox", f"{_SHAPE} AS shape"
    )
    return images.dropDuplicates(["session_id"])


def _is_constant(image_col: str) -> str:
    return f"array_min({image_col}) = array_max({image_col})"


def _register_image(
    vox: np.ndarray,
    shape: np.ndarray,
    fixed: np.ndarray | None,
    fixed_shape: np.ndarray | None,
) -> dict:
    if fixed is None or not np.ptp(vox):
        return {}
    affine, converged = estimate_affine(
        vox.reshape(shape).astype(float), fixed.reshape(fixed_shape).astype(float)
    )
    return {"affine": affine, "converged": converged}


def _invert_affine(affine: np.ndarray) -> dict:
    return {"inverse": np.linalg.inv(affine)}


def estimate_affine(moving: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the affine that best aligns ``moving`` to ``fixed``, up to intensity scale, and a convergence flag.

    The estimate is initialised by matching centre of mass and spread, then refined by damped least squares.
    """
    to_normalised = np.linalg.inv(_affine_from_moments(fixed))
    normalised_coords = to_normalised @ np.vstack(
        [grid_points(fixed.shape), np.ones(fixed.size)]
    )

    def evaluate_affine(affine: np.ndarray) -> tuple[np.ndarray, float]:
        image = warp(moving[None], affine, fixed.shape)[0]
        image *= np.vdot(image, fixed) / max(np.vdot(image, image), 1e-12)
        return image, np.square(image - fixed).sum()

    affine, damping = _affine_from_moments(moving) @ to_normalised, 0.01
    image, error = evaluate_affine(affine)
    for _ in range(_MAX_ITERATIONS):
        jacobian = (gradients(image)[:, None, :] * normalised_coords).reshape(12, -1)
        normal_matrix = jacobian @ jacobian.T
        ridge = (damping * np.trace(normal_matrix) / 12 + 1e-12) * np.eye(12)
        step = np.linalg.solve(
            normal_matrix + ridge, jacobian @ (fixed - image).ravel()
        ).reshape(3, 4)
        trial_affine = affine @ (
            np.eye(4) + np.vstack([step @ to_normalised, np.zeros(4)])
        )
        trial_image, trial_error = evaluate_affine(trial_affine)
        gain = error - trial_error
        if gain > 0 and np.linalg.det(trial_affine) > 0:
            affine, image, error, damping = (
                trial_affine,
                trial_image,
                trial_error,
                damping / 3,
            )
        else:
            damping *= 10
        if abs(gain) <= _MIN_GAIN * error or damping > 10:
            return affine, True
    return affine, False


def _affine_from_moments(image: np.ndarray) -> np.ndarray:
    """Return the affine from normalised to voxel coordinates, based on the image's centre of mass and spread."""
    points = grid_points(image.shape)
    mass = np.abs(image).ravel()
    centre = points @ mass / mass.sum()
    affine = np.diag(
        [
            *np.sqrt(np.square(points - centre[:, None]) @ mass / mass.sum() + 1 / 12),
            1.0,
        ]
    )
    affine[:3, 3] = centre
    return affine


def _apply_transform_chain(
    status: str,
    vox: np.ndarray,
    weights: np.ndarray | None,
    shape: np.ndarray,
    to_run: np.ndarray | None,
    to_t1: np.ndarray | None,
    to_study: np.ndarray,
    fixed: np.ndarray,
    fixed_shape: np.ndarray,
) -> dict:
    if status != "ok":
        return {"vox": None}
    affine = (to_t1 if to_run is None else to_run @ to_t1) @ to_study

    def resample(image: np.ndarray) -> np.ndarray:
        return warp(image.reshape(1, *shape), affine, tuple(fixed_shape)).ravel()

    image = resample(vox)
    image_foreground = image > vox.mean()
    fixed_foreground = fixed > fixed.mean()
    return {
        **dict(zip(("nz", "ny", "nx"), fixed_shape)),
        "vox": image,
        "mask": (
            resample(weights)
            if weights is not None and len(weights) == len(vox)
            else None
        ),
        "affine": affine,
        "inverse": np.linalg.inv(affine),
        "cc": (
            np.corrcoef(image, fixed)[0, 1] if np.ptp(image) and np.ptp(fixed) else None
        ),
        "dice": 2
        * (image_foreground & fixed_foreground).sum()
        / max(image_foreground.sum() + fixed_foreground.sum(), 1),
    }


def _resample_map(
    places: np.ndarray,
    cope: np.ndarray,
    varcope: np.ndarray,
    shape: np.ndarray,
    affine: np.ndarray,
    nx: int,
    ny: int,
    nz: int,
) -> dict:
    images = np.zeros((3, shape.prod()))
    images[:, places] = np.ones(len(places)), cope, varcope
    coverage, cope, varcope = warp(
        images.reshape(3, *shape), affine, (nz, ny, nx)
    ).reshape(3, -1)
    covered_indices = np.flatnonzero(coverage >= 0.5)
    peak_cope = np.abs(cope).max()
    cope, varcope = (
        image[None, covered_indices] / coverage[covered_indices]
        for image in (cope, varcope)
    )
    peak_t = (cope / np.sqrt(varcope)).max() if len(covered_indices) else None
    return {
        "peak_t": peak_t,
        "peak_cope": peak_cope,
        "places": covered_indices,
        "cope": cope,
        "varcope": varcope,
    }


def _resample_masks(
    masks: np.ndarray,
    mask_shape: np.ndarray,
    affine: np.ndarray,
    shape: np.ndarray,
    *,
    peak: np.ndarray,
) -> dict:
    """Estimate each target voxel's partial volume fraction in each region by 2x2x2 supersampling."""
    subvoxel_to_voxel = np.diag([0.5, 0.5, 0.5, 1.0])
    subvoxel_to_voxel[:3, 3] = -0.25
    supersampled = warp(
        masks.reshape(-1, *mask_shape),
        np.linalg.inv(affine) @ subvoxel_to_voxel,
        tuple(2 * shape),
    )
    nz, ny, nx = shape
    fractions = (
        supersampled.reshape(-1, nz, 2, ny, 2, nx, 2)
        .mean(axis=(2, 4, 6))
        .reshape(len(masks), -1)
    )
    return {
        "shares": fractions
        / np.clip(fractions.max(axis=1, keepdims=True), 1e-9, peak)
        * peak
    }

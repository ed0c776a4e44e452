"""Structural image processing: tissue masks, skull-stripping and registration QC, and the study-specific template.

The standard templates are broadcast because they are a fixed pair of images, regardless of study size.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voxelmill.functions.arrays import collect_ordered, coordinates, total
from voxelmill.functions.columns import (
    derive_columns,
    derive_columns_once,
    literal,
    literals,
    aliased_columns,
)
from voxelmill.functions.kernels import map_rows, unmask
from voxelmill.functions.windows import window_correlations
from voxelmill.operators.slabs import to_voxels
from voxelmill.protocol import CORRELATION_RADIUS, SESSION_KEY

# Segmentation labels of white matter and ventricles, left and right. Any other label is grey matter.
TISSUE_LABELS = {"wm": (2, 41), "csf": (4, 43)}
REGIONS = (*TISSUE_LABELS, "gm")
SIMILARITY_BINS = 32

SHAPE = ("nx", "ny", "nz")


def select_images(anatomy: DataFrame, kind: str) -> DataFrame:
    """Select images of the given kind, deduplicated by session."""
    return anatomy.where(f"image_kind = {literal(kind)}").dropDuplicates(["session_id"])


def tissue_masks(anatomy: DataFrame) -> DataFrame:
    """Build binary masks for ``brain``, ``wm``, ``csf``, ``gm`` and each eroded ``<region>_core``."""
    schema = ", ".join(
        f"{name} array<smallint>"
        for name in ("brain", *REGIONS, *(f"{roi}_core" for roi in REGIONS))
    )
    return map_rows(
        select_images(anatomy, "labels"),
        _split_labels,
        schema,
        keep=["session_id", *SHAPE],
    )


def _split_labels(vox: np.ndarray, nx: int, ny: int, nz: int) -> dict:
    masks = {roi: np.isin(vox, labels) for roi, labels in TISSUE_LABELS.items()}
    masks["gm"] = (vox != 0) & ~masks["wm"] & ~masks["csf"]
    cores = {
        f"{roi}_core": _erode(mask.reshape(nz, ny, nx)).ravel()
        for roi, mask in masks.items()
    }
    return {"brain": vox != 0} | masks | cores


def _erode(mask: np.ndarray) -> np.ndarray:
    """Erode a binary mask, keeping voxels whose six face neighbours are all in the mask."""
    padded, eroded = np.pad(mask, 1), mask.copy()
    for axis in range(3):
        for shift in (-1, 1):
            eroded &= np.roll(padded, shift, axis)[1:-1, 1:-1, 1:-1]
    return eroded


def tissue_voxels(masks: DataFrame) -> DataFrame:
    """Explode ``tissue_masks`` into one row per labelled voxel, with its region and whether it is in the eroded mask."""
    voxels = to_voxels(
        masks, *REGIONS, *(f"{roi}_core" for roi in REGIONS), key=SESSION_KEY
    )
    columns = aliased_columns(
        roi="CASE "
        + " ".join(f"WHEN {roi} = 1 THEN {literal(roi)}" for roi in REGIONS)
        + " END",
        is_core=" + ".join(f"{roi}_core" for roi in REGIONS) + " > 0",
    )
    return voxels.select("session_id", "x", "y", "z", *columns).where("roi IS NOT NULL")


def mask_agreement(anatomy: DataFrame) -> DataFrame:
    """Compute the Dice overlap of each session's ``t1`` brain and ``alt_mask``, and find the slice that differs most."""
    kinds = {"main": "t1", "alt": "alt_mask"}
    image_aggs = {
        name: f"first(vox) FILTER (WHERE image_kind = '{kind}')"
        for name, kind in kinds.items()
    }
    pairs = anatomy.where(f"image_kind IN ({literals(kinds.values())})").groupBy(
        "session_id"
    )
    pairs = pairs.agg(*aliased_columns(plane="max(nx * ny)", **image_aggs)).where(
        "alt IS NOT NULL"
    )
    voxels = pairs.selectExpr("*", "posexplode(main) AS (place, value)")
    voxels = derive_columns(
        voxels, z="int(place div plane)", in_main="value > 0", in_alt="alt[place] > 0"
    )
    counts = {
        "n_both": "count_if(in_main AND in_alt)",
        "n_main_only": "count_if(in_main AND NOT in_alt)",
        "n_alt_only": "count_if(in_alt AND NOT in_main)",
    }
    slices = derive_columns(
        voxels.groupBy("session_id", "z").agg(*aliased_columns(**counts)),
        n_differing="n_main_only + n_alt_only",
    )
    scores = aliased_columns(
        **{name: f"sum({name})" for name in counts},
        dice="try_divide(2 * sum(n_both), 2 * sum(n_both) + sum(n_differing))",
        worst_z="(min(struct(-n_differing AS agreement, z)) FILTER (WHERE n_differing > 0)).z",
    )
    return slices.groupBy("session_id").agg(*scores)


def _select_warped_images(anatomy: DataFrame) -> DataFrame:
    """Select and deduplicate the images warped to a template, adding ``template_name``."""
    warps = anatomy.where("startswith(image_kind, 'to_')").dropDuplicates(
        ["session_id", "image_kind"]
    )
    return derive_columns(warps, template_name="substr(image_kind, length('to_') + 1)")


def _join_templates(anatomy: DataFrame, templates: DataFrame) -> DataFrame:
    return _select_warped_images(anatomy).join(
        broadcast(templates.selectExpr("template_name", "vox AS template")),
        "template_name",
    )


def template_similarity(anatomy: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute mean squared difference, correlation and mutual information between each warped image and its template."""
    pairs = _join_templates(anatomy, templates)
    return map_rows(
        pairs,
        _compute_similarity,
        "msq double, cc double, mi double",
        keep=["session_id", "template_name"],
    )


def _compute_similarity(vox: np.ndarray, template: np.ndarray) -> dict:
    image = vox.astype(np.int64)
    reference = template.astype(np.int64)
    joint = np.bincount(
        _bin_values(image) * SIMILARITY_BINS + _bin_values(reference),
        minlength=SIMILARITY_BINS**2,
    ) / len(image)
    joint = joint.reshape(SIMILARITY_BINS, SIMILARITY_BINS)
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    nonzero = joint > 0
    return {
        "msq": np.square(image - reference).mean(),
        "cc": (
            np.corrcoef(image, reference)[0, 1]
            if np.ptp(image) and np.ptp(reference)
            else None
        ),
        "mi": joint[nonzero] @ np.log(joint[nonzero] / marginal_product[nonzero]),
    }


def _bin_values(values: np.ndarray) -> np.ndarray:
    return np.minimum(
        SIMILARITY_BINS * (values - values.min()) // max(np.ptp(values), 1),
        SIMILARITY_BINS - 1,
    )


def local_correlation(
    anatomy: DataFrame, templates: DataFrame, radius: int = CORRELATION_RADIUS
) -> DataFrame:
    """Correlate each warped image with its template in cubic windows extending ``radius`` voxels from the centre.

    ``has_window`` is true where the template is above its mean and not constant within the window. The ``score`` map
    is 0 elsewhere, and also where the image is constant. ``local_cc`` is the mean over the ``n_windows`` valid windows.
    ``worst_cc`` is the minimum, and ``worst_x``, ``worst_y`` and ``worst_z`` locate its first occurrence.
    """
    if radius < 0:
        raise ValueError("the radius of a window cannot be negative")
    map_fields = "score array<double>, has_window array<boolean>"
    key = ["session_id", "template_name", *SHAPE]
    schema = f"{map_fields}, n_windows int, local_cc double, worst_cc double, worst int"
    scored = map_rows(
        _join_templates(anatomy, templates),
        partial(_local_scores, radius=radius),
        schema,
        key,
    )
    return derive_columns(
        scored, **{f"worst_{axis}": expr for axis, expr in coordinates("worst").items()}
    ).drop("worst")


def _local_scores(
    vox: np.ndarray, template: np.ndarray, nx: int, ny: int, nz: int, *, radius: int
) -> dict:
    foreground = template > template.sum(dtype=np.int64) // len(template)
    image, reference, centres = (
        values.reshape(nz, ny, nx) for values in (vox, template, foreground)
    )
    correlations = window_correlations(image, reference, radius, centres)
    has_window = unmask(~np.isnan(correlations), foreground)
    scores = correlations[~np.isnan(correlations)]
    result = {
        "score": unmask(scores, has_window),
        "has_window": has_window,
        "n_windows": len(scores),
    }
    if not len(scores):
        return result
    worst_index = np.flatnonzero(has_window)[np.argmax(scores <= scores.min() + 1e-9)]
    return result | {
        "local_cc": scores.mean(),
        "worst_cc": scores.min(),
        "worst": worst_index,
    }


def study_template(anatomy: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the voxelwise mean and standard deviation across subjects of warped brains scaled to mean intensity 1.

    Each subject's sessions are first averaged per voxel, so no task has to hold all of a subject's images.
    """
    warps = _select_warped_images(anatomy).join(
        broadcast(templates.select("template_name")), "template_name", "semi"
    )
    positive = "filter(vox, value -> value > 0)"
    warps = derive_columns_once(
        warps.where("array_max(vox) > 0"),
        brightness=f"{total(positive, '0L')} / size({positive})",
    )
    voxel_key = ["template_name", "nx", "ny", "place"]
    values = warps.selectExpr("*", "posexplode(vox) AS (place, value)")
    subject_means = values.groupBy(*voxel_key, "subject_id").agg(
        *aliased_columns(value="avg(value / brightness)")
    )
    aggregates = aliased_columns(
        n_subjects="count(*)",
        mean_value="avg(value)",
        sd_value="stddev_pop(value)",
        brain_share="avg(int(value > 0))",
    )
    voxel_stats = derive_columns(
        subject_means.groupBy(*voxel_key).agg(*aggregates), **coordinates("place")
    )
    return voxel_stats.select(
        "template_name",
        "x",
        "y",
        "z",
        "n_subjects",
        "mean_value",
        "sd_value",
        "brain_share",
    )


def template_images(template: DataFrame) -> DataFrame:
    """Assemble ``study_template`` rows into a mean image and a standard deviation image per template."""
    shape = {f"n{axis}": f"max({axis}) + 1" for axis in "xyz"}
    images = {
        name: collect_ordered(name, "struct(z, y, x)")
        for name in ("mean_value", "sd_value")
    }
    return template.groupBy("template_name").agg(*aliased_columns(**shape, **images))

"""Segment structural brain images into cerebrospinal fluid (CSF), grey matter and white matter.

Intensity varies between sessions, so a three-component Gaussian mixture with a shared variance is fitted to
each image's intensity histogram. The fit is unsupervised. In order of increasing intensity, the classes are
CSF, grey matter and white matter.
"""

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.columns import aliased_columns
from voxelmill.functions.histograms import histogram, quantiles
from voxelmill.functions.kernels import map_rows, unmask
from voxelmill.operators.anatomy import SHAPE, select_images
from voxelmill.operators.slabs import to_voxels
from voxelmill.protocol import MASK_THRESHOLD, SESSION_KEY

PROBABILITY_COLUMNS = ("p_csf", "p_gm", "p_wm")

# Initial class means, as fractions of the brightest tissue's intensity.
_INITIAL_MEANS = np.array([0.25, 0.6, 0.92])
_MAX_ITERATIONS = 100


def segment_tissues(anatomy: DataFrame) -> DataFrame:
    """Return each session's ``brain`` mask, three tissue probability maps, ``in_wm_mask`` and ``converged`` flag."""
    probability_schema = ", ".join(
        f"{name} array<double>" for name in PROBABILITY_COLUMNS
    )
    output_schema = f"brain array<boolean>, {probability_schema}, in_wm_mask array<boolean>, converged boolean"
    return map_rows(
        select_images(anatomy, "t1"),
        _segment_image,
        output_schema,
        keep=["session_id", *SHAPE],
    )


def _segment_image(vox: np.ndarray) -> dict | None:
    brain = vox > 0
    if not brain.any():
        return None
    intensity_histogram = histogram(vox[brain])
    posteriors, converged = _fit_mixture(intensity_histogram)
    probability_maps = unmask(
        posteriors[:, np.searchsorted(intensity_histogram["levels"], vox[brain])], brain
    )
    masks = {"brain": brain, "in_wm_mask": probability_maps[2] >= MASK_THRESHOLD}
    return masks | dict(zip(PROBABILITY_COLUMNS, probability_maps), converged=converged)


def _fit_mixture(intensity_histogram: dict) -> tuple[np.ndarray, bool]:
    """Fit by expectation-maximisation. Return the class posteriors at each intensity level and a convergence flag."""
    (p97,) = quantiles(intensity_histogram, [0.97])
    # Clip high intensities so that vessels and saturated voxels do not form their own class.
    levels = np.minimum(intensity_histogram["levels"] / p97, 1.2)
    counts = intensity_histogram["counts"]
    means = _INITIAL_MEANS
    weights = np.full(3, 1 / 3)
    variance = 0.01
    for _ in range(_MAX_ITERATIONS):
        log_probs = np.log(weights)[:, None] - np.square(levels - means[:, None]) / (
            2 * variance
        )
        posteriors = np.exp(log_probs - log_probs.max(axis=0))
        posteriors /= posteriors.sum(axis=0)
        # A pseudo-count of one at each initial mean prevents a class that is absent from the image from collapsing.
        class_counts = posteriors @ counts + 1
        previous_means = means
        means = (posteriors @ (counts * levels) + _INITIAL_MEANS) / class_counts
        weights = class_counts / class_counts.sum()
        variance = max(
            (posteriors * np.square(levels - means[:, None])).sum(axis=0)
            @ counts
            / counts.sum(),
            1e-4,
        )
        if converged := np.abs(means - previous_means).max() < 1e-6:
            break
    return posteriors[np.argsort(means)], converged


def explode_segmented_voxels(segmented: DataFrame) -> DataFrame:
    """Explode the output of ``segment_tissues`` into one row per brain voxel, with its most probable ``tissue``."""
    voxels = to_voxels(
        segmented, *PROBABILITY_COLUMNS, "in_wm_mask", inside="brain", key=SESSION_KEY
    )
    tissue_sql = "CASE greatest(p_csf, p_gm, p_wm) WHEN p_wm THEN 'wm' WHEN p_gm THEN 'gm' ELSE 'csf' END"
    return voxels.select(
        "session_id",
        "x",
        "y",
        "z",
        *aliased_columns(tissue=tissue_sql),
        *PROBABILITY_COLUMNS,
        "in_wm_mask",
    )

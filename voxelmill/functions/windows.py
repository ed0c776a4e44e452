"""Sliding-window sums and correlations around every voxel, at a cost independent of the window size."""

import numpy as np


def window_sums(image: np.ndarray, radius: int) -> np.ndarray:
    """Compute the exact sum of voxels within ``radius`` on every axis, using a summed-area table (Crow 1984).

    Windows are truncated at the image boundary.
    """
    table = np.pad(image.astype(np.int64), (1, 0))
    for axis in range(image.ndim):
        table.cumsum(axis, out=table)
    for axis, length in enumerate(image.shape):
        indices = np.arange(length)
        table = table.take(np.minimum(indices + radius + 1, length), axis) - table.take(
            (indices - radius).clip(0), axis
        )
    return table


def window_correlations(
    image: np.ndarray, template: np.ndarray, radius: int, mask: np.ndarray
) -> np.ndarray:
    """Compute the Pearson correlation of two 16-bit integer images in the window around each voxel in ``mask``.

    The result is NaN where the template is constant, and 0 where only the image is constant.
    """

    def masked_sums(values: np.ndarray) -> np.ndarray:
        return window_sums(values, radius)[mask]

    counts = masked_sums(np.ones(image.shape, int))
    images = [image.astype(np.int64), template.astype(np.int64)]
    sums = [masked_sums(values) for values in images]
    # Shift by each window's rounded mean to avoid catastrophic cancellation. The products remain exact integers
    # (0 for a constant window), and the remaining floating-point correction is too small to cancel them.
    shifts = [(2 * total + counts) // (2 * counts) for total in sums]
    residuals = [total - counts * shift for total, shift in zip(sums, shifts)]

    def comoment(i: int, j: int) -> np.ndarray:
        shifted_comoment = (
            masked_sums(images[i] * images[j])
            - shifts[i] * sums[j]
            - shifts[j] * residuals[i]
        )
        return shifted_comoment - residuals[i] * (residuals[j] / counts)

    ss_x, ss_y = comoment(0, 0), comoment(1, 1)
    scores = np.divide(
        comoment(0, 1),
        np.sqrt(ss_x * ss_y),
        out=np.zeros(len(counts)),
        where=ss_x * ss_y > 0,
    )
    return np.where(ss_y > 0, scores.clip(-1, 1), np.nan)

"""Exact Euclidean distance transform on a voxel grid."""

import numpy as np


def distance_transform(mask: np.ndarray, voxel_mm: float) -> np.ndarray:
    """Return each voxel's distance in millimetres to the nearest mask voxel, or infinity if the mask is empty.

    Squared distances are separable, so the minimum is computed one axis at a time (Saito and Toriwaki 1994).
    The cost does not depend on the radius later used to threshold the result.
    """
    squared_distances = np.where(mask, 0.0, np.inf)
    for axis in range(mask.ndim):
        current = np.moveaxis(squared_distances, axis, 0)
        previous = current.copy()
        for offset in range(1, len(previous)):
            np.minimum(
                current[offset:], previous[:-offset] + offset**2, out=current[offset:]
            )
            np.minimum(
                current[:-offset], previous[offset:] + offset**2, out=current[:-offset]
            )
    return voxel_mm * np.sqrt(squared_distances)

"""Exact percentiles of values distributed across many tasks.

Each chunk is reduced to its distinct values and their counts. Scanner intensities have a few thousand
levels at most, so these histograms stay small regardless of voxel count, and they merge exactly.
"""

from collections.abc import Iterable, Sequence

import numpy as np

HISTOGRAM = "levels array<double>, counts array<bigint>"


def histogram(values: np.ndarray) -> dict:
    """Return the distinct values as ``levels`` and their frequencies as ``counts``."""
    if values.dtype.kind == "i" and values.size:
        min_value = int(values.min())
        counts = np.bincount(np.subtract(values.ravel(), min_value, dtype=np.intp))
        nonzero_bins = np.flatnonzero(counts)
        return {"levels": nonzero_bins + min_value, "counts": counts[nonzero_bins]}
    levels, counts = np.unique(values, return_counts=True)
    return {"levels": levels, "counts": counts}


def merge(histograms: Iterable[dict]) -> dict:
    """Merge histograms one at a time by summing the counts for each level."""
    histograms = iter(histograms)
    merged = next(histograms)
    for hist in histograms:
        levels, bin_indices = np.unique(
            np.concatenate([merged["levels"], hist["levels"]]), return_inverse=True
        )
        counts = np.concatenate([merged["counts"], hist["counts"]])
        merged = {
            "levels": levels,
            "counts": np.bincount(bin_indices, counts).astype(counts.dtype),
        }
    return merged


def quantiles(hist: dict, probabilities: Sequence[float]) -> list[float | None]:
    """Return the linearly interpolated quantiles of a histogram. Each is None if the histogram is empty."""
    if not len(hist["counts"]):
        return [None] * len(probabilities)
    cumulative_counts = np.cumsum(hist["counts"])
    ranks = (cumulative_counts[-1] - 1) * np.asarray(probabilities)
    lower, upper = hist["levels"][
        np.searchsorted(
            cumulative_counts, [np.floor(ranks), np.ceil(ranks)], side="right"
        )
    ]
    return (lower + (ranks % 1) * (upper - lower)).tolist()

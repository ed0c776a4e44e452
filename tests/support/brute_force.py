"""Brute-force reference implementations of jobs that cannot be expressed in SQL. Each processes one run at a time."""

import re
from functools import cache
from itertools import product

import numpy as np
import pandas as pd

MOTION_PARAMETERS = ["rx", "ry", "rz", "tx", "ty", "tz"]
RUN_KEY = ["session_id", "run"]
MAP_VOXEL_KEY = ["session_id", "task", "contrast_no", "x", "y", "z"]


def _smooth(image: np.ndarray, brain_mask: np.ndarray, voxel_mm: float) -> np.ndarray:
    scale = 0.1 * np.diff(np.percentile(image[:, brain_mask], [2, 98]))[0]
    smoothed = np.zeros_like(image)
    coords = np.argwhere(brain_mask)
    values = image[:, brain_mask]
    for index, voxel in enumerate(coords):
        is_neighbor = abs(coords - voxel).max(axis=1) <= 1
        weights = 0.5 ** (
            (np.linalg.norm(coords[is_neighbor] - voxel, axis=1) * voxel_mm / 3) ** 2
        )
        weights = weights * np.exp(
            -(((values[:, is_neighbor] - values[:, [index]]) / (scale or np.inf)) ** 2)
        )
        smoothed[:, *voxel] = np.average(
            values[:, is_neighbor], weights=weights, axis=1
        )
    return smoothed


def _least_squares(x: np.ndarray, y: np.ndarray) -> tuple:
    pseudoinverse = np.linalg.pinv(x)
    beta = pseudoinverse @ y
    return beta, ((y - x @ beta) ** 2).sum(), pseudoinverse @ pseudoinverse.T


def find_clusters(maps: pd.DataFrame, threshold: float = 2.3) -> pd.DataFrame:
    """Find clusters of voxels above the t-statistic threshold by flood fill and return one row per cluster."""
    rows = []
    for key, active_voxels in maps[maps.tstat > threshold].groupby(MAP_VOXEL_KEY[:3]):
        unvisited, clusters = {
            (row.z, row.y, row.x): row for row in active_voxels.itertuples()
        }, []
        while unvisited:
            cluster = [unvisited.pop(min(unvisited))]
            for voxel in cluster:
                neighbors = product(
                    *(
                        range(coord - 1, coord + 2)
                        for coord in (voxel.z, voxel.y, voxel.x)
                    )
                )
                cluster += [
                    unvisited.pop(neighbor)
                    for neighbor in neighbors
                    if neighbor in unvisited
                ]
            clusters.append(cluster)
        for cluster_no, cluster in enumerate(
            sorted(clusters, key=len, reverse=True), 1
        ):
            peak = min(cluster, key=lambda row: (-row.tstat, row.z, row.y, row.x))
            mean_cope = np.mean([row.cope for row in cluster])
            rows.append(
                (
                    *key,
                    cluster_no,
                    len(cluster),
                    mean_cope,
                    peak.tstat,
                    peak.x,
                    peak.y,
                    peak.z,
                )
            )
    cluster_columns = [
        "cluster_no",
        "n_voxels",
        "mean_cope",
        "peak_t",
        "peak_x",
        "peak_y",
        "peak_z",
    ]
    return pd.DataFrame(rows, columns=[*MAP_VOXEL_KEY[:3], *cluster_columns])


def compute_brain_mask(mean_image: np.ndarray) -> np.ndarray:
    """Return a mask of the largest foreground connected component with its holes filled, using flood fill."""

    def flood_fill(seeds: list[tuple], unvisited: set[tuple]) -> set[tuple]:
        visited = list(seeds)
        unvisited = unvisited.difference(seeds)
        for z, y, x in visited:
            neighbors = {
                (z + 1, y, x),
                (z - 1, y, x),
                (z, y + 1, x),
                (z, y - 1, x),
                (z, y, x + 1),
                (z, y, x - 1),
            }
            visited += neighbors & unvisited
            unvisited -= neighbors
        return set(visited)

    p2, p98 = np.percentile(mean_image, [2, 98])
    foreground = [
        voxel
        for voxel in np.ndindex(mean_image.shape)
        if mean_image[voxel] > p2 + 0.3 * (p98 - p2) + 1e-9
    ]
    background = set(np.ndindex(mean_image.shape)) - max(
        (flood_fill([voxel], set(foreground)) for voxel in foreground),
        key=len,
        default=set(),
    )
    exterior = flood_fill(
        [
            voxel
            for voxel in background
            if any(coord in (0, n - 1) for coord, n in zip(voxel, mean_image.shape))
        ],
        background,
    )
    return np.reshape(
        [voxel not in exterior for voxel in np.ndindex(mean_image.shape)],
        mean_image.shape,
    )

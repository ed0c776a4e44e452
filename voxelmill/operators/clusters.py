"""Connected-component labelling of thresholded statistical maps.

Spark thresholds the maps and groups the active voxels by map. Each group is bounded by the size of one 3-D image,
so a single task can label it. Iterative self-joins would need one shuffle per hop.
"""

import numpy as np
from pyspark.sql import DataFrame

from voxelmill.functions.columns import derive_columns, literal, aliased_columns
from voxelmill.functions.kernels import map_rows
from voxelmill.functions.neighbours import connected_parts
from voxelmill.operators.higher_levels import MAP_KEY
from voxelmill.protocol import CLUSTER_THRESHOLD


def label_clusters(maps: DataFrame, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Return the voxels with ``tstat`` above the threshold, each labelled with its ``cluster_no``.

    Uses 26-connectivity (shared face, edge or corner). Clusters are numbered by descending size,
    with ties broken by their first voxel in (z, y, x) order.
    """
    columns = ["z", "y", "x", "cope", "tstat"]
    aggregates = aliased_columns(
        voxels=f"sort_array(collect_list(struct({', '.join(columns)})))"
    )
    active = (
        maps.where(f"tstat > {literal(float(threshold))}")
        .groupBy(*MAP_KEY)
        .agg(*aggregates)
    )
    vectors = derive_columns(active, **{name: f"voxels.{name}" for name in columns})
    labelled = map_rows(
        vectors, _number_clusters, "cluster_no array<int>", keep=[*MAP_KEY, *columns]
    )
    return labelled.selectExpr(
        *MAP_KEY, "inline(arrays_zip(x, y, z, cluster_no, cope, tstat))"
    )


def _number_clusters(z: np.ndarray, y: np.ndarray, x: np.ndarray) -> dict:
    active = np.zeros((z.max() + 1, y.max() + 1, x.max() + 1), bool)
    active[z, y, x] = True
    _, cluster_indices, sizes = np.unique(
        connected_parts(active), return_inverse=True, return_counts=True
    )
    return {
        "cluster_no": np.argsort(np.argsort(-sizes, kind="stable"))[cluster_indices] + 1
    }


def describe_clusters(labelled: DataFrame) -> DataFrame:
    """Compute each cluster's size, mean effect and peak. Tied peaks resolve to the first voxel in (z, y, x) order."""
    peak = "min(struct(-tstat AS depth, z, y, x))"
    aggregates = aliased_columns(
        n_voxels="count(*)",
        mean_cope="avg(cope)",
        peak_t="max(tstat)",
        **{f"peak_{axis}": f"{peak}.{axis}" for axis in "xyz"},
    )
    return labelled.groupBy(*MAP_KEY, "cluster_no").agg(*aggregates)

"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from voxelmill.sinks.store import materialise

_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``id``, ``other``), return each node's ``id`` and ``component``, the smallest reachable id.

    The graph is contracted until no edges remain. In each step, every node is relabelled with the first-ranked node
    among itself and its neighbours. Two steps with the same ordering collapse any star. Nodes are ordered by id at
    first, then by a hash that is reseeded every few steps, which removes a constant fraction of the nodes of any
    graph. The number of steps is therefore logarithmic. Each step is materialised to shared storage, which truncates
    the lineage and lets Spark split joins skewed by high-degree nodes.
    """
    edges = materialise(edges.select("id", "other"))
    label_maps = []
    for step in count():
        preferred_node = when(
            _node_priority("id", step) < _node_priority("other", step), col("id")
        ).otherwise(col("other"))
        candidates = edges.select(
            preferred_node.alias("name"), explode(array("id", "other")).alias("id")
        )
        label_maps.append(
            materialise(
                candidates.groupBy("id").agg(
                    min_by("name", _node_priority("name", step)).alias("name")
                )
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "id", label_maps[-1]), "other", label_maps[-1]
        ).where("id <> other")
        edges = materialise(
            relabelled.selectExpr(
                "greatest(id, other) AS id", "least(id, other) AS other"
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), "name", labels)
    component_ids = materialise(
        labels.groupBy("name").agg(F.min("id").alias("component"))
    )
    return labels.join(component_ids, "name").select("id", "component")


def local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each row of a symmetric adjacency matrix, or -1 if it has no edges."""
    roots = np.full(len(adjacency), -1)
    for start in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _node_priority(node_col: str, step: int) -> Column:
    return (
        xxhash64(lit(step // _STEPS_PER_ORDER), node_col)
        if step >= _STEPS_PER_ORDER
        else col(node_col)
    )


def _relabel_nodes(df: DataFrame, node_col: str, names: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels from ``names``, leaving unmatched nodes unchanged."""
    joined = df.join(names.toDF("old", "new"), col(node_col) == col("old"), "left")
    return joined.withColumn(node_col, coalesce("new", node_col)).drop("old", "new")

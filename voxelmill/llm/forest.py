"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from voxelmill.sinks.store import materialise

# Spark ML's debug string lists nodes in preorder, left subtree first, so the "Else" lines are redundant.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>[^)]+)\)|Predict: (?P<vote>\S+)"
)


class Node(NamedTuple):
    """A node that branches to ``low`` if the feature is at most ``limit``, else ``high``. A leaf points to itself."""

    feature: int
    limit: float
    low: int
    high: int
    vote: int


@dataclass(frozen=True)
class Forest:
    """A flattened forest: the nodes of all trees, the indices of their roots, and the maximum tree depth."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "Forest":
        """Build a forest from a Spark ML binary classifier with continuous features."""
        nodes: list[Node] = []
        roots = [
            _parse_subtree(_NODE_PATTERN.finditer(tree.toDebugString), nodes)
            for tree in model.trees
        ]
        return cls(tuple(nodes), tuple(roots), model.getMaxDepth())

    def vote(self, features: str) -> str:
        """Build SQL for the fraction of trees that vote positive for the array ``features``, which is evaluated once.

        The expression traverses nodes stored in constant arrays, so the expression tree does not grow with the forest.
        """
        feature, threshold, left, right, vote = map(_constant_array, zip(*self.nodes))
        next_node = f"if(features[{feature}[node]] <= {threshold}[node], {left}[node], {right}[node])"
        leaf = (
            f"aggregate(sequence(1, {self.depth}), root, (node, level) -> {next_node})"
        )
        votes = f"aggregate({_constant_array(self.roots)}, 0, (votes, root) -> votes + {vote}[{leaf}])"
        return (
            f"transform(array({features}), features -> {votes} / {len(self.roots)})[0]"
        )


def train_forest(
    examples: DataFrame, n_trees: int, depth: int, max_examples: int, seed: int
) -> Forest:
    """Fit a forest on at most ``max_examples`` rows of ``features`` (an array of doubles) and a boolean ``label``.

    Rows are sampled and ordered by hash, so the result does not depend on the input partitioning.
    """
    sample = materialise(
        examples.orderBy(xxhash64("features", "label", lit(seed))).limit(max_examples)
    )
    if sample.select("label").distinct().count() < 2:
        raise ValueError("a forest needs examples of both answers")
    training_data = sample.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=seed
    )
    return Forest.of(classifier.fit(training_data))


def _parse_subtree(matches: Iterator[re.Match], nodes: list[Node]) -> int:
    """Parse the next subtree, append its nodes to ``nodes`` and return the index of its root."""
    match = next(matches)
    if match["vote"] is None:
        left = _parse_subtree(matches, nodes)
        right = _parse_subtree(matches, nodes)
        nodes.append(Node(int(match["feature"]), float(match["limit"]), left, right, 0))
    else:
        nodes.append(Node(0, 0.0, len(nodes), len(nodes), round(float(match["vote"]))))
    return len(nodes) - 1


def _constant_array(values: tuple) -> str:
    """Build SQL for a constant array encoded as a single string.

    One string parses much faster than thousands of literals, and Spark constant-folds it into an array once.
    """
    element_type = "double" if isinstance(values[0], float) else "int"
    return f"CAST(split('{' '.join(map(repr, values))}', ' ') AS array<{element_type}>)"

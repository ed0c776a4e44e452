"""Validation, deduplication and NumPy conversion of embedding vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from voxelmill.llm.batches import counts_to_indices
from voxelmill.sinks.store import materialise


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of ``id`` and ``vector``, with its row count and maximum vector dimension."""

    rows: DataFrame
    count: int
    width: int


def filter_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> Vectors:
    """Keep rows with a non-null id and a non-null, non-zero vector whose components are all non-null and finite.

    Valid rows are deduplicated by id, keeping the vector that sorts first.
    """
    rows = table.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if rows.schema["vector"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = rows.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    deduplicated = materialise(valid.groupBy("id").agg(F.min("vector").alias("vector")))
    count, width = deduplicated.agg(F.count("*"), F.max(size("vector"))).first()
    return Vectors(deduplicated, count, width or 1)


def deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct ``vector`` with its minimum ``id`` and row count (``weight``), and a duplicate mapping.

    For every row whose vector occurs more than once, the mapping links its ``id`` to that minimum id (``original``).
    """
    distinct = materialise(
        df.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    )
    duplicates = materialise(
        distinct.where("weight > 1").selectExpr("vector", "id AS original")
    )
    return distinct, materialise(df.join(duplicates, "vector").select("id", "original"))


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding or truncating each to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width).astype(np.float64)
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[counts_to_indices(lengths)] = values
    return matrix[:, :width]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

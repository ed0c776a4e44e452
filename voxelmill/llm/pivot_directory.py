"""Shard layout of a permutation index, and selection of the buckets that a query probes.

A *bucket* (the ``home`` column) holds vectors with the same nearest pivot and a similar norm. Buckets are laid out
contiguously, with those of nearby pivots adjacent, and the layout is split into equal-sized shards. A large bucket
therefore spans several shards, and the buckets that one query probes tend to fall in only a few shards.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, least, lit, log2

from voxelmill.llm.batches import counts_to_offsets

# Norms are binned by factors of sqrt(2) down from the largest; the last bin also holds all smaller norms.
NUM_LENGTH_BUCKETS = 16

# Number of standard deviations by which a bucket's best vectors are assumed to exceed its mean similarity.
_OPTIMISM_FACTOR = 3


@dataclass(frozen=True)
class PivotDirectory:
    """Bucket metadata: ``pivot``, row offsets (``bounds``), max norm (``length``), mean pivot cosine (``closeness``)."""

    pivot: np.ndarray
    bounds: np.ndarray
    length: np.ndarray
    closeness: np.ndarray
    shard_rows: int

    def __len__(self) -> int:
        return len(self.pivot)

    @cached_property
    def shards(self) -> list[slice]:
        """The range of buckets in each shard."""
        shard_offsets = np.arange(0, self.bounds[-1], self.shard_rows)
        first_buckets = np.searchsorted(self.bounds, shard_offsets, "right") - 1
        return list(
            map(
                slice,
                first_buckets,
                np.searchsorted(self.bounds[:-1], shard_offsets + self.shard_rows),
            )
        )

    def by_promise(self, unit_queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return all buckets for each normalised query, in descending order of estimated best score."""
        std_dev = np.sqrt(np.maximum(1 - self.closeness**2, 0) / pivots.shape[1])
        cosines = (unit_queries @ pivots.T)[
            :, self.pivot
        ] * self.closeness + _OPTIMISM_FACTOR * std_dev
        return np.argsort(-cosines * (self.length / self.length.max()), axis=1)

    def opened(self, order: np.ndarray, depth: int, min_rows: int) -> np.ndarray:
        """Flag the buckets to probe: the first ``depth`` per row of ``order``, extended to cover ``min_rows`` vectors."""
        sizes = np.diff(self.bounds)[order]
        should_probe = (np.arange(len(self)) < depth) | (
            sizes.cumsum(axis=1) - sizes < min_rows
        )
        probe_mask = np.empty_like(should_probe)
        np.put_along_axis(probe_mask, order, should_probe, axis=1)
        return probe_mask


def order_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order unit vectors to preserve locality, by recursively bisecting along the axis between two distant vectors."""
    if len(pivots) <= 2:
        return pivots
    endpoint_a = pivots[np.argmin(pivots @ pivots[0])]
    endpoint_b = pivots[np.argmin(pivots @ endpoint_a)]
    halves = np.array_split(
        pivots[np.argsort(pivots @ (endpoint_a - endpoint_b), kind="stable")], 2
    )
    return np.vstack([order_by_proximity(half) for half in halves])


def build_shard_layout(
    encoded_df: DataFrame, shard_rows: int
) -> tuple[PivotDirectory, DataFrame]:
    """Assign a ``home`` bucket and a ``shard`` to rows of ``id``, ``nearest`` pivots, ``length`` and ``closeness``.

    The directory is collected to the driver and broadcast. It has at most ``NUM_LENGTH_BUCKETS`` rows per pivot.
    """
    log_norm = F.round(2 * log2("length")).cast("int")
    max_log_norm = encoded_df.agg(F.max(log_norm)).first()[0] or 0
    bucket_keys = {
        "length_class": least(max_log_norm - log_norm, lit(NUM_LENGTH_BUCKETS - 1)),
        "pivot": col("nearest")[0],
    }
    keyed_df = encoded_df.withColumns(bucket_keys)
    aggregates = (
        count("*").alias("rows"),
        F.max("length").alias("length"),
        avg("closeness").alias("closeness"),
    )
    buckets = (
        keyed_df.groupBy(*bucket_keys)
        .agg(*aggregates)
        .toArrow()
        .sort_by([(name, "ascending") for name in bucket_keys])
    )
    pivot, row_counts, max_norms, mean_cosines = (
        buckets[name].to_numpy() for name in ("pivot", "rows", "length", "closeness")
    )

    n_rows = max(row_counts.sum(), 1)
    balanced_shard_rows = math.ceil(n_rows / math.ceil(n_rows / shard_rows))
    # Round away floating-point differences caused by summation order, so that reruns probe the same buckets.
    directory = PivotDirectory(
        pivot,
        counts_to_offsets(row_counts),
        max_norms,
        mean_cosines.round(6),
        balanced_shard_rows,
    )
    layout_columns = {
        "home": np.arange(len(buckets)),
        "start": directory.bounds[:-1],
        "rows": row_counts,
    }
    layout_df = encoded_df.sparkSession.createDataFrame(
        pa.table({name: buckets[name] for name in bucket_keys} | layout_columns)
    )
    shard_expr = (
        f"(start + pmod(xxhash64(id), rows)) div {balanced_shard_rows} AS shard"
    )
    joined_df = keyed_df.join(broadcast(layout_df), list(bucket_keys))
    return directory, joined_df.selectExpr(
        *encoded_df.drop("length", "closeness").columns, "home", shard_expr
    )

"""Balance shard sizes with longest-processing-time (LPT) scheduling, keeping each group in a single shard.

Groups are assigned, largest first, to the least loaded shard. Groups of equal size are interchangeable, so the
heap-based scheduler only needs a histogram of group sizes to compute a quota per size and shard. Spark then ranks the
groups of each size and fills the quotas. Sizes are exact rather than binned: the number of distinct sizes is below the
square root of twice their total, which is 15 million for 100 TB.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, struct, xxhash64

from voxelmill.llm.ranking import with_prefix_sum
from voxelmill.sinks.store import materialise

_QUOTA_SCHEMA = pa.schema(
    {"total": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)
# Number of quotas the driver buffers before flushing them.
_QUOTAS_PER_WRITE = 500_000


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_key: Column,
    size: Column,
    keep_cols: Iterable[str],
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, and return these with ``size`` and ``keep_cols``.

    Rows with the same ``group_key``, including null, share a shard. Slots are contiguous from 0, in a deterministic
    pseudo-random order. The loads of two shards differ by at most the size of the smallest group in the larger shard.
    Null and negative sizes are treated as 0. Duplicate rows each get a slot. Ties between groups of equal size are
    broken by hash, and ties between equally loaded shards by lowest index. Empty input returns no rows. Any
    ``keep_cols`` whose names collide with the new columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keep_cols = [
        name for name in keep_cols if name.lower() not in ("size", "shard", "slot")
    ]
    # A hash collision only places two groups in the same shard.
    group_hash = xxhash64(group_key, group_key.isNull()).alias("group")
    row_size = greatest(size.cast("long"), lit(0)).alias("size")
    keyed = materialise(
        df.select(group_hash, struct(*keep_cols, row_size).alias("kept"))
    )
    sharded = keyed.join(materialise(_assign_group_shards(keyed, n_shards)), "group")
    with_sort_key = materialise(sharded.withColumn("order", xxhash64("kept", "group")))
    with_slots = with_prefix_sum(
        with_sort_key, "slot", lit(1), "shard", "order", ["kept"]
    )
    return with_slots.select("kept.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    id_col: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write each document with its ``slot`` to the new directory ``<path>/shard=<n>``. Ids must be unique.

    One task writes each range of ``rows_per_file`` slots in order. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    sharded = docs.drop("shard", "slot").join(
        assignments.select(id_col, "shard", "slot"), id_col
    )
    partitioned = sharded.repartition("shard", expr(f"slot div {rows_per_file}"))
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def allocate_shard_quotas(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[Counter]:
    """Yield the number of groups per shard for each ``(size, count)`` pair, given in descending size order."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in histogram:
        quota = Counter()
        if count > n_shards:
            # Water-filling: bulk-assign all groups that fit below the load the shards will reach.
            cumulative_loads = accumulate(
                (load for load, _ in sorted(heap)), initial=size * count
            )
            target_load = min(
                total // n_filled
                for n_filled, total in enumerate(cumulative_loads)
                if n_filled
            )
            quota.update(
                {
                    shard: (target_load - load) // size
                    for load, shard in heap
                    if target_load - load >= size
                }
            )
            heap = sorted((load + size * quota[shard], shard) for load, shard in heap)
        for _ in range(count - quota.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            quota[shard] += 1
        yield quota


def _assign_group_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    groups = materialise(
        df.groupBy("group").agg(greatest(F.sum("kept.size"), lit(1)).alias("total"))
    )
    histogram = (
        groups.groupBy("total").count().toArrow().sort_by([("total", "descending")])
    )
    batches = (
        materialise(df.sparkSession.createDataFrame(table))
        for table in _iter_quota_tables(histogram, n_shards)
    )
    quotas = reduce(lambda left, right: left.union(right), batches)
    ranked = with_prefix_sum(groups, "rank", lit(1), "total", "group").join(
        quotas, "total"
    )
    return ranked.selectExpr(
        "group", "shards[size(filter(ends, filled -> filled <= rank))] AS shard"
    )


def _iter_quota_tables(histogram: pa.Table, n_shards: int) -> Iterator[pa.Table]:
    """Yield tables mapping each group size (``total``) to its ``shards`` and the ranks at which their quotas end."""
    totals, counts = (histogram[name].to_numpy() for name in ("total", "count"))
    rows, n_buffered = [], 0
    for total, quota in zip(
        totals, allocate_shard_quotas(zip(map(int, totals), map(int, counts)), n_shards)
    ):
        if n_buffered >= _QUOTAS_PER_WRITE:
            yield pa.Table.from_pylist(rows, _QUOTA_SCHEMA)
            rows, n_buffered = [], 0
        rows.append(
            {
                "total": total,
                "shards": list(quota),
                "ends": list(accumulate(quota.values())),
            }
        )
        n_buffered += len(quota)
    yield pa.Table.from_pylist(rows, _QUOTA_SCHEMA)

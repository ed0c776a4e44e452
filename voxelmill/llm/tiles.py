"""Partition pairwise comparisons within hash buckets into bounded-size tiles, without generating a row per pair.

A small bucket is a single tile. A large bucket is split into blocks, and each tile holds one or two blocks. Members of
the same *group* are already known to be linked, so the largest group of a large bucket, its *core*, is never
self-joined. A bucket with a million duplicates and a few other members costs a million rows, not a million squared.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, lit, pmod, xxhash64

from voxelmill.functions.shuffles import repartition_across_cores, n_partitions
from voxelmill.llm.batches import group_batches_by_key
from voxelmill.sinks.store import materialise

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]


def assign_self_join_tiles(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign rows with ``bucket``, ``id``, ``group`` (null if ungrouped) and ``cost`` to self-join tiles.

    Adds ``tile`` and ``side``, which is 0 in a single-block tile and -1 or 1 otherwise. Each pair of bucket members
    not in the same group appears exactly once with sides that sum to 0. A block holds a total cost of about
    ``block_cost``, or a few oversized members.
    """
    cost = F.sum(least("cost", lit(block_cost)))
    group_stats = members.groupBy("bucket", "group").agg(
        cost.alias("cost"), count("*").alias("rows")
    )
    bucket_stats = group_stats.groupBy("bucket").agg(
        expr("sum(rows) AS rows"),
        expr("sum(cost) AS total"),
        expr("max(struct(cost, group)) FILTER (WHERE group IS NOT NULL) AS largest"),
    )
    unresolved_buckets = bucket_stats.where(
        "rows > 1 AND total > coalesce(largest.cost, 0)"
    )
    core_sql = f"if(total > {block_cost} AND 2 * largest.cost > {block_cost}, largest, NULL) AS core"
    # Materialise the layout so that it joins as a plain table and Spark can split skewed buckets in the join.
    layout = materialise(
        unresolved_buckets.selectExpr("*", core_sql).selectExpr(
            "bucket",
            f"ceil((total - coalesce(core.cost, 0)) / {block_cost}) AS loose_blocks",
            f"ceil(coalesce(core.cost, 0) / {block_cost}) AS core_blocks",
            "core.group AS core",
        )
    )
    salt = "xxhash64(id, bucket)"
    block_sql = f"if(group = core, loose_blocks + pmod({salt}, core_blocks), pmod({salt}, loose_blocks)) AS block"
    partner_sql = "explode(sequence(0L, loose_blocks + if(group = core, 0, core_blocks) - 1)) AS partner"
    replicated = members.join(layout, "bucket").selectExpr("*", block_sql, partner_sql)
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return replicated.select(
        *members.columns,
        tile.alias("tile"),
        expr("tinyint(sign(block - partner)) AS side"),
    )


def assign_join_tiles(left: DataFrame, right: DataFrame, block_cost: int) -> DataFrame:
    """Return ``tile`` and ``id`` rows covering every left-right pair with the same key.

    Both inputs must have ``key``, ``id`` and ``cost`` columns.
    """
    combined = left.withColumn("side", lit(0)).unionByName(
        right.withColumn("side", lit(1))
    )
    counts = (
        f"ceil(sum(least(cost, {block_cost})) FILTER (WHERE side = {side}) / {block_cost})"
        for side in (0, 1)
    )
    block_counts = combined.groupBy("key").agg(
        expr(f"array({', '.join(counts)}) AS blocks")
    )
    layout = materialise(block_counts.where("blocks[0] > 0 AND blocks[1] > 0"))
    block_sql = "pmod(xxhash64(id), blocks[side]) AS block"
    partner_sql = "explode(sequence(0L, blocks[1 - side] - 1)) AS partner"
    tile_sql = "xxhash64('meeting', key, if(side = 0, array(block, partner), array(partner, block))) AS tile"
    return (
        combined.join(layout, "key")
        .selectExpr("*", block_sql, partner_sql)
        .selectExpr(tile_sql, "id")
    )


def map_tiles(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Call ``kernel`` with the rows of each ``tile``, sorted by ``id``."""
    return _map_partitioned_tiles(repartition_across_cores(df, "tile"), kernel, schema)


def map_numbered_tiles(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Like ``map_tiles``, but distribute a few expensive, consecutively numbered tiles round-robin across tasks."""
    n_tasks = n_partitions(df.sparkSession)
    return _map_partitioned_tiles(
        df.repartitionById(n_tasks, pmod("tile", lit(n_tasks)).cast("int")),
        kernel,
        schema,
    )


def _map_partitioned_tiles(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from filter(len, map(kernel, group_batches_by_key(batches, "tile")))

    return df.sortWithinPartitions("tile", "id").mapInArrow(apply_kernel, schema)

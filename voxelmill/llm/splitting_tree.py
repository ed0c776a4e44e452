"""Distribute per-source block quotas across shards in Spark SQL, as a uniform shuffle of all blocks would.

The root of a binary tree covers all shards and holds every source's quota. Each node samples its blocks without
replacement to fill the capacity of the left half of its shards. This is one multivariate hypergeometric sample, drawn
one source at a time. The right half gets the remainder. Each source's counts therefore sum exactly to its quota, and
shard totals differ by at most one.

When there are many sources, they are grouped into bundles, which are split first. A bundle's per-shard counts then
become the shard capacities of a separate tree that splits its sources. This gives the same distribution and lets the
per-bundle trees run in different tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from voxelmill.functions.arrays import collect_ordered
from voxelmill.functions.shuffles import repartition_across_cores
from voxelmill.sinks.store import materialise

_LEVELS_PER_TASK = 6
_SOURCES_PER_BUNDLE = 128


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split the ``blocks`` of each ``source_no`` into per-``shard`` ranges of ``count`` blocks at offset ``first``."""
    sources = quotas.selectExpr(
        f"source_no div {_SOURCES_PER_BUNDLE} AS tree", "source_no AS member", "blocks"
    )
    roots = materialise(_build_roots(sources))
    capacities = f"transform(sequence(0, {n_shards - 1}), no -> total div {n_shards} + int(no < total % {n_shards})) AS rooms"
    if roots.count() <= 1:
        roots = roots.selectExpr("*", capacities)
    else:
        bundles = _build_roots(
            roots.selectExpr("-1L AS tree", "tree AS member", "total AS blocks")
        ).selectExpr("*", capacities)
        bundle_counts = _split_to_leaves(bundles, n_shards, seed).groupBy(
            col("member").alias("tree")
        )
        roots = roots.join(
            bundle_counts.agg(expr(f"{collect_ordered('count', 'shard')} AS rooms")),
            "tree",
        )
    leaves = _split_to_leaves(
        repartition_across_cores(roots, "tree"), n_shards, seed
    ).where("count > 0")
    return leaves.withColumnRenamed("member", "source_no")


def _build_roots(quotas: DataFrame) -> DataFrame:
    grouped = quotas.groupBy("tree").agg(
        expr("sort_array(collect_list(struct(member, blocks))) AS quotas")
    )
    return grouped.selectExpr(
        "tree",
        "quotas.member",
        "quotas.blocks AS count",
        f"{_array_sum_sql('quotas.blocks')} AS total",
    )


def _split_to_leaves(roots: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute the ``count`` of each tree ``member`` across shards, using the capacities in ``rooms``."""
    nodes = roots.drop("total").selectExpr(
        "*", "0 AS shard", "array_repeat(0L, size(count)) AS first"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = repartition_across_cores(nodes, "tree", "shard")
        nodes = _split_nodes(nodes, seed)
    return repartition_across_cores(nodes, "tree", "shard").selectExpr(
        "shard", "inline(arrays_zip(member, first, count))"
    )


def _array_sum_sql(counts: str) -> str:
    return f"aggregate({counts}, 0L, (sum, blocks) -> sum + blocks)"


def hypergeometric_sql(successes: str, total: str, draws: str, seed: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement from ``total`` items.

    ``seed`` lists the SQL expressions that determine the outcome. Sampling uses the Gumbel-max trick: accumulate log
    probabilities from the ratios of consecutive outcomes, add Gumbel noise and take the argmax. Outcomes more than 10
    standard deviations plus 20 from the mean are skipped, as their probability is below the resolution of the noise.
    """
    success_rate = f"(({successes}) / greatest({total}, 1))"
    mean = f"({draws}) * {success_rate}"
    margin = f"(20 + 10 * sqrt({mean} * (1 - {success_rate})))"
    lower_bound = (
        f"greatest(0L, ({draws}) + ({successes}) - ({total}), floor({mean} - {margin}))"
    )
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {margin}))"
    noise = f"-ln(-ln((shiftrightunsigned(xxhash64({seed}, k), 12) + 0.5D) / {2**52}))"
    ratio = f"double(({successes}) - k) * (({draws}) - k) / (k + 1) / (({total}) - ({successes}) - ({draws}) + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('log_chance', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (walk, k) -> named_struct(
            'log_chance', walk.log_chance + ln({ratio}),
            'best', greatest(walk.best, named_struct('score', walk.log_chance + {noise}, 'k', k))),
        walk -> walk.best.k)"""


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. A leaf has an empty left half, so it passes through unchanged."""
    total = _array_sum_sql("count")
    left_capacity = _array_sum_sql("slice(rooms, 1, half)")
    sample = hypergeometric_sql(
        "blocks",
        "urn.rest",
        "urn.room",
        f"{seed}L, tree, shard, size(rooms), size(urn.taken)",
    )
    left_counts = f"""aggregate(
        count,
        named_struct('rest', {total}, 'room', {left_capacity}, 'taken', CAST(array() AS array<long>)),
        (urn, blocks) -> transform(array({sample}), drawn -> named_struct(
            'rest', urn.rest - blocks, 'room', urn.room - drawn, 'taken', concat(urn.taken, array(drawn))))[0],
        urn -> urn.taken)"""
    children = """inline(array(
        named_struct('shard', shard, 'rooms', slice(rooms, 1, half), 'first', first, 'count', left_count),
        named_struct(
            'shard', shard + half,
            'rooms', slice(rooms, half + 1, size(rooms)),
            'first', zip_with(first, left_count, (start, taken) -> start + taken),
            'count', zip_with(count, left_count, (blocks, taken) -> blocks - taken))))"""
    sampled = nodes.selectExpr("*", "int(size(rooms) div 2) AS half").selectExpr(
        "*", f"{left_counts} AS left_count"
    )
    return sampled.selectExpr("tree", "member", children).where("size(rooms) > 0")

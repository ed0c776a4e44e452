import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.llm.support import (
    SOURCED_DOCUMENT_SCHEMA,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)
from tests.support.tables import setting
from voxelmill.llm import splitting_tree
from voxelmill.llm.mixing import plan_mix, cyclic_weights
from voxelmill.llm.splitting_tree import hypergeometric_sql, split_quotas

OPTIONS = {"block_words": 50, "min_shards": 3}


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = {
            source
            for source in remaining_sources
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in remaining_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
    return targets


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["B"] * 4 + ["a"] * 300 + ["z"] * 100 + ["é"] * 45 + ["😀"] * 60 + [None] * 40
    )
    rows = [
        (doc_id, "w x \t" * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, "a"),
        (901, " \n", "a"),
        (902, "", "empty"),
        (None, "no id", "z"),
        (903, "w " * 3000, "a"),
    ]
    return [*rows, *edge_cases, rows[0]]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        table(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        cyclic_weights([5, 2, 1]),
        **OPTIONS,
    )


def test_targets_follow_weights_and_are_met_with_whole_documents(mix, rows):
    usage = mix.usage().collect()
    assert len(usage) == len(rows) - 1
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert sizes.total() == sum(
        len((text or "").encode().split()) for _, text, _ in rows[:-1]
    )
    weights = dict(
        zip(["B", "a", "empty", "z", "é", "😀", None], [5, 2, 1, 5, 2, 1, 5])
    )
    targets = reference_targets(sizes, weights, sizes.total(), 3)
    assert targets["B"] == 3 * sizes["B"] and targets[None] == 3 * sizes[None]
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = int(row.target // max(row.source_size, 1))
        assert row.taken in (epochs * row.size, min(epochs + 1, 3) * row.size)
    assert all(abs(sampled_words[source] - targets[source]) <= 15 for source in sizes)


def test_arrange_places_each_draw_in_its_shard_without_python_udfs(spark, mix, rows):
    docs = table(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    arranged_df = mix.arrange(docs)
    assignments = arranged_df.select("doc_id", spark_partition_id()).collect()
    assert list(map(tuple, assignments)) == [
        (row.doc_id, row.shard) for row in mix.draws.orderBy("shard", "order").collect()
    ]
    assert arranged_df.columns == docs.columns
    assert not any(
        operator in get_executed_plan(arranged_df)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    # Expect two shuffles for the texts and one for the draws.
    assert get_executed_plan(arranged_df).count("Exchange") == 3

    shards = defaultdict(list)
    for doc_id, shard in assignments:
        shards[shard].append(doc_id)
    for row in mix.usage().collect():
        assert [
            shards[shard][position]
            for shard, position in zip(row.shards, row.positions)
        ] == [row.doc_id] * (row.taken // max(row.size, 1))


def test_mix_is_independent_of_partitioning(spark, mix, rows):
    with setting(spark, "spark.sql.shuffle.partitions", 9):
        repartitioned_mix = plan_mix(
            table(spark, rows[::-1], SOURCED_DOCUMENT_SCHEMA, 5),
            cyclic_weights([5, 2, 1]),
            **OPTIONS,
        )
        draws = collect_sorted_tuples(repartitioned_mix.draws)
    assert draws == collect_sorted_tuples(mix.draws)


def test_handles_weights_by_source_name_and_infeasible_share(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], SOURCED_DOCUMENT_SCHEMA
    )
    weight = expr("CASE source WHEN 'x' THEN 1 WHEN 'y' THEN -1 END")
    usage = plan_mix(docs, weight, share=100, max_epochs=2, min_shards=1).usage()
    assert collect_sorted_tuples(usage, "doc_id", "target", "taken") == [
        (1, 4.0, 4),
        (2, 0.0, 0),
        (3, 0.0, 0),
    ]


@pytest.mark.parametrize("sources_per_bundle", [128, 2])
def test_split_quotas_assigns_each_block_once_with_random_shuffle_variance(
    spark, monkeypatch, sources_per_bundle
):
    monkeypatch.setattr(splitting_tree, "_SOURCES_PER_BUNDLE", sources_per_bundle)
    quotas = {0: 5000, 1: 1, 2: 9000, 5: 3}
    n_shards = 100
    leaves = split_quotas(
        table(spark, quotas.items(), "source_no int, blocks long"), n_shards, seed=1
    ).collect()
    blocks_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source_no, first_block, count in leaves:
        blocks_by_source[source_no] += range(first_block, first_block + count)
        shard_sizes[shard] += count
    assert {
        source_no: sorted(block_ids)
        for source_no, block_ids in blocks_by_source.items()
    } == {source_no: list(range(count)) for source_no, count in quotas.items()}
    assert len(shard_sizes) == n_shards and set(shard_sizes.values()) == {140, 141}
    count_stddev = np.std(
        [count for _, source_no, _, count in leaves if source_no == 0]
    )
    assert count_stddev == pytest.approx((140 * 5 / 14 * 9 / 14) ** 0.5, rel=0.25)


def test_draws_follow_hypergeometric_distribution(spark):
    counts = dict(
        spark.range(20_000)
        .groupBy(expr(hypergeometric_sql("7L", "20L", "15L", "id")))
        .count()
        .collect()
    )
    assert set(counts) <= set(range(2, 8))
    for successes in range(2, 8):
        assert counts.get(successes, 0) / 20_000 == pytest.approx(
            comb(7, successes) * comb(13, 15 - successes) / comb(20, 15), abs=0.012
        )

"""Tests for text and vector near-duplicate detection against an all-pairs reference, and for their shared helpers."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    VECTOR_SCHEMA,
    prose,
    union_find_components,
    table,
    collect_sorted_tuples,
)
from voxelmill.llm.bags import Bags, pairwise_overlaps
from voxelmill.llm.components import connected_components
from voxelmill.llm.embedding_dedup import SignHash, embedding_components
from voxelmill.llm.text_dedup import drop_near_duplicates, near_duplicate_classes
from voxelmill.llm.tiles import assign_join_tiles, assign_self_join_tiles


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1, "b": 1, "c": 1}, {"b": 1, "c": 1, "d": 1}),
        ({"a": 3}, {"a": 4}),
        ({"a": 700, "b": 5}, {"a": 1000, "b": 300}),
        ({"a": 9, "b": 13}, {"a": 11, "b": 6, "c": 1}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bags = Bags.of_texts(
        pa.array([" ".join(Counter(counts).elements()) for counts in (one, other)]), 1
    )
    signatures = bags.signatures(4096)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        jaccard(Counter(one), Counter(other)), abs=0.025
    )
    assert (
        pairwise_overlaps(bags.elements(), bags.sizes)[0, 1]
        == (Counter(one) & Counter(other)).total()
    )


def test_signatures_are_independent_of_batching():
    texts = [
        " ".join(prose(random.Random(length), length)) for length in (0, 3, 40, 3000)
    ]
    batch_signatures = Bags.of_texts(pa.array(texts), 5).signatures(64)
    assert all(
        (Bags.of_texts(pa.array([text]), 5).signatures(64) == row).all()
        for text, row in zip(texts, batch_signatures)
    )


def test_near_duplicate_classes_match_all_pairs_reference(spark):
    rng = random.Random(0)
    original = prose(rng, 120)
    shared_prefix = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *(replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)),
        *(shared_prefix + prose(rng, rng.randint(5, 30)) for _ in range(60)),
        *(prose(rng, rng.randint(1, 60)) for _ in range(60)),
        *edit_chain,
        *(["ha"] * count for count in (84, 104, 131, 60_000, 70_000)),
    ]
    texts = [*map(" ".join, texts), None, "", " \n", "Two Words", "two  words\n"]
    rng.shuffle(texts)
    bags = list(map(count_shingles, texts))
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if jaccard(bags[pair[0]], bags[pair[1]]) >= 0.8
    ]
    expected = [
        (node, root, node == root)
        for node, root in union_find_components(range(len(texts)), edges).items()
    ]
    docs = table(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])], DOCUMENT_SCHEMA
    )
    assert collect_sorted_tuples(
        near_duplicate_classes(docs, block_shingles=12_000)
    ) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = table(
        spark,
        [(5, "same"), (2, "Same"), (2, "Same"), (None, "same"), (None, "x"), (7, None)],
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "Same"),
        (7, None),
        (None, "same"),
        (None, "x"),
    ]


@pytest.mark.parametrize(
    "limits", [{}, {"cell_rows": 190}], ids=["whole cells", "overfull cells"]
)
def test_embedding_components_match_all_pairs_reference(spark, limits):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=24)
    angles = np.arange(12) * 0.44
    vectors = np.vstack(
        [
            rng.normal(size=(150, 24)),
            centre + rng.normal(size=(120, 24)) * 0.05,
            centre + rng.normal(size=(40, 24)) * 0.4,
            np.tile(rng.normal(size=24), (60, 1)) * rng.uniform(0.1, 9, (60, 1)),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22))
            ),
        ]
    )
    vectors = np.vstack([vectors, vectors[::9], np.tile(vectors[280], (70, 1))])
    rng.shuffle(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = union_find_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]
    invalid_vectors = dict(
        enumerate(
            [
                None,
                [],
                [0.0] * 24,
                [0.0] * 24,
                [None] * 24,
                [np.nan] * 24,
                [np.inf] * 24,
            ],
            1000,
        )
    )
    expected += [(node, 0, node, True) for node in invalid_vectors]
    rows = [
        *enumerate(vectors.tolist()),
        *invalid_vectors.items(),
        (0, vectors[0].tolist()),
        (None, centre.tolist()),
    ]
    result_df = embedding_components(
        table(spark, rows, VECTOR_SCHEMA), block_rows=25, miss_rate=1e-7, **limits
    )
    assert collect_sorted_tuples(result_df) == sorted(expected, key=repr)


def test_cosine_similarity_handles_extreme_and_ragged_vectors(spark):
    rows = [(1, [1e-300, 1e-300]), (2, [1e300, 1e300, 0.0]), (3, [1.0])]
    result_df = embedding_components(table(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_vector_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_lsh_tables_scale_with_row_count():
    small, large = (SignHash.sized(count, 64, 0.9, 1e-4, 0) for count in (10**4, 10**9))
    assert 10**9 / 2**large.bits <= 128 and small.tables < large.tables


def test_lsh_miss_rate_at_threshold_meets_target():
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2))).Q.transpose(2, 0, 1)
    sign_hash = SignHash.sized(5 * 10**6, 64, 0.9, 0.05, 0)

    def hash_vectors(vectors: np.ndarray) -> np.ndarray:
        input_batch = pa.record_batch(
            {"id": np.arange(len(vectors)), "vector": vectors.tolist()}
        )
        return np.vstack(
            [batch["keys"].to_pylist() for batch in sign_hash.apply([input_batch])]
        )

    missed = (
        hash_vectors(base)
        != hash_vectors(0.9 * base + np.sqrt(1 - 0.9**2) * orthogonal)
    ).all(axis=1)
    assert 0.02 <= missed.mean() <= 0.06


def test_self_join_tiles_cover_candidate_pairs_once_with_linear_replication(spark):
    members = [
        (1, node, 0 if node < 300 else 300 if node < 304 else None, 1)
        for node in range(325)
    ]
    resolved_members = [(2, 1, 0, 1), (2, 2, 0, 1), (3, 310, None, 1)]
    members_df = table(
        spark, members + resolved_members, "bucket long, id long, group long, cost long"
    )
    tiles = defaultdict(list)
    for row in assign_self_join_tiles(
        members_df.select("bucket", "id", "group", "cost"), 10
    ).collect():
        assert row.bucket == 1
        tiles[row.tile].append(row)
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for tile in tiles.values()
        for left, right in combinations(tile, 2)
        if left.side + right.side == 0
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(325), 2) if pair[1] >= 300
    )
    assert (
        max(map(len, tiles.values())) <= 40 and sum(map(len, tiles.values())) <= 6 * 325
    )


def test_join_tiles_cover_each_pair_once_and_replicate_left_rows_per_right_block(spark):
    def make_join_input(rows):
        return table(spark, rows, "key long, id long, cost long").select(
            "key", "id", "cost"
        )

    left_df = make_join_input([*((1, node, 1) for node in range(95)), (2, 99, 1)])
    right_df = make_join_input([(1, -1, 7), (1, -2, 70)])
    tiles = defaultdict(list)
    for tile, node in assign_join_tiles(left_df, right_df, 10).collect():
        tiles[tile].append(node)
    pair_counts = Counter(
        pair
        for tile in tiles.values()
        for pair in product(tile, tile)
        if pair[0] >= 0 > pair[1]
    )
    assert (
        pair_counts == Counter(product(range(95), (-1, -2)))
        and sum(map(len, tiles.values())) == 95 * 2 + 2 * 10
    )


def test_connected_components_handles_long_paths_stars_and_self_loops(spark):
    shuffled = random.Random(0).sample(range(1000, 1060), 60)
    edges = [
        *pairwise(range(-30, 30)),
        *pairwise(shuffled),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (77, 77),
    ]
    expected = union_find_components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            connected_components(
                table(spark, edges * 2, "id long, other long")
            ).collect()
        )
        == expected
    )

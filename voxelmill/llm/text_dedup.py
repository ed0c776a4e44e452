"""Detect near-duplicate texts by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature per text and split it into LSH bands. Deduplicate texts with identical shingle bags
   to one representative.
2. Select representatives that share a band with another as candidates. Only their bags are stored.
3. Compare each candidate once against its most frequent bucket leader and a block of that leader's other followers.
   This resolves duplicate groups in linear time, even if each member is similar to only some of the others.
4. Exhaustively compare buckets that still contain several groups, one tile at a time. A large group, which fills a
   bucket in every band, is compared only once against the non-members in all those buckets.
5. Compute the duplicate classes as the connected components of all matched pairs.

Every match is verified using the exact overlap of the two multisets. With the default bands, a pair at the threshold
of 0.8 becomes a candidate with a probability of 99.994 percent.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, max_by, mode, struct

from voxelmill.llm.bags import Bags, pairwise_overlaps
from voxelmill.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    sanitize_text,
)
from voxelmill.llm.components import connected_components, local_roots
from voxelmill.llm.tiles import assign_join_tiles, assign_self_join_tiles, map_tiles
from voxelmill.llm.words import HASH_INCREMENT, mix64
from voxelmill.sinks.store import materialise

_BATCH_BYTES = 1 << 20

# Fixed overhead added to each text's shingle count when sizing blocks, which also bounds the short texts per block.
_TEXT_COST = 500


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    bands: int = 32,
    band_slots: int = 6,
    block_shingles: int = 300_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id in the connected component, and ``kept`` is true for the document with that id.

    Differences in case and in the type or amount of whitespace are ignored. A text shorter than a shingle matches only
    texts with the same words; null, empty and blank texts match each other. Rows with the same id are treated as one
    document. Rows with a null id cannot be referenced, so they are neither compared nor returned. Long texts are not
    truncated, and ``threshold`` is inclusive. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitize_text(col(text_col)).alias("text")
    )
    texts = texts.where("id IS NOT NULL")
    signature_fn = partial(
        _compute_signatures, width=shingle_words, bands=bands, band_slots=band_slots
    )
    hashed = materialise(
        texts.mapInArrow(
            signature_fn, "id long, size long, high long, low long, buckets array<long>"
        )
    )
    representatives = materialise(
        hashed.groupBy("high", "low").agg(F.min("id").alias("other"))
    )
    with_representative = hashed.join(representatives, ["high", "low"])
    members = _find_candidate_buckets(with_representative.where("id = other"))

    candidates = texts.join(
        materialise(members.select("id").distinct()), "id", "left_semi"
    )
    bags = materialise(
        candidates.mapInArrow(
            partial(_pack_bags, width=shingle_words), "id long, bag binary"
        )
    )

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        with_bags = tiles.join(bags.hint("merge"), "id")
        return map_tiles(
            with_bags, partial(_link_tile, threshold=threshold), "id long, other long"
        )

    initial_edges = materialise(
        verify_candidates(_assign_follower_tiles(members, block_shingles))
    )
    grouped = materialise(
        members.drop("leader").join(_resolve_groups(initial_edges), "id", "left")
    )
    remaining_edges = materialise(
        verify_candidates(_assign_remaining_tiles(grouped, block_shingles))
    )

    edges = (
        with_representative.where("id <> other")
        .select("id", "other")
        .union(initial_edges)
        .union(remaining_edges)
    )
    classes = (
        hashed.select("id").distinct().join(connected_components(edges), "id", "left")
    )
    return classes.selectExpr(
        "id AS doc_id", "coalesce(component, id) AS class_id", "class_id = id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per class from ``near_duplicate_classes``, plus all rows with a null id. Preserve all columns."""
    classes = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, **options)
    keyed = docs.select(
        col(id_col).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    representatives = keyed.join(classes.where("kept"), "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = representatives.withColumn("copy_no", row_number).where(
        "copy_no = 1"
    )
    return deduplicated.select("row.*").union(
        keyed.where("doc_id IS NULL").select("row.*")
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id``, ``cost`` and ``leader`` (the smallest id) for buckets with multiple members."""
    members = signatures.selectExpr(
        "explode(buckets) AS bucket", "id", f"size + {_TEXT_COST} AS cost"
    )
    id_ranges = members.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    candidate_buckets = materialise(id_ranges.where("leader < last").drop("last"))
    return materialise(members.join(candidate_buckets, "bucket"))


def _assign_follower_tiles(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign each candidate to one ``tile`` together with its most frequent bucket leader."""
    top_leader = mode("leader", deterministic=True).alias("leader")
    followers = (
        members.where("id <> leader")
        .groupBy("id")
        .agg(top_leader, F.max("cost").alias("cost"))
    )
    block_counts = materialise(
        followers.groupBy("leader").agg(
            ceil(F.sum("cost") / block_cost).alias("blocks")
        )
    )
    tile_sql = "xxhash64(leader, pmod(xxhash64(id), blocks)) AS tile"
    return (
        followers.join(block_counts, "leader")
        .selectExpr(tile_sql, "explode(array(id, leader)) AS id")
        .distinct()
    )


def _resolve_groups(edges: DataFrame) -> DataFrame:
    """Map each matched ``id`` to a ``group`` by following root pointers twice, as a leader is often a follower too."""
    endpoints = edges.selectExpr("explode(array(id, other)) AS id", "other")
    roots = materialise(endpoints.groupBy("id").agg(F.min("other").alias("root")))
    return (
        roots.toDF("id", "root")
        .join(roots.toDF("root", "group"), "root")
        .select("id", "group")
    )


def _assign_remaining_tiles(members: DataFrame, block_cost: int) -> DataFrame:
    """Assign tiles covering every pair of bucket members that are not already in the same group."""
    group_costs = (
        members.where("group IS NOT NULL")
        .groupBy("bucket", "group")
        .agg(F.sum("cost").alias("total"))
    )
    largest_group = max_by("group", struct("total", "group")).alias("core")
    core_groups = materialise(
        group_costs.where(2 * col("total") > block_cost)
        .groupBy("bucket")
        .agg(largest_group)
    )
    non_core_members = members.join(core_groups, "bucket", "left").where(
        "(group = core) IS NOT TRUE"
    )
    candidates = (
        non_core_members.where("core IS NOT NULL")
        .selectExpr("core AS key", "id", "cost")
        .distinct()
    )
    group_members = (
        members.where("group IS NOT NULL")
        .selectExpr("group AS key", "id", "cost")
        .distinct()
    )
    non_core_tiles = assign_self_join_tiles(non_core_members.drop("core"), block_cost)
    return non_core_tiles.select("tile", "id").union(
        assign_join_tiles(group_members, candidates, block_cost)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's bag size, 128-bit bag fingerprint and one LSH bucket per band."""
    slot_salts = np.arange(1, bands * band_slots + 1, dtype=np.uint64) * HASH_INCREMENT
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        bags = Bags.of_texts(batch["text"], width)
        slot_hashes = mix64(bags.signatures(len(slot_salts)) + slot_salts)
        buckets = to_list_array(
            slot_hashes.reshape(len(batch), bands, band_slots)
            .sum(axis=2)
            .view(np.int64)
        )
        entry_hashes = mix64(
            bags.shingles + bags.counts.astype(np.uint64) * HASH_INCREMENT
        )
        starts = np.searchsorted(bags.owners, np.arange(len(batch)))
        high, low = (
            np.add.reduceat(hashes, starts).view(np.int64)
            for hashes in (entry_hashes, mix64(entry_hashes))
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": bags.sizes,
                "high": high,
                "low": low,
                "buckets": buckets,
            }
        )


def _pack_bags(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        bags = Bags.of_texts(batch["text"], width)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "bag": to_binary_array(bags.elements(), counts_to_offsets(bags.sizes)),
            }
        )


def _link_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Compare all bags in a tile and link each to the first member of its connected component within the tile."""
    data, offsets = flatten_bytes(tile["bag"])
    sizes = np.diff(offsets) // 8
    overlaps = pairwise_overlaps(data.view(np.uint64), sizes)
    roots = local_roots(overlaps / (sizes[:, None] + sizes - overlaps) >= threshold)
    linked = np.flatnonzero((roots >= 0) & (roots != np.arange(len(tile))))
    ids = tile["id"].to_numpy()
    return pa.record_batch({"id": ids[linked], "other": ids[roots[linked]]})

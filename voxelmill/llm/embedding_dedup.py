"""Near-duplicate detection for embeddings by cosine similarity, using locality-sensitive hashing (LSH).

1. Each of several hash tables buckets vectors by the signs of a few random projections. The numbers of bits and tables
   scale with the data, so that buckets stay small and a pair at the threshold still collides in at least one table.
2. The tables of a *family* share their first hyperplanes, which partition the space into *cells*. A vector's sketch
   (256 more sign bits) is shuffled once per family, and its cell's task screens the buckets of all these tables. Only
   *candidates*, which have a likely match or fall in an oversized bucket, are retained. Exact duplicates among them are
   collapsed into one weighted vector.
3. In an oversized bucket, the vectors within half the threshold angle of one member form a *ball*. Any two of them are
   linked by the triangle inequality, so large groups of near-duplicates are counted without pairwise comparison.
4. All other pairs in a bucket are compared tile by tile. Full vectors are shuffled only to tiles where they have a
   likely match, which is verified by exact cosine similarity. A pair is counted in the first table where it collides.
5. Each tile returns a link count and one edge per vector, and the edges are merged into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, xxhash64

from voxelmill.llm.batches import to_list_array
from voxelmill.llm.components import connected_components, local_roots
from voxelmill.llm.tiles import assign_self_join_tiles, map_numbered_tiles, map_tiles
from voxelmill.llm.vectors import (
    deduplicate_vectors,
    normalise_rows,
    to_matrix,
    filter_valid_vectors,
)
from voxelmill.sinks.store import materialise

_BUCKET_ROWS = 128
_SKETCH_BITS = 256
_PROJECTED_ROWS = 1024

# Number of tables per family, and the maximum number of table-specific hash bits.
_FAMILY_TABLES, _OWN_BITS = 6, 9


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane LSH for the sketch and for ``families`` of tables sharing ``cell_bits`` of their ``bits``."""

    width: int
    bits: int
    cell_bits: int
    families: int
    seed: int

    @classmethod
    def sized(
        cls, n_vectors: int, width: int, threshold: float, miss_rate: float, seed: int
    ) -> "SignHash":
        """Create a hash with enough tables to miss a pair at ``threshold`` with probability at most ``miss_rate``."""
        bits = max((n_vectors // _BUCKET_ROWS).bit_length(), 4)
        cell_bits = max(bits - _OWN_BITS, 1)
        p_bit_match = 1 - math.acos(threshold) / math.pi
        p_family_collision = p_bit_match**cell_bits * (
            1 - (1 - p_bit_match ** (bits - cell_bits)) ** _FAMILY_TABLES
        )
        return cls(
            width,
            bits,
            cell_bits,
            math.ceil(math.log(miss_rate) / math.log1p(-p_family_collision)),
            seed,
        )

    @property
    def tables(self) -> int:
        """Total number of hash tables. Tables are numbered consecutively by family."""
        return self.families * _FAMILY_TABLES

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the vectors, yielding batches of ``id``, ``keys`` (one per table) and ``sketch``."""
        table_bits = self.bits - self.cell_bits
        offsets = np.cumsum(
            [_SKETCH_BITS, self.families * self.cell_bits, self.tables * table_bits]
        )
        planes = np.random.default_rng(self.seed).standard_normal(
            (self.width, offsets[-1])
        )
        for batch in batches:
            for start in range(0, len(batch), _PROJECTED_ROWS):
                rows = batch.slice(start, _PROJECTED_ROWS)
                sketch, cell_signs, table_signs = np.hsplit(
                    normalise_rows(to_matrix(rows["vector"], self.width)) @ planes > 0,
                    offsets[:-1],
                )
                cells = np.repeat(
                    _pack_sign_bits(cell_signs, self.cell_bits), _FAMILY_TABLES, axis=1
                )
                keys = cells << table_bits | _pack_sign_bits(table_signs, table_bits)
                sketch = np.packbits(sketch, axis=1).view(np.int64)
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "keys": to_list_array(keys),
                        "sketch": to_list_array(sketch),
                    }
                )

    def cells(self, signatures: DataFrame) -> DataFrame:
        """Explode to one row per vector and ``family``, with only that family's ``keys`` and its cell as ``tile``."""
        rows = signatures.selectExpr(
            "*", f"explode(sequence(0, {self.families - 1})) AS family"
        )
        rows = rows.withColumn(
            "keys", F.slice("keys", col("family") * _FAMILY_TABLES + 1, _FAMILY_TABLES)
        )
        cell = f"shiftleft(bigint(family), {self.cell_bits}) + shiftright(keys[0], {self.bits - self.cell_bits})"
        return rows.withColumn("tile", expr(cell))

    def members(self, candidates: DataFrame) -> DataFrame:
        """Explode hashed candidates to one row with ``table_no`` and ``bucket`` per set bit of the ``tables`` mask."""
        exploded = candidates.selectExpr(
            "*", f"explode(sequence(0, {_FAMILY_TABLES - 1})) AS place"
        )
        table_no = f"family * {_FAMILY_TABLES} + place AS table_no"
        bucket = f"shiftleft(bigint(table_no), {self.bits}) + keys[table_no] AS bucket"
        return exploded.where("bit_get(tables, place) = 1").selectExpr(
            "id", "sketch", table_no, bucket
        )


def embedding_components(
    table: DataFrame,
    threshold: float = 0.9,
    *,
    miss_rate: float = 1e-4,
    block_rows: int = 512,
    cell_rows: int = 1 << 18,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per id: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (whether ``vec_id`` is that id). Vectors that are null, zero or contain
    null or non-finite elements have no links. Shorter vectors are zero-padded. Rows are deduplicated by id, and rows
    with a null id are dropped. Empty input returns no rows, and other columns are ignored.

    A task holds the sketches of at most ``cell_rows`` vectors, or two blocks of about ``block_rows`` vectors. All
    members of a larger cell become candidates, so neither limit reduces recall.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold is a cosine between 0 and 1")
    vectors = filter_valid_vectors(table, id_col, vector_col)
    sign_hash = SignHash.sized(vectors.count, vectors.width, threshold, miss_rate, seed)
    signatures = materialise(
        vectors.rows.mapInArrow(
            sign_hash.apply, "id long, keys array<long>, sketch array<long>"
        )
    )
    candidates = materialise(
        _find_candidates(sign_hash.cells(signatures), threshold, cell_rows, block_rows)
    )
    distinct_vectors, duplicates = deduplicate_vectors(
        vectors.rows.join(candidates.select("id").distinct(), "id", "semi")
    )
    candidate_vectors = materialise(distinct_vectors.join(signatures, "id"))
    members = materialise(sign_hash.members(candidates.join(candidate_vectors, "id")))
    links = materialise(
        _find_links(members, candidate_vectors, vectors.width, threshold, block_rows)
    )

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("linked"))
    components = materialise(
        link_counts.join(
            connected_components(links.select("id", "other").distinct()), "id"
        )
    )
    ids = table.select(col(id_col).cast("long").alias("id")).dropna().distinct()
    canonical_ids = ids.join(duplicates, "id", "left").selectExpr(
        "id AS vec_id", "coalesce(original, id) AS id"
    )
    return canonical_ids.join(components, "id", "left").selectExpr(
        "vec_id",
        "coalesce(linked, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component_id = vec_id AS kept",
    )


def _pack_sign_bits(signs: np.ndarray, bits: int) -> np.ndarray:
    return signs.reshape(len(signs), -1, bits) @ (1 << np.arange(bits))


def _find_candidates(
    cells: DataFrame, threshold: float, cell_rows: int, crowd: int
) -> DataFrame:
    """Return ``id``, ``family`` and ``tables``, a bitmask of the family's tables where the vector may have a link."""
    oversized_cells = materialise(
        cells.groupBy("tile").count().where(col("count") > cell_rows)
    )
    screen = partial(_screen_cell, threshold=threshold, crowd=crowd)
    screened = map_numbered_tiles(
        cells.join(oversized_cells, "tile", "anti"),
        screen,
        "id long, family int, tables int",
    )
    return screened.union(
        cells.join(oversized_cells, "tile", "semi").select(
            "id", "family", lit(2**_FAMILY_TABLES - 1)
        )
    )


def _find_links(
    members: DataFrame,
    vectors: DataFrame,
    width: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Return ``id``, a connected ``other`` and ``n_links`` for each vector in a tile, ball or exact-duplicate group."""
    weights = vectors.select("id", "weight")
    balls = materialise(
        _assign_ball_centres(members, vectors, width, threshold, block_rows).join(
            weights, "id"
        )
    )
    tiles = assign_self_join_tiles(
        members.join(balls, "id", "left").withColumn("cost", lit(1)), block_rows
    )
    candidates = map_tiles(
        tiles.select("tile", "id", "side", "table_no", "group", "sketch"),
        partial(_screen_tile, threshold=threshold),
        "tile long, id long, side byte, table_no int, group long",
    )
    tile_links = map_tiles(
        candidates.join(vectors.drop("sketch").hint("merge"), "id"),
        partial(_compare_tile, width=width, threshold=threshold),
        "id long, other long, n_links long",
    )
    ball_sizes = materialise(balls.groupBy("group").agg(F.sum("weight").alias("total")))
    ball_links = balls.join(ball_sizes, "group").selectExpr(
        "id", "group", "total - weight"
    )
    return tile_links.union(ball_links).union(
        weights.where("weight > 1").selectExpr("id", "id AS other", "weight - 1")
    )


def _assign_ball_centres(
    members: DataFrame, vectors: DataFrame, width: int, threshold: float, crowd: int
) -> DataFrame:
    """Map ``id`` to ``group``, its ball's centre. Oversized buckets of the same duplicates tend to share a centre."""
    bucket_centres = members.groupBy("bucket").agg(
        count("*").alias("rows"), min_by("id", xxhash64("id")).alias("group")
    )
    oversized_buckets = materialise(bucket_centres.where(col("rows") > crowd))
    candidates = (
        members.join(oversized_buckets, "bucket").select("id", "group").distinct()
    )
    vector_lookup = vectors.select("id", "vector")
    pairs = candidates.join(vector_lookup.hint("merge"), "id").join(
        vector_lookup.toDF("group", "centre").hint("merge"), "group"
    )
    # The margin prevents rounding error from admitting two ball members whose similarity is just below the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def filter_within_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector, centre = (
                normalise_rows(to_matrix(batch[name], width))
                for name in ("vector", "centre")
            )
            yield batch.select(["id", "group"]).filter(
                (vector * centre).sum(axis=1) >= min_cosine
            )

    ball_members = pairs.mapInArrow(filter_within_radius, "id long, group long")
    return ball_members.groupBy("id").agg(
        min_by("group", xxhash64("group")).alias("group")
    )


def _tile_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs to compare: across the tile's blocks or within its only one, minus same-ball pairs."""
    side = tile["side"].to_numpy()
    in_ball = tile["group"].is_valid().to_numpy(zero_copy_only=False)
    mask = side[:, None] == -side
    np.fill_diagonal(mask, False)
    groups = tile["group"].drop_null().to_numpy()
    mask[np.ix_(in_ball, in_ball)] &= groups[:, None] != groups
    return mask


def _column_to_matrix(tile: pa.RecordBatch, column: str) -> np.ndarray:
    return tile[column].flatten().to_numpy().reshape(len(tile), -1)


def _similar_sketch_mask(sketches: np.ndarray, threshold: float) -> np.ndarray:
    """Flag pairs whose Hamming distance is at most about six standard deviations above the mean at ``threshold``."""
    p_bit_flip = math.acos(threshold) / math.pi
    max_distance = int(
        _SKETCH_BITS * p_bit_flip
        + 6 * math.sqrt(_SKETCH_BITS * p_bit_flip * (1 - p_bit_flip))
        + 2
    )
    return (
        sum(
            np.bitwise_count(word[:, None] ^ word).astype(np.int16)
            for word in sketches.view(np.uint64).T
        )
        <= max_distance
    )


def _screen_cell(cell: pa.RecordBatch, threshold: float, crowd: int) -> pa.RecordBatch:
    """Flag the tables where a row first collides with a likely match, or where its bucket exceeds ``crowd`` rows."""
    keys = _column_to_matrix(cell, "keys")
    sketches = _column_to_matrix(cell, "sketch")
    table_masks = np.zeros(len(cell), np.int32)
    for table_index, table_keys in enumerate(keys.T):
        order = np.argsort(table_keys)
        for bucket in np.split(order, np.flatnonzero(np.diff(table_keys[order])) + 1):
            if len(bucket) > crowd:
                table_masks[bucket] |= 1 << table_index
            else:
                pairs = bucket[
                    np.argwhere(
                        np.triu(_similar_sketch_mask(sketches[bucket], threshold), 1)
                    )
                ]
                is_first_collision = (
                    keys[pairs[:, 0], :table_index] != keys[pairs[:, 1], :table_index]
                ).all(axis=1)
                table_masks[pairs[is_first_collision]] |= 1 << table_index
    return (
        cell.select(["id", "family"])
        .append_column("tables", pa.array(table_masks))
        .filter(table_masks > 0)
    )


def _screen_tile(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Keep the rows whose sketch has a likely match in the tile."""
    candidate_mask = _similar_sketch_mask(
        _column_to_matrix(tile, "sketch"), threshold
    ) & _tile_pair_mask(tile)
    return tile.drop_columns("sketch").filter(candidate_mask.any(axis=1))


def _compare_tile(tile: pa.RecordBatch, width: int, threshold: float) -> pa.RecordBatch:
    """Return each linked row's link count and local component root, skipping pairs that collide in an earlier table."""
    unit_vectors = normalise_rows(to_matrix(tile["vector"], width))
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold) & _tile_pair_mask(
        tile
    )
    for earlier_keys in _column_to_matrix(tile, "keys").T[
        : tile["table_no"][0].as_py()
    ]:
        adjacency &= earlier_keys[:, None] != earlier_keys
    adjacency |= adjacency.T
    ids = tile["id"].to_numpy()
    roots = local_roots(adjacency)
    n_links = adjacency @ tile["weight"].to_numpy()
    return pa.record_batch({"id": ids, "other": ids[roots], "n_links": n_links}).filter(
        roots >= 0
    )

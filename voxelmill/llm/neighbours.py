"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, since similar vectors rank the pivots similarly.
It is stored once, in a bucket (the ``home`` column) of its nearest pivot (see ``pivot_directory``); its duplicates are
tracked by id only. A search has three steps:

1. Each query probes its highest-ranked buckets and is routed only to their shards. The probe depth needed to reach the
   target recall is estimated beforehand, by brute force on a bounded sample of the queries.
2. Within a shard, each pivot has a posting list of the vectors that reference it, and at which position. The posting
   lists of the query's own pivots give its Spearman footrule distance to the vectors.
3. Vectors in the probed buckets are scored exactly in that order, in batches of doubling size, until a batch no longer
   improves the result. There is no cap, so a query that the footrule ranks poorly may scan all candidates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, xxhash64

from voxelmill.llm.batches import to_list_array
from voxelmill.llm.pivot_directory import (
    PivotDirectory,
    build_shard_layout,
    order_by_proximity,
)
from voxelmill.llm.tiles import map_numbered_tiles
from voxelmill.llm.vectors import (
    deduplicate_vectors,
    normalise_rows,
    to_matrix,
    filter_valid_vectors,
)
from voxelmill.sinks.store import materialise

FEWEST_PIVOTS, MOST_PIVOTS = 1024, 16_384

# Approximate number of elements per matrix when comparing rows with pivots, buckets or sampled queries.
_MATRIX_CELLS = 1 << 20

# Number of rows in the first reranking batch, per requested neighbour.
_FIRST_STEP = 4

_HIT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots``, and ``entries`` with ``id``, ``vector``, ``nearest`` pivots, ``home`` bucket and ``shard``.

    ``copies`` maps each ``id`` with a duplicated vector to the ``original`` id that represents it in ``entries``.
    """

    pivots: np.ndarray
    prefix: int
    directory: PivotDirectory
    entries: DataFrame
    copies: DataFrame


def build_index(
    table: DataFrame,
    *,
    n_pivots: int | None = None,
    prefix: int = 48,
    shard_rows: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> PermutationIndex:
    """Index every vector by its ``prefix`` nearest pivots.

    The pivots are a seeded sample of at most ``n_pivots`` distinct vectors. The default is the square root of the
    vector count, clamped between ``FEWEST_PIVOTS`` and ``MOST_PIVOTS``. Only the pivots and the directory are collected
    to the driver. Vectors that are null, zero or contain null or non-finite components are dropped, as are rows without
    an id. Rows are deduplicated by id, and shorter vectors are zero-padded. An empty table produces an index that
    returns no results. Other columns are ignored.
    """
    vectors = filter_valid_vectors(table, id_col, vector_col)
    distinct_df, duplicates_df = deduplicate_vectors(vectors.rows)
    n_pivots = n_pivots or min(
        max(math.isqrt(vectors.count), FEWEST_PIVOTS), MOST_PIVOTS
    )
    pivots = order_by_proximity(
        _unit_vectors(_sample_vectors(distinct_df, n_pivots, seed), vectors.width)
    )
    prefix = min(prefix, len(pivots))
    directory, entries_df = build_shard_layout(
        materialise(_add_nearest_pivots(distinct_df, pivots, prefix)), shard_rows
    )
    return PermutationIndex(pivots, prefix, directory, entries_df, duplicates_df)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.98,
    trial_queries: int = 256,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours (all, if fewer) as ``query_id, rank, vec_id, score``.

    ``score`` is the inner product of the original vectors in double precision. Ranks start at 1, and ties go to the
    smaller id. Queries are validated as in ``build_index``; invalid queries produce no rows.

    The probe depth is chosen so that the probed buckets contain the fraction ``recall`` of the true neighbours of at
    most ``trial_queries`` sampled queries; a ``recall`` of 1 probes every bucket. Each shard processes its queries in
    blocks of up to roughly ``block_rows``, which spreads a hot shard over many tasks.
    """
    if k < 1 or trial_queries < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and trial_queries must be at least 1, and recall a share above 0"
        )
    valid_df = filter_valid_vectors(queries, id_col, vector_col).rows
    n_neighbours = k + skip_own_id
    depth = estimate_probe_depth(
        index, _sample_vectors(valid_df, trial_queries), n_neighbours, recall
    )
    tiles_df = _build_tiles(
        index,
        materialise(route_queries(index, valid_df, depth, n_neighbours)),
        block_rows,
    )
    kernel = partial(
        _search_tile,
        shape=index.pivots.shape,
        directory=index.directory,
        k=n_neighbours,
    )
    hits_df = _expand_duplicates(
        _top_k(map_numbered_tiles(tiles_df, kernel, _HIT_SCHEMA), n_neighbours),
        index.copies,
        n_neighbours,
    )
    filtered_df = hits_df.where("vec_id != query_id") if skip_own_id else hits_df
    return _top_k(filtered_df, k).select("query_id", "rank", "vec_id", "score")


def estimate_probe_depth(
    index: PermutationIndex, sample_queries: pa.Array, k: int, recall: float
) -> int:
    """Return how many buckets ``sample_queries`` must probe to reach the target ``recall`` at ``k``."""
    if recall == 1 or not len(sample_queries) or not len(index.directory):
        return len(index.directory)
    width = index.pivots.shape[1]
    scan = partial(_score_all, queries=to_matrix(sample_queries, width), k=k)
    ground_truth = _top_k(
        index.entries.select("id", "vector", "home").mapInArrow(
            scan, f"{_HIT_SCHEMA}, home long"
        ),
        k,
    ).toArrow()
    bucket_ranks = index.directory.by_promise(
        _unit_vectors(sample_queries, width), index.pivots
    ).argsort(axis=1)
    return (
        int(
            np.quantile(
                bucket_ranks[
                    ground_truth["query_id"].to_numpy(), ground_truth["home"].to_numpy()
                ],
                recall,
                method="higher",
            )
        )
        + 1
    )


def route_queries(
    index: PermutationIndex, queries: DataFrame, depth: int, min_rows: int
) -> DataFrame:
    """Expand each query (``id``, ``vector``) to one row per target ``shard``, flagging probed buckets in ``opened``."""
    pivots, directory = index.pivots, index.directory
    encoded_df = _add_nearest_pivots(
        queries.where(lit(len(directory) > 0)), pivots, index.prefix
    ).drop("length", "closeness")

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, len(directory)):
            order = directory.by_promise(
                _unit_vectors(chunk["vector"], pivots.shape[1]), pivots
            )
            probe_mask = directory.opened(order, depth, min_rows)
            for shard, buckets in enumerate(directory.shards):
                if len(
                    query_indices := np.flatnonzero(probe_mask[:, buckets].any(axis=1))
                ):
                    routed = chunk.take(query_indices).append_column(
                        "shard", pa.array(np.full(len(query_indices), shard))
                    )
                    yield routed.append_column(
                        "opened", to_list_array(probe_mask[query_indices, buckets])
                    )

    return encoded_df.mapInArrow(
        route_batches, f"{encoded_df.schema.toDDL()}, shard long, opened array<boolean>"
    )


class PivotFiles:
    """Inverted index for one shard, built from each row's nearest pivots."""

    def __init__(self, nearest: np.ndarray, n_pivots: int):
        self._rows, self._prefix = nearest.shape
        postings = np.argsort(nearest, axis=None, kind="stable")
        self._sizes = np.bincount(nearest.ravel(), minlength=n_pivots)
        offsets = np.cumsum(self._sizes)[:-1]
        self._holders = np.split(postings // self._prefix, offsets)
        self._places = np.split((postings % self._prefix).astype(np.int32), offsets)

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``nearest``. Pivots outside a prefix rank just after it."""
        pivots = nearest.tolist()
        row_indices = np.concatenate([self._holders[pivot] for pivot in pivots])
        positions = np.concatenate([self._places[pivot] for pivot in pivots])
        max_positions = np.maximum(
            positions,
            np.repeat(np.arange(self._prefix, dtype=np.int32), self._sizes[nearest]),
        )
        return self._prefix * (self._prefix + 1) - 2 * np.bincount(
            row_indices, self._prefix - max_positions, self._rows
        )


def _sample_vectors(df: DataFrame, size: int, seed: int = 0) -> pa.Array:
    """Collect a deterministic sample of at most ``size`` vectors, selected by id hash."""
    sampled_ids_df = (
        df.select(xxhash64("id", lit(seed)).alias("lot"), "id")
        .orderBy("lot")
        .limit(size)
    )
    return (
        df.join(broadcast(sampled_ids_df), "id")
        .toArrow()
        .sort_by("lot")["vector"]
        .combine_chunks()
    )


def _unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalise the vectors, then truncate them to ``width`` components."""
    return normalise_rows(
        to_matrix(
            vectors, max(width, pc.max(pc.list_value_length(vectors)).as_py() or 0)
        )
    )[:, :width]


def _split_batches(
    batches: Iterable[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = _MATRIX_CELLS // max(cells_per_row, 1) + 1
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _add_nearest_pivots(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    """Add ``nearest`` (top pivots by cosine similarity), ``length`` (norm) and ``closeness`` (top pivot's cosine)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches, len(pivots)):
            unit_vectors = _unit_vectors(chunk["vector"], pivots.shape[1])
            cosines = unit_vectors @ pivots.T
            top_pivots = np.argpartition(-cosines, prefix - 1, axis=1)[:, :prefix]
            nearest = np.take_along_axis(
                top_pivots,
                np.argsort(-np.take_along_axis(cosines, top_pivots, 1), axis=1),
                1,
            )
            norms = np.nan_to_num(
                np.einsum(
                    "ij,ij->i",
                    to_matrix(chunk["vector"], pivots.shape[1]),
                    unit_vectors,
                )
            )
            new_columns = {
                "nearest": to_list_array(nearest.astype(np.int32)),
                "length": norms,
                "closeness": cosines.max(axis=1),
            }
            yield pa.record_batch(
                {"id": chunk["id"], "vector": chunk["vector"]} | new_columns
            )

    schema = f"id long, vector {dict(df.dtypes)['vector']}, nearest array<int>, length double, closeness double"
    return df.select("id", "vector").mapInArrow(encode_batches, schema)


def _score_all(
    batches: Iterator[pa.RecordBatch], queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``k`` entries per query by brute force. ``query_id`` is the index into ``queries``."""
    best = {
        name: np.empty((len(queries), 0), np.int64)
        for name in ("vec_id", "score", "home")
    }
    for chunk in _split_batches(batches, len(queries)):
        scores = queries @ to_matrix(chunk["vector"], queries.shape[1]).T
        candidates = {
            "vec_id": chunk["id"].to_numpy(),
            "score": scores,
            "home": chunk["home"].to_numpy(),
        }
        merged = {
            name: np.hstack(
                [best[name], np.broadcast_to(candidates[name], scores.shape)]
            )
            for name in best
        }
        top_indices = np.argpartition(
            -merged["score"], min(k, merged["score"].shape[1]) - 1, axis=1
        )[:, :k]
        best = {
            name: np.take_along_axis(values, top_indices, 1)
            for name, values in merged.items()
        }
    if n_best := best["score"].shape[1]:
        query_ids = np.repeat(np.arange(len(queries)), n_best)
        yield pa.record_batch(
            {"query_id": query_ids}
            | {name: values.ravel() for name, values in best.items()}
        )


def _build_tiles(
    index: PermutationIndex, routed_df: DataFrame, block_rows: int
) -> DataFrame:
    """Build one ``tile`` per probed shard and query block. A small index is replicated to keep all cores busy."""
    n_shards = max(len(index.directory.shards), 1)
    min_blocks = math.ceil(
        routed_df.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = expr(f"greatest(ceil(count(*) / {block_rows}), {min_blocks}) AS blocks")
    block_counts_df = materialise(routed_df.groupBy("shard").agg(n_blocks))
    entries_df = index.entries.join(block_counts_df, "shard").selectExpr(
        "*", "explode(sequence(0L, blocks - 1)) AS block"
    )
    queries_df = routed_df.join(block_counts_df, "shard").selectExpr(
        "*", "pmod(xxhash64(id, 'block'), blocks) AS block"
    )
    combined_df = entries_df.unionByName(queries_df, allowMissingColumns=True)
    return combined_df.selectExpr(
        f"block * {n_shards} + shard AS tile", "* EXCEPT (blocks, block)"
    )


def _search_tile(
    tile: pa.RecordBatch, shape: tuple[int, int], directory: PivotDirectory, k: int
) -> pa.RecordBatch:
    """Return one shard's top ``k`` entries for each query in a block."""
    n_pivots, width = shape
    entries = tile.filter(tile["home"].is_valid())
    queries = tile.filter(tile["home"].is_null())
    if not len(entries) or not len(queries):
        return tile.slice(0, 0)
    ids = entries["id"].to_numpy()
    vectors = to_matrix(entries["vector"], width)
    buckets = (
        entries["home"].to_numpy() - directory.shards[tile["shard"][0].as_py()].start
    )
    inverted_index = PivotFiles(_to_matrix(entries["nearest"]), n_pivots)
    norms = np.linalg.norm(vectors, axis=1)
    query_columns = (
        queries["id"].to_numpy(),
        to_matrix(queries["vector"], width),
        _to_matrix(queries["nearest"]),
    )
    hits = []
    for query_id, query, pivots, probe_mask in zip(
        *query_columns, _to_matrix(queries["opened"])
    ):
        distance = inverted_index.footrule(pivots)
        candidates = np.flatnonzero(probe_mask[buckets])
        # The footrule only approximates direction, and a larger-norm vector gains more if it is closer than estimated.
        priority = (distance.mean() + 2 * distance.std() - distance) * norms
        rows, scores = _rerank(query, vectors, candidates, priority[candidates], k)
        hits.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.record_batch(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(equal_length_lists: pa.Array) -> np.ndarray:
    return (
        equal_length_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(equal_length_lists), -1)
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    priority: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score ``candidates`` by descending priority, batching ties together, until a batch leaves the top ``k`` as is."""
    order = np.argsort(-priority)
    queue = candidates[order]
    sort_keys = -priority[order]
    best = np.empty(0, np.int64)
    scores = np.empty(0)
    start = 0
    while start < len(queue):
        end = np.searchsorted(
            sort_keys,
            sort_keys[min(max(2 * start, _FIRST_STEP * k), len(queue) - 1)],
            "right",
        )
        batch = queue[start:end]
        # Unlike a matrix product, einsum sums every row in the same order, so tied scores stay exactly equal.
        batch_scores = np.einsum("ij,j->i", vectors.take(batch, axis=0), query)
        meets_cutoff = batch_scores >= (scores[-1] if len(best) == k else -np.inf)
        rows = np.concatenate([best, batch[meets_cutoff]])
        scores = np.concatenate([scores, batch_scores[meets_cutoff]])
        top_indices = np.lexsort((rows, -scores))[:k]
        improved = (top_indices >= len(best)).any()
        best = rows[top_indices]
        scores = scores[top_indices]
        start = end
        if not improved:
            break
    return best, scores


def _top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).where(col("rank") <= k)


def _expand_duplicates(
    hits_df: DataFrame, duplicates_df: DataFrame, k: int
) -> DataFrame:
    """Give each hit's duplicates the same score. Ties are broken by id, so only the first ``k`` are needed."""
    rank = row_number().over(Window.partitionBy("original").orderBy("id"))
    first_k_df = materialise(
        duplicates_df.withColumn("place", rank).where(col("place") <= k)
    )
    joined_df = hits_df.join(first_k_df, col("vec_id") == col("original"), "left")
    return joined_df.selectExpr("query_id", "coalesce(id, vec_id) AS vec_id", "score")

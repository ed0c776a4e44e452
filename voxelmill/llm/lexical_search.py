"""Batch ranked search over a corpus, using BM25 with integer scores.

Queries are processed in blocks, with two passes per block. The first scans the corpus and writes the postings for the
block's terms in small *segments* of documents, from which Spark aggregates corpus-wide statistics. The second
evaluates the block's ``SharingGraph`` on each segment: every term set shared between queries gets one accumulator over
the segment's documents, and these are combined into query scores. Only each task's top documents per query are
shuffled, so a term that occurs in every document does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size, xxhash64

from voxelmill.functions.columns import literal
from voxelmill.functions.text import ascii_lower
from voxelmill.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    sanitize_text,
)
from voxelmill.llm.ranking import with_prefix_sum
from voxelmill.llm.term_sharing import SharingGraph, mine_shared_sets
from voxelmill.sinks.store import materialise

# A term is a run of ASCII alphanumeric or non-ASCII characters, defined both as a regex and as a byte lookup table.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, n_holders array<long>, postings binary"
_HIT_SCHEMA = "item_id long, doc_id long, score long"
_BATCH_BYTES = 2 << 20
# Maximum number of values in a segment's accumulators and their inputs. This limits the documents per segment.
_SEGMENT_CELLS = 1 << 22


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in hundredths. Integer scores make results independent of summation order.

    For a corpus of N documents and L total terms, a term with document frequency df that occurs tf times in a
    document of length n scores
    ``floor(1000 * ln((2N + 2) / (2df + 1))) * (10**9 * tf div (1000 * tf + k1 * (100 - b + b * n * N div L)))``.
    Documents without terms are excluded.
    """

    k1: int = 12
    b: int = 75

    def weights(self, n_holders: np.ndarray, n_docs: int) -> np.ndarray:
        """Compute each term's IDF weight from its document frequency, ``n_holders``."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n_holders + 1))).astype(
            np.int64
        )

    def damping(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Compute each document's length normalisation term. The product can exceed 64 bits on a large corpus."""
        return np.array(
            [
                self.k1 * (100 - self.b + self.b * length * n_docs // n_terms)
                for length in lengths
            ]
        )


@dataclass(frozen=True)
class _Scorer:
    """The query block and corpus statistics that a task needs to score segments."""

    item_ids: pa.Array
    graph: SharingGraph
    formula: Bm25
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def scores(self, segment: pa.StructScalar) -> np.ndarray:
        doc_freqs = np.zeros(len(self.weights), np.int64)
        doc_freqs[segment["terms"].values] = segment["n_holders"].values
        doc_indices, term_freqs = (
            np.frombuffer(segment["postings"].as_buffer(), np.int32)
            .reshape(2, -1)
            .astype(np.int64)
        )
        length_norms = self.formula.damping(
            segment["lengths"].as_py(), self.n_docs, self.n_terms
        )
        term_scores = np.repeat(self.weights, doc_freqs) * (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
        )
        return self.graph.scores(
            counts_to_offsets(doc_freqs), doc_indices, term_scores, len(length_norms)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    formula: Bm25 = Bm25(),
    *,
    block_terms: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` has the columns ``item_id`` and ``text``. Ranks start at 1, ties are broken by ascending id, and zero
    scores are excluded. Terms are the matches of ``TERM_PATTERN`` after ASCII lowercasing, deduplicated per query. A
    block holds at most ``block_terms`` terms plus one more query; only one block at a time is collected to the driver
    and sent to the tasks.

    Null and empty texts have no terms, and long texts are not truncated. Queries with the same id (including null) are
    merged into one with the union of their terms. ``docs`` is not deduplicated, so a repeated document can occupy
    several ranks. Documents with a null id count towards the statistics but are never returned. The result is empty if
    either input is empty. Other columns are ignored.
    """
    if k < 1 or block_terms < 1:
        raise ValueError("k and block_terms must be at least 1")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(col(text_col)).alias("text"),
    )
    blocks = _assign_item_blocks(queries, block_terms)
    hits = [docs.sparkSession.createDataFrame([], _HIT_SCHEMA).limit(0)]
    for (block,) in blocks.select("block").distinct().collect():
        hits.append(
            materialise(
                _search_block(
                    texts, blocks.where(col("block") == block).toArrow(), k, formula
                )
            )
        )
    rank_expr = (
        "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank"
    )
    ranked = reduce(lambda acc, df: acc.union(df), hits).selectExpr(
        "item_id", rank_expr, "doc_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _assign_item_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """Return one row per query with its distinct ``terms`` and its ``block``, dropping queries without terms."""
    texts = queries.select(
        col("item_id").cast("long").alias("item_id"),
        sanitize_text(col("text")).alias("text"),
    )
    term_expr = f"explode(regexp_extract_all({ascii_lower('text')}, {literal(TERM_PATTERN)}, 0)) AS term"
    query_terms = (
        texts.selectExpr("item_id", term_expr)
        .groupBy("item_id")
        .agg(collect_set("term").alias("terms"))
    )
    with_sort_key = query_terms.withColumns(
        {"all": lit(0), "order": xxhash64("item_id")}
    )
    with_offsets = with_prefix_sum(
        with_sort_key, "before", size("terms"), "all", "order", ["item_id"]
    )
    return materialise(
        with_offsets.selectExpr(
            "item_id", "terms", f"before div {block_terms} AS block"
        )
    )


def _search_block(
    texts: DataFrame, queries: pa.Table, k: int, formula: Bm25
) -> DataFrame:
    """Return each partition's top ``k`` documents for every query in the block."""
    term_lists = queries["terms"].combine_chunks()
    encoded_terms = term_lists.flatten().cast(pa.binary()).dictionary_encode()
    graph = mine_shared_sets(
        term_lists.value_parent_indices().to_numpy(), encoded_terms.indices.to_numpy()
    )
    segment_docs = max(
        _SEGMENT_CELLS // (graph.n_queries + graph.n_shared + graph.n_additions), 1
    )
    build_index = partial(
        _build_inverted_index,
        vocabulary=encoded_terms.dictionary,
        segment_docs=segment_docs,
    )
    segments = materialise(texts.mapInArrow(build_index, _SEGMENT_SCHEMA))

    n_docs, n_terms = (
        segments.selectExpr("explode(lengths) AS length")
        .selectExpr("count(*)", "sum(length)")
        .first()
    )
    term_stats = (
        segments.selectExpr("inline(arrays_zip(terms, n_holders))")
        .groupBy("terms")
        .sum("n_holders")
        .toArrow()
    )
    doc_freqs = np.zeros(len(encoded_terms.dictionary), np.int64)
    doc_freqs[term_stats["terms"]] = term_stats["sum(n_holders)"]
    weights = formula.weights(doc_freqs, n_docs)
    scorer = _Scorer(
        queries["item_id"].combine_chunks(), graph, formula, weights, n_docs, n_terms
    )
    return segments.mapInArrow(
        partial(_top_k_documents, scorer=scorer, k=k), _HIT_SCHEMA
    )


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of terms and the term count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], 0)
    in_term = _IS_TERM_BYTE.take(data)
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    term_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return to_binary_array(data[in_term], counts_to_offsets(ends - starts)), term_counts


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, segment_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield inverted index segments, skipping documents without terms.

    ``postings`` holds document indices and term frequencies, in the order of ``terms``.
    """
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, lengths = _split_terms(batch["text"])
        term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        doc_ids = batch["doc_id"].filter(lengths > 0)
        lengths = lengths[lengths > 0]
        offsets = counts_to_offsets(lengths)
        for start in range(0, len(lengths), segment_docs):
            seg_lengths = lengths[start : start + segment_docs]
            seg_term_ids = term_ids[offsets[start] : offsets[start + len(seg_lengths)]]
            term_doc_keys = seg_term_ids * np.int64(len(seg_lengths)) + np.repeat(
                np.arange(len(seg_lengths)), seg_lengths
            )
            posting_keys, term_freqs = np.unique_counts(
                term_doc_keys[seg_term_ids >= 0]
            )
            terms, doc_freqs = np.unique_counts(posting_keys // len(seg_lengths))
            segment = {
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(seg_lengths)], doc_ids[start : start + len(seg_lengths)]
                )
            }
            segment |= {
                "lengths": to_list_array(seg_lengths[None]),
                "terms": to_list_array(terms[None]),
                "n_holders": to_list_array(doc_freqs[None]),
            }
            yield pa.record_batch(
                segment
                | {
                    "postings": [
                        np.array(
                            [posting_keys % len(seg_lengths), term_freqs], np.int32
                        ).tobytes()
                    ]
                }
            )


def _top_k_documents(
    batches: Iterator[pa.RecordBatch], scorer: _Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top ``k`` documents per query.

    Only documents that outrank a query's current k-th hit are sorted, so duplicates that tie with it are cheap.
    """
    top_hits = np.empty((3, 0), np.int64)
    cutoff_ids, cutoff_scores = np.zeros((2, len(scorer.item_ids), 1), np.int64)
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        scores = scorer.scores(segment)
        ids = segment["doc_ids"].values
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        is_candidate = (scores > cutoff_scores) | (
            (scores == cutoff_scores) & (scores > 0) & (ids < cutoff_ids)
        )
        query_indices, doc_indices = np.nonzero(is_candidate & has_id)
        top_hits = np.hstack(
            [
                top_hits,
                [query_indices, ids[doc_indices], scores[query_indices, doc_indices]],
            ]
        )
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        rank = (
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0]) + 1
        )
        full_queries, kth_ids, kth_scores = top_hits[:, rank == k]
        top_hits, cutoff_ids[full_queries, 0], cutoff_scores[full_queries, 0] = (
            top_hits[:, rank <= k],
            kth_ids,
            kth_scores,
        )
    yield pa.record_batch(
        {
            "item_id": scorer.item_ids.take(top_hits[0]),
            "doc_id": top_hits[1],
            "score": top_hits[2],
        }
    )

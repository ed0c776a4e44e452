"""Mix sources to target weights, using only DataFrame functions.

1. Each source gets a target word count based on its weight, capped at a small multiple of its size.
2. Each source is repeated for as many full epochs as fit in its target, and a seeded random sample fills the rest.
3. The samples are grouped into blocks, and ``splitting_tree`` allocates each source's blocks across the output shards.
4. Each shard takes a disjoint range of each source's permuted blocks and shuffles its rows.

Only ids and sizes are shuffled until ``arrange`` joins the documents back in. The sources table, with one row per
source, is the only one processed in a single partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    regexp_count,
    row_number,
    struct,
    xxhash64,
)

from voxelmill.llm.ranking import with_prefix_sum
from voxelmill.llm.splitting_tree import split_quotas
from voxelmill.sinks.store import materialise

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mix of sources.

    ``documents`` has the ``item``, ``doc_id``, ``source``, ``size``, ``source_size`` and ``target`` of every document.
    ``draws`` has the ``item``, ``doc_id``, ``size``, ``epoch``, ``shard`` and ``order`` of every sampled copy.
    ``item`` is a key derived from the input columns that distinguishes rows with duplicate or null ids.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int
    item: Column

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each, including repeats.

        ``shards`` and ``positions`` give the zero-based location of each copy in the output of ``arrange``.
        """
        with_positions = with_prefix_sum(
            self.draws, "position", lit(1), "shard", "order", ["item"]
        )
        locations_expr = "sort_array(collect_list(struct(shard, position))) AS places"
        sample_stats = with_positions.groupBy("item").agg(
            F.sum("size").alias("taken"), expr(locations_expr)
        )
        array_exprs = (
            f"coalesce(places.{name}, array()) AS {name}s"
            for name in ("shard", "position")
        )
        doc_usage = self.documents.join(sample_stats, "item", "left").fillna(0, "taken")
        return doc_usage.selectExpr("* EXCEPT (item, places)", *array_exprs)

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per sampled copy, with one randomly ordered partition per shard."""
        # Using plain columns as the join key lets the join reuse the deduplication shuffle.
        join_keys = {
            "id": expr("coalesce(item.id, 0)"),
            "content": expr("xxhash64(item.content, item.id IS NULL)"),
        }
        keyed = (
            docs.select(self.item.alias("item"), struct("*").alias("row"))
            .withColumns(join_keys)
            .drop("item")
        )
        numbered = keyed.withColumn(
            "copy_no",
            row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        sampled = numbered.where("copy_no = 1").join(
            self.draws.withColumns(join_keys).hint("merge"), list(join_keys)
        )
        return (
            sampled.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("order", "item")
            .select("row.*")
        )


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Build a weight expression for ``plan_mix`` that cycles through ``pattern`` over the sorted sources."""
    return lit([float(weight) for weight in pattern])[col("source_no") % len(pattern)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    *,
    seed: int = 0,
    block_words: int = 4096,
    shard_words: int = 20_000_000,
    min_shards: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix of ``share`` times the corpus word count, sampling each document at most ``max_epochs`` times.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the source's zero-based index in
    code point order. A source's shortfall is redistributed among the others by weight. Documents are never split, and
    each source ends up within half a document of its target. The result is deterministic for a given input and seed,
    regardless of partitioning.

    Null is treated as its own source and sorts last. Null or negative weights are treated as 0. Texts that are null or
    have no words are never sampled, and long texts are not truncated. Rows are deduplicated on id, source and text;
    ids may otherwise be null or non-unique. An empty input gives an empty mix. Other columns are ignored here and
    passed through by ``Mix.arrange``.
    """
    doc_id = col(id_col).cast("long")
    source = col(source_col).cast("string")
    text = col(text_col)
    doc_key = struct(
        doc_id.alias("id"), xxhash64(source, source.isNull(), text).alias("content")
    )
    word_count = coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialise(
        docs.select(
            doc_key.alias("item"), source.alias("source"), word_count.alias("size")
        ).distinct()
    )
    sources = materialise(_compute_source_targets(doc_sizes, weight, share, max_epochs))
    documents = doc_sizes.join(
        sources.withColumnRenamed("source", "name"), expr("source <=> name")
    )
    n_shards = max(
        min_shards,
        math.ceil((sources.agg(F.sum("target")).first()[0] or 0) / shard_words),
    )

    samples = materialise(_sample_documents(documents, block_words, seed))
    sharded = samples.join(
        _assign_blocks_to_shards(samples, n_shards, seed), ["source_no", "block"]
    )
    order = xxhash64(lit(seed), lit("shuffle"), "item", "epoch").alias("order")
    return Mix(
        documents.selectExpr(
            "item", "item.id AS doc_id", "source", "size", "source_size", "target"
        ),
        materialise(
            sharded.select(
                "item", col("item.id").alias("doc_id"), "size", "epoch", "shard", order
            )
        ),
        n_shards,
        doc_key,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute target word counts by water-filling: all sources get the same words per unit weight, up to their caps.

    Sources saturate in order of cap per unit weight. Assuming the first n are saturated gives a candidate level for
    the rest, and the true level is the maximum of these candidates.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.selectExpr(
        "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no"
    )
    weighted = numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    with_caps = weighted.selectExpr(
        "*", f"if(weight > 0, {max_epochs} * source_size, 0) AS most"
    )
    window_clause = "ORDER BY try_divide(most, weight), source_no ROWS BETWEEN"
    saturated_words = f"coalesce(sum(most) OVER ({window_clause} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = (
        f"sum(weight) OVER ({window_clause} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    level_expr = f"try_divide(double({share}) * sum(source_size) OVER () - {saturated_words}, {remaining_weight}) AS level"
    target_expr = "least(double(most), weight * max(level) OVER ()) AS target"
    return with_caps.selectExpr("*", level_expr).selectExpr(
        "source", "source_no", "source_size", target_expr
    )


def _sample_documents(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per sampled ``item`` and ``epoch``, with its ``block``."""
    permuted = documents.where("size > 0").selectExpr(
        "item",
        "source_no",
        "size",
        "floor(target / source_size) AS epochs",
        "target - source_size * floor(target / source_size) AS rest",
        f"xxhash64({seed}L, item) AS lot",
    )
    with_offsets = with_prefix_sum(
        permuted, "ahead", col("size"), "source_no", "lot", ["item"]
    )
    with_offsets = materialise(
        with_offsets.selectExpr("*", "ahead + size <= rest AS fits")
    )
    flagged = (
        with_offsets.where("fits")
        .withColumn("extra", lit(True))
        .unionByName(_fill_gaps(with_offsets.where("NOT fits")))
    )
    samples = flagged.selectExpr(
        "*", "posexplode(array_repeat(0, int(epochs) + int(extra))) AS (epoch, zero)"
    )
    block_expr = (
        f"xxhash64({seed}L, source_no, epoch, ahead div {block_words}) AS block"
    )
    return samples.selectExpr("item", "source_no", "size", "epoch", block_expr)


def _fill_gaps(remaining_docs: DataFrame) -> DataFrame:
    """Flag as ``extra`` the documents that fill each source's remaining word budget, trying short ones first.

    The remaining budget is measured just before the first document that did not fit.
    """
    gaps = materialise(
        remaining_docs.groupBy("source_no").agg(
            F.max(col("rest") - col("ahead")).alias("gap")
        )
    )
    priority_expr = "shiftrightunsigned(xxhash64(lot), 1) | if(size <= gap, shiftleft(1L, 63), 0L) AS second_lot"
    candidates = remaining_docs.join(gaps, "source_no").selectExpr("*", priority_expr)
    with_offsets = with_prefix_sum(
        candidates, "filled", col("size"), "source_no", "second_lot", ["item"]
    )
    return with_offsets.select(
        *remaining_docs.columns, expr("filled + size / 2 < gap AS extra")
    )


def _assign_blocks_to_shards(samples: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each block. Block ids are hashes, so ranking them permutes the blocks."""
    blocks = samples.select("source_no", "block").distinct()
    quotas = blocks.groupBy("source_no").agg(count("*").alias("blocks"))
    shard_slots = split_quotas(quotas, n_shards, seed).selectExpr(
        "source_no", "shard", "explode(sequence(first, first + count - 1)) AS rank"
    )
    ranked = with_prefix_sum(blocks, "rank", lit(1), "source_no", "block")
    return ranked.join(shard_slots.hint("merge"), ["source_no", "rank"]).drop("rank")

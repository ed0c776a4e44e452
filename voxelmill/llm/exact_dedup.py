"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id, or *name*. Adjacent
names are paired and the pairs are named in the same way, level by level, until each text has a single name. Two texts
end with the same name at the same level if and only if they are byte-identical, so equality never relies on a hash.

Texts are shuffled once, as blocks, which keeps shuffled rows small. All later levels shuffle only integers.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from voxelmill.llm.batches import split_batches_by_bytes, counts_to_indices
from voxelmill.llm.naming import assign_value_ids
from voxelmill.llm.ranking import with_group_totals
from voxelmill.sinks.store import materialise

BLOCK_BYTES = 4096

_DOCUMENT_KEY = ("doc_id", "variant", "label")
_BLOCK_SCHEMA = (
    "doc_id long, variant long, label string, position long, width long, value binary"
)
_LEVEL_BITS = 6
_BATCH_BYTES = 4 << 20


def exact_duplicate_groups(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = bytes,
    *,
    keep_largest_id: bool = False,
    label: Callable[[bytes], str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose UTF-8 texts are identical after ``normalise``; ``bytes.lower`` lowercases A-Z only.

    The result has ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size`` and ``kept``.
    ``identity`` identifies the group and is valid only within this result. ``label`` is the output of the ``label``
    function on the normalised text, such as a checksum for a manifest, and does not affect the grouping.

    Null text is treated as empty. Texts of any length are compared in full, byte for byte, even if they are not valid
    UTF-8. Rows with the same id and text count once. Different texts with the same id are distinguished by their hash,
    ``variant``, which is also the tiebreaker if they are in the same group. A null id is kept only if its group has no
    other id. Empty input returns no rows, and other columns are ignored.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    text = coalesce(col(text_col), lit("")).cast("binary")
    texts = docs.select(
        _document_reference(id_col, text_col).alias("document"), text.alias("text")
    ).select("document.*", "text")
    split_blocks = partial(
        _split_into_blocks, normalise=normalise, label=label, block_bytes=block_bytes
    )
    content_ids = materialise(
        _compute_content_ids(texts.mapInArrow(split_blocks, _BLOCK_SCHEMA))
    )

    rank_key = expr(
        f"struct({'' if keep_largest_id else '~'}doc_id AS priority, doc_id, variant)"
    )
    aggregations = {"group_size": (F.sum, lit(1)), "keeper": (F.max, rank_key)}
    groups = with_group_totals(
        content_ids, ["identity"], xxhash64("doc_id", "variant"), **aggregations
    )
    dedup_cols = (
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (rank_key == col("keeper")).alias("kept"),
    )
    return groups.select("doc_id", *dedup_cols, "identity", "variant", "label")


def drop_exact_duplicates(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, with all columns. Repeats of a kept row are all retained."""
    duplicates = materialise(
        groups.where("NOT kept").select(struct("doc_id", "variant").alias("document"))
    )
    keyed_docs = docs.select(
        _document_reference(id_col, text_col).alias("document"),
        struct("*").alias("row"),
    )
    return keyed_docs.join(duplicates, "document", "anti").select("row.*")


def _document_reference(id_col: str, text_col: str) -> Column:
    return struct(
        col(id_col).cast("long").alias("doc_id"), xxhash64(text_col).alias("variant")
    )


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Compute each document's ``identity`` from its final name and level. ``width`` counts its remaining names."""
    levels = [assign_value_ids(blocks)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(assign_value_ids(_pairs(levels[-1].where("width > 1"))))
    ids_by_level = (
        names.where("width = 1").selectExpr(
            *_DOCUMENT_KEY, f"shiftleft(name, {_LEVEL_BITS}) + {level} AS identity"
        )
        for level, names in enumerate(levels)
    )
    return reduce(lambda acc, df: acc.union(df), ids_by_level).distinct()


def _pairs(names: DataFrame) -> DataFrame:
    """Combine each pair of adjacent names into one value. An unpaired trailing name becomes its own value."""
    pair_members = names.selectExpr(
        *_DOCUMENT_KEY,
        "position % 2 AS side",
        "name",
        "position div 2 AS position",
        "(width + 1) div 2 AS width",
    )
    pair = (
        "concat_ws(' ', max(if(side = 0, name, NULL)), max(if(side = 1, name, NULL)))"
    )
    return pair_members.groupBy(*_DOCUMENT_KEY, "position", "width").agg(
        expr(f"binary({pair}) AS value")
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch],
    normalise: Callable,
    label: Callable | None,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Normalise the texts and split them into one row per block. An empty text yields one empty block."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        texts = [normalise(text) for text in batch["text"].to_pylist()]
        block_offsets = [range(0, max(len(text), 1), block_bytes) for text in texts]
        blocks = [
            text[start : start + block_bytes]
            for text, offsets in zip(texts, block_offsets)
            for start in offsets
        ]
        widths = pa.array(map(len, block_offsets), pa.int64())
        labels = pa.array((label and label(text) for text in texts), pa.string())
        doc_indices, positions = counts_to_indices(widths.to_numpy())
        key_cols = dict(
            zip(
                _DOCUMENT_KEY,
                (
                    column.take(doc_indices)
                    for column in (batch["doc_id"], batch["variant"], labels)
                ),
            )
        )
        yield pa.record_batch(
            key_cols
            | {
                "position": positions,
                "width": widths.take(doc_indices),
                "value": blocks,
            }
        )

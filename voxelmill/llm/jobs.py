"""Jobs that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``conversations``, each stored as
``<name>.parquet``.
"""

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from voxelmill.functions.kernels import reduce_groups
from voxelmill.llm import bpe, lexical_search, neighbours
from voxelmill.llm.chat import format_chats
from voxelmill.llm.chat_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from voxelmill.llm.chat_templates import parse_instructions, unescape
from voxelmill.llm.embedding_dedup import embedding_components
from voxelmill.llm.exact_dedup import exact_duplicate_groups
from voxelmill.llm.forest import Forest
from voxelmill.llm.mixing import Mix, plan_mix, cyclic_weights
from voxelmill.llm.secret_examples import generate_synthetic_findings
from voxelmill.llm.secret_scan import scan_secrets, train_secret_filter
from voxelmill.llm.sharding import assign_shards
from voxelmill.llm.text_dedup import near_duplicate_classes
from voxelmill.llm.token_counts import count_tokens
from voxelmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from voxelmill.session import ARROW_BYTES, ARROW_BYTES_SETTING
from voxelmill.sinks.store import materialise

_ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def arrow_batch_bytes(spark: SparkSession, max_bytes: int = ARROW_BYTES) -> str:
    """Return the session's Arrow batch size limit in bytes, or ``max_bytes`` if it is not set.

    The default is small because each running task holds several off-heap copies of a batch. The batch size does not
    affect results.
    """
    return spark.conf.get(ARROW_BYTES_SETTING, None) or str(max_bytes)


def limit_arrow_batches(spark: SparkSession, max_bytes: int = ARROW_BYTES) -> None:
    """Set the ``arrow_batch_bytes`` limit on the session so that it applies to plans executed later."""
    spark.conf.set(ARROW_BYTES_SETTING, arrow_batch_bytes(spark, max_bytes))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_secret_filter(spark: SparkSession) -> Forest:
    """Train a secret filter on synthetic findings, for corpora that have no labelled ones."""
    return train_secret_filter(generate_synthetic_findings(spark))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a three-level toxicity model (clean, mild, severe) from binary ``toxic`` labels."""
    return train_toxicity(docs, labels, "toxic", split_top_grade=True)


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the corpus's word count, source weights cycling through 5, 2, 1, and at most three epochs."""
    return plan_mix(docs, cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents for credentials, using each document's source as its path."""
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        default_secret_filter(spark),
        path_col="source",
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and keep flag."""
    return embedding_components(read_table(spark, data_dir, "embeddings"), threshold)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations as training texts, with the span of each turn."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (clean) to 2 (severe), and whether it is rejected."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer()
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def text_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), threshold)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with identical texts in the same shard.

    Null text is treated as empty. ``law`` is the balancing metric. ``grown_shard`` is always null because only one
    shard count is planned.
    """
    text = coalesce("text", lit(""))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text.cast("binary"))
    )
    assigned = assign_shards(
        docs, n_shards, text, octet_length(text) + _ID_BYTES, ["doc_id", "text_crc32"]
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.where(col("vec_id") % query_step == 0),
        k,
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and decoded text for comparison with other tools."""
    path = tokenizer_path or default_tokenizer()
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), path, packed=True), path
    )
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the standard mix, with its source size and target."""
    usage = standard_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shards",
        "positions",
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, as candidates for test set contamination."""
    docs, queries = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(docs, queries, k, lexical_search.Bm25(k1=8, b=90))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates ignoring ASCII case, mark the largest id as kept, and hash the lowercased text."""
    docs = read_table(spark, data_dir, "documents")
    groups = exact_duplicate_groups(
        docs, bytes.lower, keep_largest_id=True, label=_checksum
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "label AS text_sha256"
    )


def _checksum(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def conversation_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and the minimum-cost edits that repair it."""
    return repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations in valid turn order, with blank and duplicate turns removed."""
    return repaired_turns(
        materialise(repair_conversations(read_table(spark, data_dir, "conversations")))
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse the default template's output back into conversations for validation against the source.

    For each conversation, returns the turn count, a digest of the roles and contents, the length and digest of the
    unescaped text under the loss mask, and the formatted length. Long conversations are streamed one part at a time.
    """
    masked = formatted.withColumn("loss", F.filter("spans", lambda span: span.in_loss))
    parts = masked.selectExpr(
        "conv_id", "segment", "part", "text", "loss.content_start", "loss.content_end"
    )
    output_schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return reduce_groups(
        parts, ["conv_id"], _digest_parts, output_schema, order=["segment", "part"]
    )


def _digest_parts(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        totals["formatted_chars"] += len(part["text"])
        for message in parse_instructions(part["text"]):
            turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
            totals["n_turns"] += 1
        for start, end in zip(part["content_start"], part["content_end"]):
            loss_text = unescape(part["text"][start:end])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. Every stage processes long texts without truncation, accepts an empty DataFrame, and
requires only ``doc_id``, ``text`` and ``source``; additional columns may have any name.
"""

from pyspark.sql import DataFrame, SparkSession

from voxelmill.llm import bpe, jobs
from voxelmill.llm.secret_scan import redact_secrets
from voxelmill.llm.text_dedup import drop_near_duplicates
from voxelmill.llm.toxicity import drop_toxic
from voxelmill.session import override_settings
from voxelmill.sinks.store import materialise


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a severity model on the corpus labels and drop the documents it flags as toxic.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Without labels, nothing is dropped.
    """
    jobs.limit_arrow_batches(spark)
    return drop_toxic(
        docs, jobs.toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Null and blank texts form one group. Identical rows are deduplicated, but all rows with a null id are kept.
    """
    jobs.limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null texts are unchanged.
    """
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(
        docs,
        jobs.default_secret_filter(spark),
        path_col="source",
        length_col=length_col,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, and shuffle them into shards.

    Texts that are null or have no words are dropped. A null source is treated as its own source, and duplicate rows
    count as one document.
    """
    return jobs.standard_mix(docs).arrange(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and token ``ids`` per row, including duplicates. Null texts have no tokens."""
    jobs.limit_arrow_batches(spark)
    return bpe.encode(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the cluster's shared directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    with override_settings(
        spark, {jobs.ARROW_BYTES_SETTING: jobs.arrow_batch_bytes(spark)}
    ):
        for _, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir))
    return docs

"""Detect and redact credentials using only SQL functions.

A high-recall regex extracts candidates: issued keys, assigned values and long runs of key characters. Most are
checksums, identifiers or placeholders. A random forest trained on labelled findings filters out these false positives
using each candidate's length, character transitions, dictionary coverage, path and surrounding words. Extraction and
scoring run within each document's row, so no text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from voxelmill.functions.columns import literal
from voxelmill.llm.forest import Forest, train_forest
from voxelmill.llm.secret_features import CANDIDATE_PATTERN, CONTEXT_CHARS, features


def train_secret_filter(
    findings: DataFrame,
    n_trees: int = 31,
    max_depth: int = 10,
    max_examples: int = 100_000,
    seed: int = 0,
) -> Forest:
    """Train a classifier on findings with ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    ``scan_secrets`` with ``for_labelling`` returns these columns. At most ``max_examples`` rows are used. Null strings
    are treated as empty and unlabelled rows are ignored. Raises ``ValueError`` if either class is missing.
    """
    features_sql = features(
        *(f"coalesce({name}, '')" for name in ("value", "before", "after", "path"))
    )
    examples = findings.where("is_secret IS NOT NULL").selectExpr(
        f"{features_sql} AS features", "is_secret AS label"
    )
    return train_forest(examples, n_trees, max_depth, max_examples, seed)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    *,
    for_labelling: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = None,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``start`` (0-based, in code points), ``length`` and model ``score``.

    Candidates scoring at least ``threshold`` are classified as secrets. Secret values are omitted from the report.
    ``for_labelling`` returns all candidates and adds ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Null and empty texts produce no findings, null paths are treated as empty, and null ids are preserved. Rows are
    deduplicated by id, path and text. Long texts are scanned in full. Empty input returns no rows, and other columns
    are ignored.
    """
    scored = _score_candidates(
        docs, col(id_col).cast("long"), forest, text_col, path_col
    )
    candidates = scored.withColumn("content", xxhash64("text")).selectExpr(
        "row AS doc_id",
        "path",
        "content",
        "posexplode_outer(candidates) AS (place, found)",
    )
    context_cols = (
        ["found.value", "found.before", "found.after"] if for_labelling else []
    )
    with_lengths = candidates.where("place IS NOT NULL").selectExpr(
        "* EXCEPT (found)",
        "length(found.gap) AS skipped",
        "length(found.value) AS length",
        "found.score",
        *context_cols,
    )
    start_sql = "sum(skipped + length) OVER (PARTITION BY doc_id, path, content ORDER BY place) - length AS start"
    with_offsets = with_lengths.distinct().selectExpr(
        "*", start_sql, f"score >= {threshold} AS is_secret"
    )
    report_cols = ["doc_id", "start", "length", "score"]
    if for_labelling:
        return with_offsets.select(
            *report_cols, "value", "before", "after", "path", "is_secret"
        )
    return with_offsets.where("is_secret").select(*report_cols)


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    *,
    replacement: str = "[REDACTED]",
    text_col: str = "text",
    path_col: str | None = None,
    length_col: str | None = None,
) -> DataFrame:
    """Return ``docs`` with every secret that ``scan_secrets`` detects replaced in the text.

    ``length_col`` is updated for rows whose text changes. All other values, including null texts, are preserved.
    """
    segment_sql = f"concat(found.gap, if(found.score >= {threshold}, {literal(replacement)}, found.value))"
    text_sql = f"concat(array_join(transform(candidates, found -> {segment_sql}), ''), element_at(gaps, -1))"
    scored = _score_candidates(
        docs, struct("*"), forest, text_col, path_col
    ).withColumn("redacted", expr(text_sql))
    row = col("row").withField(text_col, col("redacted"))
    if length_col:
        length = when(col("redacted") != col("text"), F.length("redacted")).otherwise(
            col("row")[length_col]
        )
        row = row.withField(length_col, length)
    return scored.select(row.alias("row")).select("row.*")


def _score_candidates(
    docs: DataFrame, row: Column, forest: Forest, text_col: str, path_col: str | None
) -> DataFrame:
    """Extract ``candidates``, each with its ``score`` and preceding ``gap``; ``gaps`` also holds the trailing text."""
    path = coalesce(col(path_col).cast("string"), lit("")) if path_col else lit("")
    texts = docs.select(
        row.alias("row"), col(text_col).alias("text"), path.alias("path")
    )
    matched = texts.withColumn(
        "matches", regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)
    )
    gaps = when(size("matches") > 0, split("text", CANDIDATE_PATTERN)).otherwise(
        array("text")
    )
    # A long identifier such as AWS_SECRET_ACCESS_KEY is both a candidate and context for the next candidate.
    context_sql = f"""transform(matches, (value, place) -> named_struct(
        'gap', gaps[place],
        'value', value,
        'before', right(concat_ws('', get(matches, place - 1), gaps[place]), {CONTEXT_CHARS}),
        'after', left(gaps[place + 1], {CONTEXT_CHARS})))"""
    score_sql = forest.vote(
        features("found.value", "found.before", "found.after", "path")
    )
    fields_sql = ", ".join(
        f"'{name}', found.{name}" for name in ("gap", "value", "before", "after")
    )
    candidates_sql = f"transform({context_sql}, found -> named_struct({fields_sql}, 'score', {score_sql}))"
    return matched.withColumn("gaps", gaps).withColumn(
        "candidates", expr(candidates_sql)
    )

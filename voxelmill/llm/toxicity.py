"""Score toxicity as an expected severity grade using ordinal regression on text terms.

Terms are words and their byte prefixes, so inflected forms can share a weight. Each feature is a term count normalised
by the square root of the text length, smoothed by adding 100 words. A long text gets the higher of its full-text score
and its maximum passage score, so clean content does not dilute a toxic passage. Only terms that are significantly
more frequent in toxic texts get a weight, and weights are non-negative, so polite words cannot offset toxic ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    lit,
    log,
    when,
    xxhash64,
)

from voxelmill.llm.batches import (
    balanced_slices,
    counts_to_offsets,
    split_batches_by_bytes,
    to_list_array,
    sanitize_text,
)
from voxelmill.llm.ordinal import SparseRows, fit_ordinal
from voxelmill.llm.words import Words
from voxelmill.sinks.store import materialise

_STEM_BYTES = (5, 7)
_TERM_BITS = 48
_FILTER_BITS = 20
_SMOOTHING_WORDS = 100
_PASSAGE_WORDS = 200
_BATCH_BYTES = 1 << 20

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_EVIDENCE = 10.83
# In large samples even common words are significant, so also require this toxic-to-clean frequency ratio.
_MIN_LIFT = 4


class _TermMatches(NamedTuple):
    """Vocabulary matches in order of occurrence: text index, word position in the text, and vocabulary index."""

    rows: np.ndarray
    words: np.ndarray
    columns: np.ndarray
    n_words: np.ndarray

    def features(self, weights: np.ndarray) -> SparseRows:
        """Return each text's features, using its top-scoring passage if that scores higher than the full text."""
        positions = (
            counts_to_offsets(self.n_words + _PASSAGE_WORDS)[self.rows] + self.words
        )
        starts = np.searchsorted(positions, positions)
        ends = np.searchsorted(positions, positions + _PASSAGE_WORDS)
        cumulative_weights = np.append(0, np.cumsum(weights[self.columns]))
        passage_scores = cumulative_weights[ends] - cumulative_weights[starts]
        top_passage = np.lexsort((-passage_scores, self.rows))[
            np.searchsorted(self.rows, self.rows)
        ]

        full_text = SparseRows(
            self.rows, self.columns, _length_scale(self.n_words[self.rows])
        )
        use_passage = (
            passage_scores[top_passage] * _length_scale(_PASSAGE_WORDS)
            > full_text.times(weights, 0)[self.rows]
        )
        keep_mask = ~use_passage | (
            (starts >= starts[top_passage]) & (starts < ends[top_passage])
        )
        values = np.where(use_passage, _length_scale(_PASSAGE_WORDS), full_text.values)
        return SparseRows(
            self.rows[keep_mask], self.columns[keep_mask], values[keep_mask]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with sorted term hashes, their weights, ascending ``grades`` and thresholds between adjacent grades.

    ``converged`` indicates whether the optimiser converged.
    """

    terms: np.ndarray
    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    converged: bool = True

    def margin(self, text: Column) -> Column:
        """Return the weighted sum of a text's features."""

        @arrow_udf("double")
        def toxicity_margin(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in balanced_slices(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            ):
                features = _find_terms(texts[rows], self.terms).features(self.weights)
                margins[rows] = features.times(self.weights, len(texts[rows]))
            return pa.array(margins)

        return toxicity_margin(sanitize_text(text))

    def chance_above(self, grade: int, margin: Column) -> Column:
        """Return the probability of a grade above ``grade``."""
        n_at_or_below = sum(level <= grade for level in self.grades)
        if n_at_or_below in (0, len(self.grades)):
            return lit(float(n_at_or_below == 0))
        return 1 / (1 + exp(self.thresholds[n_at_or_below - 1] - margin))

    def severity(self, margin: Column) -> Column:
        """Return the expected grade."""
        steps = zip(self.grades, self.grades[1:])
        return sum(
            ((high - low) * self.chance_above(low, margin) for low, high in steps),
            lit(float(self.grades[0])),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    *,
    split_top_grade: bool = False,
    max_examples: int = 50_000,
    l1: float = 0.02,
    l2: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on integer document grades in ``labels``, where 0 is clean and higher is more toxic.

    Training uses at most ``max_examples`` labels, sampled by id hash, and every discriminative term in that sample.
    An initial fit on full texts selects the relevant passages, and the model is then refitted on them. For binary
    labels, ``split_top_grade`` adds a grade for the top-grade texts whose margin is above their median.

    Null grades and labels without a matching document are ignored. Identical texts are deduplicated, keeping the
    highest grade. Null texts are treated as empty, and long texts are not truncated. If fewer than two grades remain
    (e.g. empty input), the model always predicts the remaining grade, or 0 if there is none. Other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitize_text(col(text_col)).alias("text")
    )
    graded = labels.select(
        col(id_col).cast("long").alias("id"), col(grade_col).cast("int").alias("grade")
    ).dropna()
    matched_labels = (
        graded.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .join(texts.select("id"), "id", "left_semi")
    )
    sample = broadcast(matched_labels.orderBy(xxhash64("id")).limit(max_examples))
    by_text = texts.join(sample, "id").groupBy(xxhash64("text"))
    deduplicated = materialise(
        by_text.agg(F.min("id").alias("id"), F.max("grade").alias("grade")).select(
            "id", "grade"
        )
    )
    grade_counts = dict(deduplicated.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return ToxicityModel(
            np.empty(0, np.int64), np.empty(0), tuple(grade_counts) or (0,), ()
        )

    examples = texts.join(broadcast(deduplicated), "id")
    terms = _select_toxic_terms(examples, grade_counts)
    matches, grades = _collect_matches(examples, terms)
    initial_fit = fit_ordinal(
        matches.features(np.zeros(len(terms))), len(terms), grades, l1, l2
    )
    features = matches.features(initial_fit.weights)
    if split_top_grade:
        margins = features.times(initial_fit.weights, len(grades))
        is_top_grade = grades == grades.max()
        grades = grades + (is_top_grade & (margins > np.median(margins[is_top_grade])))
    weights, thresholds, converged = fit_ordinal(features, len(terms), grades, l1, l2)
    nonzero = weights > 0
    levels = tuple(np.unique(grades).tolist())
    return ToxicityModel(
        terms[nonzero], weights[nonzero], levels, tuple(thresholds.tolist()), converged
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    limit: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``severity`` (expected grade), ``toxic_chance`` (probability of grade > 0) and ``is_toxic``.

    A text is toxic if its severity is at least ``limit``. Each input row produces one output row, including duplicates
    and null ids. Null and empty texts score the same as any text without weighted terms, and long texts are not
    truncated. Empty input returns no rows, and other columns are ignored.
    """
    margins = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        model.margin(col(text_col)).alias("margin"),
    )
    margin = col("margin")
    scores = margins.withColumns(
        {
            "severity": model.severity(margin),
            "toxic_chance": model.chance_above(0, margin),
        }
    )
    return scores.drop("margin").withColumn("is_toxic", col("severity") >= limit)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would flag as toxic. Preserves all columns and needs no shuffle."""
    return docs.where(model.severity(model.margin(col(text_col))) < limit)


def _length_scale(n_words: np.ndarray | int) -> np.ndarray:
    return 1 / np.sqrt(1 + n_words / _SMOOTHING_WORDS)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every term occurrence."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.lengths >= length))
        hashes.append(~words.stems(word_indices[-1], length).hashes())
    return np.concatenate(word_indices), (
        np.concatenate(hashes) >> (64 - _TERM_BITS)
    ).view(np.int64)


def _find_terms(texts: pa.Array, vocabulary: np.ndarray) -> _TermMatches:
    """Find all occurrences of the terms in ``vocabulary``, which must be sorted."""
    words = Words.of_letters(texts)
    word_indices, terms = _hash_terms(words)
    # Most terms are out of vocabulary, and prefiltering on their leading bits is much cheaper than a binary search.
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[vocabulary >> (_TERM_BITS - _FILTER_BITS)] = True
    candidates = np.flatnonzero(prefix_filter[terms >> (_TERM_BITS - _FILTER_BITS)])
    candidates = candidates[np.argsort(word_indices[candidates], kind="stable")]
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, terms[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == terms[candidates]
    offsets = counts_to_offsets(words.per_text)
    rows = np.searchsorted(offsets, word_indices[candidates[is_match]], "right") - 1
    return _TermMatches(
        rows,
        word_indices[candidates[is_match]] - offsets[rows],
        vocab_indices[is_match],
        words.per_text,
    )


def _count_texts_per_term(
    batches: Iterator[pa.RecordBatch], clean_grade: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words = Words.of_letters(batch["text"])
        word_indices, terms = _hash_terms(words)
        pairs = np.unique_counts(
            words.owners()[word_indices] << _TERM_BITS | terms
        ).values
        unique_terms, term_indices = np.unique(
            pairs & (2**_TERM_BITS - 1), return_inverse=True
        )
        is_toxic = (batch["grade"].to_numpy() > clean_grade)[pairs >> _TERM_BITS]
        toxic, clean = (
            np.bincount(term_indices[mask], minlength=len(unique_terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"term": unique_terms, "toxic": toxic, "clean": clean})


def _select_toxic_terms(
    examples: DataFrame, grade_counts: dict[int, int]
) -> np.ndarray:
    """Return the sorted terms that are significantly overrepresented in toxic texts."""
    clean_grade = min(grade_counts)
    clean_share = grade_counts[clean_grade] / sum(grade_counts.values())
    count_fn = partial(_count_texts_per_term, clean_grade=clean_grade)
    counts = (
        examples.mapInArrow(count_fn, "term long, toxic long, clean long")
        .groupBy("term")
        .sum("toxic", "clean")
    )
    toxic = col("sum(toxic)")
    clean = col("sum(clean)")

    def g_test_component(observed: Column, share: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (share * (toxic + clean)))
        ).otherwise(0)

    g_statistic = g_test_component(toxic, 1 - clean_share) + g_test_component(
        clean, clean_share
    )
    has_min_lift = toxic / (1 - clean_share) >= _MIN_LIFT * clean / clean_share
    selected_terms = counts.where(has_min_lift & (g_statistic >= _MIN_EVIDENCE))
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())


def _collect_matches(
    examples: DataFrame, terms: np.ndarray
) -> tuple[_TermMatches, np.ndarray]:
    """Collect the term matches and grades of the bounded sample to the driver, ordered by id."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            matches = _find_terms(batch["text"], terms)
            offsets = np.searchsorted(matches.rows, np.arange(len(batch) + 1))
            arrays = {
                name: to_list_array(getattr(matches, name).astype(np.int32), offsets)
                for name in ("words", "columns")
            }
            yield pa.record_batch(
                {"id": batch["id"], "grade": batch["grade"], "n_words": matches.n_words}
                | arrays
            )

    matched = examples.mapInArrow(
        match_batches,
        "id long, grade int, n_words long, words array<int>, columns array<int>",
    )
    table = matched.dropDuplicates(["id", "grade"]).toArrow().sort_by("id")
    rows = pc.list_parent_indices(table["columns"].combine_chunks()).to_numpy()
    words, columns = (
        pc.list_flatten(table[name]).to_numpy() for name in ("words", "columns")
    )
    return (
        _TermMatches(rows, words, columns, table["n_words"].to_numpy()),
        table["grade"].to_numpy(),
    )

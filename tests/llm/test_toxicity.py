"""Tests for toxicity scoring. Made-up words stand in for real insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    get_executed_plan,
    prose,
    table,
    collect_sorted_tuples,
)
from voxelmill.llm import jobs, ordinal
from voxelmill.llm.ordinal import SparseRows, fit_ordinal
from voxelmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from voxelmill.llm.words import Words

LABEL_SCHEMA = "doc_id long, grade int"
INSULTS = [[], ["grumph", "snarf"], ["blaxx", "vorrk"], ["zzyrg", "qoggle"]]


def make_graded_text(rng: random.Random, grade: int) -> str:
    words = prose(rng, 60) + rng.choices(INSULTS[grade] or ["kind"], k=4)
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=600)
    docs = [
        (doc_id, make_graded_text(rng, grade)) for doc_id, grade in enumerate(grades)
    ]
    docs += [docs[0], (700, None), (701, ""), (None, "zzyrg")]
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (700, 0),
        (701, None),
        (None, 3),
        (9999, 3),
    ]
    return train_toxicity(
        table(spark, docs, DOCUMENT_SCHEMA), table(spark, labels, LABEL_SCHEMA)
    )


def test_predicts_grades_for_held_out_texts(spark, model):
    rng = random.Random(1)
    docs = table(
        spark,
        [(doc_id, make_graded_text(rng, doc_id % 4)) for doc_id in range(200)],
        DOCUMENT_SCHEMA,
    )
    scores = score_toxicity(docs, model).collect()
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert all(
        round(row.severity) == row.doc_id % 4 and row.is_toxic == (row.doc_id % 4 > 0)
        for row in scores
    )


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    clean_text = "kalo mi " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "kind"),
        (3, "“ZZYRG”, Qoggle!"),
        (4, clean_text + "zzyrg " * 20_000),
    ]
    docs = table(
        spark,
        [*rows, (5, clean_text + "zzyrg"), (6, clean_text + "“ZZYRG”, Qoggle!")],
        DOCUMENT_SCHEMA,
    )
    non_toxic_df = drop_toxic(docs, model)
    assert collect_sorted_tuples(non_toxic_df, "doc_id") == [
        (1,),
        (2,),
        (2,),
        (5,),
        (None,),
    ]
    assert collect_sorted_tuples(
        score_toxicity(docs, model).where("is_toxic"), "doc_id"
    ) == [(3,), (4,), (6,)]
    assert non_toxic_df.columns == docs.columns and "Exchange" not in get_executed_plan(
        non_toxic_df
    )


def test_severity_matches_brute_force_sliding_window(spark, model):
    term_weights = dict(zip(model.terms.tolist(), model.weights))

    def score_word(word: str) -> float:
        stems = [word[:length] for length in (5, 7) if len(word) >= length]
        word_hash, *stem_hashes = Words.of_letters(pa.array([word, *stems])).hashes()
        return sum(
            term_weights.get(int(term) >> 16, 0)
            for term in (word_hash, *(~stem for stem in stem_hashes))
        )

    rng = random.Random(2)
    weights = {
        word: score_word(word)
        for word in ("kalo", "grumph", "snarfing", "vorrk", "zzyrg")
    }
    texts = [
        rng.choices(list(weights), [rng.choice([50, 400]), 3, 3, 1, 1], k=2**i % 1500)
        for i in range(40)
    ]
    expected = []
    for words in texts:
        passages = [
            words,
            *(words[start : start + 200] for start in range(len(words) - 199)),
        ]
        margin = max(
            sum(map(weights.get, passage)) / math.sqrt(1 + len(passage) / 100)
            for passage in passages
        )
        expected.append(
            sum(
                1 / (1 + math.exp(threshold - margin)) for threshold in model.thresholds
            )
        )
    scores_df = score_toxicity(
        table(spark, enumerate(map(" ".join, texts)), DOCUMENT_SCHEMA), model
    )
    assert model.converged and [
        row.severity for row in sorted(scores_df.collect())
    ] == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_keeps_all_documents_when_labels_are_uninformative(spark, labels):
    docs = table(spark, [(1, "a"), (2, "b"), (3, "c")], DOCUMENT_SCHEMA)
    assert (
        drop_toxic(
            docs,
            train_toxicity(
                docs, table(spark, labels, LABEL_SCHEMA), split_top_grade=True
            ),
        ).count()
        == 3
    )


def test_fit_ordinal_recovers_known_cumulative_link_model(monkeypatch):
    rng = np.random.default_rng(0)
    features = rng.exponential(size=(8000, 3)) * (rng.random((8000, 3)) < 0.5)
    weights = np.array([2.0, 0.7, 0.0])
    grades = np.searchsorted(
        [0.5, 2.0, 4.0], features @ weights + rng.logistic(size=8000)
    )
    fit_args = (
        SparseRows(*np.nonzero(features), features[features > 0]),
        3,
        grades,
        0,
        0,
    )
    fitted_weights, thresholds, converged = fit_ordinal(*fit_args)
    assert fitted_weights == pytest.approx(
        weights, abs=0.12
    ) and thresholds == pytest.approx([0.5, 2.0, 4.0], abs=0.15)
    monkeypatch.setattr(ordinal, "_MAX_STEPS", 2)
    assert converged and not fit_ordinal(*fit_args).converged


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs, labels = (
        jobs.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    # Split on the text hash so exact duplicates of held-out documents cannot leak into the training set.
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    model = jobs.toxicity_model(docs.where(~is_held_out), labels)
    scores_df = score_toxicity(docs.where(is_held_out), model).join(labels, "doc_id")
    positive_rates = dict(
        scores_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))).collect()
    )
    assert (
        model.grades == (0, 1, 2)
        and positive_rates[1] >= 0.9
        and positive_rates[0] <= 0.01
    )

    toxic_df = docs.where(is_held_out).join(labels.where("toxic = 1"), "doc_id")
    padded_scores_df = score_toxicity(
        toxic_df.withColumn("text", expr("concat(text, repeat(' the', 5000))")), model
    )
    assert (
        model.converged
        and padded_scores_df.agg(avg(col("is_toxic").cast("int"))).first()[0] >= 0.9
    )

"""Tests for BM25 search against brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    collect_sorted_tuples,
)
from voxelmill.llm import lexical_search
from voxelmill.llm.lexical_search import Bm25, search
from voxelmill.llm.term_sharing import mine_shared_sets

ITEM_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k, k1=12, b=75):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    terms_by_item = defaultdict(set)
    hits = []
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(query_terms, bag):
        length_norm = k1 * (100 - b + b * bag.total() * n_docs // n_terms)
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * bag[term] // (1000 * bag[term] + length_norm))
            for term in query_terms
            if bag[term]
        )

    for item_id, query_terms in terms_by_item.items():
        scored = sorted(
            (-score(query_terms, bag), doc_id)
            for doc_id, bag in bags
            if doc_id is not None
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scored[:k], 1)
            if neg_score
        ]
    return sorted(hits, key=repr)


def build_shared_set_graph(term_sets):
    query_ids, raw_terms = np.array(
        [
            (query_id, term)
            for query_id, term_set in enumerate(term_sets)
            for term in term_set
        ]
    ).T
    term_ids = np.unique(raw_terms, return_inverse=True)[1]
    incidence = np.zeros((len(term_sets), term_ids.max() + 1), np.int64)
    incidence[query_ids, term_ids] = 1
    return mine_shared_sets(query_ids, term_ids), incidence


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=25))
def test_graph_adds_each_query_term_exactly_once(term_sets):
    graph, incidence = build_shared_set_graph(term_sets)
    n_terms = incidence.shape[1]
    one_document_per_term = (
        np.arange(n_terms + 1),
        np.arange(n_terms),
        np.ones(n_terms, np.int64),
        n_terms,
    )
    assert (graph.scores(*one_document_per_term) == incidence).all()
    assert graph.n_additions <= incidence.sum()
    usage_counts = Counter(part for level in graph.levels for part in level.parts)
    assert len(usage_counts) == graph.n_shared and all(
        count > 1 for count in usage_counts.values()
    )


def test_shared_prompt_is_scored_once():
    prompt = set(range(40))
    topics = [set(range(100 + 10 * topic, 110 + 10 * topic)) for topic in range(3)]
    graph, _ = build_shared_set_graph(
        [prompt | topics[item % 3] | {1000 + item} for item in range(30)]
    )
    assert graph.n_shared == 4 and len(graph.terms) == 40 + 3 * 10 + 30
    assert graph.n_additions == len(graph.terms) + 3 + 30


@pytest.mark.parametrize(
    "block_terms, segment_cells", [(100_000, 1 << 22), (150, 2000)]
)
def test_ranking_breaks_ties_among_duplicate_texts(
    spark, monkeypatch, block_terms, segment_cells
):
    monkeypatch.setattr(lexical_search, "_SEGMENT_CELLS", segment_cells)
    rng = random.Random(0)
    texts = [
        "everywhere " + " ".join(prose(rng, rng.randint(1, 80))) for _ in range(200)
    ]
    docs = list(zip(rng.sample(range(-150, 150), 300), [*texts, *[texts[0]] * 100]))
    items = [(item, " ".join(prose(rng, 14))) for item in range(25)] + [
        (25, texts[0]),
        (26, "EVERYWHERE"),
        (27, "no"),
    ]
    result_df = search(
        table(spark, docs, DOCUMENT_SCHEMA, 3),
        table(spark, items, ITEM_SCHEMA),
        7,
        block_terms=block_terms,
    )
    assert collect_sorted_tuples(result_df) == brute_force_bm25(docs, items, 7)


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a word"),
        (4, "a"),
        (20, "É Ä STRASSE"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "word"),
        (None, "a"),
        (7, "leading"),
        (7, "leading"),
        (30, "ä strasse"),
    ]
    result_df = search(
        table(spark, docs, DOCUMENT_SCHEMA),
        table(spark, items, ITEM_SCHEMA),
        3,
        Bm25(k1=0, b=100),
    )
    assert collect_sorted_tuples(result_df) == brute_force_bm25(
        docs, items, 3, k1=0, b=100
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "..."), (2, None)], [(1, "a")])],
)
def test_no_matches_returns_empty_result_with_expected_columns(spark, docs, items):
    result_df = search(
        table(spark, docs, DOCUMENT_SCHEMA), table(spark, items, ITEM_SCHEMA)
    )
    assert result_df.isEmpty() and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_length_normalisation_does_not_overflow_for_long_document_in_large_corpus():
    assert Bm25(8, 90).damping([10**8], 10**11, 10**14).tolist() == [
        8 * (10 + 9 * 10**6)
    ]

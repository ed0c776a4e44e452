"""Tests for exact deduplication against a dictionary-based reference."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import input_file_name, xxhash64

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    collect_sorted_tuples,
)
from tests.support.tables import setting
from voxelmill.llm import naming
from voxelmill.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_duplicate_groups(rows, normalise=bytes, select_id=min):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise((text or "").encode())].append(doc_id)
    results = [
        (member_id, select_id(ids), len(ids), member_id == select_id(ids))
        for ids in groups.values()
        for member_id in ids
    ]
    return sorted(results, key=repr)


@pytest.fixture
def many_borders(spark):
    """Use many small partitions and Arrow batches so that equal values span their boundaries."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
        setting(spark, "spark.sql.shuffle.partitions", 7),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 13),
    ):
        yield


@pytest.mark.parametrize("colliding", [False, True])
def test_distinguishes_small_alphabet_texts_despite_hash_collisions(
    spark, many_borders, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(naming, "sort_key", lambda value: xxhash64(value) % 2)
    rng = random.Random(0)
    rows = list(
        enumerate(
            "".join(rng.choices("aaaAb", k=rng.randint(0, 14))) for _ in range(600)
        )
    )
    groups = exact_duplicate_groups(
        table(spark, rows, DOCUMENT_SCHEMA), bytes.lower, block_bytes=2
    )
    assert collect_sorted_tuples(groups, *RESULT_COLUMNS) == reference_duplicate_groups(
        rows, bytes.lower
    )


def test_handles_edge_case_texts_and_long_texts_differing_by_one_character(spark):
    long_text = "word after word, " * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " ",
        long_text[:-1],
        long_text.upper(),
        long_text[:30_000] + "#" + long_text[30_001:],
    ]
    rows = list(enumerate([*texts, "É", "é", "K", "K", "k"], start=-5))
    groups = exact_duplicate_groups(
        table(spark, rows, DOCUMENT_SCHEMA), bytes.lower, keep_largest_id=True
    )
    assert collect_sorted_tuples(groups, *RESULT_COLUMNS) == reference_duplicate_groups(
        rows, bytes.lower, max
    )


def test_skewed_value_is_balanced_across_partitions(spark, many_borders, monkeypatch):
    file_row_counts = []
    original_materialise = naming.materialise

    def materialise_and_count(df):
        materialised_df = original_materialise(df)
        file_row_counts.extend(
            count
            for _, count in materialised_df.groupBy(input_file_name()).count().collect()
        )
        return materialised_df

    monkeypatch.setattr(naming, "materialise", materialise_and_count)
    skewed_df = spark.range(7000).selectExpr(
        "id", "binary(if(id % 3 = 0, string(id), 'common')) AS value"
    )
    assert (
        naming.assign_value_ids(skewed_df)
        .where("id % 3 != 0")
        .select("name")
        .distinct()
        .count()
        == 1
    )
    assert len(file_row_counts) == 7 and max(file_row_counts) < 1500


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "abcde"),
        (1, "abcde"),
        (1, "abcdx"),
        (2, "abcdx"),
        (None, "abcde"),
        (None, "alone"),
    ]
    docs = table(spark, [*rows, (3, "q"), (3, "Q")], DOCUMENT_SCHEMA)
    groups = exact_duplicate_groups(docs, bytes.lower, block_bytes=4)
    expected = [
        (1, 1, 2, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (None, 1, 2, False),
        (None, None, 1, True),
    ]
    assert collect_sorted_tuples(groups, *RESULT_COLUMNS) == sorted(
        [*expected, (3, 3, 2, True), (3, 3, 2, False)], key=repr
    )

    deduplicated_df = drop_exact_duplicates(docs, groups)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        text.lower() for (text,) in collect_sorted_tuples(deduplicated_df, "text")
    ) == ["abcde", "abcde", "abcdx", "alone", "q"]


def test_invalid_utf8_is_compared_bytewise(spark):
    # These byte sequences are intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT doc_id, string(bytes) AS text FROM VALUES (1, X'61FF'), (2, X'61FE') AS t (doc_id, bytes)"
    )
    assert collect_sorted_tuples(exact_duplicate_groups(docs), "kept") == [
        (True,),
        (True,),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    groups = exact_duplicate_groups(docs)
    assert groups.isEmpty() and drop_exact_duplicates(docs, groups).isEmpty()

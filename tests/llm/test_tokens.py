"""Compare token counts and BPE with the tokenizer libraries, and the dynamic programming encoder with naive BPE."""

import json
import os
import random
import uuid
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import tokenizers

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)
from voxelmill.llm import bpe, pieces
from voxelmill.llm.batches import balanced_slices, counts_to_offsets
from voxelmill.llm.merges import MergeTable
from voxelmill.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    fragments = [*"  \n\t\r.,'sadt1!é  ", "ll", "the", "<|endoftext|>", "日"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, tokenizer_dir, rows, name):
    path = str(tokenizer_dir / name)
    texts = [text or "" for _, text in rows]
    if name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    expected = [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, _), text, ids in zip(rows, texts, encoded)
    ]
    counts_df = count_tokens(
        table(spark, rows, DOCUMENT_SCHEMA), path, batch_bytes=20_000
    )
    assert collect_sorted_tuples(counts_df) == sorted(expected, key=repr)
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("packed", [False, True])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, byte_bpe, rows, packed
):
    tokenizer = tokenizers.Tokenizer.from_file(byte_bpe)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes() if packed else ids,
                text or "",
            )
        )
    encoded_df = bpe.encode(
        table(spark, rows, DOCUMENT_SCHEMA), byte_bpe, packed=packed
    )
    assert collect_sorted_tuples(bpe.decode(encoded_df, byte_bpe)) == sorted(
        expected, key=repr
    )


def test_encode_matches_reference_tokenizer_for_low_code_points(spark, byte_bpe):
    tokenizer = tokenizers.Tokenizer.from_file(byte_bpe)
    rows = [
        (code, f"{chr(code)} {chr(code) * 2}s t{chr(code)}e {chr(code)}1.")
        for code in range(1, 0x530)
    ]
    expected = [
        (code, tokenizer.encode(text, add_special_tokens=False).ids)
        for code, text in rows
    ]
    assert collect_sorted_tuples(
        bpe.encode(table(spark, rows, DOCUMENT_SCHEMA), byte_bpe), "doc_id", "ids"
    ) == sorted(expected, key=repr)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, byte_bpe):
    tokenizer = tokenizers.Tokenizer.from_file(byte_bpe)
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(94, 256), 50256, 447, 99_999], k=rng.randint(0, 8))
        for _ in range(300)
    ]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])]
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    decoded_df = bpe.decode(
        table(spark, rows, "doc_id long, ids array<int>"), byte_bpe, text_col="content"
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "content") == sorted(
        [*expected, (-1, ""), (-2, "a")], key=repr
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, byte_bpe, rows):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    assert collect_sorted_tuples(count_tokens(docs, byte_bpe)) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]
    assert collect_sorted_tuples(bpe.decode(bpe.encode(docs, byte_bpe), byte_bpe)) == [
        (doc_id, 0, [], "") for doc_id, _ in rows
    ]


def test_encode_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            table(spark, [], DOCUMENT_SCHEMA), tokenizer_dir / "word_bpe_49k.json"
        )


def merge_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def encode_word_batch(merge_table: MergeTable, words: list[str]) -> list[list[int]]:
    code_points = np.array(list(map(ord, "".join(words))), np.int64)
    ids, offsets = merge_table.encode_all(
        code_points, counts_to_offsets(list(map(len, words)))
    )
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_naive_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(vocabulary), rng.choice(vocabulary)
        if "".join(pair) not in vocabulary and len("".join(pair)) <= 5:
            merges.append(pair)
            vocabulary.append("".join(pair))
    merge_table = MergeTable(
        {text: token_id for token_id, text in enumerate(vocabulary)}, merges
    )
    for word in map("".join, product("ab", repeat=9)):
        assert [
            vocabulary[token_id] for token_id in merge_table.encode(word)
        ] == merge_by_rank(word, merges)
    words = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(0, 130, 3), *[9] * 200]
    ]
    batch_tokens = [
        [vocabulary[token_id] for token_id in ids]
        for ids in encode_word_batch(merge_table, words)
    ]
    assert batch_tokens == [merge_by_rank(word, merges) for word in words]


def test_out_of_vocabulary_character_raises_key_error():
    merge_table = MergeTable({"a": 0, "aa": 1}, [("a", "a")])
    assert encode_word_batch(merge_table, []) == []
    for word in ("aab", "a" * 200 + "b"):
        with pytest.raises(KeyError):
            encode_word_batch(merge_table, [word])


def test_merge_table_matches_reference_tokenizer_for_full_vocabulary(byte_bpe):
    tokenizer = tokenizers.Tokenizer.from_file(byte_bpe)
    model = json.loads(tokenizer.to_str())["model"]
    merge_table = MergeTable(model["vocab"], model["merges"])
    assert all(
        merge_table.encode(word)
        == [token.id for token in tokenizer.model.tokenize(word)]
        for word in model["vocab"]
    )
    assert encode_word_batch(merge_table, list(model["vocab"])) == list(
        map(merge_table.encode, model["vocab"])
    )


def test_batches_are_balanced_by_byte_size():
    sizes = np.array([10] * 100 + [5000] + [10] * 100)
    slices = balanced_slices(sizes, 400)
    assert [index for batch in slices for index in range(201)[batch]] == list(
        range(201)
    )
    assert all(sizes[batch].sum() - sizes[batch].max() <= 400 for batch in slices)


def test_piece_cache_resets_when_full_without_changing_results(monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 25)
    misses = []
    lookup = partial(
        pieces.PieceCache(),
        work=lambda keys: misses.extend(keys.to_pylist()) or pc.binary_length(keys),
    )
    results = [
        lookup(pa.array(batch)).to_pylist()
        for batch in (["", "bb"], ["", "ccc"], ["bb"], ["bb"])
    ]
    assert results == [[0, 2], [0, 3], [2], [2]]
    assert misses == ["", "bb", "ccc", "bb"]


def test_cache_per_worker_initializes_once_per_process(spark):
    get_cached_value = pieces.cache_per_worker(spark, lambda: uuid.uuid4().hex)

    def emit_worker_value(batches):
        return (
            pa.record_batch({"worker": [os.getpid()], "value": [get_cached_value()]})
            for _ in batches
        )

    results = (
        spark.range(40, numPartitions=40)
        .mapInArrow(emit_worker_value, "worker long, value string")
        .collect()
    )
    assert len(results) == 40 and len(set(results)) == len(
        {row.worker for row in results}
    )

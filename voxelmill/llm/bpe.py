"""Exact byte-level BPE encoding and decoding of whole texts, without a shuffle.

Each task splits its texts at safe boundaries, batch-encodes uncached pieces with ``merges.MergeTable``, and assembles
all token IDs in one Arrow gather. The ``tokenizers`` library is used only to load the file and pre-tokenize pieces,
which keeps character classification consistent with it. Decoding is one gather from an ID-to-bytes lookup table.
Workers receive the tokenizer as JSON, build the tables locally, and cache them and the encoded pieces across tasks.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from voxelmill.llm.batches import (
    balanced_slices,
    to_binary_array,
    counts_to_offsets,
    split_batches_by_bytes,
    flatten_bytes,
    to_list_array,
    sanitize_text,
)
from voxelmill.llm.merges import MergeTable
from voxelmill.llm.pieces import (
    PieceCache,
    cache_per_worker,
    safe_separators,
    split_pieces,
)

_BATCH_BYTES = 1 << 20
_ID_BYTES = 4

# Fast path: most pieces are one word of Latin, Greek or Cyrillic characters that are letters in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-Ωα-ωА-я]+$"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed``, a binary of little-endian 32-bit integers. Special tokens in the text
    are recognized, but none are added. Each input row produces one output row, including duplicates and rows with null
    IDs. Null and empty texts produce no tokens, and long texts are never truncated. Empty input returns no rows, and
    other columns are ignored.
    """
    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(col(text_col)).alias("text"),
    )
    encoder = cache_per_worker(
        docs.sparkSession, partial(_Encoder, _read_tokenizer_json(tokenizer_path))
    )
    kernel = partial(_encode_batches, encoder=encoder, packed=packed)
    return input_df.mapInArrow(
        kernel,
        f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode packed or unpacked token IDs into ``text_col``, replacing any existing column of that name.

    Special tokens are included in the output. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    All rows and other columns are preserved, with no deduplication or truncation. Empty input returns no rows.
    """
    input_df = encoded.drop(text_col)
    table = cache_per_worker(
        encoded.sparkSession,
        partial(_build_decode_table, _read_tokenizer_json(tokenizer_path)),
    )
    kernel = partial(_decode_batches, table=table, ids_col=ids_col, text_col=text_col)
    return input_df.mapInArrow(
        kernel, StructType(list(input_df.schema)).add(text_col, "string")
    )


class _Encoder:
    """BPE encoder that matches special tokens first, then encodes the words between them."""

    def __init__(self, description: str):
        tokenizer = tokenizers.Tokenizer.from_str(description)
        model = json.loads(description)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._separators = safe_separators(tokenizer)
        self._memo = PieceCache()
        self._merges = MergeTable(model["vocab"], merges)
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        char_to_byte = _unicode_to_bytes()
        self._letter_of_byte = np.array(
            list(map(ord, sorted(char_to_byte, key=char_to_byte.get))), np.int16
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets delimiting each text."""
        pieces = split_pieces(texts, self._separators)
        packed = self._memo(pieces.distinct, self._encode_pieces)
        data, piece_offsets = flatten_bytes(
            packed.cast(pa.large_binary()).take(pieces.order)
        )
        return data.view("<i4"), piece_offsets[pieces.bounds] // _ID_BYTES

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD)
        for special_token in self._special:
            is_plain = pc.and_not(is_plain, pc.match_substring(pieces, special_token))
        plain_idx = pc.indices_nonzero(is_plain)
        other_idx = pc.indices_nonzero(pc.invert(is_plain))
        word_lists = pa.array(
            map(self._words, pieces.take(other_idx).to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        ids, word_offsets = self._encode_words(
            pa.concat_arrays([pieces.take(plain_idx), word_lists.flatten()])
        )
        first_word_idx = np.concatenate(
            [np.arange(len(plain_idx)), len(plain_idx) + word_lists.offsets.to_numpy()]
        )
        return to_binary_array(ids, word_offsets[first_word_idx]).take(
            pc.sort_indices(pa.concat_arrays([plain_idx, other_idx]))
        )

    def _words(self, piece: str) -> list[str]:
        words = []
        for part in self._at_special.split(piece):
            if part in self._special:
                words.append(part)
            else:
                words += [
                    part[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, using a one-letter placeholder for each special token because it encodes to exactly one ID."""
        is_special = pc.is_in(words, pa.array(list(self._special), pa.string()))
        data, offsets = flatten_bytes(pc.if_else(is_special, "a", words))
        ids, word_offsets = self._merges.encode_all(self._letter_of_byte[data], offsets)
        special_idx = pc.indices_nonzero(is_special).to_numpy()
        ids[word_offsets[special_idx]] = [
            self._special[word] for word in words.take(special_idx).to_pylist()
        ]
        return ids, word_offsets


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], _Encoder], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        ids, offsets = encoder().encode(batch["text"])
        column = (
            to_binary_array(ids, offsets) if packed else to_list_array(ids, offsets)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": column}
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    table: Callable[[], pa.Array],
    ids_col: str,
    text_col: str,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_bytes = table()
        unknown_id = len(token_bytes) - 1
        all_ids, all_offsets = _flat_ids(batch[ids_col])
        for row_slice in balanced_slices(
            np.diff(all_offsets), _BATCH_BYTES // _ID_BYTES
        ):
            offsets = all_offsets[row_slice.start : row_slice.stop + 1]
            ids = all_ids[offsets[0] : offsets[-1]].astype(np.int64)
            data, token_offsets = flatten_bytes(
                token_bytes.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
            )
            raw_texts = to_binary_array(
                data, token_offsets[offsets - offsets[0]]
            ).to_pylist()
            texts = pa.array(
                [text.decode(errors="replace") for text in raw_texts], pa.string()
            )
            yield batch[row_slice].append_column(text_col, texts)


def _flat_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        counts = pc.list_value_length(column).fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy(), counts_to_offsets(counts)
    data, offsets = flatten_bytes(column.fill_null(b""))
    if (offsets % _ID_BYTES).any():
        raise ValueError("packed ids take four bytes each")
    return data.view("<u4"), offsets // _ID_BYTES


def _read_tokenizer_json(path: str) -> str:
    """Read a tokenizer file as a JSON string. Raise ``ValueError`` unless it defines plain byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    is_byte_level = model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
    if (
        not is_byte_level
        or any(unsupported_options)
        or not _unicode_to_bytes().keys() <= model["vocab"].keys()
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes are unchanged; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _build_decode_table(description: str) -> pa.Array:
    """Build the ID-to-bytes lookup table, with a trailing empty entry for unknown IDs."""
    config = json.loads(description)
    char_to_byte = _unicode_to_bytes()
    id_to_bytes = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for text, token_id in config["model"]["vocab"].items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(char_to_byte[char] for char in text)
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )

"""Count tokens per text without transferring token ids.

Each task splits its texts at safe boundaries and passes the pieces not yet cached on its worker to the tokenizer
library, in batches of similar byte size. Only token counts are returned, and they are summed per text. No shuffle is
needed, and a long text is tokenized in one piece only if it has no safe boundary.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from voxelmill.llm.batches import (
    balanced_slices,
    counts_to_offsets,
    split_batches_by_bytes,
    sanitize_text,
)
from voxelmill.llm.pieces import (
    PieceCache,
    cache_per_worker,
    safe_separators,
    split_pieces,
)

_LIBRARY_BATCH_BYTES = 64 << 10

# Tokenizers may treat the start of a text specially, so this prefix is prepended to every piece after the first.
_DUMMY_PREFIX = "a"


class TokenCounter:
    """Count tokens using a serialised ``sentencepiece`` model (``suffix`` is ``.model``) or ``tokenizers`` file."""

    def __init__(self, content: bytes, suffix: str):
        if suffix == ".model":
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
            vocabulary = self._library.id_to_piece(
                list(range(self._library.get_piece_size()))
            )
            self._separators = (
                "" if any("▁" in token.lstrip("▁") for token in vocabulary) else " "
            )
        else:
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            self._separators = safe_separators(self._library)
        self._memo = PieceCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the total token count of each text."""
        pieces = split_pieces(texts, self._separators)
        is_first = np.bincount(pieces.bounds)[:-1] > 0
        tail_ids = np.flatnonzero(np.bincount(pieces.order[~is_first]))
        n_tokens = np.zeros(len(pieces.distinct), np.int64)
        n_tokens[tail_ids] = self._memo(
            pieces.distinct.take(tail_ids), partial(self._lengths, lead=_DUMMY_PREFIX)
        ).to_numpy()
        lengths = n_tokens[pieces.order]
        lengths[is_first] = self._lengths(
            pieces.distinct.take(pieces.order[is_first])
        ).to_numpy()
        return np.diff(counts_to_offsets(lengths)[pieces.bounds])

    def _lengths(self, texts: pa.Array, lead: str = "") -> pa.Array:
        """Return the number of tokens each text adds when appended to the prefix ``lead``."""
        (prefix_length,) = self._encode([lead])
        slices = balanced_slices(
            pc.binary_length(texts).to_numpy(), _LIBRARY_BATCH_BYTES
        )
        batches = (
            [lead + text for text in texts[row_slice].to_numpy(zero_copy_only=False)]
            for row_slice in slices
        )
        return pa.array(
            [
                length - prefix_length
                for batch in batches
                for length in self._encode(batch)
            ],
            pa.int64(),
        )

    def _encode(self, texts: list[str]) -> Iterator[int]:
        if isinstance(self._library, tokenizers.Tokenizer):
            return map(
                len, self._library.encode_batch_fast(texts, add_special_tokens=False)
            )
        return map(len, self._library.encode(texts, num_threads=1))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Count the tokens in each text and return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts match the tokenizer's output for the full text, without BOS or EOS tokens, truncation or padding. Each input
    row produces one output row, including duplicates and rows with a null id. Null texts are treated as empty. Empty
    input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        sanitize_text(col(text_col)).alias("text"),
    )
    path = Path(tokenizer_path)
    counter = cache_per_worker(
        docs.sparkSession, partial(TokenCounter, path.read_bytes(), path.suffix)
    )
    count_fn = partial(_count_batch_tokens, counter=counter, batch_bytes=batch_bytes)
    with_sizes = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    return with_sizes.mapInArrow(count_fn, "doc_id long, n_bytes long, n_tokens long")


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch],
    counter: Callable[[], TokenCounter],
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task; the tokenizer would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in split_batches_by_bytes(batches, "text", batch_bytes):
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(counter().count(batch["text"]))
        )

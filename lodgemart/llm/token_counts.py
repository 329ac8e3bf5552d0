"""Compute exact token counts by batch encoding in an Arrow UDF that returns only lengths.

Batches are sized by bytes, not rows. Texts are split at boundaries that no token crosses, so a long text
spans several batches, and each distinct piece in a batch is tokenized at most once.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.corpus import read_corpus_table, sanitize_text
from lodgemart.llm.pieces import PieceCache, split_into_pieces
from lodgemart.llm.tasks import BATCH_BYTES, make_arrow_udf
from lodgemart.llm.vocabularies import (
    BYTE_BPE,
    broadcast_tokenizer,
    encode_in_batches,
    load_tokenizer,
    safe_separators,
    tokenizer_path,
)


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte count, byte-level BPE token count, and whether it exceeds a 512-token context."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, tokenizer_path(BYTE_BPE, tokenizer_dir))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    limit: int = 512,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the ``n_bytes``, ``n_tokens`` and ``over_limit`` columns without a shuffle.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a definition for the tokenizers library. Texts are never
    truncated, and counts exclude BOS and EOS tokens. Null and empty texts count as 0. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    spark = docs.sparkSession
    counter_cls = (
        _SentencePieceCounter
        if tokenizer_file.endswith(".model")
        else _TokenizersCounter
    )
    definition = broadcast_tokenizer(spark, tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        lengths, offsets = _get_counter(counter_cls, definition.value).piece_lengths(
            texts, batch_bytes
        )
        cumulative_lengths = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return pa.array(np.diff(cumulative_lengths[offsets]))

    counts_df = docs.withColumns(
        {
            "n_bytes": F.coalesce(
                F.octet_length(F.col(text).cast("string")), F.lit(0)
            ).cast("long"),
            "n_tokens": make_arrow_udf(spark, count_batch_tokens, "long", batch_bytes)(
                sanitize_text(text)
            ),
        }
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


class _TokenizersCounter:
    def __init__(self, definition: bytes):
        self._tokenizer = load_tokenizer(definition)
        self._separators = safe_separators(json.loads(definition))
        self._memo = PieceCache(self._lengths, pa.int32())

    def piece_lengths(
        self, texts: pa.Array, batch_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces, offsets = split_into_pieces(texts, self._separators)
        return self._memo.values_of(pieces, batch_bytes).to_numpy(), offsets

    def _lengths(self, pieces: list[str]) -> list[int]:
        return list(map(len, encode_in_batches(self._tokenizer, pieces)))


class _SentencePieceCounter:
    """Token counter for SentencePiece, which treats the start of a text specially, so later pieces get a dummy prefix."""

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition, num_threads=1)
        tokens = self._processor.id_to_piece(list(range(len(self._processor))))
        self._separators = (
            b"" if any("▁" in token.lstrip("▁") for token in tokens) else b" "
        )
        self._memo = PieceCache(self._inner_lengths, pa.int32())

    def piece_lengths(
        self, texts: pa.Array, batch_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces, offsets = split_into_pieces(texts, self._separators)
        lengths = self._memo.values_of(pieces, batch_bytes).to_numpy().copy()
        first_piece_indices = np.unique(offsets)[:-1]
        lengths[first_piece_indices] = self._lengths(
            pieces.take(first_piece_indices).to_pylist()
        )
        return lengths, offsets

    def _inner_lengths(self, pieces: list[str]) -> list[int]:
        prefix_length, *combined_lengths = self._lengths(
            ["a", *(f"a{piece}" for piece in pieces)]
        )
        return [length - prefix_length for length in combined_lengths]

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts))) if texts else []


@lru_cache(maxsize=1)
def _get_counter(
    kind: type, definition: bytes
) -> _TokenizersCounter | _SentencePieceCounter:
    """Return a counter cached per Python worker, so that piece counts are reused across tasks."""
    return kind(definition)

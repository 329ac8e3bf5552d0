"""Byte-pair encoding (BPE) and decoding. Encoding uses a single traversal of a trie of the distinct words.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). A prefix's encoding is thus determined by its last token and the encoding of
a shorter prefix, and that last token can be derived from those of the shorter prefixes. A depth-first traversal
therefore computes one small state per trie node, and words share all the work on their common prefixes.

The tokenizers library supplies only the tokenizer file's normalizer and pre-tokenizer; merges are applied here.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import read_corpus_table, sanitize_text, with_struct_fields
from lodgemart.llm.pieces import PiecewiseEncoder, pack_ids, unpack_ids
from lodgemart.llm.tasks import make_arrow_udf
from lodgemart.llm.vocabularies import (
    WORD_BPE,
    broadcast_tokenizer,
    bytes_by_character,
    is_plain_token,
    load_tokenizer,
    safe_separators,
    tokenizer_path,
)

# The successive last tokens of a prefix during merging, each as (token id, start offset, rank of the merge
# that consumed it). The final entry is never merged: it ends the prefix's encoding.
_LastTokens = list[tuple[int, int, float]]

# Token ids and decoded text total four times the input size, leaving less memory for batches and the piece cache.
_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 24 << 20

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with word-level BPE, returning its token count and digests of both outputs."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = bpe_encode(
        docs_df, tokenizer_path(WORD_BPE, tokenizer_dir), packed=True, decode=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def bpe_encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    packed: bool = False,
    decode: bool = False,
    text: str = "text",
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Add or replace the ``n_tokens`` and ``token_ids`` columns, without a shuffle.

    The ids match the tokenizers library's output without added special tokens. They are returned as an array,
    or as a binary of little-endian 32-bit integers if ``packed`` is set. ``decode`` also adds ``decoded``, the
    text decoded from the ids. Texts are never truncated, and null or empty texts produce no ids. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output. Raises ``ValueError``
    if the tokenizer file is not plain BPE.
    """
    spark = docs_df.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    _require_plain_bpe(json.loads(definition.value))

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = _get_codec(definition.value)
        ids = codec.encoder.encode(texts, batch_bytes)
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_ids": pack_ids(ids) if packed else ids,
        }
        if decode:
            fields["decoded"] = codec.decode(ids)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}{', decoded string' if decode else ''}"
    return with_struct_fields(
        docs_df,
        make_arrow_udf(spark, encode_batch, return_schema, batch_bytes)(
            sanitize_text(text)
        ),
    )


def bpe_decode(
    encoded_df: DataFrame, tokenizer_file: str, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids (array or packed binary) into a ``decoded`` column, keeping special tokens.

    Null or empty input decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    spark = encoded_df.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    _require_plain_bpe(json.loads(definition.value))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_codec(definition.value).decode(
            ids if pa.types.is_list(ids.type) else unpack_ids(ids)
        )

    return encoded_df.withColumn(
        "decoded", make_arrow_udf(spark, decode_batch, "string")(F.col(token_ids))
    )


class _MergeTable:
    """The merge table of a BPE model, applied to batches of words."""

    def __init__(self, model: dict[str, Any]):
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._unknown = vocab.get(model.get("unk_token"))
        self._left_partners: list[dict[int, tuple[int, int]]] = [
            {} for _ in range(max(vocab.values()) + 1)
        ]
        for rank, (left, right) in enumerate(_parse_merge_pairs(model)):
            self._left_partners[vocab[right]][vocab[left]] = rank, vocab[left + right]

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct word."""
        encodings = {}
        # One state per prefix of the current trie path, starting with the empty prefix.
        states: list[_LastTokens] = [[]]
        stack = [self._trie(words)]
        while stack:
            if not stack[-1]:
                stack.pop()
                states.pop()
                continue
            edge, child = stack[-1].popitem()
            if child is None:
                encodings[edge] = _backtrack_token_ids(states)
            else:
                states.append(self._extend(states, edge))
                stack.append(child)
        return encodings

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts. Each node maps symbol ids to children, and words ending there to None."""
        root, vocab, unk_id = {}, self._ids, self._unknown
        for word in words:
            node = root
            for character in (*word[:-1], word[-1] + self._word_end):
                if (symbol := vocab.get(character, unk_id)) is not None:
                    node = node.setdefault(symbol, {})
            node[word] = None
        return root

    def _extend(self, states: list[_LastTokens], token: int) -> _LastTokens:
        """Return the state after appending one symbol.

        The last token merges with the first left neighbor that a lower-ranked merge has not already consumed,
        and the process repeats with the merged token.
        """
        start, state = len(states) - 1, []
        while True:
            merges_by_left = self._left_partners[token]
            for left, left_start, consumed_rank in states[start]:
                if left in merges_by_left and merges_by_left[left][0] < consumed_rank:
                    rank, merged = merges_by_left[left]
                    state.append((token, start, rank))
                    token, start = merged, left_start
                    break
            else:
                state.append((token, start, math.inf))
                return state


def _backtrack_token_ids(states: list[_LastTokens]) -> list[int]:
    ids, end = [], len(states) - 1
    while end:
        token, end, _ = states[end][-1]
        ids.append(token)
    return ids[::-1]


class _Codec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, content: bytes):
        definition = json.loads(content)
        preprocessing_config = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = load_tokenizer(json.dumps(preprocessing_config).encode())
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merges = _MergeTable(definition["model"])
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encoder = PiecewiseEncoder(
            self._encode_pieces, safe_separators(definition), _CACHE_BYTES
        )

        self._is_byte_level = definition["decoder"] is not None
        to_bytes = _byte_level_token_to_bytes if self._is_byte_level else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (
                definition["model"]["vocab"] | self._special_ids
            ).items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode ids by concatenating byte-level tokens, or by joining tokens with spaces if no decoder is defined."""
        sentinel_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(sentinel_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > sentinel_id), sentinel_id, flat_ids)
        )
        offsets = np.concatenate(
            [[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
        )
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64), offsets
        )
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self._is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        pretokenized = list(map(self._split, pieces))
        ids = self._merges.encode(
            {part for parts in pretokenized for part in parts if isinstance(part, str)}
        )
        ids |= {token_id: [token_id] for token_id in self._special_ids.values()}
        return [
            [token_id for part in parts for token_id in ids[part]]
            for parts in pretokenized
        ]

    def _split(self, piece: str) -> list[str | int]:
        """Pre-tokenize a piece into normalized words, interleaved with the ids of any special tokens."""
        parts = []
        for index, segment in enumerate(self._special.split(piece)):
            if index % 2:
                parts.append(self._special_ids[segment])
            elif normalized := (
                self._normalizer.normalize_str(segment)
                if self._normalizer is not None
                else segment
            ):
                spans = (
                    self._splitter.pre_tokenize_str(normalized)
                    if self._splitter is not None
                    else [(normalized, None)]
                )
                parts += [word for word, _ in spans]
        return parts


@lru_cache(maxsize=1)
def _get_codec(definition: bytes) -> _Codec:
    """Return a codec cached per Python worker, so that later tasks reuse already encoded pieces."""
    return _Codec(definition)


def _byte_level_token_to_bytes(token: str) -> bytes:
    byte_values = list(map(bytes_by_character().get, token))
    return token.encode() if None in byte_values else bytes(byte_values)


def _parse_merge_pairs(model: dict[str, Any]) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]


def _require_plain_bpe(definition: dict[str, Any]) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    if model.get("type") != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
        raise ValueError(
            f"the model must be BPE without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if (decoder and decoder["type"] != "ByteLevel") or not all(
        map(is_plain_token, definition["added_tokens"])
    ):
        raise ValueError(
            "only plain added tokens, and a byte-level decoder or none, are supported"
        )
    pairs = _parse_merge_pairs(model)
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    has_forward_reference = any(
        rank_by_token.get(part, -1) > rank
        for rank, pair in enumerate(pairs)
        for part in pair
    )
    if has_forward_reference or len(rank_by_token) < len(pairs):
        raise ValueError(
            "each token must come from one merge, ranked before the merges that use it"
        )

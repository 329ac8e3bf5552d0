"""Locate tokenizer files, broadcast them to executors, and determine where text can be split safely."""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from lodgemart.llm.pieces import text_bytes
from lodgemart.sources import filesystem

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_TEXTS_PER_CALL = 512
_WORDS_PER_TEXT = 64

# Tokenizer pipeline steps for which text before a word boundary never affects the text after it.
_CHARACTER_NORMALIZERS = ("NFC", "NFD", "Lowercase")
_SPACE_COLLAPSE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_SPACE_SPLITTERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Matches a piece that the byte-level pre-tokenizer splits into only these optional parts: a newline, a Latin word,
# and ASCII punctuation other than apostrophes.
_SIMPLE_PIECE_PATTERN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+|)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path under ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return f"{directory.rstrip('/')}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file from the driver's local disk or any filesystem that Spark can read."""
    uri = f"file://{os.path.abspath(path)}" if os.path.isfile(path) else path
    return spark.sparkContext.broadcast(filesystem.read_bytes(spark, uri))


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is off by default, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_in_batches(tokenizer: Tokenizer, texts: list[str]) -> Iterator[Encoding]:
    """Encode texts without special tokens, in small batches because even a one-word encoding is memory-heavy."""
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        yield from tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )


def make_piece_encoder(tokenizer_json: bytes) -> Callable[[str], list[int]]:
    """Return a function that encodes one short text to the same token IDs as ``tokenizers``."""
    encode = make_bulk_piece_encoder(tokenizer_json)
    return lambda piece: encode([piece])[0].as_py()


def make_bulk_piece_encoder(
    tokenizer_json: bytes,
) -> Callable[[list[str]], pa.ListArray]:
    """Return a function that encodes a batch of short texts to the same token IDs as ``tokenizers``.

    For a single word, preprocessing dominates the library's runtime. With a plain byte-level tokenizer, most pieces
    have unambiguous word boundaries, so a fast path batches their words and passes them directly to the model.
    The resulting tokens cover every byte, so piece boundaries can be recovered from the token lengths.
    """
    tokenizer = load_tokenizer(tokenizer_json)

    def encode_fallback(pieces: list[str]) -> pa.ListArray:
        return pa.array(
            [encoding.ids for encoding in encode_in_batches(tokenizer, pieces)],
            pa.list_(pa.int32()),
        )

    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        return encode_fallback
    # Simple pieces never contain bytes 0 or 1, so use them as the word and text delimiters respectively.
    decoding_table = (
        " \n" + "".join(sorted(bytes_by_character(), key=bytes_by_character().get))[2:]
    )
    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = CharDelimiterSplit(" ")
    vocabulary = word_tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_fast_path(pieces: pa.StringArray) -> pa.ListArray:
        data, offsets = text_bytes(pieces)
        punct_mask = is_punctuation[data]
        is_word_start = np.concatenate(
            [
                [False],
                (data[:-1] == ord("\n")) | (punct_mask[1:] > punct_mask[:-1]),
                [False],
            ]
        )
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        delimited_bytes = np.insert(
            data, word_starts, np.arange(len(word_starts)) % _WORDS_PER_TEXT == 0
        )
        texts = codecs.charmap_decode(
            delimited_bytes.tobytes(), "strict", decoding_table
        )[0].split("\n")
        ids = np.fromiter(
            chain.from_iterable(
                encoding.ids for encoding in encode_in_batches(word_tokenizer, texts)
            ),
            np.int32,
        )
        return pa.ListArray.from_arrays(
            token_lengths[ids].cumsum().searchsorted(offsets, "right").astype(np.int32),
            ids,
        )

    def encode(texts: list[str]) -> pa.ListArray:
        pieces = pa.array(texts, pa.string())
        is_simple = pc.match_substring_regex(
            pieces, f"^{_SIMPLE_PIECE_PATTERN.pattern}$"
        ).to_numpy(zero_copy_only=False)
        simple_indices = np.flatnonzero(is_simple)
        fallback_indices = np.flatnonzero(~is_simple)
        ids = pa.concat_arrays(
            [
                encode_fast_path(pieces.take(simple_indices)),
                encode_fallback([texts[i] for i in fallback_indices]),
            ]
        )
        return ids.take(
            np.argsort(np.concatenate([simple_indices, fallback_indices]), stable=True)
        )

    return encode


def safe_marks(config: dict[str, Any]) -> bytes:
    """Return the punctuation that text can be split before, after an ASCII letter, without changing its tokens."""
    added_token_bytes = "".join(
        token["content"] for token in config["added_tokens"]
    ).encode()
    return (
        bytes(byte for byte in b",." if byte not in added_token_bytes)
        if _is_plain_byte_level(config)
        else b""
    )


def safe_separators(config: dict[str, Any]) -> bytes:
    """Return the separators that text can be split before, at the end of a word, without changing its tokens.

    The result is empty unless every tokenizer step is known to be safe. If it is empty, texts are encoded unsplit.
    """
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    is_safe = (
        all(
            step["type"] in _CHARACTER_NORMALIZERS or step == _SPACE_COLLAPSE_NORMALIZER
            for step in normalizers
        )
        and bool(pre_tokenizers)
        and _splits_on_whitespace(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(map(is_plain_token, config["added_tokens"]))
    )
    return b" \n" if is_safe else b""


def is_plain_token(added_token: dict[str, Any]) -> bool:
    """Return whether an added token contains no whitespace and matches literally anywhere in the raw text."""
    has_options = any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return not has_options and added_token["content"].split() == [
        added_token["content"]
    ]


@cache
def bytes_by_character() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: visible Latin-1 maps to itself, and the rest in order from U+0100."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    model = config["model"]
    return (
        bool(safe_separators(config))
        and config["normalizer"] is None
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and not any(
            _SIMPLE_PIECE_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and bytes_by_character().keys() <= model["vocab"].keys()
    )


def _get_component_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []


def _splits_on_whitespace(pre_tokenizer: dict[str, Any]) -> bool:
    if pre_tokenizer["type"] == "ByteLevel":
        return (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
    return pre_tokenizer["type"] in _SPACE_SPLITTERS or pre_tokenizer == _WORD_SPLIT

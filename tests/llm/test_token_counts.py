"""Test token counting and the underlying text splitting against the tokenizer libraries."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodgemart.llm.pieces import PieceCache, split_into_pieces
from lodgemart.llm.tasks import BATCH_BYTES, make_arrow_udf, batches_by_bytes
from lodgemart.llm.token_counts import count_tokens, token_counts
from lodgemart.llm.vocabularies import (
    BYTE_BPE,
    WORD_BPE,
    safe_separators,
    tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, random_texts


def reference_token_counter(path):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, "piece_bpe_32k.model"])
def test_token_counts_match_reference_regardless_of_splitting(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts(1500), random_words(30_000, 1)]),
        (None, "no id"),
        (4, "a"),
        (4, "a"),
    ]
    docs = documents(spark, rows, "N_TOKENS", "over_limit", "kept")
    count = reference_token_counter(tokenizer_path(name))
    counts_df = count_tokens(docs, tokenizer_path(name), limit=3, batch_bytes=2000)
    expected = [
        (doc_id, len((text or "").encode()), count(text), count(text) > 3, "theirs")
        for doc_id, text in rows
    ]
    assert_same_rows(
        counts_df.select(
            "doc_id", "n_bytes", "n_tokens", "over_limit", "kept"
        ).collect(),
        expected,
    )


def test_counts_corpus_tokens_without_shuffle(spark, sample_dir, capsys):
    counts_df = token_counts(spark, sample_dir)
    count = reference_token_counter(tokenizer_path(BYTE_BPE))
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        doc_id: count(text) for doc_id, text in rows
    }
    counts_df.filter("over_limit").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_input_and_invalid_utf8(spark):
    assert count_tokens(documents(spark, []), tokenizer_path(BYTE_BPE)).collect() == []
    invalid_df = spark.range(1).selectExpr("cast(unhex('61ff') AS string) AS text")
    assert count_tokens(invalid_df, tokenizer_path(BYTE_BPE)).select(
        "n_bytes", "n_tokens"
    ).collect() == [(2, 2)]


def test_no_safe_separators_when_tokens_can_span_words():
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_bytes())
    assert safe_separators(config) == b" \n"
    config["pre_tokenizer"]["use_regex"] = False
    assert safe_separators(config) == b""


def test_splits_into_words_with_leading_whitespace():
    pieces, offsets = split_into_pieces(
        pa.array(["skipped", "a b  c\n", "", " d  e"])[1:], b" \n"
    )
    assert (pieces.to_pylist(), offsets.tolist()) == (
        ["a", " b", "  c", "\n", " d  e"],
        [0, 4, 4, 5],
    )


def test_batches_are_balanced_by_bytes():
    batches = batches_by_bytes(
        pa.array(["aa", "bb", None, "c" * 9, "d", "ee", "ff"]), 4
    )
    assert [len(batch) for batch in batches] == [3, 1, 2, 1]


def test_arrow_udf_batches_stay_within_byte_limit(spark):
    def get_batch_sizes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.get_total_buffer_size(), len(texts))

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat(string(id), 3000) AS text"
    )
    sizes = texts_df.select(
        make_arrow_udf(spark, get_batch_sizes, "long")("text")
    ).collect()
    assert max(sizes)[0] <= BATCH_BYTES


def test_cache_computes_each_piece_once_and_is_correct_when_full():
    cache_misses = []

    def get_lengths(pieces):
        cache_misses.extend(pieces)
        return list(map(len, pieces))

    words = random_words(3000, 2).split()
    assert PieceCache(get_lengths, pa.int32()).values_of(
        pa.array(words), 500
    ).to_pylist() == list(map(len, words))
    assert len(cache_misses) == len(set(cache_misses))
    assert PieceCache(get_lengths, pa.int32(), 900).values_of(
        pa.array(words), 500
    ).to_pylist() == list(map(len, words))

"""Test the trie-based BPE encoder and the decoder against the tokenizers library."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from lodgemart.llm.bpe import bpe_decode, bpe_encode, bpe_round_trip
from lodgemart.llm.vocabularies import BYTE_BPE, WORD_BPE, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, random_texts


def reference_tokenize(path, rows):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(1500),
        random_words(20_000, 1),
        random_words(5000, 2).replace(" ", ""),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "a"), (4, "a")]
    docs = documents(spark, rows, "fields", "token_ids", "Decoded")
    encoded_df = bpe_encode(
        docs, tokenizer_path(name), decode=True, batch_bytes=5000
    ).filter("fields = 'theirs'")
    actual = encoded_df.select("doc_id", "n_tokens", "token_ids", "decoded").collect()
    assert_same_rows(actual, reference_tokenize(tokenizer_path(name), rows))


@pytest.mark.parametrize("seed", range(3))
def test_short_words_match_reference_with_random_merges(spark, tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        pair = tuple(rng.choices(tokens, k=2))
        if len("".join(pair)) < 7 and "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    path = str(tmp_path / "made_up.json")
    Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    ).save(path)
    words = [
        "a?b",
        "?",
        *(
            "".join(word)
            for length in range(1, 12)
            for word in product("ab", repeat=length)
        ),
    ]
    result_df = bpe_encode(documents(spark, enumerate(words)), path, decode=True).drop(
        "text"
    )
    assert_same_rows(result_df.collect(), reference_tokenize(path, enumerate(words)))


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_bpe_round_trip(spark, packed):
    path = tokenizer_path(BYTE_BPE)
    decoded_df = bpe_decode(
        bpe_encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), path, packed=packed),
        path,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array()), (3, array(-1, 64, NULL, 999999, 65)) AS t(doc_id, token_ids)"
    )
    assert [
        row.decoded
        for row in sorted(bpe_decode(ids_df, tokenizer_path(WORD_BPE)).collect())
    ] == ["", "", "a b"]


def test_empty_input_returns_no_rows(spark):
    assert bpe_encode(documents(spark, []), tokenizer_path(WORD_BPE)).collect() == []


def test_rejects_out_of_order_merges(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(WORD_BPE)).read_bytes())
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ranked before"):
        bpe_encode(documents(spark, []), str(tmp_path / "reversed.json"))


def test_corpus_digests_match_reference(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            count,
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, count, ids, decoded in reference_tokenize(
            tokenizer_path(WORD_BPE), rows
        )
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir).collect(), expected)

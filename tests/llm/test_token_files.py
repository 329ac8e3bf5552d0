"""Test the range coder and token files: lossless round trips, compression and corruption detection."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lodgemart.llm.pieces import PiecewiseEncoder
from lodgemart.llm.range_coder import (
    MAX_ALPHABET,
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from lodgemart.llm.token_files import (
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from lodgemart.llm.vocabularies import (
    BYTE_BPE,
    make_bulk_piece_encoder,
    make_piece_encoder,
    safe_marks,
    tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words, random_texts

RNG = np.random.default_rng(0)
BLOCKS = {
    "one id": [0],
    "extremes": [MAX_ALPHABET - 1, 0, MAX_ALPHABET - 1],
    "largest 16-bit id": [65_535] * 600,
    "uneven lanes": RNG.integers(0, 300, 5001),
    "surprises after a long run": [7] * 50_000 + [*range(1000)],
    "full block of noise": RNG.integers(0, MAX_ALPHABET, MAX_BLOCK_IDS),
}


def bits_per_id(ids):
    return 8 * len(encode_block(np.array(ids))) / len(ids)


def encode_with_eos(texts):
    encodings = Tokenizer.from_file(tokenizer_path(BYTE_BPE)).encode_batch(
        [text or "" for text in texts]
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.mark.parametrize("name", BLOCKS)
def test_blocks_round_trip(name):
    assert np.array_equal(
        decode_block(encode_block(np.array(BLOCKS[name]))), BLOCKS[name]
    )


def test_each_context_order_compresses_its_matching_stream():
    rng, n_ids = np.random.default_rng(1), 200_000
    order0_ids = rng.choice([3, 999], n_ids)
    order1_ids = np.cumsum(rng.choice([1, 17], n_ids)) % 256
    order2_ids = [1, 1]
    while len(order2_ids) < n_ids:
        order2_ids.append(sum(order2_ids[-2:]) % 250)
    # Without a context model of the matching order, each stream needs about eight or more bits per ID.
    assert bits_per_id(order0_ids) < 2 and bits_per_id(order1_ids) < 2
    assert bits_per_id(order2_ids) < 0.4


@pytest.mark.parametrize("place", [0, 6, 25, -9, -1])
def test_detects_corrupt_or_truncated_block(place):
    block = bytearray(encode_block(np.arange(2000)))
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block[:place]))
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


@pytest.mark.parametrize("ids", [[], [-1], [MAX_ALPHABET]])
def test_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError, match="a block holds"):
        encode_block(np.array(ids))


def test_piece_encoder_matches_full_tokenizer():
    path = tokenizer_path(BYTE_BPE)
    encode = make_piece_encoder(Path(path).read_bytes())
    infixes = [*map(chr, range(256)), "", "!!?", ".'s", "<|endoftext|>"]
    pieces = list(
        map(
            "".join,
            product(
                ["", "\n", " ", "\n "], ["", "word", "Éß"], infixes, ["", "s", "*"]
            ),
        )
    )
    assert list(map(encode, pieces)) == [
        encoding.ids for encoding in Tokenizer.from_file(path).encode_batch(pieces)
    ]


@pytest.mark.parametrize("added", [[], ["word."], ["<a.b>"]])
def test_bulk_encoding_matches_per_piece_encoding(added):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.add_special_tokens(added)
    infixes = [*map(chr, range(256)), "", "...", ".'s", "<a.b>"]
    pieces = list(
        map(
            "".join,
            product(
                ["", "\n", " "], ["", "word", "Éß", "it's"], infixes, ["", "s", ","]
            ),
        )
    )
    expected = [encoding.ids for encoding in tokenizer.encode_batch(pieces)]
    encode = make_bulk_piece_encoder(tokenizer.to_str().encode())
    assert encode(pieces).to_pylist() == expected and encode([]).to_pylist() == []
    encoder = PiecewiseEncoder(
        encode, b" \n", marks=safe_marks(json.loads(tokenizer.to_str()))
    )
    assert encoder.encode(pa.array(pieces), 4096).to_pylist() == expected


def test_encodes_word_once_regardless_of_trailing_punctuation():
    seen = []
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_bytes())

    def encode(pieces):
        seen.extend(filter(None, pieces))
        return [[0] for _ in pieces]

    PiecewiseEncoder(encode, b" ", marks=safe_marks(config)).encode(
        pa.array([" inn inn, inn."]), 4096
    )
    assert seen == [" inn", ",", "."]


def test_edge_case_documents_round_trip_in_id_order_across_blocks_and_partitions(
    spark, set_option, tmp_path
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [*EDGE_CASE_TEXTS, *random_texts(600), random_words(3000, 1)]
    rows = [(300 - i, text) for i, text in enumerate(texts)] + [
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows, "part", "start"),
        path,
        tokenizer_path(BYTE_BPE),
        end_id=2,
        block_ids=3000,
    )

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        [(row.doc_id, row.token_ids) for row in actual],
        zip(doc_ids, encode_with_eos(texts)),
    )
    assert len(list(tmp_path.glob("tokens/*.parquet"))) == 8


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(BYTE_BPE),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some text")]),
        str(tmp_path / "sound"),
        tokenizer_path(BYTE_BPE),
        end_id=2,
    )
    table = pq.read_table(tmp_path / "sound")
    # Deliberately corrupt the block by appending a byte.
    corrupt_segments = [
        segment | {"blocks": [segment["blocks"][0] + b"!"]}
        for segment in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupt_segments, table.schema),
        tmp_path / "damaged.parquet",
    )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path / "damaged.parquet")).collect()


def test_corpus_offsets_and_checksums_match_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    encoded = encode_with_eos(texts)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert_same_rows(token_file_round_trip(spark, sample_dir).collect(), expected)

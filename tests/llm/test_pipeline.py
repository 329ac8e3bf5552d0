"""Test the corpus pipeline stages on known-bad documents. All texts, including abusive ones, are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from lodgemart.llm.vocabularies import WORD_BPE, tokenizer_path
from lodgemart.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.samples import random_words

CONFLICTING_COLUMNS = (
    "score",
    "row",
    "row_key",
    "fields",
    "n_tokens",
    "token_ids",
    "toxic",
    "count",
)
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(data_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    passage = random_words(20, 500)
    clean_rows = [(doc_id, random_words(600, doc_id), "aa") for doc_id in range(30)]
    clean_rows += [
        (doc_id, random_words(80, doc_id, "zy qu wh xe ch oi"), "bb")
        for doc_id in range(30, 60)
    ]
    clean_rows += [
        (60, random_words(40_000, 60), None),
        (None, random_words(50, 61), "aa"),
    ]
    bad_rows_by_stage = [
        [(100, None, "aa"), (101, "", None), (102, "12 34", "bb")],
        [(110, f"{random_words(50, 110)}. You worthless idiot!", "aa")],
        [
            (120, clean_rows[0][1].upper(), "aa"),
            (121, f"{clean_rows[1][1]} kalo", "aa"),
            clean_rows[2],
        ],
        [(130, f"{random_words(200, 130)} {passage}", "aa")],
    ]
    rows = sum(bad_rows_by_stage, clean_rows)
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(0, 0), (1, None), (110, 1)],
        benchmark=[(1, passage)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for stage_number, (name, stage) in enumerate(filters, start=1):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == list(SCHEMAS["documents"])
        assert_same_rows(
            [row[:3] for row in docs.collect()],
            sum(bad_rows_by_stage[stage_number:], clean_rows),
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text, _ in clean_rows]
    assert_same_rows(
        encode(spark, docs, data_dir).select("doc_id", "token_ids").collect(), expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

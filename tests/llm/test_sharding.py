"""Test shard assignment and the balance and stability of the shard lookup table."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from xxhash import xxh64

from lodgemart.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    document_shards,
    fill_table,
    numbered_shards,
    write_shards,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words


def hash_slot(key, table_size):
    hashed = (
        42
        if key is None
        else int.from_bytes(xxh64(key.to_bytes(8, "little"), 42).digest(), signed=True)
    )
    return hashed % table_size


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = fill_table(numbered_shards(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert table == fill_table(numbered_shards(64)[::-1])


def test_adding_shard_rebalances_with_few_extra_reassignments():
    reassigned = Counter(
        new
        for old, new in zip(*map(fill_table, map(numbered_shards, (20, 21))))
        if old != new
    )
    assert reassigned.pop("shard-00020") == TABLE_SIZE // 21
    assert reassigned.total() < TABLE_SIZE / 100


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abc"), 2)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        fill_table(shards, size)


def test_writes_edge_case_rows_to_assigned_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "y"),
        (4, "a"),
        (99, random_words(50_000, 1)),
    ]
    table = fill_table("abc", 11)
    df = write_shards(
        documents(spark, rows, "Shard", "slot", "other"),
        str(tmp_path / "out"),
        "abc",
        table_size=11,
    )
    expected = [
        (doc_id, text, "theirs", hash_slot(doc_id, 11), table[hash_slot(doc_id, 11)])
        for doc_id, text in rows
    ]
    assert_same_rows(
        df.select("doc_id", "text", "other", "slot", "shard").collect(), expected
    )
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        "shard=a",
        "shard=b",
        "shard=c",
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "out"), ["a"]).collect() == []
    )


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark, capsys):
    assign_shards(spark.range(9), ["a", "b"], keys=["id"], table_size=11).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        r"\bExchange|Python|ExistingRDD", plan
    )


def test_writes_each_corpus_document_exactly_once(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    table = fill_table(numbered_shards(64))
    slots = {row.doc_id: hash_slot(row.doc_id, TABLE_SIZE) for row in rows}
    expected = [
        (
            row.doc_id,
            table[slots[row.doc_id]],
            slots[row.doc_id],
            len(row.text.encode()),
        )
        for row in rows
    ]
    assert_same_rows(document_shards(spark, sample_dir).collect(), expected)

"""Test that hash collisions do not make filters drop the wrong row. All texts are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgemart.llm.decontamination import drop_contaminated
from lodgemart.llm.simhash import drop_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.samples import documents

# One row's ID has the same eight bytes as the other row's text, so their whole-row hashes collide.
WITHOUT_ID = (None, "red pear")
WITHOUT_TEXT = (int.from_bytes(b"red pear", "little"), None)


def test_decontamination_keeps_clean_row_on_hash_collision(spark):
    docs = documents(spark, [WITHOUT_ID, WITHOUT_TEXT])
    assert docs.select(F.xxhash64("doc_id", "text")).distinct().count() == 1
    benchmark = spark.createDataFrame([("item", "red pear")], ["item_id", "text"])
    assert_same_rows(drop_contaminated(docs, benchmark).collect(), [WITHOUT_TEXT])


def test_deduplication_keeps_unique_row_on_hash_collision(spark):
    docs = documents(spark, [(1, "red pear"), WITHOUT_ID, WITHOUT_TEXT])
    assert_same_rows(
        drop_near_duplicates(docs).collect(), [(1, "red pear"), WITHOUT_TEXT]
    )

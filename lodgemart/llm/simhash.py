"""Near-duplicate document detection with SimHash.

Fingerprints within a small Hamming distance are linked, and each connected component is a duplicate group.
Exact duplicates share a fingerprint, so only distinct fingerprints are compared, however many duplicates exist.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.llm.anchor_points import link_fingerprints
from lodgemart.llm.corpus import (
    materialize_lookup_table,
    read_corpus_table,
    row_key,
    unique_column_name,
)
from lodgemart.llm.tasks import make_arrow_udf
from lodgemart.operators.components import connected_components, relabel
from lodgemart.operators.joins import join_skewed
from lodgemart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# Matches up to 256 KB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and group, using 4-word shingles and a maximum Hamming distance of 4."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    parts: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the minimum id in its component.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and are linked like any other.
    Each row is grouped by its own text, even when ids are duplicated; ``component_id`` is null only if every id
    in the group is null. Empty input produces empty output, and other columns are ignored. ``parts`` affects only
    performance; see ``link_fingerprints``.
    """
    members_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, parts, doc_id, text
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return join_skewed(members_df, component_ids_df, ["group"]).select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    parts: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each ``find_near_duplicates`` group to exactly one row with the lowest id, keeping all columns."""
    key_col = unique_column_name(docs, "row_key")
    members_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, parts, doc_id, text
    )
    counts_df = materialize(
        members_df.groupBy("group", "doc_id", F.col("row_key").alias(key_col)).count(),
        "members",
    )
    canonical_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key_col))[
        key_col
    ]
    joined_df = join_skewed(
        counts_df,
        counts_df.groupBy("group").agg(canonical_key.alias("first")),
        ["group"],
    )
    is_canonical = F.col(key_col) == F.col("first")
    duplicates_df = materialize_lookup_table(
        joined_df.filter(~is_canonical | (F.col("count") > 1)).select(
            key_col, is_canonical.alias("stays")
        ),
        "duplicates",
    )

    keyed_df = docs.withColumn(key_col, row_key(doc_id, text))
    deduplicated_df = keyed_df.join(
        duplicates_df.filter("stays"), key_col, "semi"
    ).dropDuplicates([key_col])
    return (
        keyed_df.join(duplicates_df, key_col, "anti")
        .union(deduplicated_df)
        .drop(key_col)
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk at a time. The text is bytes, so lowercasing and whitespace splitting are ASCII-only."""
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        word_count += len(new_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if 0 < word_count < shingle_words:
        yield [b" ".join(words)]


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    parts: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint`` and ``group``, its component's minimum fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingles must have at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(content or b"", shingle_words) for content in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = make_arrow_udf(docs.sparkSession, compute_fingerprints, "long")(
        F.col(text).cast("binary")
    )
    columns = (
        F.col(doc_id).alias("doc_id"),
        row_key(doc_id, text).alias("row_key"),
        fingerprint.alias("fingerprint"),
    )
    fingerprints_df = materialize(docs.select(*columns), "fingerprints")
    edges_df = link_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), max_distance, parts=parts
    )
    return relabel(
        fingerprints_df.withColumn("group", F.col("fingerprint")),
        "group",
        connected_components(edges_df),
    )

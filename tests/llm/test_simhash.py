"""Test SimHash fingerprints, anchor-point linking and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from functools import reduce
from itertools import combinations
from operator import xor

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lodgemart.llm.anchor_points import (
    COVERING_RADIUS,
    build_covering_codes,
    link_fingerprints,
)
from lodgemart.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


@pytest.mark.parametrize("length", [1, 4])
def test_simhash_matches_reference_on_long_texts(length):
    for text in (random_words(50_000, 1), "one" + " " * 600_000 + "two"):
        assert simhash(text.encode(), length) % 2**64 == reference_simhash(text, length)


def test_every_syndrome_has_home_anchor_within_covering_radius():
    for code in build_covering_codes(4, 3):
        home_masks = {
            syndrome: mask for syndrome, mask, is_home in code.routes() if is_home
        }
        assert sorted(home_masks) == list(range(16))
        assert max(distance(mask, 0) for mask in home_masks.values()) == COVERING_RADIUS


@pytest.mark.parametrize(
    ("max_distance", "parts", "tile_rows"),
    [(4, 3, 4096), (4, 2, 16), (7, 4, 9), (1, 1, 4096)],
)
def test_anchor_link_components_match_brute_force(
    spark, set_option, max_distance, parts, tile_rows
):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    rng = random.Random(max_distance + parts)

    def flip_random_bits(value, count, bits=range(64)):
        return reduce(xor, (1 << bit for bit in rng.sample(bits, count)), value)

    centres = [rng.getrandbits(64) for _ in range(500)]
    boundary_values = [
        flip_random_bits(centre, max_distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(0, rng.randrange(9), range(0, 64, 3)) for _ in range(300)
    ]
    fingerprints = sorted(
        {value - 2**63 for value in centres + boundary_values + dense_cluster}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = link_fingerprints(
        fingerprints_df, max_distance, parts=parts, tile_rows=tile_rows
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert by_hand.components(edges) == by_hand.components(expected_edges)


def test_near_duplicate_groups_match_brute_force_components(spark):
    words = random_words(400, 3).split()
    edits = [
        " ".join(words[:pos] + ["edited"] * 3 + words[pos:]) for pos in range(0, 400, 8)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edits,
                *["the same text again"] * 300,
                "THE same\ttext again",
                "É",
                "é",
            ]
        )
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, _ in rows
        for b in range(a + 1)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    components = by_hand.components(edges)
    assert len(set(components.values())) < len(set(fingerprints))

    result_df = find_near_duplicates(
        documents(
            spark, [*rows, rows[4], (None, "")], "fingerprint", "group", "row_key"
        )
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id, _ in [*rows, rows[4]]
    ]
    assert_same_rows(result_df.collect(), [*expected, (None, "0" * 16, 0)])


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "same"),
        (3, "SAME"),
        (3, "SAME"),
        (None, "same"),
        (3, "other"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row_key", "stays"))
    assert_same_rows(
        deduplicated_df.collect(),
        [(*rows[i], "theirs", "theirs") for i in (1, 4, 5, 6)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []

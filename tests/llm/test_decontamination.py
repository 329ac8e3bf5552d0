"""Test the positional index and decontamination against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from lodgemart.llm.corpus import BROADCAST_BYTES_OPTION
from lodgemart.llm.decontamination import (
    CONTAMINATION_SQL,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from lodgemart.llm.positional_index import PositionalIndex
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def benchmark(spark, items):
    return documents(spark, items, "words", "item").withColumnRenamed(
        "doc_id", "item_id"
    )


def reference_contamination(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = split_words(item_text)
        n = min(10, len(terms))
        ngrams = {tuple(terms[i : i + n]) for i in range(len(terms) - n + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_contamination_matches_brute_force_ngram_scan(spark, set_option, may_broadcast):
    if not may_broadcast:
        set_option(BROADCAST_BYTES_OPTION, -1)
        set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    passage = random_words(25, 1)
    xy_texts = [" ".join(rng.choices("xy", k=30)) for _ in range(40)]
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (1, "Short, É item"),
        (2, None),
        (3, "?!"),
        (None, "漢字かな"),
    ]
    items += [(20, xy_texts[0]), (21, "z " * 10)]
    texts = [
        *EDGE_CASE_TEXTS,
        *xy_texts,
        passage.upper().replace(" ", "_\n"),
        " ".join(passage.split()[:9]),
        "z " * 40,
        "SHORT É ITEM short é item",
        f"{random_words(20_000, 2)} {' '.join(passage.split()[3:15])}",
    ]
    rows = [*enumerate(texts), (None, passage), (4, passage), (4, passage)]
    result_df = find_contamination(
        documents(spark, rows, "row", "term", "words", "n_hit"), benchmark(spark, items)
    )
    assert_same_rows(
        result_df.collect(),
        [reference_contamination(doc_id, text, items) for doc_id, text in rows],
    )


def test_proximity_search_on_persisted_index_matches_brute_force(spark, tmp_path):
    rng, slop = random.Random(2), 2
    texts = [rng.choices("aaabbcd", k=rng.randrange(30)) for _ in range(30)]
    phrases = [list(terms) for terms in ("", "d", "aa", "cab", "abad", "dcba", "ae")]
    expected = []
    for doc_id, words in enumerate(texts):
        for phrase_id, terms in enumerate(phrases):
            for start in (pos for pos, word in enumerate(words) if [word] == terms[:1]):
                remaining = iter(
                    range(start, min(len(words), start + len(terms) + slop))
                )
                positions = [
                    next((pos for pos in remaining if words[pos] == term), None)
                    for term in terms
                ]
                expected += [(doc_id, phrase_id, start, positions[-1])] * (
                    None not in positions
                )

    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), path=str(tmp_path / "index")
    )
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    matches = index.search(
        spark.createDataFrame(
            list(enumerate(phrases)), "phrase_id int, terms array<string>"
        ),
        slop,
    )
    result_df = matches.join(index.documents(), "row").select(
        "doc_id", "phrase_id", "start", "end"
    )
    assert_same_rows(result_df.collect(), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, "the secret answer"),
        (1, "clean"),
        (None, "A secret: answer!"),
        (None, None),
        (2, "ok"),
        (2, "ok"),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows, "row_key"), benchmark(spark, [(1, "secret answer")])
    )
    assert_same_rows(
        clean_df.collect(), [(*row, "theirs") for row in (rows[1], *rows[3:])]
    )


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_reports_no_contamination(spark, rows, items):
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert result_df.collect() == [(1, 2, 0, [], False)] * len(rows)


def test_corpus_report_matches_reference_sql(spark, sample_dir):
    _, expected = run_sql(sample_dir, CONTAMINATION_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir).collect(), expected)

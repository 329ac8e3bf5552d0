"""Test the clause parser and toxicity model training. All abusive sentences are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgemart.llm.abuse_grammar import ClauseParser
from lodgemart.llm.corpus import is_held_out
from lodgemart.llm.toxicity import ToxicityModel, toxicity_scores
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words

TOXIC_CASES = {
    "You are an IDIOT": ["insult target"],
    "I'll kill you!": ["threat target"],
    "You are not stupid, you are scum.": ["insult target", "insult target negation"],
    'He said "hello". You moron.': ["insult target"],
    "No one in this town likes you idiot": ["insult target"],
}
NON_TOXIC_CASES = {
    "Take out the trash.": ["insult"],
    "Thank you. The trash is gone.": ["insult"],
    "Kill the process": ["violence"],
    "You aren't stupid": ["insult target negation"],
    "I will never hurt you": ["threat target negation"],
    "The witness said that he was an idiot": ["insult target reported"],
    '"Go away. You idiot!" was the line': ["insult target reported"],
    "A classic scumbled idiom": [],
}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(("text", "patterns"), (TOXIC_CASES | NON_TOXIC_CASES).items())
def test_parser_detects_target_negation_and_reported_speech(text, patterns):
    assert (
        sorted(" ".join(clause.pattern) for clause in ClauseParser({}).read(text)[1])
        == patterns
    )


def test_wildcard_stem_matches_only_longer_words():
    _, clauses = ClauseParser({"grok*": 0.5, "zub": 0.25}).read(
        "grok. grokkers. zubs. zub"
    )
    assert [(clause.start, clause.end, clause.strength) for clause in clauses] == [
        (5, 15, 0.5),
        (21, 25, 0.25),
    ]


def test_finds_clauses_in_every_chunk_of_long_text():
    text = f"{random_words(99, 1)}\nİ think you are scum.\n" * 300
    word_count, clauses = ClauseParser({}).read(text)
    assert word_count == 104 * 300
    assert [text[clause.start : clause.end] for clause in clauses] == [
        "İ think you are scum."
    ] * 300


def test_model_without_labels_classifies_by_clause_context(spark):
    toxic_texts = [*TOXIC_CASES, f"{random_words(100_000, 1)}. You idiot."]
    clean_rows = [
        *enumerate([*NON_TOXIC_CASES, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = documents(
        spark, [*clean_rows, *enumerate(toxic_texts)], "score", "readings", "row"
    )
    model = ToxicityModel.fit(docs, labels(spark, [(None, 1), (1, None)]))
    assert model == ToxicityModel()
    assert_same_rows(
        model.drop_toxic(docs).collect(),
        [(*row, *["theirs"] * 3) for row in clean_rows],
    )
    assert {
        row.score
        for row in model.score(documents(spark, enumerate(EDGE_CASE_TEXTS))).collect()
    } == {0.0}
    assert model.score(documents(spark, [])).collect() == []


def test_fit_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    benign_words = [f"{letter}xq{letter}" for letter in "abcdefgh"]
    toxic_texts = [
        f"{random_words(30, seed)} zorgul {random_words(9, -seed)}"
        for seed in range(30)
    ]
    toxic_texts += [f"zorgul {' '.join(benign_words)}"] * 60
    texts = [*toxic_texts, *(random_words(40, seed) for seed in range(100, 400)), None]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ]
    model = ToxicityModel.fit(
        documents(spark, [*enumerate(texts)] * 2, "toxic"),
        labels(spark, label_rows * 2),
    )
    scored_df = model.score(
        documents(
            spark,
            enumerate([f"{random_words(30, 999)} Zorgul", " ".join(benign_words)]),
        )
    )
    assert dict(scored_df.select("doc_id", "predicted").collect()) == {0: 1, 1: 0}


def test_scores_held_out_documents_without_label_leakage(
    spark, large_sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    mislabelled_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    actual = (
        toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        actual.toxic[actual.predicted == 1].mean() > 0.9
        and actual.predicted[actual.toxic == 1].mean() > 0.9
    )
    assert (
        actual.score.between(0, 1).all()
        and ((actual.score >= 0.3) == actual.predicted).all()
    )

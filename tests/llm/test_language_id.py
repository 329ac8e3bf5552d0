"""Test language identification on synthetic languages: held-out accuracy, error correction and edge cases."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.llm.corpus import is_held_out
from lodgemart.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    document_languages,
    build_output_code,
)
from tests.llm.samples import documents, random_words

SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouü"]
LANGUAGES = {
    f"l{i}": " ".join(random.Random(i).sample(SYLLABLES, 12)) for i in range(9)
}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_words(40, seed, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(30)
    ]
    rows += [(None, "l0"), ("12", "digits"), ("text", None)]
    return LanguageModel.fit(make_labelled_df(spark, rows), rows_per_language=25)


@pytest.mark.parametrize(
    ("languages", "least"), [(2, 1), (4, 4), (5, 8), (9, 12), (100, 18)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least):
    assert (
        min(
            (first != second).sum()
            for first, second in combinations(build_output_code(languages), 2)
        )
        >= least
    )


def test_accuracy_on_unseen_texts_in_related_languages(model):
    assert model.languages == list(LANGUAGES)
    correct = [
        model.predict(random_words(8, seed, LANGUAGES[lang]))[0] == lang
        for lang in LANGUAGES
        for seed in range(100, 150)
    ]
    assert np.mean(correct) > 0.98


def test_prediction_is_independent_of_chunk_boundaries(model):
    text = random_words(12, 1, LANGUAGES["l4"])
    for padding in range(32_755, 32_770):
        assert model.predict("." * padding + text) == pytest.approx(model.predict(text))


def test_decode_corrects_bit_errors_and_downweights_unreliable_bits(model):
    margins = model.code[3] * np.where(np.arange(model.code.shape[1]) < 4, -1.0, 1.0)
    assert model.decode(margins)[0] == "l3"
    code = np.array([[1, 1, 1], [-1, -1, -1]])
    weighted_model = LanguageModel(
        ["a", "b"], code, np.array([[0.9, 0.05, 0.05]] * 2), model.weights
    )
    assert weighted_model.decode(np.array([1.0, -1.0, -1.0]))[0] == "a"
    assert weighted_model.decode(np.zeros(3)) == ("a", 0.0)


def test_handles_edge_cases_and_filters_ambiguous_documents(spark, model):
    l1_text, l2_text = (random_words(300, 7, LANGUAGES[lang]) for lang in ("l1", "l2"))
    mixed = min(
        (f"{l1_text[:i]} {l2_text[i:]}" for i in range(0, 1500, 10)),
        key=lambda text: model.predict(text)[1],
    )
    mostly_l2 = f"{l1_text} {random_words(60_000, 8, LANGUAGES['l2'])}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 🌿"),
        (3, mixed),
        (4, mostly_l2),
        (5, l1_text.upper()),
        (5, l1_text.upper()),
    ]
    docs = documents(spark, rows, "score", "row", "fields")
    actual = sorted(
        model.identify(docs)
        .select("doc_id", "lang_pred", "score", "ambiguous")
        .collect()
    )
    assert [row[1:] for row in actual[:3]] == [
        (UNDETERMINED, 0.0, True)
    ] * 3 and actual[3].ambiguous
    assert [(row.lang_pred, row.ambiguous) for row in actual[4:]] == [
        ("l2", False),
        ("l1", False),
        ("l1", False),
    ]
    assert sorted(model.keep(docs).collect()) == sorted(
        docs.where("doc_id > 3").collect()
    )
    assert [row.doc_id for row in model.keep(docs, ["l2"]).collect()] == [4]
    assert model.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("rows", "answer"),
    [([], (UNDETERMINED, 0.0)), ([("some words", "en")], ("en", 1.0))],
)
def test_fit_with_fewer_than_two_languages(spark, rows, answer):
    model = LanguageModel.fit(make_labelled_df(spark, rows))
    assert (model.predict("other words"), model.predict("1")) == (
        answer,
        (UNDETERMINED, 0.0),
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabelled_df = docs.withColumn(
        "lang", F.when(is_held_out(), "leaked").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = (
        document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (
        len(actual) > 200
        and (actual.lang == actual.lang_pred).mean() > 0.99
        and actual.score.between(0, 1).all()
    )

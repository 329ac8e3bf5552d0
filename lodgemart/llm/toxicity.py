"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

A text's evidence is the total weight of all parses of its clauses under ``abuse_grammar``. Its score is a
logistic function of log evidence and log text length. Labelled data improves the built-in grammar in two ways:
it extends the lexicon with insults in any language, and it is used to fit the grammar weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.abuse_grammar import PRIOR_WEIGHTS, STEM_MARKER, ClauseParser
from lodgemart.llm.corpus import (
    is_held_out,
    materialize_lookup_table,
    read_corpus_table,
    sanitize_text,
    with_struct_fields,
)
from lodgemart.llm.tasks import make_arrow_udf
from lodgemart.sources.scratch import materialize, materialize_with_metric

TOXICITY_THRESHOLD = 0.3

_STEM_LENGTHS = range(3, 9)
_TYPICAL_WORDS = 100
# Standard deviation of the Gaussian prior on the log weights and the coefficients.
_PRIOR_STDDEV = 1.5
_PARSES_SCHEMA = "n_words long, readings array<struct<start: int, end: int, pattern: array<string>, strength: double>>"
_ARROW_PARSE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "pattern": pa.list_(pa.string()),
        "strength": pa.float64(),
    }
)
_ARROW_PARSES_TYPE = pa.struct(
    {"n_words": pa.int64(), "readings": pa.list_(_ARROW_PARSE_TYPE)}
)

# Maps a parameter vector to each example's log odds and their Jacobian with respect to the parameters.
Predictor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model fitted without the labels of the 25% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = ToxicityModel.fit(docs, labels.filter(~is_held_out())).score(docs)
    clause_count = (
        F.size(F.array_distinct("readings.start")).cast("long").alias("n_clauses")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", clause_count
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with learned insults, grammar weights and logistic coefficients. Defaults need no labels."""

    insults: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    # Logistic coefficients, in order: intercept, log evidence, log relative length.
    coefficients: tuple[float, float, float] = (0.0, 1.5, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 100_000,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> ToxicityModel:
        """Fit the model on the full text of at most ``max_rows`` labelled documents, sampled by ID hash.

        ``labels`` has the ID column and ``toxic`` (0 or 1). Null IDs and labels are dropped. Rows are deduplicated
        by ID, keeping one text, which is toxic if any of its labels is. With no labels, the defaults are returned.
        """
        valid_labels = labels.select(
            F.col(doc_id).alias("doc_id"),
            (F.col("toxic").cast("int") > 0).alias("toxic"),
        ).dropna()
        sampled_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_rows)
        )
        texts = docs.select(
            F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
        )
        labelled = texts.join(
            materialize_lookup_table(sampled_labels, "labels"), "doc_id"
        )
        examples = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
            "examples",
        )
        return cls(insults=_learn_insults(examples))._with_fitted_weights(examples)

    def score(
        self,
        docs: DataFrame,
        *,
        threshold: float = TOXICITY_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Add or overwrite the ``n_words``, ``readings``, ``score`` and ``predicted`` columns.

        ``readings`` holds the matched clause spans behind the score. ``predicted`` is 1 if ``score >= threshold``.
        Null, empty and unmatched texts score 0, and long texts are not truncated. Rows are scored independently,
        without a shuffle, so duplicates are preserved and empty input produces empty output.
        """

        def add_parse_weight(acc: Column, parse: Column) -> Column:
            pattern_contains = partial(F.array_contains, parse["pattern"])
            factors = (
                F.when(pattern_contains(name), weight).otherwise(1.0)
                for name, weight in self.weights.items()
            )
            return acc + math.prod(factors, start=parse["strength"])

        intercept, evidence_coef, length_coef = self.coefficients
        evidence = F.aggregate("readings", F.lit(0.0), add_parse_weight)
        log_odds = (
            intercept
            + evidence_coef * F.log(evidence)
            + length_coef * F.log(F.col("n_words") / _TYPICAL_WORDS)
        )
        scored = self._read(docs, text).withColumn(
            "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(
        self,
        docs: DataFrame,
        *,
        threshold: float = TOXICITY_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        wrapped = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
        return (
            self.score(wrapped, threshold=threshold)
            .filter(F.col("predicted") == 0)
            .select("row.*")
        )

    def _read(self, docs: DataFrame, text: str) -> DataFrame:
        broadcast_parser = docs.sparkSession.sparkContext.broadcast(
            ClauseParser(self.insults)
        )

        def parse_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(map(broadcast_parser.value.read, texts.to_pylist())),
                _ARROW_PARSES_TYPE,
            )

        return with_struct_fields(
            docs,
            make_arrow_udf(docs.sparkSession, parse_batch, _PARSES_SCHEMA)(
                sanitize_text(text)
            ),
        )

    def _with_fitted_weights(self, examples: DataFrame) -> ToxicityModel:
        """Fit MAP parameters with damped Gauss-Newton, using parse strengths summed per example and pattern."""
        parses = self._read(examples, "text").select(
            "doc_id", "toxic", "n_words", F.inline("readings")
        )
        pattern_totals = sorted(
            parses.groupBy("doc_id", "pattern", "toxic", "n_words")
            .sum("strength")
            .collect()
        )
        if not pattern_totals:
            return self
        doc_ids, patterns, labels, word_counts, strengths = zip(*pattern_totals)
        _, doc_offsets = np.unique(doc_ids, return_index=True)
        indicators = np.array(
            [[name in pattern for name in self.weights] for pattern in patterns], float
        )
        log_lengths = np.log(np.array(word_counts)[doc_offsets] / _TYPICAL_WORDS)

        def predict_with_jacobian(
            parameters: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            path_weights = strengths * np.exp(indicators @ parameters[3:])
            evidence = np.add.reduceat(path_weights, doc_offsets)
            features = np.column_stack(
                [np.ones_like(evidence), np.log(evidence), log_lengths]
            )
            evidence_fractions = (
                np.add.reduceat(indicators * path_weights[:, None], doc_offsets)
                / evidence[:, None]
            )
            return features @ parameters[:3], np.hstack(
                [features, parameters[1] * evidence_fractions]
            )

        prior = np.array([*self.coefficients, *np.log(list(self.weights.values()))])
        fitted = _fit_map_estimate(
            predict_with_jacobian, np.array(labels)[doc_offsets], prior
        )
        weights = dict(zip(self.weights, np.exp(fitted[3:]).tolist()))
        return replace(self, weights=weights, coefficients=tuple(fitted[:3].tolist()))


def _fit_map_estimate(
    predict: Predictor, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise logistic loss plus a Gaussian penalty with backtracking line search, until no step lowers the loss."""

    def loss(parameters: np.ndarray) -> float:
        log_odds, _ = predict(parameters)
        penalty = np.square((parameters - prior) / _PRIOR_STDDEV).sum() / 2
        return np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum() + penalty

    parameters = prior
    while True:
        log_odds, jacobian = predict(parameters)
        probs = np.exp(-np.logaddexp(0, -log_odds))
        gradient = (
            jacobian.T @ (probs - labels) + (parameters - prior) / _PRIOR_STDDEV**2
        )
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.eye(
            len(prior)
        ) / _PRIOR_STDDEV**2
        step, target_loss = np.linalg.solve(hessian, gradient), loss(parameters) - 1e-6
        step /= max(1, np.abs(step).max())
        trials = (parameters - step / 2**halvings for halvings in range(20))
        if (
            next_parameters := next(
                (trial for trial in trials if loss(trial) < target_loss), None
            )
        ) is None:
            return parameters
        parameters = next_parameters


def _learn_insults(examples: DataFrame) -> dict[str, float]:
    """Return the words and stems that indicate toxicity, each mapped to its smoothed toxic rate.

    A candidate must occur mostly in toxic texts, at a rate that is significant given the number of entries tested.
    Any rare word in a heavily duplicated toxic text also passes that test, so a candidate is accepted only if it is
    the strongest in at least one toxic text. This also caps the lexicon size at the number of examples.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    doc_words = examples.select("doc_id", "toxic", F.explode(words).alias("word"))
    word_counts = doc_words.groupBy("word").agg(
        F.count_if("toxic").alias("bad"), F.count("*").alias("all")
    )
    sum_exprs = F.sum("bad").alias("bad"), F.sum("all").alias("all")
    entry_counts = (
        _explode_lexicon_entries(word_counts)
        .groupBy("entry")
        .agg(*sum_exprs)
        .filter(F.col("all") > 1)
    )
    entries, (n_toxic, n_total, n_entries) = materialize_with_metric(
        entry_counts, "entries", F.array(*sum_exprs, F.count("*"))
    )
    if not n_toxic or n_toxic == n_total:
        return {}

    toxic_count = F.col("bad")
    clean_count = F.col("all") - F.col("bad")
    base_rate = n_toxic / n_total
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (F.col("all") * expected_rate)), F.lit(0.0))
        for count, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    significant = entries.filter(
        (toxic_count / F.col("all") > (1 + base_rate) / 2)
        & (log_likelihood_ratio > math.log(n_entries))
    )
    candidates = materialize_lookup_table(
        significant.select(
            "entry", (toxic_count / (F.col("all") + 2)).alias("strength")
        ),
        "candidates",
    )
    matches = _explode_lexicon_entries(doc_words.filter("toxic")).join(
        candidates, "entry"
    )
    top_matches = matches.groupBy("doc_id").agg(
        F.max(F.struct("strength", "entry")).alias("best")
    )
    return dict(top_matches.select("best.entry", "best.strength").distinct().collect())


def _explode_lexicon_entries(words: DataFrame) -> DataFrame:
    """Explode ``word`` into one row per lexicon entry that would match it: the word itself and its stems."""
    word = F.col("word")
    stems = (
        F.when(
            F.length(word) > size, F.concat(word.substr(1, size), F.lit(STEM_MARKER))
        )
        for size in _STEM_LENGTHS
    )
    return words.withColumn("entry", F.explode(F.array(word, *stems))).filter(
        F.col("entry").isNotNull()
    )

"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two classes, which are separated by a
linear naive Bayes classifier over hashed character n-grams. The predicted language is the one whose codeword is
nearest to the classifiers' margins, so a few misclassified bits are tolerated. Decoding is loss-weighted: a bit's
weight for a language reflects its accuracy on that language's training texts (Escalera, Pujol and
Radeva, "On the decoding process in ternary error-correcting output codes", 2010).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import (
    is_held_out,
    materialize_lookup_table,
    read_corpus_table,
    sanitize_text,
    with_struct_fields,
)
from lodgemart.llm.tasks import make_arrow_udf, prepare_workers
from lodgemart.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_CHUNK_CHARS = 1 << 15
_SPACE = ord(" ")
# Additive smoothing: the pseudocount per n-gram for a language with an average amount of training text.
_SMOOTHING = 0.1
# Margins are divided by half the gap between classes. This floor keeps them bounded when a bit cannot separate them.
_MIN_HALF_GAP = 0.05
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out quarter of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """ECOC code matrix, classifier weights and decoding weights. Model size is independent of corpus size."""

    languages: list[str]
    # Shape (languages, bits): the codewords as 1 and -1, and each bit's decoding weight.
    code: np.ndarray
    reliability: np.ndarray
    # Shape (n-gram buckets, bits). A text's margins are the mean of the rows for its n-grams.
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        *,
        rows_per_language: int = 10_000,
        doc_id: str = "doc_id",
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageModel:
        """Train on the full text of a sample of up to roughly ``rows_per_language`` rows per language.

        The id is used only for sampling. Rows with a null language or no letters are ignored. With no training
        languages, the model always predicts ``und``; with only one, it predicts that language.
        """
        spark = labelled_docs.sparkSession
        sample = _sample_per_language(
            labelled_docs, rows_per_language, doc_id, text, lang
        )
        counts = materialize(_count_ngrams(sample), "ngram_counts")
        totals = dict(sorted(counts.groupBy("lang").sum("count").collect()))
        code = build_output_code(len(totals))
        if len(totals) < 2:
            return cls(
                list(totals), code, code, np.zeros((_NUM_BUCKETS, 0), np.float32)
            )

        weights = _log_odds(counts, totals, code)
        broadcast_weights = spark.sparkContext.broadcast(weights)

        def compute_batch_margins(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_margins(doc, broadcast_weights.value)
                    for doc in texts.to_pylist()
                ],
                pa.list_(pa.float64()),
            )

        exploded_margins = F.posexplode("margins").alias("bit", "margin")
        scored = sample.withColumn(
            "margins",
            make_arrow_udf(spark, compute_batch_margins, "array<double>")(
                F.col("text")
            ),
        )
        margins = materialize(
            scored.select(
                _language_index(list(totals)).alias("language"), exploded_margins
            ),
            "margins",
        )
        midpoint, half_gap, accuracy = _calibrate(margins, code)
        reliability = accuracy / accuracy.sum(axis=1, keepdims=True)
        return cls(
            list(totals),
            code,
            reliability,
            ((weights - midpoint) / half_gap).astype(np.float32),
        )

    def identify(
        self, docs: DataFrame, *, min_score: float = 0.1, text: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``ambiguous``, replacing any existing columns with those names.

        The score is 0 if the two nearest codewords tie, and approaches 1 as the gap between them grows. Scores below
        ``min_score`` are flagged ambiguous, and ties go to the language that sorts first. Text that is null or has
        no letters is ``und``, with score 0, and is flagged ambiguous. Text is never truncated. Each row is scored
        independently, without a shuffle, so duplicate rows are preserved and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            languages, scores = zip(
                *map(broadcast_model.value.predict, texts.to_pylist())
            )
            is_ambiguous = np.array(scores) < min_score
            return pa.StructArray.from_arrays(
                [languages, scores, is_ambiguous], ["lang_pred", "score", "ambiguous"]
            )

        return with_struct_fields(
            docs,
            make_arrow_udf(docs.sparkSession, predict_batch, _PREDICTION_SCHEMA)(
                sanitize_text(text)
            ),
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        *,
        min_score: float = 0.1,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows unambiguously in one of ``languages`` (default: all trained), leaving columns unchanged."""
        wrapped = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
        is_target_language = F.col("lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        return (
            self.identify(wrapped, min_score=min_score)
            .filter(is_target_language & ~F.col("ambiguous"))
            .select("row.*")
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        margins = _compute_margins(text, self.weights)
        return (
            (UNDETERMINED, 0.0)
            if margins is None or not self.languages
            else self.decode(margins)
        )

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the language with the lowest weighted exponential loss, and its relative gap to the second best."""
        losses = (self.reliability * np.exp(-self.code * margins.clip(-2, 2))).sum(
            axis=1
        )
        best_loss, second_best_loss = np.sort(np.append(losses, np.inf))[:2]
        return self.languages[losses.argmin()], float(1 - best_loss / second_best_loss)


def build_output_code(n_languages: int) -> np.ndarray:
    """Build one codeword per language: an exhaustive code for up to five, else the best of 100 random dense codes."""
    if n_languages <= 5:
        splits = [
            split
            for split in product((1, -1), repeat=n_languages)
            if split[:1] == (1,) and -1 in split
        ]
        return np.array(splits, int).reshape(len(splits), n_languages).T
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    rng = np.random.default_rng(0)

    def max_codeword_similarity(code: np.ndarray) -> int:
        return (code @ code.T)[np.triu_indices(n_languages, 1)].max()

    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=max_codeword_similarity,
    )


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.full(len(characters), _SPACE, np.uint32)
    is_letter = np.strings.isalpha(characters)
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams, including the spaces between words, one chunk at a time."""
    padded = f"{text} "
    overlap = np.array([_SPACE], np.uint32)
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = np.frombuffer(
            padded[start : start + _CHUNK_CHARS].encode("utf-32-le"), "<u4"
        )
        characters = np.concatenate([overlap, _build_letter_table().take(chunk)])
        is_letter = characters != _SPACE
        characters = characters[is_letter | np.append(True, is_letter[:-1])]
        if n_new_chars := len(characters) - len(overlap):
            hashes, buckets = np.zeros_like(characters), []
            for next_chars in (
                characters[shift:] for shift in range(_MAX_NGRAM_LENGTH)
            ):
                hashes = (hashes[: len(next_chars)] + next_chars) * np.uint32(
                    0x9E3779B1
                )
                buckets.append(hashes[-n_new_chars:] >> (32 - _BUCKET_BITS))
            yield np.concatenate(buckets, dtype=np.intp)
        overlap = characters[1 - _MAX_NGRAM_LENGTH :]


def _compute_margins(text: str, weights: np.ndarray) -> np.ndarray | None:
    weight_sum = np.zeros(weights.shape[1])
    n_ngrams = 0
    for buckets in _ngram_buckets(text):
        weight_sum += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        n_ngrams += len(buckets)
    return weight_sum / n_ngrams if n_ngrams else None


def _language_index(languages: list[str]) -> Column:
    return (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")


def _sample_per_language(
    labelled_docs: DataFrame, rows_per_language: int, doc_id: str, text: str, lang: str
) -> DataFrame:
    hash_fraction = F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 40)) / (1 << 40)
    rows = labelled_docs.filter(F.col(lang).isNotNull())
    rows = rows.select(
        F.col(lang).cast("string").alias("lang"),
        sanitize_text(text).alias("text"),
        hash_fraction.alias("luck"),
    )
    with_counts = rows.join(
        materialize_lookup_table(rows.groupBy("lang").count(), "languages"), "lang"
    )
    return materialize(
        with_counts.filter(F.col("luck") * F.col("count") < rows_per_language).select(
            "lang", "text"
        ),
        "sample",
    )


def _count_ngrams(sample: DataFrame) -> DataFrame:
    """Return the n-gram ``count`` per ``lang`` and ``bucket``, pre-aggregating each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for language, language_rows in groupby(rows, itemgetter("lang")):
            counts = np.zeros(_NUM_BUCKETS, np.int64)
            for row in language_rows:
                for buckets in _ngram_buckets(row["text"]):
                    np.add.at(counts, buckets, 1)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    prepare_workers(sample.sparkSession)
    partial_counts = sample.sortWithinPartitions("lang").mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


def _log_odds(
    counts: DataFrame, totals: dict[str, int], code: np.ndarray
) -> np.ndarray:
    """Return each bucket's log frequency ratio between each bit's two classes, weighting languages equally."""
    language_idx = _language_index(list(totals))
    scale = 1 << 48
    # Sum frequencies as fixed-point integers so that the model does not depend on row order.
    frequency = (
        F.col("count")
        / F.get(F.lit(list(map(float, totals.values()))), language_idx)
        * scale
    ).cast("long")
    rows = counts.select(
        "bucket", language_idx.alias("language"), frequency.alias("frequency")
    )
    classes = [
        np.flatnonzero(bit == sign).tolist() for sign in (1, -1) for bit in code.T
    ]
    means = [
        F.sum(F.col("language").isin(members).cast("long") * F.col("frequency"))
        / len(members)
        for members in classes
    ]
    table = rows.groupBy("bucket").agg(F.array(*means).alias("means")).toArrow()

    frequencies = np.full(
        (_NUM_BUCKETS, len(classes)), _SMOOTHING * len(totals) / sum(totals.values())
    )
    frequencies[table["bucket"]] += (
        pc.list_flatten(table["means"]).to_numpy().reshape(-1, len(classes)) / scale
    )
    log_positive, log_negative = np.hsplit(np.log(frequencies), 2)
    return (log_positive - log_negative).astype(np.float32)


def _calibrate(
    margins: DataFrame, code: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bit's midpoint, half gap and per-language accuracy.

    The gap lies between the closest languages of the bit's two classes, and its midpoint is the decision threshold.
    """

    def mean_per_language_and_bit(value: Column) -> np.ndarray:
        means = margins.groupBy("language", "bit").agg(
            F.avg(value.cast("decimal(12, 6)")).cast("double")
        )
        return np.array([mean for _, _, mean in sorted(means.collect())]).reshape(
            code.shape
        )

    mean_margins = mean_per_language_and_bit(F.col("margin"))
    min_positive = np.where(code > 0, mean_margins, np.inf).min(0)
    max_negative = np.where(code < 0, mean_margins, -np.inf).max(0)
    midpoint = (min_positive + max_negative) / 2
    half_gap = np.maximum((min_positive - max_negative) / 2, _MIN_HALF_GAP)
    positive_rate = mean_per_language_and_bit(
        F.col("margin") > F.get(F.lit(midpoint.tolist()), F.col("bit"))
    )
    return (
        midpoint,
        half_gap,
        np.where(code > 0, positive_rate, 1 - positive_rate).clip(0.01),
    )

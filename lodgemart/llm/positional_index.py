"""A positional inverted index with exact phrase and proximity search, using only built-in DataFrame functions.

A posting records a term's position in a document. Subtracting the term's offset within a phrase gives a candidate
start position, and a match is a start shared by all of the phrase's terms. The search intersects posting lists
starting with the rarest term, so common words are only looked up in the few documents that match the two rarest
terms. Postings are never collected into per-term lists: the intersections are joins on document and position,
so frequent words and shared passages cannot cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.llm.corpus import ascii_lower, materialize_lookup_table
from lodgemart.sources.scratch import materialize, resolve_output_folder

# One or more ASCII letters, digits or non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel term for an extra posting after a document's last word, which records the document's id and length.
_END_MARKER = ""

_CANDIDATE_KEYS = ["row", "phrase_id", "start"]


def extract_terms(text: Column) -> Column:
    """Split text into index terms, lowercasing ASCII letters only. Null text yields an empty array."""
    return F.transform(_extract_words(text), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of (``term``, ``row``, ``position``) postings. ``row`` is a unique surrogate key for each input row.

    Load a stored index with ``PositionalIndex(spark.read.parquet(path))``.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        *,
        path: str | None = None,
        vocabulary: DataFrame | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> PositionalIndex:
        """Index full texts in one pass, writing to a new folder at ``path`` or, by default, to scratch space.

        If ``vocabulary`` is given, only postings for the values in its ``term`` column are stored. Any phrase made
        of those terms can still be searched, since positions count every word.
        """
        words = F.array_append(_extract_words(F.col(text)), _END_MARKER)
        numbered_docs = docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            words.alias("words"),
        )
        postings = numbered_docs.select(
            "row", "doc_id", F.posexplode("words").alias("position", "word")
        ).select(
            ascii_lower(F.col("word")).alias("term"),
            "row",
            "position",
            F.when(F.col("word") == _END_MARKER, F.col("doc_id")).alias("doc_id"),
        )
        if vocabulary is not None:
            allowed_terms = (
                vocabulary.select("term")
                .union(docs.sparkSession.range(1).select(F.lit(_END_MARKER)))
                .distinct()
            )
            postings = postings.join(
                materialize_lookup_table(allowed_terms, "vocabulary"), "term", "semi"
            )
        output_path = resolve_output_folder(docs.sparkSession, path, "postings")
        postings.write.parquet(output_path)
        return cls(docs.sparkSession.read.schema(postings.schema).parquet(output_path))

    def documents(self) -> DataFrame:
        """Return ``row``, ``doc_id`` and ``n_words`` for each indexed document."""
        end_markers = self.postings.filter(F.col("term") == _END_MARKER)
        return end_markers.select(
            "row", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches for ``phrases``, each given as a unique ``phrase_id`` and an array of ``terms``.

        A match contains all the terms in order, with at most ``slop`` other words between them in total. Returns
        ``row``, ``phrase_id``, and the positions ``start`` and ``end`` of the first and last word, for the shortest
        match at each start position. A phrase with no terms never matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = self._by_rarity(phrases)
        shift = F.explode(F.sequence(F.lit(0), F.lit(slop))).alias("shift")
        # A term's distance from the start is its offset in the phrase plus the number of words inserted before it.
        term_offsets = terms.select("*", shift).filter(
            (F.col("offset") > 0) | (F.col("shift") == 0)
        )
        term_offsets = term_offsets.withColumn(
            "distance", F.col("offset") + F.col("shift")
        )

        rarest = materialize_lookup_table(
            term_offsets.filter(F.col("rarity") == 1), "rarest_terms"
        )
        starts = self.postings.join(rarest, "term").withColumn(
            "start", F.col("position") - F.col("distance")
        )
        candidates = starts.filter(F.col("start") >= 0).select(_CANDIDATE_KEYS)

        second_rarest = materialize_lookup_table(
            term_offsets.filter(F.col("rarity") == F.least("length", F.lit(2))),
            "second_terms",
        )
        partial_matches = _intersect_postings(
            candidates, second_rarest, self.postings.join(second_rarest, "term", "semi")
        )
        candidates = materialize(
            partial_matches.select(_CANDIDATE_KEYS).distinct(), "candidates"
        )

        candidate_rows = materialize_lookup_table(
            candidates.select("row").distinct(), "candidate_rows"
        )
        term_matches = _intersect_postings(
            candidates,
            materialize_lookup_table(term_offsets, "all_terms"),
            self.postings.join(candidate_rows, "row", "semi"),
        )
        return _filter_ordered_matches(term_matches)

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = phrases.select(
            "phrase_id", F.size("terms").alias("length"), exploded_terms
        )
        query_terms = materialize_lookup_table(terms.select("term").distinct(), "terms")
        frequencies = materialize_lookup_table(
            self.postings.groupBy("term").count().join(query_terms, "term"),
            "frequencies",
        )
        rarity_rank = F.row_number().over(
            Window.partitionBy("phrase_id").orderBy(
                F.asc_nulls_first("count"), "offset"
            )
        )
        return materialize(
            terms.join(frequencies, "term", "left")
            .withColumn("rarity", rarity_rank)
            .drop("count"),
            "rarity",
        )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(_WORD_PATTERN), 0
    )


def _intersect_postings(
    candidates: DataFrame, term_offsets: DataFrame, postings: DataFrame
) -> DataFrame:
    """Expand each candidate to its expected term positions and keep those with a matching posting."""
    expected = candidates.join(term_offsets, "phrase_id").withColumn(
        "position", F.col("start") + F.col("distance")
    )
    return expected.join(postings, ["row", "position", "term"], "semi")


def _filter_ordered_matches(term_matches: DataFrame) -> DataFrame:
    """Greedily match each term at its earliest position after the previous one, and keep only complete matches."""

    def advance_match(last_match: Column, term_match: Column) -> Column:
        is_next = (term_match["offset"] == last_match["offset"] + 1) & (
            term_match["shift"] >= last_match["shift"]
        )
        return F.when(is_next, term_match).otherwise(last_match)

    sorted_matches = F.sort_array(F.collect_list(F.struct("offset", "shift")))
    initial_state = F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("shift"))
    candidates = term_matches.groupBy(*_CANDIDATE_KEYS, "length").agg(
        sorted_matches.alias("places")
    )
    with_last_match = candidates.withColumn(
        "last", F.aggregate("places", initial_state, advance_match)
    )
    end = F.col("start") + F.col("last.offset") + F.col("last.shift")
    return with_last_match.filter(F.col("last.offset") == F.col("length") - 1).select(
        *_CANDIDATE_KEYS, end.alias("end")
    )

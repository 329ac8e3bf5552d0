"""Detect and remove training documents that contain benchmark passages.

Each sliding window of words (n-gram) in a benchmark item is run as a phrase query against a positional index of
the corpus. The implementation uses only DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import (
    materialize_lookup_table,
    read_corpus_table,
    row_key,
    unique_column_name,
)
from lodgemart.llm.positional_index import PositionalIndex, extract_terms
from lodgemart.sources.scratch import materialize

WINDOW_WORDS = 10

# Brute-force DuckDB equivalent of ``benchmark_contamination``, used as an independent reference in tests.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT 'item', NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT kind, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, doc_id, item, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded JOIN widths ON kind = 'document' OR width = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item, unnest(range(d.first, d.first + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE kind = 'document'
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, 10-gram overlap with the benchmark, and count and digest of matched items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each row of ``docs_df``.

    ``benchmark_df`` must have ``item_id`` and ``text``. Each item is split into n-grams of ``window`` words, or
    used whole if it is shorter. ``n_hit`` counts the words covered by any n-gram match, allowing up to ``slop``
    inserted words per match. ``items`` lists the ids of the matched items as sorted strings.

    Null and empty texts have no words, so they never match. Texts are indexed without truncation. Each row is
    evaluated on its own text, even when ids are null or duplicated. Duplicate items count once, and an item with
    a null id contributes to ``n_hit`` but not to ``items``. An empty benchmark flags no documents. Other columns
    in either table are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    windows_df = _build_benchmark_windows(benchmark_df, window)
    phrase_ids_df = (
        windows_df.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    phrases_df = materialize(phrase_ids_df, "phrases")
    phrase_items_df = materialize_lookup_table(
        windows_df.join(phrases_df, "terms").select("phrase_id", "item").distinct(),
        "phrase_items",
    )

    vocabulary_df = phrases_df.select(F.explode("terms").alias("term"))
    index = PositionalIndex.build(
        docs_df, vocabulary=vocabulary_df, doc_id=doc_id, text=text
    )
    matches_df = materialize(index.search(phrases_df, slop), "matches")

    positions_df = matches_df.select(
        "row", F.explode(F.sequence("start", "end"))
    ).distinct()
    hit_counts_df = positions_df.groupBy("row").agg(F.count("*").alias("n_hit"))
    items_df = (
        matches_df.join(phrase_items_df, "phrase_id")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return (
        index.documents()
        .join(hit_counts_df.join(items_df, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    join_key = unique_column_name(docs_df, "row_key")
    keyed_df = docs_df.withColumn(join_key, row_key(doc_id, text))
    results_df = find_contamination(
        keyed_df, benchmark_df, window=window, slop=slop, doc_id=join_key, text=text
    )
    contaminated_df = materialize_lookup_table(
        results_df.filter("contaminated")
        .select(F.col("doc_id").alias(join_key))
        .distinct(),
        "leaks",
    )
    return keyed_df.join(contaminated_df, join_key, "anti").drop(join_key)


def _build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item"),
        extract_terms(F.col("text")).alias("words"),
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))
    )
    window_starts_df = items_df.filter(F.size("words") > 0).withColumn(
        "first", F.explode(start_positions)
    )
    return window_starts_df.select(
        "item", F.slice("words", F.col("first"), window).alias("terms")
    )

"""Streaming review jobs: deduplication, rolling demand counts, and review-to-listing matching.

Each job produces the same final tables regardless of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.ingest.cleaning import get_valid_reviews, is_loadable
from lodgemart.sources import store
from lodgemart.sources.scratch import (
    materialize,
    materialize_with_metric,
    resolve_output_folder,
)
from lodgemart.streaming.runner import (
    Pace,
    get_or_create_snapshot,
    run_stream_to_tables,
    read_table_stream,
)
from lodgemart.streaming.upserts import BucketedTable
from lodgemart.warehouse.star import StarSchema

UNIQUE_REVIEWS = "unique_reviews"
REVIEW_MATCHES = "review_matches"


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("neighbourhood", "window_start", "window_end").agg(
        F.sum("reviews").alias("reviews")
    )


ROLLING_DEMAND = BucketedTable("rolling_demand", "window_start")


def flag_new_reviews(reviews: DataFrame) -> DataFrame:
    """Return a stream of ``listing_id``, ``review_date`` and ``is_new`` (true only in a review's first micro-batch).

    ``dropDuplicates`` would shuffle every duplicate of a review to one task, whereas an aggregation combines
    them before the shuffle. A review is new if it has appeared in only one batch, identified by its timestamp.
    """
    timestamped_reviews = get_valid_reviews(reviews).withColumn(
        "batch_time", F.current_timestamp()
    )
    return timestamped_reviews.groupBy("listing_id", "review_date").agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


def stream_review_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each review to a table once, dropping duplicates even if they are late or formatted differently."""

    def append_new_reviews(
        batch_df: DataFrame, _: store.TableStore
    ) -> list[store.TableChange]:
        return [store.append(UNIQUE_REVIEWS, batch_df.filter("is_new").drop("is_new"))]

    flagged_reviews = flag_new_reviews(
        read_table_stream(spark, data_dir, "raw_reviews", pace)
    )
    return run_stream_to_tables(
        flagged_reviews, append_new_reviews, output_dir, pace
    ).read(UNIQUE_REVIEWS)


def stream_rolling_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    weeks: int = 4,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count distinct reviews per neighbourhood over sliding windows of ``weeks`` weeks, starting every Monday.

    A listing's neighbourhood comes from its latest snapshot as of the job's first start.
    """
    job_dir = resolve_output_folder(spark, output_dir, "rolling_demand")
    latest_snapshots = StarSchema.open(spark, data_dir).newest_snapshots(
        "listing_id", "neighbourhood"
    )
    neighbourhood_lookup = get_or_create_snapshot(
        job_dir, "listing_places", latest_snapshots.dropna()
    )

    def upsert_window_counts(
        batch_df: DataFrame, tables: store.TableStore
    ) -> list[store.TableChange]:
        week_start = F.trunc("review_date", "week").alias("monday")
        window_start = F.date_sub("monday", F.col("weeks_back") * 7)
        window_counts = (
            neighbourhood_lookup.join(
                materialize(batch_df.filter("is_new"), "new_reviews"), "listing_id"
            )
            .groupBy("neighbourhood", week_start)
            .agg(F.count("*").alias("reviews"))
            .withColumn("weeks_back", F.explode(F.lit(list(range(weeks)))))
            .withColumns(
                {
                    "window_start": window_start,
                    "window_end": F.date_add(window_start, 7 * weeks),
                }
            )
        )
        return [ROLLING_DEMAND.upsert(tables, window_counts, _sum_window_counts)]

    flagged_reviews = flag_new_reviews(
        read_table_stream(spark, data_dir, "raw_reviews", pace)
    )
    return ROLLING_DEMAND.read(
        run_stream_to_tables(flagged_reviews, upsert_window_counts, job_dir, pace)
    )


def stream_review_listing_match(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_wait_days: int = 35,
    pace: Pace = Pace(),
) -> DataFrame:
    """Match streamed reviews to the first load containing their listing, at most ``max_wait_days`` later.

    Returns review counts per load and listing. Rows with a null ``matched_load_date`` are still unmatched.
    """
    reviews = read_table_stream(spark, data_dir, "raw_reviews", pace).filter(
        F.col("listing_id").isNotNull()
    )
    listings = read_table_stream(spark, data_dir, "raw_listings", pace).filter(
        is_loadable()
    )
    events = reviews.selectExpr(
        "load_date", "listing_id", "1 AS review_rows", "false AS listed"
    ).unionByName(
        listings.selectExpr(
            "load_date", "id AS listing_id", "0 AS review_rows", "true AS listed"
        )
    )
    tables = run_stream_to_tables(
        events, partial(_match_reviews, max_wait_days=max_wait_days), output_dir, pace
    )
    return (
        tables.read(REVIEW_MATCHES)
        .filter(F.col("review_rows") > 0)
        .select(
            "load_date",
            "listing_id",
            "review_rows",
            "matched_load_date",
            F.datediff("matched_load_date", "load_date").alias("wait_days"),
        )
    )


def _match_reviews(
    events: DataFrame, tables: store.TableStore, max_wait_days: int
) -> list[store.TableChange]:
    """Merge the events into one row per load and listing, and recompute matches for the affected loads.

    The affected loads are the events' own and those up to ``max_wait_days`` earlier. Recomputing them also
    requires the loads up to ``max_wait_days`` after the events; no other partitions are read or written.
    """

    def aggregate_events(df: DataFrame) -> DataFrame:
        return df.groupBy("load_date", "listing_id").agg(
            F.sum("review_rows").alias("review_rows"),
            F.bool_or("listed").alias("listed"),
        )

    aggregated_df, load_dates = materialize_with_metric(
        aggregate_events(events), "events", F.collect_set("load_date")
    )
    offsets = [timedelta(days) for days in range(max_wait_days + 1)]
    affected_dates = {
        load_date - offset for load_date in load_dates for offset in offsets
    }
    if REVIEW_MATCHES in tables:
        dates_to_read = affected_dates | {
            load_date + offset for load_date in load_dates for offset in offsets
        }
        aggregated_df = aggregate_events(
            tables.read(REVIEW_MATCHES, dates_to_read)
            .select(aggregated_df.columns)
            .unionByName(aggregated_df)
        )

    match_window = (
        Window.partitionBy("listing_id")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(0, max_wait_days)
    )
    matched_df = aggregated_df.withColumn(
        "matched_load_date",
        F.min(F.when(F.col("listed"), F.col("load_date"))).over(match_window),
    )
    updated_df = matched_df.filter(F.col("load_date").isin(sorted(affected_dates)))
    return [
        store.replace_partitions(
            REVIEW_MATCHES, updated_df, "load_date", affected_dates
        )
    ]

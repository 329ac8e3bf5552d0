"""Streaming monitors that check listing rows for data quality violations and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import (
    SEGMENT_COLUMNS,
    compare_with_market,
    market_totals,
)
from lodgemart.config import FAIR_BAND_PCT, QualityRules
from lodgemart.ingest.cleaning import loadable_listings
from lodgemart.operators.joins import computed_once
from lodgemart.quality.rejects import QUARANTINED_LISTINGS
from lodgemart.quality.rules import (
    any_of,
    missing_value_conditions,
    range_violation_conditions,
    with_rejection_reasons,
)
from lodgemart.sources import store
from lodgemart.sources.scratch import materialize_with_metric, resolve_output_folder
from lodgemart.streaming.runner import (
    Pace,
    get_or_create_snapshot,
    run_stream_to_tables,
    read_table_stream,
)
from lodgemart.streaming.upserts import BucketedTable
from lodgemart.warehouse.star import StarSchema

PRICE_ALERTS = "price_alerts"
SEEN_IDS = "seen_ids"

_COUNTERS = ("total_rows", "incomplete", "out_of_range", "quarantined", "repeated_ids")


def _sum_counters(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_date").agg(
        *[F.sum(name).alias(name) for name in _COUNTERS]
    )


QUALITY_COUNTERS = BucketedTable("quality_counters", "load_date", buckets=1)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: QualityRules = QualityRules(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Quarantine invalid listing rows as they arrive and maintain running quality counters per load.

    Seen IDs are persisted per load, so a duplicate is counted no matter how late it arrives.
    """
    key_columns = ["load_date", "id"]

    def process_batch(
        batch_df: DataFrame, tables: store.TableStore
    ) -> list[store.TableChange]:
        is_incomplete = any_of(missing_value_conditions().values())
        is_out_of_range = any_of(range_violation_conditions(rules).values())
        counts = batch_df.groupBy(*key_columns).agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.count_if(is_out_of_range).alias("out_of_range"),
            F.count_if(is_incomplete | is_out_of_range).alias("quarantined"),
        )
        counts, load_dates = materialize_with_metric(
            counts, "counts", F.collect_set("load_date")
        )
        seen_ids = (
            tables.read(SEEN_IDS, load_dates)
            if SEEN_IDS in tables
            else counts.select(*key_columns).limit(0)
        )
        counts = counts.join(
            seen_ids.withColumn("seen", F.lit(True)), key_columns, "left"
        )
        is_new_id = F.col("id").isNotNull() & F.col("seen").isNull()
        duplicate_count = F.when(
            F.col("id").isNotNull(), F.col("total_rows") - is_new_id.cast("int")
        ).otherwise(0)
        return [
            store.append(
                QUARANTINED_LISTINGS,
                with_rejection_reasons(batch_df, rules).filter(F.col("reasons") != ""),
            ),
            store.append(
                SEEN_IDS, counts.filter(is_new_id).select(*key_columns), "load_date"
            ),
            QUALITY_COUNTERS.upsert(
                tables,
                counts.withColumn("repeated_ids", duplicate_count),
                _sum_counters,
            ),
        ]

    raw_listings = read_table_stream(spark, data_dir, "raw_listings", pace)
    return QUALITY_COUNTERS.read(
        run_stream_to_tables(raw_listings, process_batch, output_dir, pace)
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    band_pct: float = FAIR_BAND_PCT,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append an alert for each incoming listing row priced at least ``band_pct`` percent from its market average.

    Market averages are snapshotted from the warehouse when the job first starts.
    """
    job_dir = resolve_output_folder(spark, output_dir, "price_alerts")
    has_price = F.col("price") > 0
    priced_snapshots = (
        StarSchema.open(spark, data_dir)
        .latest_snapshots(*SEGMENT_COLUMNS, "price")
        .filter(has_price)
    )
    markets = get_or_create_snapshot(
        job_dir, "market_totals", market_totals(priced_snapshots)
    )

    listings = loadable_listings(
        read_table_stream(spark, data_dir, "raw_listings", pace)
    )
    priced_listings = computed_once(listings, "price").filter(has_price)
    alerts = (
        compare_with_market(priced_listings, markets, band_pct)
        .filter(F.col("recommendation") != "fair")
        .select(
            "row_id",
            F.col("listing_id").alias("id"),
            "load_date",
            "price",
            "market_average",
            "price_difference_pct",
            "recommendation",
        )
    )
    return run_stream_to_tables(
        alerts,
        lambda batch_df, _: [store.append(PRICE_ALERTS, batch_df)],
        job_dir,
        pace,
    ).read(PRICE_ALERTS)

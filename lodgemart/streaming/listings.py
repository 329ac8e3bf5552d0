"""Streaming jobs that ingest listing CSV files and maintain each listing's latest state and version history.

Each job produces the same final tables regardless of arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.ingest.cleaning import clean_listing_rows, is_loadable, loadable_listings
from lodgemart.ingest.staging import LISTINGS, cast_staged_columns, unpack_exports
from lodgemart.operators.versioning import build_version_history
from lodgemart.schemas import FILE_ORDER
from lodgemart.sources import store
from lodgemart.sources.csv_exports import with_source_metadata, parse_export
from lodgemart.sources.scratch import (
    materialize,
    materialize_with_metric,
    resolve_output_folder,
)
from lodgemart.streaming.runner import Pace, run_stream_to_tables, read_table_stream
from lodgemart.streaming.upserts import DEFAULT_NUM_BUCKETS, BucketedTable
from lodgemart.warehouse.dimensions import LISTING_SCD_CONFIG

CURRENT_LISTINGS = "current_listings"
INGESTED_LISTINGS = "ingested_listings"
LISTING_OBSERVATIONS = "listing_observations"
LISTING_VERSIONS = "listing_versions"

_STATE_COLUMNS = (
    *FILE_ORDER,
    "host_id",
    "name",
    "neighbourhood",
    "room_type",
    "price",
    "availability_365",
)


def _get_latest_states(rows: DataFrame) -> DataFrame:
    latest_states = rows.groupBy("listing_id").agg(
        F.max(F.struct(*_STATE_COLUMNS)).alias("newest"),
        F.min("first_load_date").alias("first_load_date"),
    )
    return latest_states.select("listing_id", "newest.*", "first_load_date")


def ingest_listing_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None,
    tiers: PriceTiers = PriceTiers(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream CSV files from ``<landing_dir>/load_date=<day>/file_id=<n>/`` and append their records to a table.

    Each file is parsed with its own header. Records are cast, cleaned and tagged with their source file.
    """

    def append_records(
        lines: DataFrame, _: store.TableStore
    ) -> list[store.TableChange]:
        records = cast_staged_columns(
            LISTINGS, parse_export(lines, list(LISTINGS.columns)).records
        ).drop("row_id")
        return [
            store.append(
                INGESTED_LISTINGS, clean_listing_rows(records, tiers), "load_date"
            )
        ]

    lines = pace.reader(spark, "value string, load_date date, file_id bigint").text(
        landing_dir, lineSep="\n"
    )
    return run_stream_to_tables(
        with_source_metadata(lines), append_records, output_dir, pace
    ).read(INGESTED_LISTINGS)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tiers: PriceTiers = PriceTiers(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Unpack new archived listing files into a landing folder and ingest each record exactly once.

    Returns the counts of ingested and warehouse-loadable records per file and price tier.
    """
    folder = resolve_output_folder(spark, output_dir, "export_ingest")
    landing_dir = unpack_exports(spark, data_dir, LISTINGS, f"{folder}/landing")
    records = ingest_listing_files(spark, landing_dir, folder, tiers, pace)
    return records.groupBy("file_id", "price_tier", "load_date").agg(
        F.count("*").alias("records"), F.count_if(is_loadable()).alias("loadable")
    )


def stream_current_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each listing's latest record and first load date as staged rows arrive.

    Records are ordered by load date and file order, so a late-arriving row never overwrites a newer one. The table is
    hash-partitioned by id into ``buckets`` buckets, and each micro-batch reads and rewrites only the affected ones.
    """
    listings = loadable_listings(
        read_table_stream(spark, data_dir, "raw_listings", pace)
    )
    states = listings.select(
        "listing_id", *_STATE_COLUMNS, F.col("load_date").alias("first_load_date")
    )
    table = BucketedTable(CURRENT_LISTINGS, "listing_id", buckets)

    def upsert(batch: DataFrame, tables: store.TableStore) -> list[store.TableChange]:
        return [table.upsert(tables, batch, _get_latest_states)]

    return table.read(run_stream_to_tables(states, upsert, output_dir, pace))


def stream_listing_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the SCD Type 2 listing dimension from staged rows, correcting history for late-arriving data."""
    listings = loadable_listings(
        read_table_stream(spark, data_dir, "raw_listings", pace)
    )
    observations = listings.select(
        "listing_id", *FILE_ORDER, *LISTING_SCD_CONFIG.attributes
    )
    table = BucketedTable(LISTING_VERSIONS, "listing_id", buckets)
    tables = run_stream_to_tables(
        observations, partial(_rebuild_version_histories, table), output_dir, pace
    )
    return table.read(tables).select(
        "listing_id",
        "version_no",
        "name",
        "latitude",
        "longitude",
        "license",
        "effective_from",
        "effective_to",
        "is_current",
    )


def _rebuild_version_histories(
    table: BucketedTable, batch: DataFrame, tables: store.TableStore
) -> list[store.TableChange]:
    """Rebuild the version histories of the batch's listings and rewrite the affected buckets.

    A late-arriving row can turn a later, previously unchanged row into a new version, so all rows are logged.
    History before the batch's earliest load date is unaffected, so existing versions substitute for the log up to
    that date. When rows arrive in order, only the log partition for their own load date is read.
    """
    batch_stats = F.struct(F.min("load_date"), table.touched_buckets())
    new_observations, (min_load_date, buckets) = materialize_with_metric(
        batch, "observations", batch_stats
    )
    log_append = store.append(LISTING_OBSERVATIONS, new_observations, "load_date")
    if table.name not in tables:
        return [
            log_append,
            table.replace(
                build_version_history(new_observations, LISTING_SCD_CONFIG, FILE_ORDER),
                buckets,
            ),
        ]

    existing_versions = table.read(tables, buckets)
    is_before_batch = F.col("load_date") < F.lit(min_load_date)
    affected_ids = materialize(
        new_observations.select("listing_id").distinct(), "touched"
    )
    logged_observations = tables.read(LISTING_OBSERVATIONS).filter(~is_before_batch)
    existing_observations = (
        existing_versions.filter(is_before_batch)
        .select(new_observations.columns)
        .unionByName(logged_observations)
    )
    observations = existing_observations.join(
        affected_ids, "listing_id", "left_semi"
    ).unionByName(new_observations)
    rebuilt_versions = build_version_history(
        observations, LISTING_SCD_CONFIG, FILE_ORDER
    )
    return [
        log_append,
        table.replace(
            rebuilt_versions.unionByName(
                existing_versions.join(affected_ids, "listing_id", "left_anti")
            ),
            buckets,
        ),
    ]

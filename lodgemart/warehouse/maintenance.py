"""Warehouse maintenance jobs: merging new reviews, deduplicating review facts and rolling back a load.

Like the load jobs, they update the warehouse in ``output_dir``, initializing it from ``data_dir`` if it is new.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.ingest.cleaning import get_valid_reviews
from lodgemart.schemas import STAR_TABLES
from lodgemart.sources import store
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.warehouse.dimensions import extend_calendar
from lodgemart.warehouse.facts import build_date_lookup
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import (
    REVIEW_FACTS,
    SNAPSHOT_FACTS,
    Warehouse,
    replace_versions,
)

_REVIEW_KEYS = ["listing_id", "review_date"]
_VERSIONED_ENTITIES = ("host", "listing", "neighbourhood")


def merge_new_reviews(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert the staged reviews that are not yet in the warehouse, and return them.

    Every export resends old reviews, so the regular load appends duplicates. This job keeps one review per
    listing and day, with the listing's current version and the earliest load date; ``copies`` counts its
    staged occurrences. The merge is idempotent.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    warehouse.reserve_keys_of(REVIEW_FACTS)
    star = StarSchema.of(warehouse)
    table_store = warehouse.store
    staged_reviews = (
        get_valid_reviews(read_table(spark, data_dir, "raw_reviews"))
        .groupBy(*_REVIEW_KEYS)
        .agg(F.min("load_date").alias("load_date"), F.count("*").alias("copies"))
    )
    missing_reviews = staged_reviews.join(
        star.reviews(), _REVIEW_KEYS, "left_anti"
    ).join(star.current_listing_keys(), "listing_id")
    new_reviews = materialize(
        missing_reviews.select(*_REVIEW_KEYS, "listing_sk", "load_date", "copies"),
        "new_reviews",
    )

    min_date, max_date = new_reviews.agg(
        F.min("review_date"), F.max("review_date")
    ).first()
    date_ranges = [(min_date, max_date)] if min_date else []
    max_key = warehouse.highest_key("dim_date")
    date_change = store.replace(
        "dim_date", extend_calendar(star["dim_date"], max_key, date_ranges)
    )
    date_write = warehouse.write_with_new_keys(date_change, max_key)
    facts = new_reviews.join(
        build_date_lookup(table_store.rows_of(date_write), "review_date", "date_sk"),
        "review_date",
    )
    review_write = table_store.write(
        store.append(
            REVIEW_FACTS, facts.select(*STAR_TABLES[REVIEW_FACTS]), "load_date"
        )
    )
    table_store.publish(date_write, review_write)
    return new_reviews


def compact_review_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the review fact deduplicated by listing and day; return each row with its removed duplicate count.

    Keeps the row from the earliest load, breaking ties by the oldest listing version. Rows with a dangling
    foreign key are dropped.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    star = StarSchema.of(warehouse)
    per_version = (
        star[REVIEW_FACTS]
        .groupBy("listing_sk", "date_sk")
        .agg(F.min("load_date").alias("load_date"), F.count("*").alias("copies"))
    )
    deduplicated = materialize(
        star.identify_reviews(per_version)
        .groupBy(*_REVIEW_KEYS)
        .agg(
            F.min(F.struct("load_date", "listing_sk", "date_sk")).alias("kept"),
            F.sum("copies").alias("copies"),
        )
        .select(*_REVIEW_KEYS, "kept.*", (F.col("copies") - 1).alias("copies_removed")),
        "compacted_reviews",
    )
    # Range partitioning limits each task to a few output partitions and splits a large load across many tasks.
    facts = deduplicated.select(*STAR_TABLES[REVIEW_FACTS]).repartitionByRange(
        "load_date", "listing_sk"
    )
    warehouse.store.commit(store.replace(REVIEW_FACTS, facts, "load_date"))
    return deduplicated.select(
        *_REVIEW_KEYS, "listing_sk", "load_date", "copies_removed"
    )


def roll_back(warehouse: Warehouse, cutoff_date: date) -> None:
    """Restore the warehouse to its state at the start of ``cutoff_date``, in a single commit.

    Dimensions are rewritten. Fact tables owned by the warehouse drop their partitions from that date on, without
    rewriting any rows. Linked tables are copied in, so that the result does not depend on their external source.
    """
    table_store, changes = warehouse.store, []
    for name in _VERSIONED_ENTITIES:
        restored = _get_versions_as_of(
            warehouse.table(f"dim_{name}"), cutoff_date
        ).drop("reopened")
        changes.append(replace_versions(f"dim_{name}", restored))
    for name in filter(table_store.is_linked, ("dim_date", "dim_room_type")):
        changes.append(store.replace(name, warehouse.table(name)))
    for name in (SNAPSHOT_FACTS, REVIEW_FACTS):
        retained_facts = warehouse.table(name).filter(F.col("load_date") < cutoff_date)
        if table_store.is_linked(name):
            changes.append(store.replace(name, retained_facts, "load_date"))
        else:
            partitions_to_drop = [
                load_date
                for load_date in table_store.partitions(name)
                if date.fromisoformat(load_date) >= cutoff_date
            ]
            changes.append(
                store.replace_partitions(
                    name, retained_facts.limit(0), "load_date", partitions_to_drop
                )
            )
    warehouse.publish_rollback(table_store.write_all(*changes), cutoff_date)


def rollback_last_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Roll back the latest load: drop its facts and versions, and reopen the versions that it closed.

    Returns every remaining host, listing and neighbourhood version, whether it was reopened, and how many
    remaining snapshots reference it.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    latest_load_date = (
        warehouse.table(SNAPSHOT_FACTS).agg(F.max("load_date")).first()[0]
    )
    remaining_versions = [
        _get_versions_as_of(warehouse.table(f"dim_{name}"), latest_load_date).select(
            F.lit(name).alias("dimension"),
            F.col(f"{name}_sk").alias("sk"),
            "effective_from",
            "effective_to",
            "is_current",
            "reopened",
        )
        for name in _VERSIONED_ENTITIES
    ]
    if latest_load_date is not None:
        roll_back(warehouse, latest_load_date)

    foreign_keys = warehouse.table(SNAPSHOT_FACTS).select(
        [F.col(f"{name}_sk").alias(name) for name in _VERSIONED_ENTITIES]
    )
    reference_counts = (
        foreign_keys.unpivot([], list(_VERSIONED_ENTITIES), "dimension", "sk")
        .groupBy("dimension", "sk")
        .count()
    )
    return (
        reduce(DataFrame.unionByName, remaining_versions)
        .join(reference_counts, ["dimension", "sk"], "left")
        .withColumn("snapshot_rows", coalesce_zero("count"))
        .drop("count")
    )


def _get_versions_as_of(dimension: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return the versions as of the start of ``as_of_date`` (unchanged if None), with a ``reopened`` flag."""
    cutoff = F.lit(as_of_date).cast("timestamp_ntz")
    reopened = F.col("reopened")
    return (
        dimension.filter(F.coalesce(F.col("effective_from") < cutoff, F.lit(True)))
        .withColumn(
            "reopened", F.coalesce(F.col("effective_to") >= cutoff, F.lit(False))
        )
        .withColumns(
            {
                "effective_to": F.when(~reopened, F.col("effective_to")),
                "is_current": F.col("is_current") | reopened,
            }
        )
    )

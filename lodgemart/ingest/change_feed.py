"""Change data capture (CDC) feed derived from full-snapshot exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import concat_matching_labels
from lodgemart.ingest.cleaning import clean_listing_rows, is_loadable
from lodgemart.operators.load_order import load_sequence, compute_load_transitions
from lodgemart.operators.selection import last_per_group
from lodgemart.sources.tables import read_table

TRACKED_COLUMNS = (
    "host_id",
    "name",
    "neighbourhood",
    "room_type",
    "price",
    "availability_365",
)


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or changed in each staged load, with the changed fields.

    Listings are deduplicated within each load, keeping the last row. Values are compared after cleaning,
    so differences in surrounding whitespace or price formatting are ignored.
    """
    staged = read_table(spark, data_dir, "raw_listings")
    cleaned = clean_listing_rows(staged.filter(is_loadable())).withColumn(
        "price", F.col("price_clean")
    )
    deduplicated = last_per_group(cleaned, ["load_date", "id"], ["row_id"])
    transitions = compute_load_transitions(
        deduplicated.select("load_date", "id", *TRACKED_COLUMNS),
        "id",
        load_sequence(staged),
    )

    before, after = F.col("before"), F.col("after")
    changed_fields = concat_matching_labels(
        {name: ~before[name].eqNullSafe(after[name]) for name in TRACKED_COLUMNS}
    )
    return transitions.filter(~before.eqNullSafe(after)).select(
        "load_date",
        "id",
        "previous_load_date",
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        F.when(before.isNotNull() & after.isNotNull(), changed_fields).alias(
            "changed_fields"
        ),
    )

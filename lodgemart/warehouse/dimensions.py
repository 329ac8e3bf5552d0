"""Merge a batch into the five dimensions.

Each merge takes the existing dimension and its maximum surrogate key. Lookup dimensions are returned in full.
The two SCD Type 2 dimensions take two steps: assign each batch row (at most ``max_rows``) to a version,
then merge those assignments into the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import calendar_fields
from lodgemart.functions.text import trimmed
from lodgemart.operators.joins import join_null_safe
from lodgemart.operators.versioning import (
    ScdConfig,
    current_versions,
    assign_versions,
    validity_columns,
)
from lodgemart.sources.scratch import Saver

HOST_SCD_CONFIG = ScdConfig(keys=("host_id",), exact=("host_name",))
LISTING_SCD_CONFIG = ScdConfig(
    keys=("listing_id",),
    exact=("name", "license"),
    approximate=("latitude", "longitude"),
)
NEIGHBOURHOOD_KEYS = ("neighbourhood", "neighbourhood_group")


def extend_calendar(
    existing_df: DataFrame, max_key: int, date_ranges: Sequence[tuple[date, date]]
) -> DataFrame:
    """Add the missing dates in ``date_ranges`` to the date dimension. Parseable dates span under 600 years."""
    if not date_ranges:
        return existing_df
    min_date = min(start for start, _ in date_ranges)
    max_date = max(end for _, end in date_ranges)
    offsets = sorted(
        {((start - min_date).days, (end - min_date).days) for start, end in date_ranges}
    )
    offset_ranges = F.from_json(
        F.lit(str([list(bounds) for bounds in offsets])), "array<array<int>>"
    )
    new_dates = (
        existing_df.sparkSession.range((max_date - min_date).days + 1, numPartitions=1)
        .filter(
            F.exists(
                offset_ranges, lambda bounds: F.col("id").between(bounds[0], bounds[1])
            )
        )
        .select(
            (F.col("id") + (max_key + 1)).alias("date_sk"),
            F.date_add(F.lit(min_date), F.col("id").cast("int")).alias("full_date"),
        )
        .join(existing_df, "full_date", "left_anti")
    )
    return existing_df.unionByName(
        new_dates.withColumns(calendar_fields(F.col("full_date")))
    )


def add_room_types(
    existing_df: DataFrame, max_key: int, listings: DataFrame
) -> DataFrame:
    """Add the room types that are not yet in the dimension."""
    incoming_df = listings.groupBy("room_type").agg(
        (F.min("arrival") + max_key).alias("room_type_sk")
    )
    return existing_df.unionByName(
        incoming_df.join(existing_df, "room_type", "left_anti")
    )


def add_neighbourhoods(
    existing_df: DataFrame, max_key: int, listings: DataFrame
) -> DataFrame:
    """Add the (neighbourhood, group) pairs that have no current version, using a null-safe comparison."""
    incoming_df = listings.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        (F.min("arrival") + max_key).alias("neighbourhood_sk"),
        F.min("load_date").alias("load_date"),
    )
    new_neighbourhoods = (
        join_null_safe(
            incoming_df,
            existing_df.filter("is_current"),
            NEIGHBOURHOOD_KEYS,
            "left_anti",
        )
        .withColumn("closed_on", F.lit(None).cast("date"))
        .withColumns(validity_columns())
    )
    return existing_df.unionByName(new_neighbourhoods.select(*existing_df.columns))


def assign_host_versions(
    existing_df: DataFrame,
    max_key: int,
    listings: DataFrame,
    max_rows: int,
    save: Saver,
) -> DataFrame:
    """Assign host versions, tracking changes to the host name.

    A host appears on each of its listings, so names are deduplicated within a load and applied in order of
    first appearance. This also reduces a host with very many listings to a few rows.
    """
    host_names = listings.groupBy("load_date", "host_id", "host_name").agg(
        F.min("arrival").alias("arrival")
    )
    current_df = current_versions(existing_df, "host_id", "host_sk").withColumn(
        "host_name", trimmed(F.col("host_name"))
    )
    return _assign_dimension_versions(
        current_df.withColumnRenamed("host_sk", "own_key"),
        max_key,
        host_names,
        max_rows,
        HOST_SCD_CONFIG,
        save,
    )


def assign_listing_versions(
    existing_df: DataFrame,
    max_key: int,
    listings: DataFrame,
    max_rows: int,
    save: Saver,
) -> DataFrame:
    """Assign listing versions by name, license and coordinates. Every row applies, so A, B, A yields three versions."""
    current_df = current_versions(
        existing_df, "listing_id", "listing_sk"
    ).withColumnRenamed("listing_sk", "own_key")
    return _assign_dimension_versions(
        current_df, max_key, listings, max_rows, LISTING_SCD_CONFIG, save
    )


def version_key() -> Column:
    """Return the surrogate key of the version that a row is assigned to."""
    return F.col("opened_by.own_key")


def is_stored_version() -> Column:
    """Return whether an assignment row is a version that was current before the batch, rather than an incoming row."""
    return F.col("load_date").isNull()


def merge_versions(
    existing_df: DataFrame, assignments: DataFrame, surrogate_key: str
) -> DataFrame:
    """Return the dimension with new versions inserted and superseded versions closed."""
    validity = validity_columns()
    versions = assignments.filter("opens").withColumn(surrogate_key, version_key())
    closed_versions = versions.filter(
        is_stored_version() & F.col("closed_on").isNotNull()
    ).select(surrogate_key, "closed_on")
    updated_df = existing_df.join(closed_versions, surrogate_key, "left").withColumns(
        {
            "effective_to": F.coalesce(validity["effective_to"], "effective_to"),
            "is_current": F.col("is_current") & validity["is_current"],
        }
    )
    new_versions = versions.filter(~is_stored_version()).withColumns(validity)
    return updated_df.select(existing_df.columns).unionByName(
        new_versions.select(existing_df.columns)
    )


def _assign_dimension_versions(
    current_df: DataFrame,
    max_key: int,
    source_df: DataFrame,
    max_rows: int,
    scd_config: ScdConfig,
    save: Saver,
) -> DataFrame:
    # Ordering by existing or candidate surrogate key sorts the stored version before the incoming rows.
    existing_df = current_df.select(*scd_config.keys, *scd_config.attributes, "own_key")
    incoming_df = source_df.withColumn("own_key", F.col("arrival") + max_key).drop(
        "arrival"
    )
    return assign_versions(
        incoming_df.unionByName(existing_df, allowMissingColumns=True),
        scd_config,
        ["own_key"],
        save,
        max_rows + 1,
    )

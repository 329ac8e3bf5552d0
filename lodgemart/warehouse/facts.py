"""Build fact rows from a batch whose dimensions have been merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.parsing import MIN_DATE, MAX_DATE
from lodgemart.operators.joins import join_null_safe, join_skewed
from lodgemart.operators.spreading import salted_join
from lodgemart.schemas import STAR_TABLES
from lodgemart.warehouse.dimensions import (
    NEIGHBOURHOOD_KEYS,
    is_stored_version,
    version_key,
)

SNAPSHOT_COLUMNS = (
    *STAR_TABLES["fact_listing_snapshots"],
    "estimated_revenue_365",
    "occupancy_rate",
    "price_tier",
)


def build_date_lookup(
    dim_date: DataFrame, date_column: str, key_column: str
) -> DataFrame:
    """Build a lookup from ``date_column`` to ``key_column`` using the date dimension.

    It is limited to the parseable date range, about 213,000 days, so it is small enough to broadcast.
    """
    parseable_dates = dim_date.filter(F.col("full_date").between(MIN_DATE, MAX_DATE))
    return F.broadcast(
        _build_surrogate_key_lookup(parseable_dates, ["full_date"], "date_sk").toDF(
            date_column, key_column
        )
    )


def snapshot_rows(
    listing_assignments: DataFrame,
    host_assignments: DataFrame,
    dim_neighbourhood: DataFrame,
    dim_room_type: DataFrame,
    dim_date: DataFrame,
    max_rows: int | None = None,
) -> DataFrame:
    """Build one snapshot per listing version and load from its last row, with all surrogate keys resolved.

    ``max_rows`` is the number of staged listing rows, if known.
    """
    # A struct join key makes the host name comparison null-safe.
    host_join_key = F.struct("load_date", "host_id", "host_name").alias("host")
    host_lookup = host_assignments.filter(~is_stored_version()).select(
        host_join_key, version_key().alias("host_sk")
    )
    snapshots = _get_last_rows_per_load(listing_assignments)
    required_columns = [
        name
        for name in snapshots.columns
        if name in (*SNAPSHOT_COLUMNS, *NEIGHBOURHOOD_KEYS, "room_type", "last_review")
    ]
    snapshots = salted_join(
        snapshots.select(host_join_key, *required_columns),
        host_lookup,
        "host",
        at_most=max_rows,
    )
    snapshots = join_null_safe(
        snapshots,
        _build_surrogate_key_lookup(
            dim_neighbourhood.filter("is_current"),
            NEIGHBOURHOOD_KEYS,
            "neighbourhood_sk",
        ),
        NEIGHBOURHOOD_KEYS,
    )
    return (
        join_skewed(
            snapshots,
            _build_surrogate_key_lookup(dim_room_type, ["room_type"], "room_type_sk"),
            ["room_type"],
        )
        .join(
            build_date_lookup(dim_date, "last_review", "last_review_date_sk"),
            "last_review",
            "left",
        )
        .select(*SNAPSHOT_COLUMNS)
    )


def drop_replaced_snapshots(
    existing_df: DataFrame, listing_assignments: DataFrame
) -> DataFrame:
    """Drop the existing snapshots that the batch replaces, matching on listing version and load date."""
    grain = ["listing_sk", "load_date"]
    # Force a sort-merge join: Spark underestimates this projection of a wide table and would broadcast millions of keys.
    return existing_df.join(
        _get_last_rows_per_load(listing_assignments).select(grain).hint("merge"),
        grain,
        "left_anti",
    )


def review_rows(
    reviews: DataFrame,
    listing_assignments: DataFrame,
    dim_date: DataFrame,
    max_rows: int | None = None,
) -> DataFrame:
    """Build one fact per review of a known listing, referencing the version current at the end of its load.

    Versions opened and closed in the same load are filtered out first, so each review joins to at most one
    version per load in the batch, however often its listing changed. Output partitions have a bounded
    size, which also bounds the sort needed to write them by load date. ``max_rows`` is the number of
    staged reviews, if known.
    """
    known_from = F.col("known_from")
    closed_on = F.col("closed_on")
    load_date = F.col("load_date")
    versions = (
        listing_assignments.filter("opens")
        .select(
            "listing_id",
            version_key().alias("listing_sk"),
            load_date.alias("known_from"),
            "closed_on",
        )
        .filter(F.coalesce(known_from < closed_on, F.lit(True)))
    )
    return (
        salted_join(reviews, versions, "listing_id", at_most=max_rows)
        .filter(
            F.coalesce(known_from <= load_date, F.lit(True))
            & F.coalesce(load_date < closed_on, F.lit(True))
        )
        .join(build_date_lookup(dim_date, "review_date", "date_sk"), "review_date")
        .select(*STAR_TABLES["fact_reviews"])
    )


def _get_last_rows_per_load(listing_assignments: DataFrame) -> DataFrame:
    return listing_assignments.filter(
        ~is_stored_version() & F.col("last_of_load")
    ).withColumn("listing_sk", version_key())


def _build_surrogate_key_lookup(
    dimension: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return one surrogate key per natural key, so that duplicate dimension rows cannot fan out the facts."""
    return dimension.groupBy(*natural_key).agg(
        F.max(surrogate_key).alias(surrogate_key)
    )

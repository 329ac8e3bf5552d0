"""Batches of cleaned rows from one or more loads, which the loader applies together in load order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.parsing import date_value
from lodgemart.ingest.cleaning import get_valid_reviews, is_loadable, loadable_listings
from lodgemart.operators.fingerprints import row_hash
from lodgemart.operators.numbering import number_rows
from lodgemart.schemas import FILE_ORDER, TABLES
from lodgemart.warehouse.dimensions import LISTING_SCD_CONFIG


class Fingerprint(NamedTuple):
    """Row counts and a checksum used to detect changes to a load, independent of storage order."""

    listings: int = 0
    reviews: int = 0
    first_row_id: int | None = None
    content: int = 0

    def may_restate(self, previous: Fingerprint) -> bool:
        """Return whether this could be a full restatement of the previous delivery rather than a partial one."""
        has_same_start = previous.first_row_id in (None, self.first_row_id)
        return (
            has_same_start
            and self.listings >= previous.listings
            and self.reviews >= previous.reviews
        )


@dataclass(frozen=True)
class StagedLoad:
    """Metadata for one staged load, computed before its rows are cleaned."""

    day: date
    fingerprint: Fingerprint = Fingerprint()
    calendar_span: tuple[date, date] | None = None
    """The earliest and latest dates referenced by the load's rows, if any."""


@dataclass(frozen=True)
class Batch:
    """Staged rows prepared for loading into the warehouse."""

    loads: Sequence[StagedLoad]
    listings: DataFrame
    """The loadable listing rows, cleaned and materialized, with ``arrival`` numbered from 1 in load and file order.

    A new dimension row's surrogate key is the maximum existing key plus the ``arrival`` of its source row.
    Keys therefore increase over time and are deterministic across task retries.
    """
    reviews: DataFrame | None
    """The reviews with a listing ID and a valid date; ``None`` if the batch has listings only."""

    @classmethod
    def of(
        cls,
        listings: DataFrame,
        reviews: DataFrame | None = None,
        tiers: PriceTiers = PriceTiers(),
        loads: Sequence[StagedLoad] | None = None,
    ) -> Batch:
        """Build a batch from ``raw_listings`` and ``raw_reviews`` rows for the given loads (all by default)."""
        loads = summarize_staged_loads(listings, reviews) if loads is None else loads
        loadable_df = listings.filter(in_loads(loads) & is_loadable())
        clean_listings = partial(loadable_listings, tiers=tiers)
        numbered_df = number_rows(
            loadable_df, FILE_ORDER, "arrival", project=clean_listings
        ).drop("row_id")
        return cls(
            loads,
            numbered_df,
            (
                None
                if reviews is None
                else get_valid_reviews(reviews.filter(in_loads(loads)))
            ),
        )

    @property
    def load_dates(self) -> list[date]:
        return [load.day for load in self.loads]

    @property
    def staged_listings(self) -> int:
        """The number of staged listing rows, loadable or not."""
        return sum(load.fingerprint.listings for load in self.loads)

    @property
    def staged_reviews(self) -> int:
        """The number of staged review rows, loadable or not."""
        return sum(load.fingerprint.reviews for load in self.loads)

    @property
    def calendar_spans(self) -> list[tuple[date, date]]:
        """The range each load needs in the date dimension: its referenced dates, or its load date if it has none."""
        return [load.calendar_span or (load.day, load.day) for load in self.loads]

    def for_versions_only(self) -> Batch:
        """Return the batch with its listings pruned to the columns needed for SCD versioning."""
        scd_columns = [
            *LISTING_SCD_CONFIG.keys,
            *LISTING_SCD_CONFIG.attributes,
            "load_date",
            "arrival",
        ]
        return replace(self, listings=self.listings.select(scd_columns))


def summarize_staged_loads(
    listings: DataFrame, reviews: DataFrame | None = None
) -> list[StagedLoad]:
    """Summarize the staged loads in one pass, sorted by date. Each distinct date string is parsed once per load."""
    listing_hash = row_hash(TABLES["raw_listings"]).alias("content")
    hashed_df = listings.select(
        "load_date", "row_id", F.col("last_review").alias("date"), listing_hash
    )
    if reviews is not None:
        review_hash = row_hash(TABLES["raw_reviews"]).alias("content")
        hashed_df = hashed_df.unionByName(
            reviews.select("load_date", "date", review_hash), allowMissingColumns=True
        )
    fingerprint_aggs = F.min("row_id").alias("row_id"), F.sum("content").alias(
        "content"
    )
    summary = (
        hashed_df.groupBy("load_date", "date")
        .agg(
            F.count("row_id").alias("listings"),
            F.count_if(F.col("row_id").isNull()).alias("reviews"),
            *fingerprint_aggs,
        )
        .withColumn("day", date_value(F.col("date")))
        .groupBy("load_date")
        .agg(
            F.sum("listings"),
            F.sum("reviews"),
            *fingerprint_aggs,
            F.min("day"),
            F.max("day"),
        )
    )
    return [
        StagedLoad(
            load_date,
            Fingerprint(*row_stats, int(checksum)),
            min_date and (min_date, max_date),
        )
        for load_date, *row_stats, checksum, min_date, max_date in sorted(
            summary.collect()
        )
    ]


def fingerprints(loads: Sequence[StagedLoad]) -> dict[date, Fingerprint]:
    """Return the loads' fingerprints keyed by load date."""
    return {load.day: load.fingerprint for load in loads}


def in_loads(loads: Sequence[StagedLoad]) -> Column:
    """Return a predicate matching the staged rows of the given loads."""
    return F.col("load_date").isin([load.day for load in loads])

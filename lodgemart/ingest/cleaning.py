"""Cleaning of staged rows. Every step is a projection or a filter, so no shuffle is needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.measures import derived_measures
from lodgemart.functions.parsing import cents_price, date_value, price_value
from lodgemart.functions.text import UNKNOWN_ROOM_TYPE, trimmed
from lodgemart.operators.joins import computed_once
from lodgemart.schemas import LISTING_EXPORT_SCHEMA
from lodgemart.sources.tables import read_table

TEXT_COLUMNS = (
    "name",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "room_type",
    "license",
)


def is_loadable() -> Column:
    """Check whether a listing row has the non-null ``id`` and ``host_id`` required by the warehouse."""
    return F.col("id").isNotNull() & F.col("host_id").isNotNull()


def clean_listing_rows(
    listings: DataFrame, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Trim text columns and add ``price_clean``, revenue, occupancy and price tier, keeping every row.

    Export columns missing from the input are added as nulls.
    """
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LISTING_EXPORT_SCHEMA.items()
        if name not in listings.columns
    }
    trimmed_columns = {name: trimmed(F.col(name)) for name in TEXT_COLUMNS}
    return (
        (listings.withColumns(missing_columns) if missing_columns else listings)
        .withColumns({**trimmed_columns, "price_clean": price_value(F.col("price"))})
        .withColumns(derived_measures(F.col("price_clean"), tiers))
    )


def clean_review_rows(reviews: DataFrame) -> DataFrame:
    """Add ``review_date``, keeping every row."""
    return reviews.withColumn("review_date", date_value(F.col("date")))


def loadable_listings(
    listings: DataFrame, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Clean the loadable listings and conform them to the warehouse schema.

    Renames ``id`` to ``listing_id``, rounds the price to the cent, parses ``last_review`` as a date, and
    defaults a missing room type to ``Unknown``.
    """
    return (
        clean_listing_rows(listings.filter(is_loadable()), tiers)
        .withColumnRenamed("id", "listing_id")
        .withColumns(
            {
                "room_type": F.coalesce("room_type", F.lit(UNKNOWN_ROOM_TYPE)),
                "price": cents_price(F.col("price")),
                "last_review": date_value(F.col("last_review")),
            }
        )
        .drop("price_clean")
    )


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return ``load_date``, ``listing_id`` and ``review_date`` for reviews with a listing id and a valid date."""
    cleaned = clean_review_rows(reviews.filter(F.col("listing_id").isNotNull()))
    return (
        computed_once(cleaned, "review_date")
        .select("load_date", "listing_id", "review_date")
        .dropna()
    )


def clean_listings(
    spark: SparkSession, data_dir: str, *, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Return all staged listings with standardised text, a numeric price, revenue, occupancy and price tier."""
    return clean_listing_rows(
        read_table(spark, data_dir, "raw_listings"), tiers
    ).select(
        "row_id",
        "load_date",
        "id",
        "name",
        "host_id",
        "host_name",
        "neighbourhood_group",
        "neighbourhood",
        "room_type",
        "license",
        "availability_365",
        "price_clean",
        "estimated_revenue_365",
        "occupancy_rate",
        "price_tier",
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged reviews with the raw date string and the parsed date (null if invalid)."""
    reviews = clean_review_rows(read_table(spark, data_dir, "raw_reviews"))
    return reviews.select("load_date", "listing_id", "date", "review_date")

"""Quarantine rows that fail quality checks and reviews dropped during a load, with their rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import QualityRules
from lodgemart.ingest.cleaning import clean_review_rows, is_loadable
from lodgemart.operators.spreading import salted_join
from lodgemart.quality.rules import with_rejection_reasons
from lodgemart.sources import store
from lodgemart.sources.scratch import resolve_output_folder
from lodgemart.sources.tables import read_staged, read_table
from lodgemart.warehouse.star import StarSchema

QUARANTINED_LISTINGS = "quarantined_listings"
PASSING_LISTINGS = "passing_listings"
QUARANTINED_REVIEWS = "quarantined_reviews"


def quarantine_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Split the staged listings into quarantined and passing tables, and return the quarantined rows.

    Rows with missing or out-of-range values are quarantined with all their columns and rejection reasons.
    """
    validated = with_rejection_reasons(
        read_table(spark, data_dir, "raw_listings"), rules
    )
    is_valid = F.col("reasons") == ""
    table_store = store.TableStore(
        spark, resolve_output_folder(spark, output_dir, "quarantine")
    )
    table_store.commit(
        store.replace(QUARANTINED_LISTINGS, validated.filter(~is_valid)),
        store.replace(PASSING_LISTINGS, validated.filter(is_valid).drop("reasons")),
    )
    return table_store.read(QUARANTINED_LISTINGS).select(
        "row_id", "load_date", "id", "price", "reasons"
    )


def rejected_reviews(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every staged review that the load drops, with the first matching rejection reason.

    For reviews rejected only because of a late-arriving listing, ``retry_load_date`` is that listing's first load date.
    """
    listings, reviews = read_staged(spark, data_dir)
    stored_ids = (
        StarSchema.open(spark, data_dir)["dim_listing"]
        .filter("is_current")
        .select("listing_id")
    )
    known_listings = _listing_presence(listings.filter(is_loadable()), stored_ids)

    is_known = F.coalesce(
        F.col("is_stored") | (F.col("first_delivery") <= F.col("load_date")),
        F.lit(False),
    )
    has_valid_date = F.col("review_date").isNotNull()
    reason = (
        F.when(F.col("listing_id").isNull(), "missing_listing_id")
        .when(~is_known, "unknown_listing")
        .when(F.col("date").isNull(), "missing_date")
        .otherwise("bad_date")
    )
    rejected = (
        salted_join(clean_review_rows(reviews), known_listings, "listing_id", "left")
        .filter(~(is_known & has_valid_date))
        .select(
            "load_date",
            "listing_id",
            "date",
            reason.alias("reason"),
            F.when(has_valid_date, F.col("first_delivery")).alias("retry_load_date"),
        )
    )
    table_store = store.TableStore(
        spark, resolve_output_folder(spark, output_dir, "quarantine")
    )
    table_store.commit(store.replace(QUARANTINED_REVIEWS, rejected))
    return table_store.read(QUARANTINED_REVIEWS)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing ids that appear in a load's reviews but not in its listings.

    ``known_from`` shows where else the id appears: ``warehouse``, ``earlier_load``, ``later_load`` or ``nowhere``.
    """
    listings, reviews = read_staged(spark, data_dir)
    stored_ids = StarSchema.open(spark, data_dir)["dim_listing"].select("listing_id")
    known_listings = _listing_presence(
        listings.filter(F.col("id").isNotNull()), stored_ids
    )
    known_from = (
        F.when(F.col("is_stored"), "warehouse")
        .when(F.col("first_delivery") < F.col("load_date"), "earlier_load")
        .when(F.col("first_delivery") > F.col("load_date"), "later_load")
        .otherwise("nowhere")
    )
    return (
        reviews.filter(F.col("listing_id").isNotNull())
        .groupBy("load_date", "listing_id")
        .agg(F.count("*").alias("review_rows"))
        .join(known_listings, "listing_id", "left")
        .filter(
            ~F.coalesce(
                F.array_contains("deliveries", F.col("load_date")), F.lit(False)
            )
        )
        .select(
            "load_date", "listing_id", "review_rows", known_from.alias("known_from")
        )
    )


def _listing_presence(staged_listings: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Return each listing's ``is_stored`` flag, staged load dates (``deliveries``) and earliest staged load date."""
    return (
        staged_listings.select(F.col("id").alias("listing_id"), "load_date")
        .unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("listing_id")
        .agg(
            F.bool_or(F.col("load_date").isNull()).alias("is_stored"),
            F.collect_set("load_date").alias("deliveries"),
            F.min("load_date").alias("first_delivery"),
        )
    )

"""Listing-level reports: current state, change history and market presence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.geo import distance_m
from lodgemart.functions.measures import derived_measures
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.ordered_groups import order_groups, previous
from lodgemart.operators.selection import distinct_days
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS


def current_listing_view(
    spark: SparkSession, data_dir: str, *, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Denormalize the star schema to one row per listing in the latest load, including derived measures."""
    star = StarSchema.open(spark, data_dir)
    listing_cols = ["listing_id", "load_date", "name", "license", "host_id"]
    detail_cols = [
        "neighbourhood_group",
        "neighbourhood",
        "room_type",
        "last_review",
        "price",
    ]
    measures = derived_measures(F.col("price"), tiers)
    return (
        star.latest_snapshots(*listing_cols, *detail_cols, "availability_365")
        .transform(join_skewed, star.current_host_names(), ["host_id"], "left")
        .withColumns(measures)
        .select(*listing_cols, "host_name", *detail_cols, *measures)
    )


def listing_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive listing versions: changed fields, distance moved and the previous version's age."""
    version_struct = F.struct(
        "listing_sk", "name", "license", "latitude", "longitude", "effective_from"
    )
    versions = order_groups(
        StarSchema.open(spark, data_dir)["dim_listing"], ["listing_id"], ["listing_sk"]
    )
    old_version = F.col("old")
    return (
        versions.with_windows(old=previous(version_struct))
        .rows()
        .filter(old_version.isNotNull())
        .select(
            "listing_sk",
            "listing_id",
            old_version["listing_sk"].alias("previous_sk"),
            (~F.col("name").eqNullSafe(old_version["name"])).alias("name_changed"),
            (~F.col("license").eqNullSafe(old_version["license"])).alias(
                "license_changed"
            ),
            distance_m(
                ("old.latitude", "old.longitude"), ("latitude", "longitude")
            ).alias("moved_m"),
            F.datediff("effective_from", old_version["effective_from"]).alias(
                "previous_days"
            ),
        )
    )


def listing_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's streaks of consecutive loads (gaps and islands) and the load that ended each, if any."""
    star = StarSchema.open(spark, data_dir)
    listing_window = Window.partitionBy("listing_id").orderBy("load_date")
    is_consecutive = F.coalesce(
        F.lag("load_date").over(listing_window) == F.col("previous_load_date"),
        F.lit(False),
    )
    return (
        _get_listing_loads(star)
        .join(star.loads(), "load_date")
        .withColumn("starts_spell", ~is_consecutive)
        .withColumn(
            "spell_no", F.count_if("starts_spell").over(listing_window).cast("int")
        )
        .groupBy("listing_id", "spell_no")
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            F.count("*").cast("int").alias("loads"),
            F.max_by("next_load_date", "load_date").alias("ended_on"),
        )
    )


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retained listing counts and retention rates per load, with cohorts defined by first load date.

    A listing that returns after a gap is counted again, and a cohort with no remaining listings has retention 0.
    The first load's cohort also includes all older listings.
    """
    star = StarSchema.open(spark, data_dir)
    listing_count = F.col("listings")
    load_dates = star.loads().agg(F.collect_list("load_date")).scalar()
    # The collected map is bounded: each cohort has at most one entry per load.
    return (
        _get_listing_loads(star)
        .withColumn("cohort", F.min("load_date").over(Window.partitionBy("listing_id")))
        .groupBy("cohort", "load_date")
        .count()
        .groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("load_date", "count"))).alias(
                "present"
            )
        )
        .withColumn("loads", load_dates)
        .withColumn("load_date", F.explode("loads"))
        .filter(F.col("load_date") >= F.col("cohort"))
        .withColumn(
            "listings", F.coalesce(F.col("present")[F.col("load_date")], F.lit(0))
        )
        .select(
            "cohort",
            "load_date",
            listing_count,
            (listing_count / F.col("present")[F.col("cohort")]).alias("retention"),
        )
    )


def listing_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host change between a listing's snapshots, with the price before and after.

    Snapshots with a null host are skipped, so each host is compared with the last non-null one.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("load_date")
    return (
        StarSchema.open(spark, data_dir)
        .listing_snapshots("listing_id", "load_date", "host_id", "price")
        .filter(F.col("host_id").isNotNull())
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(listing_window)
                for name in ("load_date", "host_id", "price")
            }
        )
        .filter(F.col("host_id") != F.col("previous_host_id"))
    )


def _get_listing_loads(star: StarSchema) -> DataFrame:
    """Return the distinct snapshot load dates for each listing, across all its versions."""
    return distinct_days(
        star.identify_listings(star[SNAPSHOT_FACTS]), "listing_id", "load_date"
    )

"""Reconcile source-reported counts against the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.functions.measures import DAYS_PER_YEAR
from lodgemart.warehouse.star import StarSchema


def host_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts in each load for which any reported listing count differs from the actual count."""
    group_keys = ["load_date", "host_id"]
    reported_count = F.col("calculated_host_listings_count")
    reported_frequencies = (
        StarSchema.open(spark, data_dir)
        .listing_snapshots(*group_keys, "calculated_host_listings_count")
        .filter(F.col("host_id").isNotNull())
        .groupBy(*group_keys, reported_count)
        .count()
    )
    actual_counts = reported_frequencies.groupBy(*group_keys).agg(
        F.sum("count").alias("actual_listings")
    )
    return (
        reported_frequencies.join(actual_counts, group_keys)
        .groupBy(*group_keys, "actual_listings")
        .agg(
            F.sum(
                F.when(reported_count != F.col("actual_listings"), F.col("count"))
            ).alias("disagreeing"),
            F.min(reported_count).alias("min_reported"),
            F.max(reported_count).alias("max_reported"),
        )
        .filter(F.col("disagreeing") > 0)
    )


def review_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and actual review totals, last-12-month counts and last review dates per active listing.

    Only reviews dated on or before the latest load date are counted.
    """
    star = StarSchema.open(spark, data_dir)
    age_days = F.col("age")
    actual_stats = (
        star.reviews()
        .withColumn("age", F.datediff(star.latest_load_date(), "review_date"))
        .groupBy("listing_id")
        .agg(
            F.count_if(age_days >= 0).alias("total"),
            F.count_if(age_days.between(0, DAYS_PER_YEAR - 1)).alias("ltm"),
            F.max(F.when(age_days >= 0, F.col("review_date"))).alias("counted_last"),
        )
    )
    reported_stats = star.latest_snapshots(
        "listing_id", "number_of_reviews", "number_of_reviews_ltm", "last_review"
    )
    total_matches, ltm_matches, last_review_matches = (
        F.col(f"reported_{name}").eqNullSafe(F.col(f"counted_{name}"))
        for name in ("total", "ltm", "last")
    )
    return (
        reported_stats.join(actual_stats, "listing_id", "left")
        .select(
            "listing_id",
            F.col("number_of_reviews").alias("reported_total"),
            coalesce_zero("total").alias("counted_total"),
            F.col("number_of_reviews_ltm").alias("reported_ltm"),
            coalesce_zero("ltm").alias("counted_ltm"),
            F.col("last_review").alias("reported_last"),
            "counted_last",
        )
        .withColumn("agrees", total_matches & ltm_matches & last_review_matches)
    )

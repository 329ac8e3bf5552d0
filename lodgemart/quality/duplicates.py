"""Find the duplicate records that cause a uniqueness check to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.schemas import LISTING_EXPORT_SCHEMA
from lodgemart.sources.tables import read_table


def duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing ids duplicated within a load, and whether their rows conflict or are exact duplicates.

    Rows are compared on the raw values of all export columns.
    """
    variants_df = (
        read_table(spark, data_dir, "raw_listings")
        .filter(F.col("id").isNotNull())
        .groupBy("load_date", *LISTING_EXPORT_SCHEMA)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    return (
        variants_df.groupBy("load_date", "id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("first").alias("first_row_id"),
            F.max("last").alias("last_row_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (listing id, raw date) pairs duplicated within a load, with the number of other loads containing them."""
    load_count = F.count("*").over(Window.partitionBy("listing_id", "date"))
    return (
        read_table(spark, data_dir, "raw_reviews")
        .groupBy("load_date", "listing_id", "date")
        .agg(F.count("*").alias("copies"))
        .withColumn("other_loads", load_count - 1)
        .filter(F.col("copies") > 1)
    )

"""Approximate profiling of staged rows using sketches. Data is scanned once and only the sketches are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.sources.tables import read_staged

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 percent.
_HLL_BITS = 14
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and approximate distinct key counts (per load and cumulative) for each export and load.

    Listings are keyed by id. Reviews are keyed by listing id and raw date string, treating null as a value.
    """
    listings, reviews = read_staged(spark, data_dir)
    listing_id = F.col("listing_id")
    raw_date = F.col("date")
    keys = listings.select(
        F.lit("listings").alias("source"), "load_date", F.col("id").alias("key")
    ).union(
        reviews.select(
            F.lit("reviews"),
            "load_date",
            F.xxhash64(listing_id.isNull(), listing_id, raw_date.isNull(), raw_date),
        )
    )
    cumulative_window = (
        Window.partitionBy("source")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_distinct = F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(cumulative_window)
    )
    return (
        keys.groupBy("source", "load_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.hll_sketch_agg("key", _HLL_BITS).alias("sketch"),
        )
        .select(
            "source",
            "load_date",
            "total_rows",
            F.least(F.hll_sketch_estimate("sketch"), "total_rows").alias(
                "distinct_keys"
            ),
            F.least(
                cumulative_distinct, F.sum("total_rows").over(cumulative_window)
            ).alias("distinct_to_date"),
        )
    )


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find hot keys: hosts with a large share of the staged listings, and listings with a large share of the reviews.

    Every key with at least ``share`` of the rows is returned, and none with less than half of that. A
    frequent-items sketch that tracks ``t`` keys has an error below ``3.5 / t`` of the rows, so it is sized
    for an error below ``share / 4`` and its estimates are filtered at ``0.75 * share``.
    """
    listings, reviews = read_staged(spark, data_dir)
    keys = listings.select(
        F.lit("host").alias("kind"), F.col("host_id").alias("key")
    ).union(reviews.select(F.lit("listing"), "listing_id"))
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    frequent_keys = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "key_id", "estimated_rows"
    )
    return (
        keys.filter(F.col("key").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("kind", frequent_keys, "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share))
    )

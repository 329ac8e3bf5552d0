"""Compare current prices with their market segment, defined by neighbourhood name and room type.

Listings are joined to segment totals instead of using a window partitioned by segment, because the totals are
partially aggregated before the shuffle and a skewed join partition can be split, while a window partition cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import FAIR_BAND_PCT
from lodgemart.functions.measures import (
    difference_from_mean_pct,
    price_in_cents,
    recommendation,
)
from lodgemart.operators.joins import computed_once, join_null_safe, join_skewed
from lodgemart.operators.quantiles import exact_quantiles
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema

SEGMENT_COLUMNS = ("neighbourhood", "room_type")
# Minimum number of listings required to use their average as a market price.
MIN_COMPARABLES = 3


def market_totals(
    prices: DataFrame, market_keys: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute ``market_total`` and ``market_listings`` for markets with at least ``MIN_COMPARABLES`` listings."""
    totals = prices.groupBy(*market_keys).agg(
        F.sum("price").alias("market_total"), F.count("*").alias("market_listings")
    )
    return totals.filter(F.col("market_listings") >= MIN_COMPARABLES)


def compare_with_market(
    prices: DataFrame,
    totals: DataFrame,
    band_pct: float = FAIR_BAND_PCT,
    market_keys: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Add ``market_average``, ``price_difference_pct`` and ``recommendation``; drop rows with no matching market."""
    price_total = F.col("market_total")
    listing_count = F.col("market_listings")
    return (
        join_skewed(prices, totals, market_keys)
        .withColumns(
            {
                "market_average": price_total.cast("double") / listing_count,
                "price_difference_pct": difference_from_mean_pct(
                    F.col("price"), price_total, listing_count
                ),
            }
        )
        .transform(computed_once, "price_difference_pct")
        .withColumn(
            "recommendation", recommendation(F.col("price_difference_pct"), band_pct)
        )
        .drop("market_total", "market_listings")
    )


def get_current_prices(star: StarSchema) -> DataFrame:
    """Return the latest load's snapshots that have a positive price and current listing and neighbourhood versions."""
    return (
        star.latest_facts()
        .filter(F.col("price") > 0)
        .join(star.current_listing_keys(), "listing_sk")
        .join(star.current_neighbourhoods(), "neighbourhood_sk")
        .join(star["dim_room_type"], "room_type_sk")
        .select("listing_id", *SEGMENT_COLUMNS, "price")
    )


def build_price_recommendations(
    star: StarSchema, band_pct: float = FAIR_BAND_PCT
) -> DataFrame:
    """Build the pricing report with segment columns, sorted with the most overpriced listings first."""
    prices = materialize(get_current_prices(star), "priced")
    return (
        compare_with_market(prices, market_totals(prices), band_pct)
        .withColumnRenamed("price", "current_price")
        .select(
            "listing_id",
            *SEGMENT_COLUMNS,
            "current_price",
            "market_average",
            "price_difference_pct",
            "recommendation",
        )
        .orderBy(F.desc("price_difference_pct"), "listing_id")
    )


def pricing_intelligence(
    spark: SparkSession, data_dir: str, *, band_pct: float = FAIR_BAND_PCT
) -> DataFrame:
    """Label each live listing underpriced, fair or overpriced against the average of its segment.

    A price is fair if it is less than ``band_pct`` percent from that average. The most overpriced listings
    come first.
    """
    return build_price_recommendations(StarSchema.open(spark, data_dir), band_pct).drop(
        *SEGMENT_COLUMNS
    )


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, exact median and range of the pricing report's comparable prices per segment."""
    price_counts = (
        get_current_prices(StarSchema.open(spark, data_dir))
        .groupBy(*SEGMENT_COLUMNS, "price")
        .count()
    )
    segment_stats = price_counts.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("count").alias("comparable_count"),
        (F.sum(F.col("price") * F.col("count")).cast("double") / F.sum("count")).alias(
            "market_avg_price"
        ),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return (
        join_null_safe(
            segment_stats,
            exact_quantiles(
                price_counts, SEGMENT_COLUMNS, "price", {"median_price": 0.5}
            ),
            SEGMENT_COLUMNS,
        )
        .filter(F.col("comparable_count") >= MIN_COMPARABLES)
        .select(
            *SEGMENT_COLUMNS,
            "comparable_count",
            "market_avg_price",
            "median_price",
            "min_price",
            "max_price",
        )
    )


def segment_price_outliers(
    spark: SparkSession, data_dir: str, *, fence: float = 1.5
) -> DataFrame:
    """Find current listings priced more than ``fence`` interquartile ranges outside their segment's quartiles.

    Quartiles are exact and computed in cents, so rounding cannot misclassify a price exactly on the threshold.
    """
    snapshots = StarSchema.open(spark, data_dir).latest_snapshots(
        "listing_id", *SEGMENT_COLUMNS, "price"
    )
    prices = materialize(
        snapshots.filter(F.col("price") > 0).dropna(), "priced"
    ).withColumn("cents", price_in_cents())
    quartiles = exact_quantiles(
        prices.groupBy(*SEGMENT_COLUMNS, "cents").count(),
        SEGMENT_COLUMNS,
        "cents",
        {"q1": 0.25, "q3": 0.75},
    )
    cents = F.col("cents")
    q1 = F.col("q1")
    q3 = F.col("q3")
    outlier_side = F.when(cents < q1 - fence * (q3 - q1), "low").when(
        cents > q3 + fence * (q3 - q1), "high"
    )
    return (
        join_skewed(prices, quartiles, SEGMENT_COLUMNS)
        .select(
            "listing_id",
            *SEGMENT_COLUMNS,
            "price",
            (q1 / 100).alias("q1"),
            (q3 / 100).alias("q3"),
            outlier_side.alias("side"),
        )
        .filter(F.col("side").isNotNull())
    )

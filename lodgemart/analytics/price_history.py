"""Price history across loads. Each listing has one snapshot per load, which bounds per-listing window partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import (
    SEGMENT_COLUMNS,
    compare_with_market,
    market_totals,
)
from lodgemart.config import FAIR_BAND_PCT, PriceTiers
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.functions.measures import occupancy_rate, price_tier
from lodgemart.operators.load_order import compute_load_transitions
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def get_prices_with_previous(star: StarSchema) -> DataFrame:
    """Return each snapshot's price with the load date and price of the listing's previous snapshot."""
    listing_window = Window.partitionBy("listing_id").orderBy("load_date")
    return star.listing_snapshots("listing_id", "load_date", "price").withColumns(
        {
            "previous_load_date": F.lag("load_date").over(listing_window),
            "previous_price": F.lag("price").over(listing_window),
        }
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price change between successive snapshots, across versions and missed loads."""
    previous_price = F.col("previous_price")
    price_change = F.col("price") - F.col("previous_price")
    return get_prices_with_previous(StarSchema.open(spark, data_dir)).withColumns(
        {
            "price_change": price_change,
            "change_pct": F.when(
                previous_price > 0,
                price_change.cast("double") * 100 / previous_price.cast("double"),
            ),
        }
    )


def price_tier_mix(
    spark: SparkSession, data_dir: str, *, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Return each price tier's listing count, share and mean occupancy per load and room type."""
    listing_count = F.col("listings")
    return (
        StarSchema.open(spark, data_dir)
        .listing_snapshots("load_date", "room_type", "price", "availability_365")
        .groupBy(
            "load_date",
            "room_type",
            price_tier(F.col("price"), tiers).alias("price_tier"),
        )
        .agg(
            F.count("*").alias("listings"),
            F.avg(occupancy_rate()).alias("mean_occupancy"),
        )
        .withColumn(
            "share",
            listing_count
            / F.sum(listing_count).over(Window.partitionBy("load_date", "room_type")),
        )
        .select(
            "load_date",
            "room_type",
            "price_tier",
            "listings",
            "share",
            "mean_occupancy",
        )
    )


def price_tier_migration(
    spark: SparkSession, data_dir: str, *, tiers: PriceTiers = PriceTiers()
) -> DataFrame:
    """Count price tier transitions per load, using the ``absent`` tier for listings that are off the market."""
    star = StarSchema.open(spark, data_dir)
    listing_count = F.col("listings")
    listing_tiers = star.listing_snapshots("listing_id", "load_date", "price").select(
        "listing_id", "load_date", price_tier(F.col("price"), tiers).alias("tier")
    )
    return (
        compute_load_transitions(listing_tiers, "listing_id", star.loads())
        .groupBy(
            "load_date",
            F.coalesce("before.tier", F.lit("absent")).alias("from_tier"),
            F.coalesce("after.tier", F.lit("absent")).alias("to_tier"),
        )
        .agg(F.count("*").alias("listings"))
        .withColumn(
            "share",
            listing_count
            / F.sum(listing_count).over(Window.partitionBy("load_date", "from_tier")),
        )
    )


def persistent_mispricing(
    spark: SparkSession,
    data_dir: str,
    *,
    band_pct: float = FAIR_BAND_PCT,
    min_loads: int = 3,
) -> DataFrame:
    """Find listings that were consistently underpriced or overpriced for at least the last ``min_loads`` loads.

    Prices are compared with segment averages from the same load. Missing a load ends a listing's streak.
    """
    star = StarSchema.open(spark, data_dir)
    market_keys = ("load_date", *SEGMENT_COLUMNS)
    prices = materialize(
        star.listing_snapshots("listing_id", *market_keys, "price").filter(
            F.col("price") > 0
        ),
        "priced",
    )
    # A row is in the current streak if its offset equals loads_ago, meaning no later load was skipped.
    row_offset = (
        F.row_number().over(
            Window.partitionBy("listing_id", "recommendation").orderBy("loads_ago")
        )
        - 1
    )
    return (
        compare_with_market(
            prices, market_totals(prices, market_keys), band_pct, market_keys
        )
        .filter(F.col("recommendation") != "fair")
        .join(star.loads(), "load_date")
        .withColumn("rows_since", row_offset)
        .filter(F.col("rows_since") == F.col("loads_ago"))
        .groupBy("listing_id", "recommendation")
        .agg(
            F.count("*").cast("int").alias("loads"),
            F.min("load_date").alias("since_load_date"),
            F.max_by("price_difference_pct", "load_date").alias("price_difference_pct"),
        )
        .filter(F.col("loads") >= min_loads)
    )


def pricing_label_outcomes(
    spark: SparkSession, data_dir: str, *, band_pct: float = FAIR_BAND_PCT
) -> DataFrame:
    """Backtest the underpriced, fair and overpriced labels against outcomes in the next load.

    For each label and load except the last, report the listing count, how many were missing, priced higher or priced
    lower in the next load, the geometric mean ratio of new to old price, and the reviews received until that load.
    """
    star = StarSchema.open(spark, data_dir)
    market_keys = ("load_date", *SEGMENT_COLUMNS)
    periods = star.loads().filter(F.col("next_load_date").isNotNull())
    next_snapshot = F.lead(F.struct("load_date", "price")).over(
        Window.partitionBy("listing_id").orderBy("load_date")
    )
    price = F.col("price")
    next_price = F.col("next_price")
    is_retained = F.col("stayed")
    prices = materialize(
        star.listing_snapshots("listing_id", *market_keys, "price")
        .withColumn("next", next_snapshot)
        .filter(price > 0)
        .join(periods, "load_date")
        .withColumn(
            "stayed", F.col("next.load_date").eqNullSafe(F.col("next_load_date"))
        )
        .withColumn(
            "next_price",
            F.when(is_retained & (F.col("next.price") > 0), F.col("next.price")),
        )
        .select("listing_id", *market_keys, price, next_price, is_retained),
        "priced",
    )
    return (
        compare_with_market(
            prices, market_totals(prices, market_keys), band_pct, market_keys
        )
        .join(star.reviews_per_period(), ["listing_id", "load_date"], "left")
        .groupBy("load_date", "recommendation")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(~is_retained).alias("left_market"),
            F.count_if(next_price > price).alias("raised"),
            F.count_if(next_price < price).alias("lowered"),
            F.exp(F.avg(F.log(next_price) - F.log(price))).alias("price_ratio"),
            F.sum(coalesce_zero("reviews")).alias("reviews"),
        )
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index (base 100) per neighbourhood, controlling for listing entries and exits.

    Each load's link is the geometric mean price ratio of the listings that were priced in the same
    neighbourhood in both that load and the previous one.
    """
    star = StarSchema.open(spark, data_dir)
    log_prices = (
        star.listing_snapshots("listing_id", "load_date", "neighbourhood", "price")
        .filter(F.col("price") > 0)
        .select(
            "listing_id",
            "load_date",
            "neighbourhood",
            F.log("price").alias("log_price"),
        )
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("neighbourhood").orderBy("load_date")
    )
    return (
        compute_load_transitions(log_prices, "listing_id", star.loads())
        .filter(F.col("before.neighbourhood") == F.col("after.neighbourhood"))
        .groupBy("after.neighbourhood", "load_date")
        .agg(
            F.count("*").alias("matched"),
            F.avg(F.col("after.log_price") - F.col("before.log_price")).alias(
                "log_link"
            ),
        )
        .select(
            "neighbourhood",
            "load_date",
            "matched",
            F.exp("log_link").alias("link"),
            (100 * F.exp(cumulative_log_link)).alias("price_index"),
        )
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    quantiles: Sequence[float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate price quantiles per load and room type, for reviewing the tier thresholds.

    Each estimate is an observed price with a relative rank error of at most ``rank_error`` within its group.
    """
    star = StarSchema.open(spark, data_dir)
    estimates = F.percentile_approx("price", list(quantiles), round(1 / rank_error))
    return (
        star.resolve(
            star[SNAPSHOT_FACTS].filter(F.col("price") > 0),
            "load_date",
            "room_type",
            "price",
        )
        .groupBy("load_date", "room_type")
        .agg(F.count("*").alias("priced_rows"), estimates.alias("price"))
        .withColumn("quantile", F.lit(list(quantiles)))
        .select(
            "load_date",
            "room_type",
            "priced_rows",
            F.inline(F.arrays_zip("quantile", "price")),
        )
        .select("load_date", "room_type", "quantile", "priced_rows", "price")
    )

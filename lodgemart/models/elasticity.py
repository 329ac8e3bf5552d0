"""Price elasticity of demand per market segment, using reviews as a proxy for demand.

A cross-sectional comparison would be confounded by listing quality, so only within-listing variation is used.
Each listing's expected reviews follow the market's distribution over the periods between loads, and each
period's residual is regressed on the deviation from the listing's typical price. This is the first Newton
step of a Poisson regression with listing and period fixed effects, and requires only sums.
Hosts choose when to change prices, so the result is an observational estimate intended for decision support.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import SEGMENT_COLUMNS
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema

# Prior standard deviations: segment elasticity around the market's, and market elasticity around 0.
_SEGMENT_PRIOR_STDDEV = 0.5
_MARKET_PRIOR_STDDEV = 2.0
_CONFIDENCE_Z = 1.96


def price_elasticity_of_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    price_rise_pct: float = 10,
    doubtful_factor: float = 2.5,
) -> DataFrame:
    """Estimate each segment's percent change in reviews for a one percent change in price.

    ``own_elasticity`` uses only the segment's data and is null if that is uninformative. ``elasticity`` is shrunk
    toward the market estimate where data is sparse, and has a ``standard_error``. The demand and revenue changes
    are those expected from a price increase of ``price_rise_pct``. ``advice`` is ``raise`` or ``lower``
    only where that increases revenue with 95 percent confidence, and ``inconclusive`` otherwise.

    All priced periods are used, but outliers are down-weighted as possible typos. A price that differs from the
    listing's median by a factor of ``doubtful_factor`` gets half weight, and the weight falls steeply beyond that.
    """
    if doubtful_factor <= 1:
        raise ValueError("doubtful_factor must be above 1")
    weight = 1 / (1 + F.pow(F.col("move") / math.log(doubtful_factor), 6))
    periods = _build_listing_periods(StarSchema.open(spark, data_dir)).withColumn(
        "weight", weight
    )
    segment_stats = materialize(_compute_segment_stats(periods), "elasticity_evidence")
    score = F.col("score")
    information = F.col("information")
    market = F.col("market")
    market_precision = F.sum(information) + _MARKET_PRIOR_STDDEV**-2
    pooled_estimate = F.struct(
        (F.sum(score) / market_precision).alias("elasticity"),
        (1 / market_precision).alias("variance"),
    )

    prior_precision = 1 / (_SEGMENT_PRIOR_STDDEV**2 + market["variance"])
    elasticity = F.col("elasticity")
    margin_of_error = F.col("standard_error") * _CONFIDENCE_Z
    price_multiplier = 1 + price_rise_pct / 100
    return (
        segment_stats.withColumn("market", segment_stats.agg(pooled_estimate).scalar())
        .select(
            *SEGMENT_COLUMNS,
            "listings",
            "repriced_listings",
            "reviews",
            F.when(information > 1e-9, score / information).alias("own_elasticity"),
            (
                (score + prior_precision * market["elasticity"])
                / (information + prior_precision)
            ).alias("elasticity"),
            F.pow(information + prior_precision, -0.5).alias("standard_error"),
        )
        .withColumns(
            {
                "demand_change_pct": (F.pow(price_multiplier, elasticity) - 1) * 100,
                "revenue_change_pct": (F.pow(price_multiplier, elasticity + 1) - 1)
                * 100,
                "advice": (
                    F.when(elasticity - margin_of_error > -1, "raise")
                    .when(elasticity + margin_of_error < -1, "lower")
                    .otherwise("inconclusive")
                ),
            }
        )
    )


def _build_listing_periods(star: StarSchema) -> DataFrame:
    """Return the segment, ``reviews`` and median-centred log price (``move``) per listing and period between loads."""
    periods = star.loads().filter(F.col("next_load_date").isNotNull())
    log_price = F.log("price")
    return materialize(
        star.listing_snapshots("listing_id", "load_date", *SEGMENT_COLUMNS, "price")
        .filter(F.col("price") > 0)
        .dropna()
        .join(periods, "load_date", "left_semi")
        .join(star.reviews_per_period(), ["listing_id", "load_date"], "left")
        .withColumn(
            "move",
            log_price
            - F.median(log_price).over(
                Window.partitionBy("listing_id", *SEGMENT_COLUMNS)
            ),
        )
        .select(
            "listing_id",
            "load_date",
            *SEGMENT_COLUMNS,
            "move",
            coalesce_zero("reviews").alias("reviews"),
        ),
        "listing_periods",
    )


def _compute_segment_stats(periods: DataFrame) -> DataFrame:
    """Compute each segment's ``score`` and Fisher ``information``, whose ratio is its elasticity."""
    weighted_reviews = F.col("reviews") * F.col("weight")
    exposure = F.col("pace") * F.col("weight")
    market_stats = periods.groupBy("load_date").agg(
        F.avg("reviews").alias("pace"),
        F.try_divide(
            F.sum(weighted_reviews * F.col("move")), F.sum(weighted_reviews)
        ).alias("market_move"),
    )
    deviation = F.col("move") - coalesce_zero("market_move")
    mean, mean_square = (
        F.try_divide(F.sum(exposure * value), F.sum(exposure))
        for value in (deviation, deviation * deviation)
    )
    # Safe to broadcast: the market stats have one row per load, with at most one load per day.
    listing_stats = (
        periods.join(F.broadcast(market_stats), "load_date")
        .groupBy(*SEGMENT_COLUMNS, "listing_id")
        .agg(
            F.sum("reviews").alias("reviews"),
            (F.min("move") < F.max("move")).alias("repriced"),
            (
                F.sum(weighted_reviews * deviation) - F.sum(weighted_reviews) * mean
            ).alias("score"),
            (F.sum(weighted_reviews) * (mean_square - mean * mean)).alias(
                "information"
            ),
        )
    )
    return listing_stats.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("listings"),
        F.count_if("repriced").alias("repriced_listings"),
        *[
            F.sum(coalesce_zero(name)).alias(name)
            for name in ("reviews", "score", "information")
        ],
    )

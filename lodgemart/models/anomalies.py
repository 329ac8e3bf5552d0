"""Anomaly detection for listings that pass all range checks.

Each feature is 0 for a typical listing and increases as the listing becomes more anomalous. Values are
scored by their empirical tail probability: a value reached by only 1 listing in 1,000 adds 3 points, and
1 in 100 adds 2 (Li et al., "ECOD: Unsupervised outlier detection using empirical cumulative
distribution functions", TKDE 2022). Features on different scales therefore need no weighting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import SEGMENT_COLUMNS
from lodgemart.config import QualityRules
from lodgemart.functions.geo import located, to_cartesian
from lodgemart.operators.joins import join_null_safe, join_skewed
from lodgemart.operators.scoring import with_dense_rank
from lodgemart.quality.rules import any_of, range_violation_conditions
from lodgemart.session import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema

_REPORT_COLUMNS = ("listing_id", "host_id", *SEGMENT_COLUMNS, "price")
# Minimum points for a feature to be reported as a reason.
_MIN_REASON_POINTS = 2.0
# Feature values use bins of width 0.1. Above 20 the bins are logarithmic, which bounds the frequency table size.
_BINS_PER_UNIT = 10
_LINEAR_BIN_LIMIT = 20
_AREA_SIZE_M = 50_000


def suspicious_listing_scores(
    spark: SparkSession, data_dir: str, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Rank active listings that pass the range checks by anomaly score, for manual review.

    ``suspicion_score`` sums the points from a listing's price, location, counter and history features.
    ``reasons`` lists the features whose value is reached by at most 1% of listings.
    """
    star = StarSchema.open(spark, data_dir)
    latest = star.latest_snapshots(
        *_REPORT_COLUMNS,
        "latitude",
        "longitude",
        "minimum_nights",
        "availability_365",
        "number_of_reviews",
        "number_of_reviews_ltm",
        "last_review_date_sk",
    )
    in_range = ~any_of(range_violation_conditions(rules, F.col("price")).values())
    listings, history = run_concurrently(
        spark,
        lambda: materialize(
            latest.filter(in_range).withColumn("log_price", F.log("price")), "in_range"
        ),
        lambda: materialize(_aggregate_listing_history(star), "listing_history"),
    )
    features = _anomaly_features()
    bin_cols = [
        _bin_value(value.cast("double")).alias(name) for name, value in features.items()
    ]
    binned = materialize(
        _add_peer_stats(listings)
        .join(history, "listing_id")
        .select(*_REPORT_COLUMNS, *bin_cols),
        "symptoms",
    )
    scored = materialize(
        _score_anomalies(
            binned.unpivot(list(_REPORT_COLUMNS), list(features), "symptom", "grade")
        ),
        "suspicion",
    )
    ranked = with_dense_rank(scored, "suspicion_score", "ranking")
    return ranked.select(
        *_REPORT_COLUMNS, "suspicion_score", "ranking", "reasons"
    ).orderBy("ranking", "listing_id")


def _anomaly_features() -> dict[str, Column]:
    log_price = F.col("log_price")
    total_reviews = F.col("number_of_reviews")
    recent_reviews = F.col("number_of_reviews_ltm")
    has_last_review = F.col("last_review_date_sk").isNotNull()
    return {
        "price_far_from_segment": F.abs(log_price - F.col("segment_log_price")),
        "price_far_from_own_history": F.abs(log_price - F.col("usual_log_price")),
        "free_of_charge": F.col("price") == 0,
        "placed_at_zero": (F.col("latitude") == 0) & (F.col("longitude") == 0),
        "far_from_neighbourhood": F.when(
            F.col("area_peers") == 1, F.log("neighbourhood_peers")
        ),
        "contradicting_review_counters": any_of(
            [
                recent_reviews > total_reviews,
                F.least(total_reviews, recent_reviews) < 0,
                (total_reviews > 0) != has_last_review,
            ]
        ),
        "extreme_minimum_stay": F.log(F.col("minimum_nights") / 30),
        "extreme_review_rate": F.log(recent_reviews / 12),
        "review_count_fell": F.log1p(
            F.col("most_reviews").cast("double") - total_reviews
        ),
        "many_hosts": F.col("hosts") - 1,
    }


def _bin_value(value: Column) -> Column:
    compressed = F.when(
        value > _LINEAR_BIN_LIMIT,
        _LINEAR_BIN_LIMIT * (1 + F.log(value / _LINEAR_BIN_LIMIT)),
    ).otherwise(value)
    return F.greatest(F.floor(compressed * _BINS_PER_UNIT), F.lit(0))


def _aggregate_listing_history(star: StarSchema) -> DataFrame:
    """Aggregate each listing's snapshots across all loads. Group size is bounded at one row per load."""
    snapshots = star.listing_snapshots(
        "listing_id", "host_id", "price", "number_of_reviews"
    )
    return snapshots.groupBy("listing_id").agg(
        F.median(F.log("price")).alias("usual_log_price"),
        F.max("number_of_reviews").alias("most_reviews"),
        F.size(F.collect_set("host_id")).alias("hosts"),
    )


def _add_peer_stats(listings: DataFrame) -> DataFrame:
    """Add the segment's median log price and the neighbourhood's geolocated listing counts, overall and by grid cell."""
    medians = listings.groupBy(*SEGMENT_COLUMNS).agg(
        F.percentile_approx("log_price", 0.5).alias("segment_log_price")
    )
    geolocated = listings.filter(located() & F.col("neighbourhood").isNotNull())
    # A listing just across a cell boundary would look isolated, so take the maximum count over four shifted grids.
    shift = F.explode(F.lit([0.0, 0.25, 0.5, 0.75]))
    cell_id = F.xxhash64(
        "shift",
        *[
            F.floor(axis / _AREA_SIZE_M + F.col("shift"))
            for axis in to_cartesian().values()
        ],
    )
    cells = geolocated.withColumn("shift", shift).select(
        "listing_id", "neighbourhood", cell_id.alias("area")
    )
    area_peers = (
        join_skewed(
            cells,
            cells.groupBy("neighbourhood", "area").count(),
            ["neighbourhood", "area"],
        )
        .groupBy("listing_id")
        .agg(F.max("count").alias("area_peers"))
    )
    neighbourhood_peers = geolocated.groupBy("neighbourhood").agg(
        F.count("*").alias("neighbourhood_peers")
    )
    return (
        join_null_safe(listings, medians, SEGMENT_COLUMNS)
        .transform(join_skewed, neighbourhood_peers, ["neighbourhood"], "left")
        .join(area_peers, "listing_id", "left")
    )


def _score_anomalies(binned: DataFrame) -> DataFrame:
    feature_window = Window.partitionBy("symptom")
    points = F.col("points")
    inverse_tail_prob = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(F.desc("grade"))
    )
    bin_scores = (
        binned.groupBy("symptom", "grade")
        .count()
        .select("symptom", "grade", F.log10(inverse_tail_prob).alias("points"))
    )
    reasons = F.sort_array(
        F.collect_list(F.when(points >= _MIN_REASON_POINTS, F.col("symptom")))
    )
    return (
        binned.join(F.broadcast(bin_scores), ["symptom", "grade"])
        .groupBy(*_REPORT_COLUMNS)
        .agg(
            F.round(F.sum(points), 2).alias("suspicion_score"),
            F.array_join(reasons, ",").alias("reasons"),
        )
    )

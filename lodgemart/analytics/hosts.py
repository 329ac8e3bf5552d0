"""Host and portfolio reports. Listings are pre-aggregated to one row per host to avoid skew from large operators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.functions.measures import cents, exact_revenue
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.quantiles import exact_quantiles
from lodgemart.operators.scoring import weighted_score, with_dense_rank, with_min_max
from lodgemart.operators.selection import top_per_group
from lodgemart.operators.versioning import valid_at
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS

# Maximum points each metric contributes to the 0-100 performance score.
PERFORMANCE_WEIGHTS = {"revenue_cents": 50, "reviews": 30, "listings": 20}
QUARTER_STARTS = (
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
    date(2026, 1, 1),
)


def get_listings_with_host(star: StarSchema, *columns: str) -> DataFrame:
    """Return ``host_id`` and the given columns for the latest snapshots with a non-null host."""
    return star.latest_snapshots("host_id", *columns).filter(
        F.col("host_id").isNotNull()
    )


def portfolios(star: StarSchema) -> DataFrame:
    """Aggregate ``listings``, ``reviews`` and exact ``revenue`` per host for the latest load."""
    return (
        get_listings_with_host(star, "price", "availability_365", "number_of_reviews")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listings"),
            F.sum(coalesce_zero("number_of_reviews")).alias("reviews"),
            F.sum(exact_revenue()).alias("revenue"),
        )
    )


def rank_hosts(star: StarSchema) -> DataFrame:
    """Build the host performance report."""
    hosts = materialize(
        portfolios(star).join(star.current_host_names(), "host_id", "left"),
        "portfolios",
    )
    metrics = with_min_max(
        hosts.withColumn("revenue_cents", cents(F.col("revenue"))),
        list(PERFORMANCE_WEIGHTS),
    )
    scored = metrics.withColumn(
        "performance_score", weighted_score(PERFORMANCE_WEIGHTS)
    )
    return with_dense_rank(scored, "performance_score", "ranking").select(
        "host_id",
        "host_name",
        "listings",
        F.col("revenue").cast("double").alias("revenue"),
        "reviews",
        "performance_score",
        "ranking",
        F.to_json(F.struct("listings", "revenue", "reviews")).alias(
            "key_metrics_breakdown"
        ),
    )


def host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host from 0 to 100 and assign a dense rank, so ties share a rank.

    Estimated revenue is worth 50 points, reviews 30 and portfolio size 20. Each metric is min-max scaled
    across all hosts.
    """
    return rank_hosts(StarSchema.open(spark, data_dir))


def top_hosts_per_neighbourhood(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` hosts by estimated revenue per neighbourhood, breaking ties by lowest host id."""
    star = StarSchema.open(spark, data_dir)
    neighbourhood_hosts = (
        get_listings_with_host(star, "neighbourhood", "price", "availability_365")
        .filter(F.col("neighbourhood").isNotNull())
        .groupBy("neighbourhood", "host_id")
        .agg(F.count("*").alias("listings"), F.sum(exact_revenue()).alias("revenue"))
    )
    return (
        top_per_group(
            neighbourhood_hosts,
            ["neighbourhood"],
            [F.desc("revenue"), "host_id"],
            count,
        )
        .transform(join_skewed, star.current_host_names(), ["host_id"], "left")
        .select(
            "neighbourhood",
            "position",
            "host_id",
            "host_name",
            "listings",
            F.col("revenue").cast("double"),
        )
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure host market concentration in each neighbourhood.

    ``concentration`` is the Herfindahl index of the hosts' listing shares. ``multi_host_share`` is
    the share of listings whose host has more than one listing across all neighbourhoods.
    """
    neighbourhood_hosts = (
        get_listings_with_host(StarSchema.open(spark, data_dir), "neighbourhood")
        .groupBy("neighbourhood", "host_id")
        .count()
    )
    host_listings = F.col("count")
    total_listings = F.sum("count")
    return (
        join_skewed(
            neighbourhood_hosts,
            neighbourhood_hosts.groupBy("host_id").agg(
                F.sum(host_listings).alias("portfolio")
            ),
            ["host_id"],
        )
        .groupBy("neighbourhood")
        .agg(
            total_listings.alias("listings"),
            F.count("*").alias("hosts"),
            (F.sum(F.pow(host_listings, 2)) / F.pow(total_listings, 2)).alias(
                "concentration"
            ),
            F.min_by("host_id", F.struct(-host_listings, "host_id")).alias(
                "top_host_id"
            ),
            (F.max(host_listings) / total_listings).alias("top_share"),
            (
                F.sum(F.when(F.col("portfolio") > 1, host_listings).otherwise(0))
                / total_listings
            ).alias("multi_host_share"),
        )
    )


def host_success_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the factors correlated with revenue per listing, by portfolio size.

    For each size bucket, compute the exact median of host revenue per priced listing and that revenue's
    correlation with reviews per listing and with mean price. All hosts are weighted equally.
    """

    def mean_amount(amount: Column) -> Column:
        # Divide integer cents once so equal means yield identical doubles and constant columns are detected.
        return cents(F.sum(amount)).cast("double") / (F.count("*") * 100)

    size = F.count("*")
    host_means = materialize(
        get_listings_with_host(
            StarSchema.open(spark, data_dir),
            "price",
            "availability_365",
            "number_of_reviews",
        )
        .filter(F.col("price") > 0)
        .groupBy("host_id")
        .agg(
            F.when(size == 1, "1")
            .when(size <= 5, "2-5")
            .when(size <= 20, "6-20")
            .otherwise("21+")
            .alias("portfolio"),
            mean_amount(exact_revenue()).alias("revenue"),
            mean_amount(F.col("price")).alias("price"),
            F.avg(coalesce_zero("number_of_reviews")).alias("reviews"),
        ),
        "host_means",
    )
    revenue_counts = host_means.groupBy("portfolio", "revenue").count()
    medians = exact_quantiles(
        revenue_counts, ["portfolio"], "revenue", {"median_revenue": 0.5}
    )
    return (
        host_means.groupBy("portfolio")
        .agg(
            F.count("*").alias("hosts"),
            F.avg("reviews").alias("mean_reviews"),
            _safe_correlation("revenue", "reviews").alias("corr_reviews"),
            _safe_correlation("revenue", "price").alias("corr_price"),
        )
        .join(medians, "portfolio")
        .select(
            "portfolio",
            "hosts",
            "median_revenue",
            "mean_reviews",
            "corr_reviews",
            "corr_price",
        )
    )


def host_portfolios_as_of(
    spark: SparkSession, data_dir: str, *, days: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Return each host's name and listing count as of the start of each given day, plus its current name.

    Listing counts come from the last load before that day.
    """
    star = StarSchema.open(spark, data_dir)
    as_of = F.col("as_of")
    as_of_dates = F.explode(F.lit(sorted(set(days))).cast("array<date>"))
    effective_loads = (
        star.loads()
        .withColumn("as_of", as_of_dates)
        .filter(
            (F.col("load_date") < as_of)
            & F.coalesce(as_of <= F.col("next_load_date"), F.lit(True))
        )
        .select("load_date", "as_of")
    )
    listing_counts = (
        star.newest_per(
            star[SNAPSHOT_FACTS].join(effective_loads, "load_date"),
            ["listing_id", "as_of"],
            ["as_of", "host_id"],
        )
        .filter(F.col("host_id").isNotNull())
        .groupBy("as_of", "host_id")
        .agg(F.count("*").alias("listings"))
    )

    def latest_name_where(condition: Column) -> Column:
        return F.max_by("host_name", F.when(condition, F.col("host_sk")))

    host_names = (
        star["dim_host"]
        .withColumn("as_of", as_of_dates)
        .groupBy("as_of", "host_id")
        .agg(
            latest_name_where(valid_at(as_of.cast("timestamp_ntz"))).alias("host_name"),
            latest_name_where(F.col("is_current")).alias("current_name"),
        )
    )
    is_renamed = ~F.col("host_name").eqNullSafe(F.col("current_name"))
    return listing_counts.join(host_names, ["as_of", "host_id"]).withColumn(
        "renamed_since", is_renamed
    )


def _safe_correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (Spark's ``corr`` would divide by zero)."""
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )

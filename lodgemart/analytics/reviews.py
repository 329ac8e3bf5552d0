"""Review time series. A listing has at most one review per day, which bounds per-listing window partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.analytics.price_history import get_prices_with_previous
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.functions.dates import day_of_week, first_noon_on_or_after, is_weekend
from lodgemart.functions.measures import DAYS_PER_YEAR
from lodgemart.operators.load_order import load_sequence
from lodgemart.operators.quantiles import exact_quantiles
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS


def aggregate_monthly_reviews(star: StarSchema) -> DataFrame:
    """Count ``reviews`` and ``reviewed_listings`` per neighbourhood and ``month_start``, omitting empty months.

    All reviews of a listing are attributed to the neighbourhood of its most recent snapshot.
    """
    neighbourhoods = star.newest_snapshots("listing_id", "neighbourhood").filter(
        F.col("neighbourhood").isNotNull()
    )
    return (
        star.reviews()
        .groupBy("listing_id", F.trunc("review_date", "month").alias("month_start"))
        .count()
        .join(neighbourhoods, "listing_id")
        .groupBy("neighbourhood", "month_start")
        .agg(F.sum("count").alias("reviews"), F.count("*").alias("reviewed_listings"))
    )


def cumulative_reviews(day_offset: int) -> Column:
    """Return each listing's cumulative review count through ``day + day_offset``.

    Requires ``listing_id``, ``day`` and ``reviews`` columns. Subtract two cumulative counts to get the count
    for a period: Spark evaluates an expanding frame incrementally, but recomputes a sliding frame for every row.
    """
    window = Window.partitionBy("listing_id").orderBy("day")
    return F.coalesce(
        F.sum("reviews").over(
            window.rangeBetween(Window.unboundedPreceding, day_offset)
        ),
        F.lit(0),
    )


def build_review_timeline(star: StarSchema) -> DataFrame:
    """Return reviews with the ``day`` and ``reviews`` columns required by ``cumulative_reviews``."""
    return star.reviews().withColumns(
        {"day": F.unix_date("review_date"), "reviews": F.lit(1)}
    )


def monthly_review_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly review series per neighbourhood, with year-over-year growth."""
    window = Window.partitionBy("neighbourhood").orderBy("month_start")
    month = F.col("month_start")
    reviews = F.col("reviews")
    prior_year = F.col("prior_year_reviews")
    empty_months = F.coalesce(
        F.months_between(F.lead(month).over(window), month).cast("int") - 1, F.lit(0)
    )
    counts = {
        name: F.when(F.col("offset") == 0, F.col(name)).otherwise(0)
        for name in ("reviews", "reviewed_listings")
    }
    return (
        aggregate_monthly_reviews(StarSchema.open(spark, data_dir))
        .withColumn("empty_months", empty_months)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "empty_months")))
        .withColumns({"month_start": F.add_months(month, "offset"), **counts})
        .withColumn("prior_year_reviews", F.lag(reviews, 12).over(window))
        .withColumn(
            "growth_pct",
            F.when(prior_year > 0, (reviews - prior_year) * 100 / prior_year),
        )
        .drop("empty_months", "offset")
    )


def review_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per neighbourhood group, quarter and weekday across all years, including zero counts."""
    star = StarSchema.open(spark, data_dir)
    period_key = F.struct("quarter", "day_of_week")
    group_counts = (
        star.reviews()
        .join(star.newest_snapshots("listing_id", "neighbourhood_group"), "listing_id")
        .groupBy(
            "neighbourhood_group",
            F.quarter("review_date").alias("quarter"),
            day_of_week(F.col("review_date")).alias("day_of_week"),
        )
        .count()
        .groupBy("neighbourhood_group")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(period_key, "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
    )
    reviews = F.coalesce(F.try_element_at("counts", period_key), F.lit(0))
    return (
        group_counts.withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .select(
            "neighbourhood_group",
            "quarter",
            "day_of_week",
            is_weekend(F.col("day_of_week")).alias("is_weekend"),
            reviews.alias("reviews"),
            (reviews / F.col("total")).alias("share"),
        )
    )


def trailing_year_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's cumulative and trailing 365-day review counts as of each review date."""
    previous_day = F.lag("day").over(Window.partitionBy("listing_id").orderBy("day"))
    return build_review_timeline(StarSchema.open(spark, data_dir)).select(
        "listing_id",
        "review_date",
        cumulative_reviews(0).alias("reviews_to_date"),
        (cumulative_reviews(0) - cumulative_reviews(-DAYS_PER_YEAR)).alias(
            "reviews_last_365"
        ),
        (F.col("day") - previous_day).alias("days_since_previous"),
    )


def reviews_around_price_changes(
    spark: SparkSession, data_dir: str, *, min_change_pct: int = 10, days: int = 60
) -> DataFrame:
    """Count a listing's reviews in the ``days`` before and after each price change of at least ``min_change_pct``.

    ``complete`` indicates whether the loaded data covers the full period after the change.
    """
    star = StarSchema.open(spark, data_dir)
    price = F.col("price")
    previous_price = F.col("previous_price")
    price_changes = (
        get_prices_with_previous(star)
        .filter(
            (price > 0)
            & (previous_price > 0)
            & (F.abs(price - previous_price) * 100 >= previous_price * min_change_pct)
        )
        .withColumn("day", F.unix_date("load_date"))
    )
    return (
        price_changes.unionByName(build_review_timeline(star), allowMissingColumns=True)
        .withColumns(
            {
                "reviews_before": cumulative_reviews(-1)
                - cumulative_reviews(-1 - days),
                "reviews_after": cumulative_reviews(days - 1) - cumulative_reviews(-1),
            }
        )
        .filter(F.col("load_date").isNotNull())
        .select(
            "listing_id",
            "load_date",
            "previous_price",
            "price",
            "reviews_before",
            "reviews_after",
            (F.datediff(star.latest_load_date(), "load_date") >= days).alias(
                "complete"
            ),
        )
    )


def reviews_by_listing_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per listing version, using a point-in-time join at noon on the review date.

    Unmatched reviews, such as those that predate the history, are grouped under a null version per listing.
    """
    star = StarSchema.open(spark, data_dir)
    review_date = F.col("review_date")
    # Reduce versions to the dates they cover. This leaves about one period per listing and load, regardless
    # of the number of versions, which bounds the range join comparisons per review.
    validity_periods = (
        star["dim_listing"]
        .withColumns(
            {
                "from_day": first_noon_on_or_after(F.col("effective_from")),
                "until_day": F.coalesce(
                    first_noon_on_or_after(F.col("effective_to")), F.lit(date.max)
                ),
            }
        )
        .filter(F.col("from_day") < F.col("until_day"))
        .groupBy(F.col("listing_id").alias("versioned_id"), "from_day", "until_day")
        .agg(F.max("listing_sk").alias("listing_sk"))
    )
    join_condition = [
        F.col("listing_id") == F.col("versioned_id"),
        F.col("from_day") <= review_date,
        review_date < F.col("until_day"),
    ]
    return (
        star.reviews()
        .join(validity_periods, join_condition, "left")
        .groupBy("listing_id", "review_date")
        .agg(F.max("listing_sk").alias("listing_sk"))
        .groupBy("listing_id", "listing_sk")
        .agg(
            F.count("*").alias("reviews"),
            F.min(review_date).alias("first_review"),
            F.max(review_date).alias("last_review"),
        )
        .join(
            star["dim_listing"].select("listing_sk", "name", "license"),
            "listing_sk",
            "left",
        )
        .select(
            "listing_id",
            "listing_sk",
            "name",
            "license",
            "reviews",
            "first_review",
            "last_review",
        )
    )


def review_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's review fact count, new and late-arriving review counts, and arrival delays.

    A new review is late if it is dated on or before the previous load. Delays are in days.
    """
    star = StarSchema.open(spark, data_dir)
    first_load_date = F.min("load_date").alias("load_date")
    facts, delay = star[REVIEW_FACTS], F.col("delay")
    delay_counts = materialize(
        star.identify_reviews(
            facts.groupBy("listing_sk", "date_sk").agg(first_load_date)
        )
        .groupBy("listing_id", "review_date")
        .agg(first_load_date)
        .groupBy("load_date", F.datediff("load_date", "review_date").alias("delay"))
        .count(),
        "delays",
    )
    is_late = delay >= F.datediff("load_date", "previous_load_date")
    new_review_stats = (
        delay_counts.join(load_sequence(facts), "load_date")
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("new"),
            F.sum(F.when(is_late, F.col("count"))).alias("late"),
            F.max(delay).alias("max_delay"),
        )
    )
    return (
        facts.groupBy("load_date")
        .agg(F.count("*").alias("fact_rows"))
        .join(new_review_stats, "load_date", "left")
        .join(
            exact_quantiles(
                delay_counts, ["load_date"], "delay", {"median_delay": 0.5}
            ),
            "load_date",
            "left",
        )
        .select(
            "load_date",
            "fact_rows",
            coalesce_zero("new").alias("new_reviews"),
            coalesce_zero("late").alias("late_reviews"),
            "median_delay",
            "max_delay",
        )
    )

"""Supply, demand and revenue by neighbourhood and ward. Reviews are used as a proxy for demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.measures import exact_revenue, review_activity
from lodgemart.functions.text import normalize_license, trimmed
from lodgemart.operators.scoring import MinMaxScore, with_min_max, with_rank
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS

# User-facing recommended actions in the opportunity report.
EXPAND = "Expand supply - high demand, room to grow"
CONSIDER = "Consider adding listings"
SATURATED = "Saturated - differentiate or avoid"
MONITOR = "Monitor - balanced market"

# 2^12 registers give a HyperLogLog sketch a standard error of 1.6 percent.
_HLL_BITS = 12


def compute_neighbourhood_metrics(star: StarSchema) -> DataFrame:
    """Aggregate supply and review activity per current neighbourhood name for the latest load."""
    return (
        star.latest_facts()
        .join(star.current_neighbourhoods(), "neighbourhood_sk")
        .groupBy("neighbourhood")
        .agg(
            # The fact table's grain is one row per listing version and load, so no distinct count is needed.
            F.count("*").alias("supply_listings"),
            F.sum(review_activity()).alias("total_reviews"),
            F.avg(review_activity()).alias("avg_reviews_per_listing"),
            F.count_if(F.col("availability_365") > 0).alias("active_listings"),
        )
    )


def score_neighbourhoods(star: StarSchema) -> DataFrame:
    """Build the market opportunity report, sorted by descending opportunity score."""
    demand = MinMaxScore.of("total_reviews")
    supply = MinMaxScore.of("supply_listings")
    action = (
        F.when(demand.above(60) & supply.below(40), EXPAND)
        .when(demand.above(50) & supply.below(50), CONSIDER)
        .when(demand.below(30) & supply.above(70), SATURATED)
        .otherwise(MONITOR)
    )
    return (
        with_min_max(
            materialize(compute_neighbourhood_metrics(star), "neighbourhoods"),
            ["total_reviews", "supply_listings"],
        )
        .select(
            "neighbourhood",
            demand.rounded().alias("demand_score"),
            supply.rounded().alias("supply_score"),
            demand.minus(supply).rounded().alias("opportunity_score"),
            action.alias("recommended_action"),
        )
        .orderBy(F.desc("opportunity_score"), "neighbourhood")
    )


def neighbourhood_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total listings, bookable listings and review activity per neighbourhood for the latest load."""
    return compute_neighbourhood_metrics(StarSchema.open(spark, data_dir))


def market_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by how much review-based demand exceeds supply, and recommend an action.

    Demand and supply are each min-max scaled to 0-100 across neighbourhoods; the
    opportunity score is their difference.
    """
    return score_neighbourhoods(StarSchema.open(spark, data_dir))


def opportunity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's opportunity score and rank per load, with the rank gain since the previous load."""
    star = StarSchema.open(spark, data_dir)
    metrics = materialize(
        star.listing_snapshots(
            "load_date", "neighbourhood", "number_of_reviews", "number_of_reviews_ltm"
        )
        .filter(F.col("neighbourhood").isNotNull())
        .groupBy("load_date", "neighbourhood")
        .agg(F.sum(review_activity()).alias("demand"), F.count("*").alias("supply"))
        .join(star.loads(), "load_date"),
        "neighbourhood_loads",
    )
    score = MinMaxScore.of("demand").minus(MinMaxScore.of("supply")).rounded()
    scored = with_min_max(
        metrics, ["demand", "supply"], within=["load_date"]
    ).withColumn("opportunity_score", score)

    neighbourhood_window = Window.partitionBy("neighbourhood").orderBy("load_date")
    is_consecutive = F.lag("load_date").over(neighbourhood_window) == F.col(
        "previous_load_date"
    )
    return with_rank(
        scored, "opportunity_score", "ranking", within=["load_date"]
    ).select(
        "load_date",
        "neighbourhood",
        "opportunity_score",
        "ranking",
        F.when(
            is_consecutive,
            F.lag("ranking").over(neighbourhood_window) - F.col("ranking"),
        ).alias("rank_gain"),
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listings, hosts, estimated revenue and mean price for the latest load.

    ``level`` 3 is ward, neighbourhood and room type; 2 is ward and neighbourhood; 1 is ward; 0 is the grand total.
    """
    hierarchy = ["neighbourhood_group", "neighbourhood", "room_type"]
    valid_price = F.when(F.col("price") > 0, F.col("price"))
    per_host = (
        StarSchema.open(spark, data_dir)
        .latest_snapshots(*hierarchy, "host_id", "price", "availability_365")
        .withColumn("revenue", exact_revenue())
        .groupingSets(
            [[*hierarchy[:level], "host_id"] for level in range(4)],
            *hierarchy,
            "host_id",
        )
        .agg(
            (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("listings"),
            F.sum("revenue").alias("revenue"),
            F.sum(valid_price).alias("price_total"),
            F.count(valid_price).alias("priced"),
        )
    )
    return per_host.groupBy("level", *hierarchy).agg(
        F.sum("listings").alias("listings"),
        F.count("host_id").alias("hosts"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.try_divide(F.sum("price_total").cast("double"), F.sum("priced")).alias(
            "mean_price"
        ),
    )


def license_coverage(
    spark: SparkSession, data_dir: str, *, long_stay_nights: int = 30
) -> DataFrame:
    """Report license coverage and unlicensed revenue for bookable short-stay listings per neighbourhood.

    Licensing commonly applies to stays under ``long_stay_nights``. A listing without a license number is
    ``self_declared`` if the field has text such as ``Exempt`` or ``pending``, and ``undeclared`` if null or blank.
    """
    is_short_stay = F.coalesce(F.col("minimum_nights") < long_stay_nights, F.lit(True))
    is_licensed = normalize_license(F.col("license")).isNotNull()
    is_undeclared = trimmed(F.col("license")).isNull()
    return (
        StarSchema.open(spark, data_dir)
        .latest_snapshots(
            "neighbourhood", "license", "minimum_nights", "price", "availability_365"
        )
        .filter(is_short_stay & (F.col("availability_365") > 0))
        .groupBy("neighbourhood")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_licensed).alias("licensed"),
            F.count_if(~is_licensed & ~is_undeclared).alias("self_declared"),
            F.count_if(is_undeclared).alias("undeclared"),
            F.sum(F.when(is_licensed, 0).otherwise(exact_revenue()))
            .cast("double")
            .alias("unlicensed_revenue"),
        )
        .withColumn("licensed_share", F.col("licensed") / F.col("listings"))
    )


def approx_active_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of bookable listings and their hosts per ward and quarter, with rollup totals.

    ``level`` 2 is ward and quarter; 1 is ward across all quarters; 0 is the grand total. Totals merge the level 2
    HyperLogLog sketches, so the snapshots are scanned only once.
    """
    star = StarSchema.open(spark, data_dir)
    sketch_cols = {"listings": "listing_id", "hosts": "host_id"}
    bookable = star[SNAPSHOT_FACTS].filter(F.col("availability_365") > 0)
    return (
        star.resolve(
            bookable, "neighbourhood_group", "load_date", *sketch_cols.values()
        )
        .groupBy(
            "neighbourhood_group",
            F.trunc("load_date", "quarter").alias("quarter_start"),
        )
        .agg(
            F.count("*").alias("rows"),
            *[
                F.hll_sketch_agg(key, _HLL_BITS).alias(name)
                for name, key in sketch_cols.items()
            ],
        )
        .rollup("neighbourhood_group", "quarter_start")
        .agg(
            (2 - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("rows").alias("snapshot_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ],
        )
        .select(
            "level",
            "neighbourhood_group",
            "quarter_start",
            "snapshot_rows",
            *sketch_cols,
        )
    )

"""Geospatial market analytics based on coordinates rather than neighbourhoods, using exact great-circle distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import MIN_COMPARABLES
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.functions.geo import AXES, located, to_cartesian
from lodgemart.functions.measures import price_in_cents
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.proximity import (
    find_nearest_neighbours,
    with_connected_components,
    with_min_within_radius,
    sum_within_radius,
)
from lodgemart.operators.site_index import SiteIndex
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema


def get_geolocated_listings(star: StarSchema, *columns: str) -> DataFrame:
    """Return the latest snapshots with valid coordinates, including ``columns`` and Cartesian ``x``, ``y``, ``z``."""
    return (
        star.latest_snapshots("listing_id", "latitude", "longitude", *columns)
        .filter(located())
        .withColumns(to_cartesian())
    )


def _get_priced_points(star: StarSchema) -> DataFrame:
    priced_listings = get_geolocated_listings(star, "room_type", "price").filter(
        F.col("price") > 0
    )
    return materialize(
        priced_listings.select("listing_id", "room_type", "price", *AXES),
        "priced_points",
    )


def nearby_price_comparison(
    spark: SparkSession, data_dir: str, *, radius_m: float = 500
) -> DataFrame:
    """Compare each active listing's price with the average of others of the same room type within the radius."""
    listings = _get_priced_points(StarSchema.open(spark, data_dir))
    site_keys = ["room_type", *AXES]
    # Summing integer cents as doubles is exact up to 9e13 currency units and cannot overflow.
    sites = (
        listings.dropna(subset="room_type")
        .groupBy(*site_keys)
        .agg(
            F.count("*").alias("listings"),
            F.sum(price_in_cents().cast("double")).alias("cents"),
        )
    )
    index = SiteIndex.build(sites, radius_m, ["room_type"])
    nearby_totals = sum_within_radius(index, {"nearby": "listings", "total": "cents"})
    comparable_count = F.coalesce(F.col("nearby") - 1, F.lit(0))
    avg_price = F.when(
        comparable_count >= MIN_COMPARABLES,
        (F.col("total") - price_in_cents()) / (comparable_count * 100),
    )
    return listings.join(nearby_totals, site_keys, "left").select(
        "listing_id",
        "price",
        comparable_count.alias("comparables"),
        avg_price.alias("nearby_average"),
        (F.col("price") / avg_price).alias("price_ratio"),
    )


def nearest_comparables(
    spark: SparkSession, data_dir: str, *, count: int = 5, radius_m: float = 2000
) -> DataFrame:
    """Find each active listing's ``count`` nearest priced neighbours of the same room type within the radius.

    Distances are rounded to whole metres, and ties are broken by the lower listing id.
    """
    points = _get_priced_points(StarSchema.open(spark, data_dir)).dropna(
        subset="room_type"
    )
    labelled_points = points.withColumn("offer", F.struct("listing_id", "price"))
    return find_nearest_neighbours(
        labelled_points, "offer", count, radius_m, ["room_type"]
    ).select(
        "listing_id",
        "position",
        F.col("neighbour.listing_id").alias("comparable_id"),
        F.col("neighbour.price").alias("comparable_price"),
        "distance_m",
    )


def demand_supply_grid(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 128
) -> DataFrame:
    """Count listings and trailing 12-month reviews per non-empty grid cell and for the 3x3 area centred on it."""
    cells_per_180_deg = 180 * cells_per_degree
    wrapped_x = (
        F.pmod(F.col("cell_x") + cells_per_180_deg, F.lit(2 * cells_per_180_deg))
        - cells_per_180_deg
    )
    cells = (
        get_geolocated_listings(
            StarSchema.open(spark, data_dir), "number_of_reviews_ltm"
        )
        .withColumns(
            {
                "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
                "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
            }
        )
        .groupBy("cell_y", wrapped_x.alias("cell_x"))
        .agg(
            F.count("*").alias("listings"),
            F.sum(coalesce_zero("number_of_reviews_ltm")).alias("reviews"),
        )
    )
    offset = F.explode(F.lit([-1, 0, 1]))
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)
    return (
        cells.withColumn("north", offset)
        .withColumn("east", offset)
        .withColumns(
            {
                "cell_y": F.col("cell_y") + F.col("north"),
                "cell_x": F.col("cell_x") + F.col("east"),
            }
        )
        .groupBy("cell_y", wrapped_x.alias("cell_x"))
        .agg(
            F.sum(F.when(is_centre_cell, F.col("listings"))).alias("listings"),
            F.sum(F.when(is_centre_cell, F.col("reviews"))).alias("reviews_ltm"),
            F.sum("listings").alias("area_listings"),
            F.sum("reviews").alias("area_reviews"),
        )
        .filter(F.col("listings").isNotNull())
        .withColumn("area_demand", F.col("area_reviews") / F.col("area_listings"))
    )


def listing_hotspots(
    spark: SparkSession, data_dir: str, *, radius_m: float = 200, min_listings: int = 5
) -> DataFrame:
    """Cluster active listings into hotspots using DBSCAN.

    A ``core`` listing has at least ``min_listings`` within the radius, including itself. Core listings within
    the radius of each other form a hotspot, identified by their lowest listing id. A ``border`` listing is
    assigned the lowest hotspot id within the radius; all other listings are ``noise``.
    """
    site_keys = list(AXES)
    listings = materialize(
        get_geolocated_listings(StarSchema.open(spark, data_dir)).select(
            "listing_id", *site_keys
        ),
        "points",
    )
    sites = listings.groupBy(*site_keys).agg(
        F.count("*").alias("listings"), F.min("listing_id").alias("lowest_id")
    )
    index = SiteIndex.build(sites, radius_m)
    is_core = F.col("nearby") >= min_listings
    site_counts = materialize(sum_within_radius(index, {"nearby": "listings"}), "sites")

    core_sites = materialize(
        with_connected_components(index.over(site_counts.filter(is_core)), "lowest_id"),
        "core_sites",
    )
    border_sites = with_min_within_radius(
        site_counts.filter(~is_core), index.over(core_sites), "component"
    )
    members = materialize(
        core_sites.unionByName(border_sites).withColumnRenamed(
            "component", "hotspot_id"
        ),
        "members",
    )
    hotspot_sizes = members.groupBy("hotspot_id").agg(
        F.sum("listings").alias("hotspot_size")
    )
    role = F.when(is_core, "core").when(~is_core, "border").otherwise("noise")
    return listings.join(
        join_skewed(members, hotspot_sizes, ["hotspot_id"]), site_keys, "left"
    ).select("listing_id", role.alias("role"), "hotspot_id", "hotspot_size")

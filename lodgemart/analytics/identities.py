"""Entity resolution reports: shared licenses, multi-host operators and relisted properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.geo import AXES, located, to_cartesian
from lodgemart.functions.text import normalize_license, lower_case, trimmed
from lodgemart.operators.components import connected_components, relabel
from lodgemart.operators.joins import join_salted, join_skewed
from lodgemart.operators.proximity import with_connected_components
from lodgemart.operators.site_index import SiteIndex
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS


def shared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license numbers used by multiple current listings and flag those shared across hosts.

    Matching ignores case, spaces and dashes. Values without a digit are not treated as license numbers.
    """
    per_host = (
        StarSchema.open(spark, data_dir)
        .latest_snapshots("listing_id", "host_id", "license")
        .withColumn("license_key", normalize_license(F.col("license")))
        .filter(F.col("license_key").isNotNull())
        .groupBy("license_key", "host_id")
        .agg(F.count("*").alias("listings"), F.min("listing_id").alias("listing_id"))
    )
    return (
        per_host.groupBy("license_key")
        .agg(
            F.sum("listings").alias("listings"),
            F.count("host_id").alias("hosts"),
            F.min("listing_id").alias("first_listing_id"),
            (F.count("host_id") > 1).alias("across_hosts"),
        )
        .filter(F.col("listings") > 1)
    )


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into operators: connected components of hosts that have ever used the same license number.

    The operator id is the component's lowest host id. Each host is linked only to the lowest host id for each
    of its licenses, so a widely shared license produces one edge per host rather than one per pair.
    """
    star = StarSchema.open(spark, data_dir)
    versions = star[SNAPSHOT_FACTS].select("listing_sk", "host_sk").distinct()
    host_licenses = materialize(
        star.resolve(versions, "host_id", "listing_id", "license")
        .filter(F.col("host_id").isNotNull())
        .withColumn("license", normalize_license(F.col("license"))),
        "holdings",
    )
    min_host_ids = host_licenses.groupBy("license").agg(
        F.min("host_id").alias("lowest_host")
    )
    components = connected_components(
        join_skewed(host_licenses, min_host_ids, ["license"]).select(
            "host_id", "lowest_host"
        )
    )

    def with_operator_id(df: DataFrame) -> DataFrame:
        return relabel(
            df.withColumn("operator_id", F.col("host_id")), "operator_id", components
        )

    hosts = with_operator_id(host_licenses.select("host_id").distinct())
    host_counts = hosts.groupBy("operator_id").agg(F.count("*").alias("operator_hosts"))
    listings = (
        with_operator_id(host_licenses).select("operator_id", "listing_id").distinct()
    )
    listing_counts = listings.groupBy("operator_id").agg(
        F.count("listing_id").alias("operator_listings")
    )
    return join_skewed(
        hosts, host_counts.join(listing_counts, "operator_id"), ["operator_id"]
    ).select("host_id", "operator_id", "operator_hosts", "operator_listings")


def relisted_properties(
    spark: SparkSession, data_dir: str, *, radius_m: float = 100
) -> DataFrame:
    """Cluster listings into properties by transitively matching case-insensitive titles within ``radius_m``.

    The property id is the cluster's lowest listing id. Unmatched listings are excluded.
    """
    candidates = materialize(
        StarSchema.open(spark, data_dir)
        .current_listings()
        .filter(located() & trimmed(F.col("name")).isNotNull())
        .withColumns({"title": lower_case(trimmed(F.col("name"))), **to_cartesian()})
        .select("listing_id", "title", *AXES),
        "titled",
    )
    site_keys = ["title", *AXES]
    sites = candidates.groupBy(*site_keys).agg(
        F.min("listing_id").alias("lowest_id"), F.count("*").alias("at_site")
    )
    duplicate_titles = candidates.groupBy("title").count().filter(F.col("count") > 1)
    index = SiteIndex.build(
        join_skewed(sites, duplicate_titles, ["title"], "left_semi"),
        radius_m,
        ["title"],
    )
    clustered_sites = with_connected_components(index, "lowest_id").withColumnRenamed(
        "component", "property_id"
    )
    cluster_sizes = (
        clustered_sites.groupBy("property_id")
        .agg(F.sum("at_site").alias("listings"))
        .filter(F.col("listings") > 1)
    )
    properties = join_skewed(clustered_sites, cluster_sizes, ["property_id"])
    return join_salted(candidates, properties, site_keys, "listing_id").select(
        "listing_id", "property_id", "listings"
    )

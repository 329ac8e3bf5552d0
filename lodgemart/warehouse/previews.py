"""Read-only previews of how the staged loads would change the dimensions under alternative rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import lower_case
from lodgemart.ingest.cleaning import is_loadable, loadable_listings
from lodgemart.operators.numbering import number_rows
from lodgemart.operators.selection import first_per_group
from lodgemart.operators.versioning import ScdConfig, build_version_history
from lodgemart.schemas import FILE_ORDER
from lodgemart.sources.tables import read_table
from lodgemart.warehouse.dimensions import NEIGHBOURHOOD_KEYS
from lodgemart.warehouse.star import StarSchema

_SPELLING_SCD_CONFIG = ScdConfig(
    keys=("place_name", "place_group"), exact=NEIGHBOURHOOD_KEYS
)


def new_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to listings that are not yet in the warehouse, in arrival order.

    The loader's keys are increasing but not consecutive. These keys continue the existing sequence without
    gaps, for systems that require it, and do not depend on input partitioning.
    """
    dim_listing = StarSchema.open(spark, data_dir)["dim_listing"]
    staged_listings = (
        read_table(spark, data_dir, "raw_listings")
        .filter(is_loadable())
        .withColumnRenamed("id", "listing_id")
    )
    first_rows = first_per_group(
        staged_listings.select("listing_id", *FILE_ORDER), ["listing_id"], FILE_ORDER
    )
    new_listings = first_rows.join(
        dim_listing.select("listing_id").distinct(), "listing_id", "left_anti"
    )
    max_key = F.coalesce(dim_listing.agg(F.max("listing_sk")).scalar(), F.lit(0))
    return number_rows(new_listings, FILE_ORDER, "arrival").select(
        "listing_id",
        (F.col("arrival") + max_key).alias("listing_sk"),
        F.col("load_date").alias("first_load_date"),
        F.col("row_id").alias("first_row_id"),
    )


def neighbourhood_respelling_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history that treats names differing only in case as versions of one neighbourhood.

    Within a load, each spelling is applied once, in order of first appearance.
    """
    spellings = (
        loadable_listings(read_table(spark, data_dir, "raw_listings"))
        .groupBy("load_date", *NEIGHBOURHOOD_KEYS)
        .agg(F.min("row_id").alias("row_id"))
        .withColumns(
            {
                key: lower_case(F.col(name))
                for key, name in zip(_SPELLING_SCD_CONFIG.keys, NEIGHBOURHOOD_KEYS)
            }
        )
    )
    return build_version_history(spellings, _SPELLING_SCD_CONFIG, FILE_ORDER).drop(
        *FILE_ORDER
    )

"""Recovery drills: simulate an interrupted or repeated load on real staged data in a separate warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.ingest.cleaning import is_loadable
from lodgemart.operators.selection import last_per_group
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import load_dates_table, read_staged
from lodgemart.warehouse import loader
from lodgemart.warehouse.batch import Batch
from lodgemart.warehouse.loads import listing_states
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS, Warehouse


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Interrupt the latest staged load between its dimension and fact writes, then restart from persisted state.

    Returns, per staged load, the number of listing versions added and the listing and review fact counts
    for its date. These match the counts of an uninterrupted run.
    """
    listings_df, reviews_df = read_staged(spark, data_dir)
    latest_load_date = (
        listings_df.select("load_date")
        .union(reviews_df.select("load_date"))
        .agg(F.max("load_date"))
        .first()[0]
    )
    is_latest_load = F.col("load_date") == F.lit(latest_load_date)

    interrupted_warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    interrupted_warehouse.reserve_keys_of(SNAPSHOT_FACTS, REVIEW_FACTS)
    max_existing_key = interrupted_warehouse.highest_key("dim_listing")
    loader.load_incremental(
        interrupted_warehouse,
        listings_df.filter(~is_latest_load),
        reviews_df.filter(~is_latest_load),
    )
    if latest_load_date not in interrupted_warehouse.finished_loads:
        loader.write_dimensions(
            interrupted_warehouse,
            Batch.of(
                listings_df.filter(is_latest_load), reviews_df.filter(is_latest_load)
            ),
        )

    # The first run ends here. The restart shares only the warehouse folder and receives all loads as input.
    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    loader.load_incremental(restarted_warehouse, *read_staged(spark, data_dir))
    return _load_totals(restarted_warehouse, max_existing_key)


def warehouse_same_day_rerun(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the latest staged date into a new warehouse three times: twice appending reviews, then replacing them.

    Listings are deduplicated to their last row for that date. Returns each listing's state after each run: always
    one version and one snapshot, while its review facts double in the second run and are corrected by the third.
    """
    listings_df, reviews_df = read_staged(spark, data_dir)
    is_latest_load = F.col("load_date") == F.lit(
        listings_df.agg(F.max("load_date")).first()[0]
    )
    latest_listings_df = last_per_group(
        listings_df.filter(is_latest_load & is_loadable()), ["id"], ["row_id"]
    )
    batch = Batch.of(
        materialize(latest_listings_df, "last_rows"), reviews_df.filter(is_latest_load)
    )

    warehouse = Warehouse.create(spark, output_dir)
    state_dfs = []
    for run_no, replace_reviews in enumerate([False, False, True], start=1):
        loader.load(warehouse, batch, replace_reviews=replace_reviews)
        state_dfs.append(
            listing_states(StarSchema.of(warehouse)).withColumn("run_no", F.lit(run_no))
        )
    return reduce(DataFrame.unionByName, state_dfs).select(
        "run_no", "listing_id", "versions", "snapshot_rows", "price", "review_rows"
    )


def _load_totals(warehouse: Warehouse, max_existing_key: int) -> DataFrame:
    star = StarSchema.of(warehouse)
    finished_loads = warehouse.finished_loads
    new_versions_df = star["dim_listing"].filter(F.col("listing_sk") > max_existing_key)
    snapshot_listings_df = (
        star.identify_listings(warehouse.table(SNAPSHOT_FACTS, finished_loads))
        .select("load_date", "listing_id")
        .distinct()
    )
    metric_sources = {
        "versions_added": new_versions_df.select(
            F.col("effective_from").cast("date").alias("load_date")
        ),
        "snapshot_listings": snapshot_listings_df,
        "review_rows": warehouse.table(REVIEW_FACTS, finished_loads),
    }
    totals_df = load_dates_table(warehouse.spark, finished_loads)
    for name, df in metric_sources.items():
        totals_df = totals_df.join(
            df.groupBy("load_date").agg(F.count("*").alias(name)), "load_date", "left"
        )
    return totals_df.select(
        "load_date", *[coalesce_zero(name).alias(name) for name in metric_sources]
    )

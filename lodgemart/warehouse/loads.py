"""Jobs that merge staged loads into the warehouse, either for all tables or one table at a time.

Each job updates the warehouse in ``output_dir``. If none exists, it is initialized from the star schema
in ``data_dir``, which is never modified. Results are read back from the tables the job wrote.
A rerun applies only unapplied loads, and rejects any load that would close a version before its
``effective_from``. The three lookup dimensions are insert-only, so they process all staged loads.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.operators.spreading import spread
from lodgemart.operators.versioning import with_version_numbers
from lodgemart.session import run_concurrently
from lodgemart.sources import store
from lodgemart.sources.scratch import scratch_scope
from lodgemart.sources.tables import read_staged, read_table
from lodgemart.warehouse import facts, loader
from lodgemart.warehouse.batch import Batch, fingerprints, summarize_staged_loads
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS, Warehouse


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tiers: PriceTiers = PriceTiers(),
) -> DataFrame:
    """Merge all unapplied staged loads into the warehouse and return a summary of each listing.

    The summary contains the listing's current title and license, its version, snapshot and review
    fact counts, and the last load date it appeared in.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir, tiers)
    warehouse.reserve_keys_of(SNAPSHOT_FACTS, REVIEW_FACTS)
    loader.load_incremental(warehouse, *read_staged(spark, data_dir))
    return listing_states(StarSchema.of(warehouse)).drop("price")


def listing_states(star: StarSchema) -> DataFrame:
    """Return each listing's row counts and the title, license and latest price of its current version."""
    snapshot_stats = (
        star[SNAPSHOT_FACTS]
        .groupBy("listing_sk")
        .agg(
            F.count("*").alias("snapshots"),
            F.max("load_date").alias("seen"),
            F.max_by("price", "load_date").alias("price"),
        )
    )
    review_counts = (
        star[REVIEW_FACTS].groupBy("listing_sk").agg(F.count("*").alias("reviews"))
    )
    current_key = F.when(F.col("is_current"), F.col("listing_sk"))
    return (
        star["dim_listing"]
        .join(snapshot_stats, "listing_sk", "left")
        .join(review_counts, "listing_sk", "left")
        .groupBy("listing_id")
        .agg(
            *[
                F.max_by(name, current_key).alias(name)
                for name in ("name", "license", "price")
            ],
            F.count("*").alias("versions"),
            F.sum(coalesce_zero("snapshots")).alias("snapshot_rows"),
            F.sum(coalesce_zero("reviews")).alias("review_rows"),
            F.max("seen").alias("last_load_date"),
        )
    )


def load_dim_date(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension to cover the date range of each staged load, and return it."""
    batch = Batch.of(*read_staged(spark, data_dir))
    dim_date = _load_lookup(
        Warehouse.continuing(spark, data_dir, output_dir), "dim_date", batch
    )
    return dim_date.select(
        "full_date",
        "date_sk",
        "year",
        "month",
        "day",
        "quarter",
        "day_of_week",
        "is_weekend",
        "is_new",
    )


def load_dim_room_type(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert new room types from the staged loads and return every room type with its staged row count."""
    batch = _read_listings_batch(spark, data_dir)
    room_types = _load_lookup(
        Warehouse.continuing(spark, data_dir, output_dir), "dim_room_type", batch
    )
    with_counts = room_types.join(
        batch.listings.groupBy("room_type").count(), "room_type", "left"
    )
    return with_counts.select(
        "room_type", "room_type_sk", "is_new", coalesce_zero("count").alias("raw_rows")
    )


def load_dim_neighbourhood(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert the (neighbourhood, group) pairs that have no current version, and return the dimension."""
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    return _load_lookup(
        warehouse, "dim_neighbourhood", _read_listings_batch(spark, data_dir)
    )


def load_dim_host(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply staged host name changes as SCD Type 2 and return the history with version numbers."""
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    batch = _build_unapplied_batch(
        warehouse, "dim_host", read_table(spark, data_dir, "raw_listings")
    )
    return _number_versions(
        _load_dimension(warehouse, "dim_host", batch), "host_id", "host_sk"
    )


def load_dim_listing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply title, license and coordinate changes as SCD Type 2 and return the history with version numbers."""
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    batch = _build_unapplied_batch(
        warehouse, "dim_listing", read_table(spark, data_dir, "raw_listings")
    ).for_versions_only()
    return _number_versions(
        _load_dimension(warehouse, "dim_listing", batch), "listing_id", "listing_sk"
    )


def load_listing_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tiers: PriceTiers = PriceTiers(),
) -> DataFrame:
    """Load the staged listings without their reviews, and return the snapshot fact with its keys resolved.

    Snapshots are upserted by listing version and load date, keeping the last row for each key.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir, tiers)
    warehouse.reserve_keys_of(SNAPSHOT_FACTS)
    loader.load(
        warehouse,
        _build_unapplied_batch(
            warehouse, SNAPSHOT_FACTS, read_table(spark, data_dir, "raw_listings")
        ),
    )
    star = StarSchema.of(warehouse)
    versions = _number_versions(
        star["dim_listing"].select("listing_id", "listing_sk"),
        "listing_id",
        "listing_sk",
    )
    return star.resolve(
        star[SNAPSHOT_FACTS].join(versions, "listing_sk"),
        "listing_id",
        "version_no",
        "load_date",
        "host_id",
        "neighbourhood",
        "room_type",
        "last_review",
        "price",
        "minimum_nights",
        "availability_365",
    )


def load_review_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the staged reviews, each referencing the listing version that was current after its load.

    The listing and date dimensions are updated in the same commit. Returns the number of appended facts
    per load, listing and review date, with the title of the referenced version.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    warehouse.reserve_keys_of(REVIEW_FACTS)
    batch = _build_unapplied_batch(
        warehouse, REVIEW_FACTS, *read_staged(spark, data_dir)
    ).for_versions_only()
    table_store = warehouse.store
    date_writes, listing_writes = run_concurrently(
        spark,
        *[
            partial(loader.write_dimension, warehouse, name, batch)
            for name in ("dim_date", "dim_listing")
        ],
    )
    version_assignments = table_store.rows_of(
        listing_writes[loader.LISTING_VERSION_ASSIGNMENTS]
    )
    dim_date = table_store.rows_of(date_writes["dim_date"])
    with scratch_scope(spark):
        review_facts = facts.review_rows(
            batch.reviews, version_assignments, dim_date, batch.staged_reviews
        )
        review_write = table_store.write(
            store.append(REVIEW_FACTS, review_facts, "load_date")
        )
    writes = [date_writes["dim_date"], listing_writes["dim_listing"], review_write]
    warehouse.publish(writes, REVIEW_FACTS, fingerprints(batch.loads))

    grain = ["load_date", "listing_sk", "date_sk"]
    row_count = batch.staged_reviews
    counts = (
        spread(table_store.rows_of(review_write), grain, row_count)
        .groupBy(*grain)
        .agg(F.count("*").alias("fact_rows"))
    )
    return (
        spread(counts, ["listing_sk"], row_count)
        .join(warehouse.table("dim_listing"), "listing_sk")
        .join(warehouse.table("dim_date"), "date_sk")
        .withColumnsRenamed({"full_date": "review_date", "name": "listing_name"})
        .select("load_date", "listing_id", "review_date", "listing_name", "fact_rows")
    )


def _read_listings_batch(spark: SparkSession, data_dir: str) -> Batch:
    return Batch.of(read_table(spark, data_dir, "raw_listings"))


def _build_unapplied_batch(
    warehouse: Warehouse,
    target: str,
    listings: DataFrame,
    reviews: DataFrame | None = None,
) -> Batch:
    loads = loader.get_unapplied_loads(
        warehouse, target, summarize_staged_loads(listings, reviews)
    )
    return Batch.of(listings, reviews, warehouse.tiers, loads)


def _load_dimension(warehouse: Warehouse, name: str, batch: Batch) -> DataFrame:
    warehouse.publish(
        [loader.write_dimension(warehouse, name, batch)[name]],
        name,
        fingerprints(batch.loads),
    )
    return warehouse.table(name)


def _load_lookup(warehouse: Warehouse, name: str, batch: Batch) -> DataFrame:
    """Load an insert-only dimension and flag the inserted rows with ``is_new``."""
    existing = warehouse.table(name)
    surrogate_key = existing.columns[0]
    is_new = F.coalesce(
        F.col(surrogate_key) > existing.agg(F.max(surrogate_key)).scalar(), F.lit(True)
    )
    return _load_dimension(warehouse, name, batch).withColumn("is_new", is_new)


def _number_versions(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    other_columns = [name for name in dimension.columns if name != natural_key]
    return with_version_numbers(dimension, [natural_key], [surrogate_key]).select(
        natural_key, "version_no", *other_columns
    )

"""Read access to the star schema: its seven tables and the views that the reports are built on.

Dimension joins have no broadcast hints. Most dimensions grow with the market, so the join strategy is left
to Spark, which broadcasts a side only below its size threshold and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.load_order import load_sequence
from lodgemart.operators.selection import distinct_days, last_per_group
from lodgemart.operators.versioning import current_versions
from lodgemart.schemas import STAR_TABLES
from lodgemart.sources.tables import load_dates_table, read_table
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS, Warehouse

# Maps each foreign key of the snapshot fact to its dimension and the attributes that reports can select.
_LOOKUPS = {
    "listing_sk": (
        "dim_listing",
        ("listing_id", "name", "latitude", "longitude", "license"),
    ),
    "host_sk": ("dim_host", ("host_id",)),
    "neighbourhood_sk": ("dim_neighbourhood", ("neighbourhood", "neighbourhood_group")),
    "room_type_sk": ("dim_room_type", ("room_type",)),
    "last_review_date_sk": ("dim_date", ("last_review",)),
}
_STORED_NAMES = {"last_review_date_sk": "date_sk", "last_review": "full_date"}


class StarSchema:
    """The star schema as DataFrames. ``star[name]`` returns a table, opening it on first access."""

    def __init__(
        self,
        table_reader: Callable[[str], DataFrame],
        load_dates: Sequence[str] | None = None,
    ) -> None:
        """``load_dates`` are the snapshot fact's load dates, if known without scanning it."""
        self._table = cache(table_reader)
        self._load_dates = [
            date.fromisoformat(load_date) for load_date in load_dates or ()
        ]

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Open a warehouse written by the loader, falling back to a directory of ``<table>.parquet``."""
        warehouse = Warehouse(spark, data_dir)
        return (
            cls.of(warehouse)
            if warehouse.exists
            else cls(partial(read_table, spark, data_dir))
        )

    @classmethod
    def of(cls, warehouse: Warehouse) -> StarSchema:
        """Return a point-in-time view of the warehouse; later commits are not visible."""
        pinned_warehouse = Warehouse(warehouse.spark, warehouse.root, warehouse.tiers)
        return cls(
            pinned_warehouse.table, pinned_warehouse.store.partitions(SNAPSHOT_FACTS)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def create_views(self) -> None:
        """Register each of the seven tables as a Spark SQL temporary view of the same name."""
        for name in STAR_TABLES:
            self[name].createOrReplaceTempView(name)

    def latest_load_date(self) -> Column:
        """Return the snapshot fact's latest load date as a literal or subquery. Both let Spark prune scans."""
        return (
            F.lit(max(self._load_dates))
            if self._load_dates
            else self[SNAPSHOT_FACTS].agg(F.max("load_date")).scalar()
        )

    def loads(self) -> DataFrame:
        """Return the snapshot fact's sequence of loads; see ``load_sequence``."""
        facts = self[SNAPSHOT_FACTS]
        return load_sequence(
            load_dates_table(facts.sparkSession, self._load_dates)
            if self._load_dates
            else facts
        )

    def latest_facts(self) -> DataFrame:
        """Return all snapshot rows of the latest load, including those of superseded listing versions."""
        return self[SNAPSHOT_FACTS].filter(
            F.col("load_date") == self.latest_load_date()
        )

    def resolve(self, facts: DataFrame, *columns: str) -> DataFrame:
        """Select fact columns and dimension attributes by name, joining only the dimensions needed.

        Attributes come from the version a fact references, closed or current, and are null if there is no match.
        """
        missing_columns = set(columns) - set(facts.columns)
        for join_key, (table, attributes) in _LOOKUPS.items():
            if requested_attributes := [
                name for name in attributes if name in missing_columns
            ]:
                select_exprs = [
                    f"{_STORED_NAMES.get(name, name)} AS {name}"
                    for name in (join_key, *requested_attributes)
                ]
                facts = facts.join(
                    self[table].selectExpr(*select_exprs), join_key, "left"
                )
        return facts.select(*columns)

    def listing_snapshots(self, *columns: str) -> DataFrame:
        """Return ``columns`` for each listing and load, using the snapshot of the highest listing version."""
        return self.newest_per(
            self[SNAPSHOT_FACTS], ["listing_id", "load_date"], columns
        )

    def latest_snapshots(self, *columns: str) -> DataFrame:
        """Return ``columns`` for each listing in the latest load, using the snapshot of its highest version."""
        return self.newest_per(self.latest_facts(), ["listing_id"], columns)

    def newest_snapshots(self, *columns: str) -> DataFrame:
        """Return ``columns`` from each listing's most recent snapshot, including delisted listings."""
        per_version = last_per_group(
            self[SNAPSHOT_FACTS].select(*STAR_TABLES[SNAPSHOT_FACTS]),
            ["listing_sk"],
            ["load_date"],
        )
        return self.newest_per(
            per_version, ["listing_id"], columns, order=["load_date", "listing_sk"]
        )

    def newest_per(
        self,
        facts: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        order: Sequence[str] = ("listing_sk",),
    ) -> DataFrame:
        """Deduplicate snapshots by ``keys``, keeping the last row in ``order`` (by default, the highest version)."""
        listing_columns = [
            name for name in _LOOKUPS["listing_sk"][1] if name in (*keys, *columns)
        ]
        joined = facts.join(
            self["dim_listing"].select("listing_sk", *listing_columns), "listing_sk"
        )
        required_columns = {
            *columns,
            *[
                key
                for key, (_, attributes) in _LOOKUPS.items()
                if set(attributes) & set(columns)
            ],
        }
        selected_columns = [
            name
            for name in joined.columns
            if name in (*required_columns, *keys, *order)
        ]
        return self.resolve(
            last_per_group(joined.select(selected_columns), keys, order), *columns
        )

    def current_listings(self) -> DataFrame:
        """Return each listing's current version."""
        return current_versions(self["dim_listing"], "listing_id", "listing_sk")

    def current_listing_keys(self) -> DataFrame:
        """Return ``listing_id`` and ``listing_sk`` of each listing's current version, avoiding a sort."""
        current = self["dim_listing"].filter("is_current")
        return current.groupBy("listing_id").agg(
            F.max("listing_sk").alias("listing_sk")
        )

    def current_host_names(self) -> DataFrame:
        """Return ``host_id`` and ``host_name`` of each host's current version."""
        return current_versions(self["dim_host"], "host_id", "host_sk").select(
            "host_id", "host_name"
        )

    def current_neighbourhoods(self) -> DataFrame:
        """Return ``neighbourhood_sk`` and ``neighbourhood`` of the current neighbourhood versions."""
        return (
            self["dim_neighbourhood"]
            .filter("is_current")
            .select("neighbourhood_sk", "neighbourhood")
        )

    def identify_reviews(self, facts: DataFrame) -> DataFrame:
        """Add ``listing_id`` and ``review_date`` to review facts, dropping those with a dangling foreign key."""
        date_lookup = self["dim_date"].select(
            "date_sk", F.col("full_date").alias("review_date")
        )
        return self.identify_listings(facts).join(date_lookup, "date_sk")

    def identify_listings(self, facts: DataFrame) -> DataFrame:
        """Add ``listing_id`` to rows of either fact table, dropping those with no matching listing version."""
        return facts.join(
            self["dim_listing"].select("listing_sk", "listing_id"), "listing_sk"
        )

    def reviews(self) -> DataFrame:
        """Return the distinct pairs of ``listing_id`` and ``review_date``.

        Deduplicating before the joins limits skew: even the most reviewed listing version has one row per day.
        """
        per_version = distinct_days(self[REVIEW_FACTS], "listing_sk", "date_sk")
        return distinct_days(
            self.identify_reviews(per_version), "listing_id", "review_date"
        )

    def reviews_per_period(self) -> DataFrame:
        """Count ``reviews`` per ``listing_id`` from each ``load_date`` until the next, excluding the latest load."""
        periods = self.loads().filter(F.col("next_load_date").isNotNull())
        period_dates = F.explode(
            F.sequence("load_date", F.date_sub("next_load_date", 1))
        ).alias("review_date")
        period_reviews = self.reviews().join(
            periods.select("load_date", period_dates), "review_date"
        )
        return period_reviews.groupBy("listing_id", "load_date").agg(
            F.count("*").alias("reviews")
        )

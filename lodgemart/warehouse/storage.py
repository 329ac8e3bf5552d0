"""Warehouse storage: five dimensions, and two fact tables partitioned by load date."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.dates import calendar_fields
from lodgemart.functions.measures import derived_measures
from lodgemart.schemas import STAR_TABLES, get_foreign_keys
from lodgemart.session import run_concurrently
from lodgemart.sources import filesystem
from lodgemart.sources.scratch import resolve_output_folder
from lodgemart.sources.store import TableChange, TableStore, PendingWrite, replace
from lodgemart.sources.tables import empty_table, read_table, table_path
from lodgemart.warehouse.batch import Fingerprint

SNAPSHOT_FACTS = "fact_listing_snapshots"
REVIEW_FACTS = "fact_reviews"

# Applied loads are tracked per target: the table that a job loaded, or this value for the whole warehouse.
ALL_TABLES = "all_tables"

AppliedLoads = Mapping[date, Fingerprint]


def replace_versions(dimension: str, versions: DataFrame) -> TableChange:
    """Build the change that overwrites a versioned dimension, partitioned by ``is_current``."""
    return replace(dimension, versions, "is_current")


@dataclass(frozen=True)
class PendingLoad:
    """A load whose dimensions are written but whose facts are not. It is not yet visible to readers."""

    loads: AppliedLoads
    replace_reviews: bool
    writes: dict[str, PendingWrite]
    """Pending writes of the new dimensions and the source rows for the facts, keyed by table name."""


class Warehouse:
    """The star schema stored under ``root``. A directory without one is treated as an empty warehouse."""

    def __init__(
        self, spark: SparkSession, root: str, tiers: PriceTiers = PriceTiers()
    ) -> None:
        self.spark = spark
        self.tiers = tiers
        self.store = TableStore(spark, root)
        self._highest_keys: dict[str, int] = dict(
            self.store.progress.get("highest_keys", {})
        )

    @classmethod
    def continuing(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        tiers: PriceTiers = PriceTiers(),
    ) -> Warehouse:
        """Open the warehouse at ``root``, or initialize it by linking the tables in ``data_dir`` without copying.

        Uses scratch space if ``root`` is omitted.
        """
        warehouse = cls(spark, resolve_output_folder(spark, root, "warehouse"), tiers)
        if not warehouse.exists:
            source_tables = {
                name: (
                    table_path(data_dir, name),
                    columns,
                    "load_date" if "load_date" in columns else None,
                )
                for name, columns in STAR_TABLES.items()
            }
            warehouse.store.link(
                source_tables, started_from=filesystem.qualify_path(spark, data_dir)
            )
        return warehouse

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str | None = None,
        tiers: PriceTiers = PriceTiers(),
    ) -> Warehouse:
        """Create an empty warehouse at ``root`` or in scratch space. Raises ``FileExistsError`` if one exists."""
        warehouse = cls(spark, resolve_output_folder(spark, root, "warehouse"), tiers)
        if warehouse.exists:
            raise FileExistsError(f"{warehouse.root} already holds a warehouse")
        return warehouse

    @property
    def root(self) -> str:
        return self.store.root

    @property
    def exists(self) -> bool:
        """Whether any table of the star schema has been written or linked here."""
        return any(name in self.store for name in STAR_TABLES)

    def table(self, name: str, load_dates: Collection[date] | None = None) -> DataFrame:
        """Read a table with its derived columns, optionally restricting a fact table to ``load_dates``."""
        add_derived_columns = partial(self._with_derived_columns, name)
        if name not in self.store:
            return add_derived_columns(empty_table(self.spark, STAR_TABLES[name]))
        return self.store.read(name, load_dates, upgrade=add_derived_columns)

    def highest_key(self, dimension: str) -> int:
        """Return the dimension's maximum stored or reserved surrogate key, or 0 if there is none."""
        max_stored_key = self._highest_keys.get(dimension)
        if max_stored_key is None and dimension in self.store:
            max_stored_key = (
                self.store.read(dimension).agg(_max_surrogate_key(dimension)).first()[0]
            )
        reserved_keys = [
            keys.get(dimension)
            for keys in self.store.progress.get("reserved_keys", {}).values()
        ]
        return max(
            (key for key in (max_stored_key, *reserved_keys) if key is not None),
            default=0,
        )

    def write_with_new_keys(
        self, change: TableChange, previous_max_key: int
    ) -> PendingWrite:
        """Write a dimension that may have new rows, recording its maximum key so later loads avoid a scan."""
        observation = Observation()
        max_key = F.greatest(_max_surrogate_key(change.table), F.lit(previous_max_key))
        observed = change.rows.observe(observation, max_key.alias("key"))
        pending_write = self.store.write(
            TableChange(change.table, observed, change.partition_by, change.supersedes)
        )
        self._highest_keys[change.table] = observation.get["key"]
        return pending_write

    def reserve_keys_of(self, *fact_tables: str) -> None:
        """Reserve the surrogate keys referenced by these fact tables. Each table is scanned only once.

        Facts from an external source may have dangling foreign keys, which would otherwise reference
        whichever new dimension row is assigned the same key.
        """

        def get_max_foreign_keys(table: str) -> dict[str, int | None]:
            agg_exprs = [
                F.max(key).alias(dimension)
                for key, dimension in get_foreign_keys(table).items()
            ]
            return self.store.read(table).agg(*agg_exprs).first().asDict()

        reserved_keys = self.store.progress.get("reserved_keys", {})
        if tables_to_scan := [
            table
            for table in fact_tables
            if table in self.store and table not in reserved_keys
        ]:
            max_keys = run_concurrently(
                self.spark,
                *[partial(get_max_foreign_keys, table) for table in tables_to_scan],
            )
            self.store.publish(
                reserved_keys=reserved_keys | dict(zip(tables_to_scan, max_keys))
            )

    def adopted_rows_since(self, cutoff_date: date) -> bool:
        """Return whether the tables this warehouse was initialized from have data on or after ``cutoff_date``."""
        source_dir = self.store.progress.get("started_from")
        return source_dir is not None and any(
            not read_table(self.spark, source_dir, name)
            .filter(F.col(column).cast("date") >= cutoff_date)
            .isEmpty()
            for name, columns in STAR_TABLES.items()
            for column in columns.keys()
            & {"load_date", "effective_from", "effective_to"}
        )

    def applied(self, target: str = ALL_TABLES) -> AppliedLoads:
        """Return the loads recorded as applied to ``target``."""
        return _from_json(self.store.progress.get("applied", {}).get(target, {}))

    @property
    def finished_loads(self) -> list[date]:
        """The load dates that the loader has completed, in ascending order."""
        return sorted(self.applied())

    @property
    def pending_load(self) -> PendingLoad | None:
        """The interrupted load, or None if there is none or a later commit has invalidated it."""
        saved_state = self.store.progress.get("pending_load")
        if not saved_state or saved_state["version"] != self.store.version:
            return None
        return PendingLoad(
            loads=_from_json(saved_state["loads"]),
            replace_reviews=saved_state["replace_reviews"],
            writes={
                write["table"]: PendingWrite(**write) for write in saved_state["writes"]
            },
        )

    def save_pending(self, load: PendingLoad) -> None:
        """Save the state of a partially written load so that a later run can resume it."""
        self.store.publish(
            highest_keys=dict(self._highest_keys),
            pending_load={
                "version": self.store.version + 1,
                "loads": _to_json(load.loads),
                "replace_reviews": load.replace_reviews,
                "writes": [asdict(write) for write in load.writes.values()],
            },
        )

    def publish(
        self, writes: Collection[PendingWrite], target: str, loads: AppliedLoads
    ) -> None:
        """Atomically publish ``writes`` and record ``loads`` as applied to ``target``."""
        applied = {
            **self.store.progress.get("applied", {}),
            target: _to_json({**self.applied(target), **loads}),
        }
        self.store.publish(
            *writes,
            pending_load=None,
            applied=applied,
            highest_keys=dict(self._highest_keys),
        )

    def publish_rollback(
        self, writes: Collection[PendingWrite], cutoff_date: date
    ) -> None:
        """Atomically publish the restored tables and mark all loads on or after ``cutoff_date`` as unapplied."""
        applied = {
            target: {
                load_date: fingerprint
                for load_date, fingerprint in loads.items()
                if date.fromisoformat(load_date) < cutoff_date
            }
            for target, loads in self.store.progress.get("applied", {}).items()
        }
        self.store.publish(*writes, pending_load=None, applied=applied)

    def unused_folders(self) -> list[str]:
        """Return the folders that a retention job may delete while no load is running."""
        return self.store.unused_folders(
            self.pending_load.writes.values() if self.pending_load else ()
        )

    def _with_derived_columns(self, name: str, df: DataFrame) -> DataFrame:
        """Add the calendar fields or the snapshot measures, which external tables do not store."""
        if name == "dim_date":
            return df.withColumns(calendar_fields(F.col("full_date")))
        if name == SNAPSHOT_FACTS:
            return df.withColumns(derived_measures(F.col("price"), self.tiers))
        return df


def _max_surrogate_key(dimension: str) -> Column:
    return F.max(next(iter(STAR_TABLES[dimension])))


def _to_json(loads: AppliedLoads) -> dict[str, list]:
    return {
        str(load_date): list(fingerprint)
        for load_date, fingerprint in sorted(loads.items())
    }


def _from_json(serialized: Mapping[str, list]) -> AppliedLoads:
    return {
        date.fromisoformat(load_date): Fingerprint(*fingerprint)
        for load_date, fingerprint in serialized.items()
    }

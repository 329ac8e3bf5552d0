"""Parquet table store with atomic multi-table commits.

Plain Parquet supports neither updates nor transactions, so each change is written to a new folder and a
small JSON manifest then lists the folders that make up each table::

    <root>/<table>/_writes/write=<id>/[<partition column>=<value>/]part-*.parquet
    <root>/_commits/0000000007.json

A job that fails before writing the manifest changes nothing, a job can read the table it overwrites, and
job progress is committed atomically with the data. Spark skips folders that begin with an underscore,
so reading ``<root>/<table>`` directly fails instead of mixing stale and current rows.

A run only deletes its own superseded writes; ``unused_folders`` lists what else a retention job can delete.
A store supports a single writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.schemas import Columns, to_ddl
from lodgemart.session import run_concurrently
from lodgemart.sources import filesystem
from lodgemart.sources.tables import empty_table

_COMMITS_DIR = "_commits"
_WRITES_DIR = "_writes"


@dataclass(frozen=True)
class TableChange:
    """New rows for a table and the partitions they overwrite (``None`` for the whole table)."""

    table: str
    rows: DataFrame
    partition_by: str | None = None
    supersedes: Collection[Any] | None = None


def replace(table: str, df: DataFrame, partition_by: str | None = None) -> TableChange:
    """Build a change that overwrites the whole table with ``df``."""
    return TableChange(table, df, partition_by)


def append(table: str, df: DataFrame, partition_by: str | None = None) -> TableChange:
    """Build a change that appends ``df`` to the table."""
    return TableChange(table, df, partition_by, supersedes=())


def replace_partitions(
    table: str, df: DataFrame, partition_by: str, partition_values: Collection[Any]
) -> TableChange:
    """Build a change that drops only the given date or numeric partitions and appends ``df``."""
    return TableChange(table, df, partition_by, supersedes=partition_values)


@dataclass(frozen=True)
class PendingWrite:
    """JSON-serializable metadata for a change that has been written but not yet committed."""

    table: str
    columns: Columns
    folders: list[str]
    partition_by: str | None
    supersedes: list[str] | None


@dataclass
class _TableEntry:
    """A table's manifest entry: its data folders and any linked external data still in use."""

    columns: Columns
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    linked_path: str | None = None
    linked_columns: Columns | None = None
    unlinked_partitions: list[str] = field(default_factory=list)

    def folders_of(self, partition_values: Collection[Any]) -> list[str]:
        partition_names = {f"{self.partition_by}={value}" for value in partition_values}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def drop_partitions(self, partition_values: Collection[str]) -> None:
        self.folders = sorted(
            set(self.folders) - set(self.folders_of(partition_values))
        )
        if self.linked_path:
            self.unlinked_partitions = sorted(
                {*self.unlinked_partitions, *partition_values}
            )


class TableStore:
    """The tables under ``root`` as of the latest commit. A folder without commits is an empty store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.progress: dict[str, Any] = {}
        self._tables: dict[str, _TableEntry] = {}
        self._own_writes = filesystem.FolderManager(spark)
        if latest_manifest_name := filesystem.last_name(
            spark, f"{self.root}/{_COMMITS_DIR}", "[0-9]*.json"
        ):
            manifest = json.loads(
                filesystem.read_text(
                    spark, f"{self.root}/{_COMMITS_DIR}/{latest_manifest_name}"
                )
            )
            self.version = manifest["version"]
            self.progress = manifest["progress"]
            self._tables = {
                name: _TableEntry(**entry) for name, entry in manifest["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(
        self,
        table: str,
        partitions: Collection[Any] | None = None,
        upgrade: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a table or selected partitions. ``upgrade`` adds the columns missing from linked external data."""
        if table not in self:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        entry = self._tables[table]
        folders = entry.folders if partitions is None else entry.folders_of(partitions)
        if entry.linked_path is None:
            return self._scan(table, folders, entry.columns)
        linked_df = self.spark.read.schema(to_ddl(entry.linked_columns)).parquet(
            entry.linked_path
        )
        if entry.unlinked_partitions:
            partition_type = entry.columns[entry.partition_by]
            dropped_partitions = [
                F.lit(value).cast(partition_type) for value in entry.unlinked_partitions
            ]
            linked_df = linked_df.filter(
                ~F.col(entry.partition_by).isin(dropped_partitions)
            )
        if partitions is not None:
            linked_df = linked_df.filter(
                F.col(entry.partition_by).isin(list(partitions))
            )
        linked_df = upgrade(linked_df)
        return (
            linked_df.unionByName(self._scan(table, folders, entry.columns))
            if folders
            else linked_df
        )

    def partitions(self, table: str) -> list[str] | None:
        """Return a partitioned table's sorted values as strings, or ``None`` if linked files would need a scan."""
        entry = self._tables.get(table, _TableEntry({}))
        return (
            None
            if entry.linked_path
            else sorted({folder.rpartition("=")[2] for folder in entry.folders})
        )

    def is_linked(self, table: str) -> bool:
        """Return whether the table still references linked external data."""
        return table in self and self._tables[table].linked_path is not None

    def link(
        self, tables: Mapping[str, tuple[str, Columns, str | None]], **progress: Any
    ) -> None:
        """Register tables backed by external Parquet data, each given as (path, columns, partition column).

        The files are read in place and never modified, so adopting a long history copies no data.
        """
        if existing_tables := sorted(set(tables) & set(self._tables)):
            raise FileExistsError(
                f"{self.root} already has {', '.join(existing_tables)}"
            )
        linked_entries = {
            name: _TableEntry(
                columns,
                partition_by,
                [],
                filesystem.qualify_path(self.spark, path),
                columns,
            )
            for name, (path, columns, partition_by) in tables.items()
        }
        self._save({**self._tables, **linked_entries}, progress)

    def commit(self, *changes: TableChange, **progress: Any) -> list[PendingWrite]:
        """Write the changes concurrently, then commit them atomically with the ``progress`` values."""
        writes = self.write_all(*changes)
        self.publish(*writes, **progress)
        return writes

    def write(self, change: TableChange) -> PendingWrite:
        """Write a change's data files without committing them."""
        path = self._own_writes.make(self._base(change.table), "write=")
        folder = path.rpartition("/")[2]
        writer = change.rows.write.mode("append")
        if change.partition_by is None:
            writer.parquet(path)
            folders = [folder]
        else:
            writer.partitionBy(change.partition_by).parquet(path)
            folders = [
                f"{folder}/{name}"
                for name in filesystem.list_names(self.spark, path)
                if "=" in name
            ]
        supersedes = (
            None
            if change.supersedes is None
            else [str(value) for value in change.supersedes]
        )
        return PendingWrite(
            change.table,
            dict(change.rows.dtypes),
            folders,
            change.partition_by,
            supersedes,
        )

    def write_all(self, *changes: TableChange) -> list[PendingWrite]:
        """Write several changes concurrently without committing them."""
        return run_concurrently(
            self.spark, *[partial(self.write, change) for change in changes]
        )

    def rows_of(self, write: PendingWrite) -> DataFrame:
        """Read the rows of a single write, whether or not it is committed."""
        return self._scan(write.table, write.folders, write.columns)

    def publish(self, *writes: PendingWrite, **progress: Any) -> None:
        """Atomically commit pending writes and ``progress`` values."""
        tables = copy.deepcopy(self._tables)
        for write in writes:
            if write.supersedes is None or write.table not in tables:
                tables[write.table] = _TableEntry(write.columns, write.partition_by)
            entry = tables[write.table]
            if entry.partition_by != write.partition_by or (
                entry.folders and entry.columns != write.columns
            ):
                raise ValueError(
                    f"the new rows of {write.table} differ in columns or partitioning"
                )
            entry.drop_partitions(write.supersedes or ())
            entry.columns, entry.folders = write.columns, entry.folders + write.folders
        self._save(tables, progress)

    def compact(self, table: str) -> None:
        """Rewrite a table as one write of well-sized files, compacting the small files from streaming appends."""
        df = self.read(table)
        partition_by = self._tables[table].partition_by
        rebalanced_df = (
            df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")
        )
        self.commit(replace(table, rebalanced_df, partition_by))

    def unused_folders(
        self, pending_writes: Collection[PendingWrite] = ()
    ) -> list[str]:
        """Return superseded or orphaned write folders not referenced by the latest commit or ``pending_writes``."""
        base_paths = map(self._base, filesystem.list_names(self.spark, self.root))
        write_paths = [
            f"{base_path}/{name}"
            for base_path in base_paths
            for name in filesystem.list_names(self.spark, base_path)
        ]
        return sorted(set(write_paths) - self.used_folders(pending_writes))

    def used_folders(self, pending_writes: Collection[PendingWrite] = ()) -> set[str]:
        """Return the write folders referenced by the latest commit or ``pending_writes``."""
        entries = [
            *self._tables.items(),
            *[(write.table, write) for write in pending_writes],
        ]
        return {
            f"{self._base(table)}/{folder.partition('/')[0]}"
            for table, entry in entries
            for folder in entry.folders
        }

    def retire(self, spared: Collection[str]) -> None:
        """Delete this instance's unreferenced writes, retaining the ``spared`` paths for in-flight readers."""
        self._own_writes.remove_all_but({*self.used_folders(), *spared})

    def _base(self, table: str) -> str:
        return f"{self.root}/{table}/{_WRITES_DIR}"

    def _scan(self, table: str, folders: list[str], columns: Columns) -> DataFrame:
        if not folders:
            return empty_table(self.spark, columns)
        base_path = self._base(table)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/{folder}" for folder in folders]
        ).selectExpr(*columns)

    def _save(self, tables: dict[str, _TableEntry], progress: dict[str, Any]) -> None:
        version = self.version + 1
        progress = {**self.progress, **progress}
        entries = {name: asdict(entry) for name, entry in tables.items()}
        manifest_json = json.dumps(
            {"version": version, "progress": progress, "tables": entries}, indent=1
        )
        filesystem.write_text_atomic(
            self.spark,
            f"{self.root}/{_COMMITS_DIR}",
            f"{version:010d}.json",
            manifest_json,
        )
        self.version, self.progress, self._tables = version, progress, tables

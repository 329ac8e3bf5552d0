"""Stage CSV exports as string-typed tables with a fixed schema, a load id and a row number."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.dates import load_id
from lodgemart.functions.parsing import integer, number
from lodgemart.operators.fingerprints import have_same_rows
from lodgemart.operators.joins import computed_once
from lodgemart.schemas import (
    LISTING_EXPORT_SCHEMA,
    REVIEW_EXPORT_SCHEMA,
    TABLES,
    Columns,
)
from lodgemart.session import run_concurrently
from lodgemart.sources import filesystem, store
from lodgemart.sources.csv_exports import (
    ParsedExport,
    parse_export,
    read_lines,
    unpack_archive,
    unpack_in_order,
)
from lodgemart.sources.encodings import UTF_8
from lodgemart.sources.scratch import resolve_output_folder, scratch_path
from lodgemart.sources.tables import read_table, table_path


@dataclass(frozen=True)
class ExportKind:
    """Schema and table names for one export type (listings or reviews)."""

    name: str
    columns: Columns
    archive_table: str
    staging_table: str


LISTINGS = ExportKind(
    "listings", LISTING_EXPORT_SCHEMA, "listing_files", "staging_listings"
)
REVIEWS = ExportKind("reviews", REVIEW_EXPORT_SCHEMA, "review_files", "staging_reviews")


@dataclass(frozen=True)
class Delivery:
    """The listings and reviews exports for one load. Each path is a CSV file or a folder of CSV files."""

    load_date: date
    listings: str
    reviews: str
    encoding: str = UTF_8

    def read(self, spark: SparkSession) -> list[ParsedExport]:
        """Parse the listings and reviews exports concurrently."""
        return run_concurrently(
            spark,
            lambda: read_export(
                spark, LISTINGS, self.listings, self.load_date, self.encoding
            ),
            lambda: read_export(
                spark, REVIEWS, self.reviews, self.load_date, self.encoding
            ),
        )


def read_export(
    spark: SparkSession,
    kind: ExportKind,
    path: str,
    load_date: date | None = None,
    encoding: str = UTF_8,
) -> ParsedExport:
    """Read a CSV file or a folder of CSV files. Raises ``MissingExportError`` if none is found."""
    return parse_export(
        read_lines(spark, path, load_date, encoding), list(kind.columns)
    )


def build_staging_overwrite(
    kind: ExportKind, export: ParsedExport
) -> store.TableChange:
    """Build a change that overwrites the staging table with all of the export's records, unmodified."""
    staged_df = export.records.select(
        "load_date",
        "row_num",
        load_id(F.col("load_date")).alias("load_id"),
        *kind.columns,
    )
    return store.replace(kind.staging_table, staged_df)


def cast_staged_columns(kind: ExportKind, staged_df: DataFrame) -> DataFrame:
    """Cast staged ids, counters and coordinates to numeric types, and rename ``row_num`` to ``row_id``.

    The result has the schema of ``raw_listings`` or ``raw_reviews``, the inputs to validation and cleaning.
    """
    numeric_casts = {
        name: (
            number(F.col(name))
            if column_type == "double"
            else integer(F.col(name), column_type)
        )
        for name, column_type in kind.columns.items()
        if column_type != "string"
    }
    id_columns = [
        name for name, column_type in kind.columns.items() if column_type == "bigint"
    ]
    return reduce(
        computed_once, id_columns, staged_df.withColumns(numeric_casts)
    ).withColumnRenamed("row_num", "row_id")


def add_staged_load(spark: SparkSession, delivery: Delivery, data_dir: str) -> None:
    """Append a delivery to ``raw_listings`` and ``raw_reviews`` for downstream checks, loads and streams.

    This is idempotent, so the same delivery can be retried after a failure. A different delivery for an already
    staged date raises ``FileExistsError`` before anything is written, since streams may have read the old rows.
    """
    pending_writes = {}
    date_filter = F.col("load_date") == delivery.load_date
    for kind, export in zip((LISTINGS, REVIEWS), delivery.read(spark)):
        table = f"raw_{kind.name}"
        raw_df = cast_staged_columns(kind, export.records).select(*TABLES[table])
        partition = f"{table_path(data_dir, table)}/load_date={delivery.load_date}"
        if not filesystem.has_data(spark, partition):
            pending_writes[table] = raw_df
        elif not have_same_rows(
            raw_df, read_table(spark, data_dir, table).filter(date_filter)
        ):
            raise FileExistsError(
                f"{partition} holds other rows; remove it to stage a corrected delivery"
            )
    for table, raw_df in pending_writes.items():
        raw_df.write.mode("append").partitionBy("load_date").parquet(
            table_path(data_dir, table)
        )


def unpack_exports(
    spark: SparkSession, data_dir: str, kind: ExportKind, folder: str | None = None
) -> str:
    """Extract one export type's archived files to a landing folder (a new one by default) and return its path."""
    landing_dir = resolve_output_folder(spark, folder, kind.name)
    unpack_archive(read_table(spark, data_dir, kind.archive_table), landing_dir)
    return landing_dir


def _stage_archive(
    spark: SparkSession, data_dir: str, kind: ExportKind, output_dir: str | None
) -> DataFrame:
    landing_dir = scratch_path(spark, kind.name)
    unpack_in_order(read_table(spark, data_dir, kind.archive_table), landing_dir)
    export = read_export(spark, kind, landing_dir)
    staging_store = store.TableStore(
        spark, resolve_output_folder(spark, output_dir, "staging")
    )
    staging_store.commit(build_staging_overwrite(kind, export))
    return staging_store.read(kind.staging_table)


def stage_listing_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with all archived listings exports and return it.

    All records are kept, including duplicate and invalid ones, with the 18 export columns as untrimmed strings.
    """
    return _stage_archive(spark, data_dir, LISTINGS, output_dir)


def stage_review_exports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with all archived reviews exports and return it."""
    return _stage_archive(spark, data_dir, REVIEWS, output_dir)

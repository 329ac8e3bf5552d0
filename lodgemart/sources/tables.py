"""Readers for Parquet tables stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.schemas import TABLES, Columns, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged listings and reviews."""
    return read_table(spark, data_dir, "raw_listings"), read_table(
        spark, data_dir, "raw_reviews"
    )


def get_stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the column names present in the table's Parquet files."""
    return spark.read.parquet(table_path(data_dir, name)).columns


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(
            [
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            ]
        )
        .limit(0)
    )


def load_dates_table(spark: SparkSession, load_dates: Sequence[date]) -> DataFrame:
    """Create a DataFrame with one ``load_date`` row per given date."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(load_dates)).cast("array<date>")).alias("load_date")
    )

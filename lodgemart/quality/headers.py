"""Validate CSV headers before staging fills missing columns with nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import QualityRules
from lodgemart.functions.text import concat_matching_labels
from lodgemart.ingest.staging import LISTINGS, REVIEWS, ExportKind
from lodgemart.sources.csv_exports import (
    BYTE_ORDER_MARK,
    RECORD_PATTERN,
    ParsedExport,
    parse_header,
)
from lodgemart.sources.tables import read_table


def is_column_missing(header: Column, name: str) -> Column:
    """Check whether ``name`` is missing from the header. Matching ignores case but not whitespace."""
    return ~F.exists(header, lambda field: field.rlike(rf"(?iu)\A\Q{name}\E\z"))


def find_missing_columns(export: ParsedExport, required: Sequence[str]) -> list[str]:
    """Return the required columns missing from at least one export file, or all of them if there is no header."""
    if not required:
        return []
    missing_flags = export.headers.agg(
        *[F.bool_or(is_column_missing(F.col("header"), name)) for name in required]
    ).first()
    return [
        name
        for name, is_missing in zip(required, missing_flags)
        if is_missing is not False
    ]


def export_header_check(
    spark: SparkSession, data_dir: str, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Report the missing required columns, unknown column count and record count of each archived CSV file."""
    listing_results = _check_file_headers(
        spark, data_dir, LISTINGS, rules.required_listing_columns
    )
    return listing_results.unionByName(
        _check_file_headers(spark, data_dir, REVIEWS, rules.required_review_columns)
    )


def _check_file_headers(
    spark: SparkSession, data_dir: str, kind: ExportKind, required: Sequence[str]
) -> DataFrame:
    content, text, first_record, header = (
        F.col(name) for name in ("content", "text", "first_record", "header")
    )
    has_bom = content.startswith(BYTE_ORDER_MARK)
    return (
        read_table(spark, data_dir, kind.archive_table)
        .withColumn(
            "text", F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)
        )
        .withColumn("first_record", F.regexp_extract(text, RECORD_PATTERN, 0))
        .withColumn(
            "header",
            F.when(first_record != "", parse_header(first_record)).otherwise(F.array()),
        )
        .withColumn(
            "missing_required",
            concat_matching_labels(
                {name: is_column_missing(header, name) for name in required}
            ),
        )
        .select(
            F.lit(kind.name).alias("kind"),
            "file_id",
            "load_date",
            "missing_required",
            (F.col("missing_required") == "").alias("passed"),
            F.size(F.filter(header, lambda field: ~field.isin(*kind.columns))).alias(
                "unknown_columns"
            ),
            F.greatest(F.regexp_count(text, F.lit(RECORD_PATTERN)) - 1, F.lit(0))
            .cast("bigint")
            .alias("records"),
            has_bom.alias("has_bom"),
        )
    )

"""Data quality report with eight checks and four summary counts for each staged load.

Both exports are read once. Their rows are unioned and aggregated by load and listing id, which matches listings
to reviews without a join, and then rolled up per load. Duplicate reviews are detected by listing and date in
tasks of bounded size, and every other step partially aggregates before shuffling. Data skew therefore adds no
cost, even if one listing has a third of all reviews.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import QualityRules
from lodgemart.functions.dates import load_id
from lodgemart.operators.spreading import spread
from lodgemart.quality.rules import (
    any_of,
    missing_value_conditions,
    range_violation_conditions,
)
from lodgemart.sources import filesystem
from lodgemart.sources.scratch import resolve_output_folder
from lodgemart.sources.tables import load_dates_table, read_staged, get_stored_columns

SUMMARY_FIELDS = ("total_listings", "valid_listings", "total_reviews", "valid_reviews")

# Optional detail fields. Checks that do not use them leave them null, which omits them from the JSON.
_DETAIL_FIELDS = {
    "required": "array<string>",
    "missing": "array<string>",
    "total": "bigint",
    "distinct": "bigint",
}


@dataclass(frozen=True)
class MissingColumns:
    """Required columns missing from each export, detected before staging fills them with nulls."""

    listings: Sequence[str] = ()
    reviews: Sequence[str] = ()

    @classmethod
    def in_tables(
        cls, spark: SparkSession, data_dir: str, rules: QualityRules
    ) -> MissingColumns:
        """Find required columns missing from the files of the two staged tables, ignoring case."""

        def find_missing(table: str, required: Iterable[str]) -> list[str]:
            stored_cols = {
                name.lower() for name in get_stored_columns(spark, data_dir, table)
            }
            return [name for name in required if name.lower() not in stored_cols]

        return cls(
            find_missing("raw_listings", rules.required_listing_columns),
            find_missing("raw_reviews", rules.required_review_columns),
        )


@dataclass(frozen=True)
class WrittenReports:
    """The reports from one run, read back from their output folder."""

    folder: str
    rows: DataFrame

    def path_of(self, load_date: date) -> str:
        """Return the path of the JSON report for ``load_date``."""
        folder = f"{self.folder}/load_date={load_date}"
        (name,) = (
            name
            for name in filesystem.list_names(self.rows.sparkSession, folder)
            if name.endswith(".json")
        )
        return f"{folder}/{name}"


def build_reports(
    listings: DataFrame,
    reviews: DataFrame,
    rules: QualityRules = QualityRules(),
    missing: MissingColumns = MissingColumns(),
    expected_load_date: date | None = None,
) -> DataFrame:
    """Build one report per load: ``load_date``, ``load_id``, ``run_ts``, ``overall_pass``, ``summary`` and ``checks``.

    Each check has ``name``, ``passed``, ``failures``, ``message`` and ``details`` fields. ``details`` holds the
    ``required`` and ``missing`` columns for schema checks, and the ``total`` and ``distinct`` counts for
    uniqueness checks. A report is produced for ``expected_load_date`` even if that load has no rows.
    """
    ranges = ", ".join(
        f"{name} {low}..{high}" for name, (low, high) in rules.ranges().items()
    )
    checks = F.array(
        _schema_check("listings", rules.required_listing_columns, missing.listings),
        _build_check_result(
            "listings_unique_id",
            "listings",
            F.col("total_listings") - F.col("distinct_ids"),
            rule="every row has an id of its own",
            finding="rows repeat an id or have none",
            total=F.col("total_listings"),
            distinct=F.col("distinct_ids"),
        ),
        _build_check_result(
            "listings_completeness",
            "listings",
            F.col("incomplete_listings"),
            rule="every row has an id, a host_id and a room_type",
            finding="rows lack a required value",
        ),
        _build_check_result(
            "listings_range",
            "listings",
            F.col("listings_out_of_range"),
            rule=f"all values are in range: {ranges}",
            finding="rows hold a value out of range",
        ),
        _schema_check("reviews", rules.required_review_columns, missing.reviews),
        _build_check_result(
            "reviews_unique_listing_date",
            "reviews",
            F.col("total_reviews") - F.col("distinct_reviews"),
            rule="no listing has two reviews with one date",
            finding="rows repeat a listing and date",
            total=F.col("total_reviews"),
            distinct=F.col("distinct_reviews"),
        ),
        _build_check_result(
            "reviews_completeness",
            "reviews",
            F.col("total_reviews") - F.col("complete_reviews"),
            rule="every row has a listing_id and a date",
            finding="rows lack a required value",
        ),
        _build_check_result(
            "referential_integrity",
            "reviews",
            F.col("orphan_ids"),
            rule="every reviewed listing is in the load",
            finding="reviewed listings are not in the load",
        ),
    )
    review_keys = ["load_date", "listing_id", "date"]
    review_counts = (
        spread(reviews, review_keys, reviews.count())
        .groupBy(*review_keys)
        .agg(F.count("*").alias("copies"))
    )
    metrics = _compute_check_metrics(listings, review_counts, rules)
    if expected_load_date:
        metrics = metrics.join(
            load_dates_table(metrics.sparkSession, [expected_load_date]),
            "load_date",
            "full",
        ).fillna(0)
    return metrics.withColumn("checks", checks).select(
        "load_date",
        load_id(F.col("load_date")).alias("load_id"),
        F.lit(datetime.now(UTC).isoformat(timespec="seconds")).alias("run_ts"),
        F.array_min("checks.passed").alias("overall_pass"),
        F.struct(*SUMMARY_FIELDS).alias("summary"),
        "checks",
    )


def write_reports(reports: DataFrame, folder: str) -> WrittenReports:
    """Write each load's report as JSON under ``<folder>/run=<id>/load_date=<day>/``.

    Reports from earlier runs are retained, so ``spark.read.json(folder)`` returns the full check history.
    """
    path = f"{folder}/run={filesystem.unique_name()}"
    reports.write.partitionBy("load_date").json(path)
    return WrittenReports(
        path, reports.sparkSession.read.schema(reports.schema).json(path)
    )


def explode_check_results(reports: DataFrame) -> DataFrame:
    """Explode the reports into one row per load and check."""
    return reports.select(
        "load_date", "overall_pass", F.inline("checks")
    ).withColumnRenamed("name", "check_name")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Validate each staged load independently, write its JSON report, and return the failure count per check.

    The checks cover the schema, uniqueness and completeness of both exports, listing value ranges, and
    referential integrity between a load's reviews and listings. Failed checks are reported without raising.
    """
    reports = build_reports(
        *read_staged(spark, data_dir),
        rules,
        MissingColumns.in_tables(spark, data_dir, rules),
    )
    written = write_reports(
        reports, resolve_output_folder(spark, output_dir, "quality_reports")
    )
    return explode_check_results(written.rows).select(
        "load_date", "check_name", "failures", "passed", "overall_pass"
    )


def quality_summary(
    spark: SparkSession, data_dir: str, *, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count the total and valid listings and reviews in each staged load.

    A listing is valid if it is complete and passes every range check other than price. A complete review
    counts as valid once per matching listing row in the same load.
    """
    listings, reviews = read_staged(spark, data_dir)
    return _compute_check_metrics(
        listings, reviews.withColumn("copies", F.lit(1)), rules
    ).select("load_date", *SUMMARY_FIELDS)


def _compute_check_metrics(
    listings: DataFrame, reviews: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the per-load counts used by the checks. Each ``reviews`` row represents ``copies`` identical rows."""
    violations = range_violation_conditions(rules)
    is_incomplete = any_of(missing_value_conditions().values())
    has_non_price_violation = any_of(
        condition for reason, condition in violations.items() if reason != "price_range"
    )
    listing_flags = listings.select(
        "load_date",
        "id",
        is_incomplete.alias("incomplete"),
        any_of(violations.values()).alias("out_of_range"),
        (~is_incomplete & ~has_non_price_violation).alias("valid"),
    )
    review_flags = reviews.select(
        "load_date",
        F.col("listing_id").alias("id"),
        "copies",
        (F.col("listing_id").isNotNull() & F.col("date").isNotNull()).alias("complete"),
    )
    counts_by_id = (
        listing_flags.unionByName(review_flags, allowMissingColumns=True)
        .groupBy("load_date", "id")
        .agg(
            F.count("valid").alias("total_listings"),
            F.count_if("valid").alias("valid_listings"),
            F.count_if("incomplete").alias("incomplete_listings"),
            F.count_if("out_of_range").alias("listings_out_of_range"),
            F.count("copies").alias("distinct_reviews"),
            F.sum(F.coalesce("copies", F.lit(0))).alias("total_reviews"),
            F.sum(F.when(F.col("complete"), F.col("copies")).otherwise(0)).alias(
                "complete_reviews"
            ),
        )
    )
    has_id = F.col("id").isNotNull()
    has_listing = F.col("total_listings") > 0
    return counts_by_id.groupBy("load_date").agg(
        *[F.sum(name).alias(name) for name in counts_by_id.columns[2:]],
        F.count_if(has_id & has_listing).alias("distinct_ids"),
        F.count_if(has_id & ~has_listing).alias("orphan_ids"),
        F.sum(F.col("complete_reviews") * F.col("total_listings")).alias(
            "valid_reviews"
        ),
    )


def _build_check_result(
    name: str,
    export: str,
    failures: Column,
    *,
    rule: str,
    finding: str,
    **details: Column | list[str],
) -> Column:
    detail_cols = [
        F.lit(details.get(field)).cast(dtype).alias(field)
        for field, dtype in _DETAIL_FIELDS.items()
    ]
    rows_checked = F.col(f"total_{export}").alias("rows_checked")
    message = F.when(
        failures > 0, F.concat(failures.cast("string"), F.lit(f" {finding}"))
    ).otherwise(rule)
    return F.struct(
        F.lit(name).alias("name"),
        (failures < 1).alias("passed"),
        failures.cast("bigint").alias("failures"),
        message.alias("message"),
        F.struct(F.lit(rule).alias("rule"), rows_checked, *detail_cols).alias(
            "details"
        ),
    )


def _schema_check(
    export: str, required: Sequence[str], missing: Sequence[str]
) -> Column:
    return _build_check_result(
        f"{export}_schema",
        export,
        F.lit(len(missing)),
        rule=f"the required columns are present: {', '.join(required)}",
        finding=f"required columns are missing: {', '.join(missing)}",
        required=list(required),
        missing=list(missing),
    )

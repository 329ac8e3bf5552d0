"""The daily job: read, stage, validate and clean the two CSV exports, then load the star schema."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import Paths, QualityRules, Settings
from lodgemart.functions.arithmetic import coalesce_zero
from lodgemart.ingest.staging import (
    LISTINGS,
    REVIEWS,
    Delivery,
    build_staging_overwrite,
    cast_staged_columns,
    unpack_exports,
)
from lodgemart.plans.layout import OutputLayout
from lodgemart.quality.headers import find_missing_columns
from lodgemart.quality.report import (
    MissingColumns,
    build_reports,
    explode_check_results,
    write_reports,
)
from lodgemart.session import run_concurrently
from lodgemart.sources import filesystem
from lodgemart.sources.csv_exports import list_landed_loads
from lodgemart.sources.encodings import UTF_8
from lodgemart.sources.scratch import resolve_output_folder, scratch_scope
from lodgemart.sources.store import TableStore
from lodgemart.warehouse import loader
from lodgemart.warehouse.batch import (
    Batch,
    Fingerprint,
    StagedLoad,
    summarize_staged_loads,
)
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS, Warehouse

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = """array<struct<
    load_date: date, kind: string, rows_read: bigint, rows_cleaned: bigint, rows_dropped: bigint,
    rows_replaced: bigint, rows_loaded: bigint, report_path: string
>>"""


@dataclass(frozen=True)
class RowCounts:
    """Row counts for one export. Every record is read and cleaned, then dropped, replaced or loaded."""

    rows_read: int
    rows_cleaned: int
    rows_dropped: int
    """Listings missing an id or host, and reviews with an unparseable date or unknown listing."""
    rows_replaced: int
    """Listing records superseded by a later record in the same version and load."""
    rows_loaded: int


@dataclass(frozen=True)
class RunOutcome:
    """The result of a daily run. Failed quality checks do not fail the run."""

    failed_checks: Sequence[str] = ()
    row_counts: Mapping[str, RowCounts] = field(default_factory=dict)
    """Keyed by export name: ``listings`` and ``reviews``."""
    report_path: str | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def run_daily(
    spark: SparkSession,
    delivery: Delivery,
    layout: OutputLayout,
    settings: Settings = Settings(),
    *,
    replace_reviews: bool = False,
) -> RunOutcome:
    """Load one delivery into the warehouse, returning the outcome instead of raising on failure.

    A failed run, such as one with a missing export, leaves the warehouse unchanged and is safe
    to retry.
    """
    load_date = delivery.load_date
    log.info("load %s started", load_date)
    try:
        with scratch_scope(spark):
            listings_df, reviews_df, missing_cols = _stage_delivery(
                spark, delivery, layout.staging, settings.quality
            )
            warehouse = Warehouse(spark, layout.warehouse, settings.tiers)
            (failed_checks, report_path), batch = run_concurrently(
                spark,
                lambda: _write_quality_report(
                    build_reports(
                        listings_df,
                        reviews_df,
                        settings.quality,
                        missing_cols,
                        load_date,
                    ),
                    load_date,
                    layout,
                ),
                lambda: _write_dimensions(
                    warehouse, load_date, listings_df, reviews_df, replace_reviews
                ),
            )
            loaded_rows = loader.write_facts(warehouse, batch.reviews)
    except Exception as error:
        log.exception("load %s failed", load_date)
        return RunOutcome(error=error)
    row_counts = _count_rows(spark, batch.loads[0].fingerprint, loaded_rows)
    log.info(
        "load %s finished with %s; its quality report is %s",
        load_date,
        row_counts,
        report_path,
    )
    return RunOutcome(failed_checks, row_counts, report_path)


def run_pending_deliveries(
    spark: SparkSession, settings: Settings
) -> dict[date, RunOutcome]:
    """Run the daily job, oldest first, for each date that is in both landing folders but not yet loaded.

    Raises on the first failed run, because dates must be loaded in order.
    """
    paths, outcomes = settings.paths, {}
    if unset_paths := [name for name, path in asdict(paths).items() if not path]:
        raise ValueError(f"the settings lack the paths {', '.join(unset_paths)}")
    listing_loads = list_landed_loads(spark, paths.listings)
    review_loads = list_landed_loads(spark, paths.reviews)
    layout = OutputLayout.under(paths.output)
    for load_date in sorted(
        (listing_loads.keys() & review_loads.keys()).difference(
            Warehouse(spark, layout.warehouse).finished_loads
        )
    ):
        delivery = Delivery(
            load_date,
            listing_loads[load_date],
            review_loads[load_date],
            settings.encoding,
        )
        outcomes[load_date] = run_daily(spark, delivery, layout, settings)
        if not outcomes[load_date].succeeded:
            raise RuntimeError(f"the load of {load_date} failed") from outcomes[
                load_date
            ].error
    return outcomes


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the daily job, oldest first, on every archived delivery that has both exports.

    The warehouse in ``output_dir`` starts empty; later calls skip dates that are already loaded.
    Returns each listing's last cleaned record per load, with the number of reviews loaded for it.
    """
    paths = _land_archives(spark, data_dir, output_dir)
    run_pending_deliveries(spark, replace(settings, paths=paths, encoding=UTF_8))
    return _loaded_listings(
        StarSchema.of(Warehouse(spark, OutputLayout.under(paths.output).warehouse))
    )


def daily_run_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Run the daily job on every new delivery and return each export's row counts and quality report path.

    The landing folders, output folder and encoding come from ``settings_file``. If it is omitted, the archived exports
    in ``data_dir`` are unpacked to landing folders, and a settings file pointing to them is written to the output folder.
    """
    if settings_file is None:
        paths = _land_archives(spark, data_dir, output_dir)
        file_name = f"settings_{filesystem.unique_name()}.toml"
        path_entries = "".join(
            f"{key} = {json.dumps(path, ensure_ascii=False)}\n"
            for key, path in asdict(paths).items()
        )
        filesystem.write_text_atomic(
            spark,
            paths.output,
            file_name,
            f'encoding = "{UTF_8}"\n[paths]\n{path_entries}',
        )
        settings_file = f"{paths.output}/{file_name}"
    outcomes = run_pending_deliveries(
        spark, Settings.from_toml(filesystem.read_text(spark, settings_file))
    )
    ledger = [
        {
            "load_date": str(load_date),
            "kind": kind,
            **asdict(counts),
            "report_path": outcome.report_path,
        }
        for load_date, outcome in outcomes.items()
        for kind, counts in outcome.row_counts.items()
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(ledger)), _LEDGER_SCHEMA))
    )


def _land_archives(spark: SparkSession, data_dir: str, output_dir: str | None) -> Paths:
    landing_dirs = run_concurrently(
        spark,
        *[
            partial(unpack_exports, spark, data_dir, kind)
            for kind in (LISTINGS, REVIEWS)
        ],
    )
    return Paths(
        *landing_dirs, output=resolve_output_folder(spark, output_dir, "daily")
    )


def _stage_delivery(
    spark: SparkSession, delivery: Delivery, staging_dir: str, rules: QualityRules
) -> tuple[DataFrame, DataFrame, MissingColumns]:
    """Overwrite both staging tables in one commit and return their typed rows and any missing required columns."""
    staging_store = TableStore(spark, staging_dir)
    listings, reviews = delivery.read(spark)
    _, *missing_cols = run_concurrently(
        spark,
        lambda: staging_store.commit(
            build_staging_overwrite(LISTINGS, listings),
            build_staging_overwrite(REVIEWS, reviews),
        ),
        lambda: find_missing_columns(listings, rules.required_listing_columns),
        lambda: find_missing_columns(reviews, rules.required_review_columns),
    )
    staged_dfs = [
        cast_staged_columns(kind, staging_store.read(kind.staging_table))
        for kind in (LISTINGS, REVIEWS)
    ]
    return *staged_dfs, MissingColumns(*missing_cols)


def _write_dimensions(
    warehouse: Warehouse,
    load_date: date,
    listings_df: DataFrame,
    reviews_df: DataFrame,
    replace_reviews: bool,
) -> Batch:
    batch = Batch.of(
        listings_df,
        reviews_df,
        warehouse.tiers,
        summarize_staged_loads(listings_df, reviews_df) or [StagedLoad(load_date)],
    )
    loader.write_dimensions(warehouse, batch, replace_reviews=replace_reviews)
    return batch


def _count_rows(
    spark: SparkSession, source: Fingerprint, loaded_rows: loader.LoadedRows
) -> dict[str, RowCounts]:
    listing_counts_df = loaded_rows.listings.agg(
        F.count("*"), F.count_if("last_of_load")
    )
    (valid_count, snapshot_count), review_count = run_concurrently(
        spark, listing_counts_df.first, loaded_rows.review_facts.count
    )
    return {
        LISTINGS.name: RowCounts(
            source.listings,
            source.listings,
            source.listings - valid_count,
            valid_count - snapshot_count,
            snapshot_count,
        ),
        REVIEWS.name: RowCounts(
            source.reviews,
            source.reviews,
            source.reviews - review_count,
            0,
            review_count,
        ),
    }


def _write_quality_report(
    report_df: DataFrame, load_date: date, layout: OutputLayout
) -> tuple[list[str], str]:
    """Write the quality report, log which of its eight checks failed, and return their names and the report path."""
    written_reports = write_reports(report_df, layout.quality_reports)
    failed_checks = (
        explode_check_results(written_reports.rows).filter("not passed").collect()
    )
    for check in failed_checks:
        log.warning(
            "load %s failed the check %s: %s",
            check.load_date,
            check.check_name,
            check.message,
        )
    return [check.check_name for check in failed_checks], written_reports.path_of(
        load_date
    )


def _loaded_listings(star: StarSchema) -> DataFrame:
    grain = ["load_date", "listing_id"]
    snapshots_df = star.listing_snapshots(
        *grain,
        "host_id",
        "name",
        "neighbourhood",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
        "availability_365",
        "last_review",
    )
    reviews_per_version_df = (
        star[REVIEW_FACTS].groupBy("load_date", "listing_sk").count()
    )
    review_counts_df = (
        star.identify_listings(reviews_per_version_df)
        .groupBy(grain)
        .agg(F.sum("count").alias("reviews_loaded"))
    )
    return snapshots_df.join(review_counts_df, grain, "left").withColumn(
        "reviews_loaded", coalesce_zero("reviews_loaded")
    )

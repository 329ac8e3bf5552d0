"""Rebuild the warehouse from the staged loads and publish the three business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.hosts import rank_hosts
from lodgemart.analytics.markets import score_neighbourhoods
from lodgemart.analytics.pricing import SEGMENT_COLUMNS, build_price_recommendations
from lodgemart.config import Settings
from lodgemart.plans.layout import OutputLayout
from lodgemart.quality.report import quality_report
from lodgemart.session import run_concurrently
from lodgemart.sources import store
from lodgemart.sources.scratch import resolve_output_folder
from lodgemart.sources.tables import read_staged
from lodgemart.warehouse import loader
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import Warehouse


def publish_reports(
    warehouse: Warehouse, reports_dir: str, settings: Settings = Settings()
) -> store.TableStore:
    """Overwrite the pricing, host performance and market opportunity reports in a single commit."""
    star = StarSchema.of(warehouse)
    report_store = store.TableStore(warehouse.spark, reports_dir)
    report_store.commit(
        store.replace(
            "pricing", build_price_recommendations(star, settings.fair_band_pct)
        ),
        store.replace("host_performance", rank_hosts(star)),
        store.replace("market_opportunities", score_neighbourhoods(star)),
        warehouse_version=warehouse.store.version,
    )
    return report_store


def rebuild_warehouse_and_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Validate and load all staged data into a new warehouse, then publish the three reports from it.

    Returns a summary of the published pricing report per market segment: the listing count, the average
    price, and the number of underpriced, fair and overpriced listings.
    """
    layout = OutputLayout.under(resolve_output_folder(spark, output_dir, "rebuild"))
    warehouse = Warehouse.create(spark, layout.warehouse, settings.tiers)
    run_concurrently(
        spark,
        lambda: loader.load_incremental(warehouse, *read_staged(spark, data_dir)),
        lambda: quality_report(
            spark, data_dir, output_dir=layout.quality_reports, rules=settings.quality
        ),
    )
    pricing_df = publish_reports(warehouse, layout.reports, settings).read("pricing")
    return pricing_df.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("listings"),
        F.max("market_average").alias("market_average"),
        *[
            F.count_if(F.col("recommendation") == label).alias(label)
            for label in ("underpriced", "fair", "overpriced")
        ],
    )

"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lodgemart.analytics.hosts import top_hosts_per_neighbourhood
from lodgemart.analytics.identities import relisted_properties
from lodgemart.analytics.markets import neighbourhood_metrics
from lodgemart.analytics.pricing import get_current_prices, pricing_intelligence
from lodgemart.catalog import discover_jobs
from lodgemart.ingest.cleaning import clean_listings, clean_reviews, get_valid_reviews
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.ordered_groups import HOT_GROUP_OPTION
from lodgemart.quality.report import quality_summary
from lodgemart.sources.tables import read_table, table_path
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import SNAPSHOT_FACTS
from tests.comparing import assert_matches_spec
from tests.tables import make_star_tables, write_file, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", [clean_listings, clean_reviews])
def test_cleaning_has_no_shuffles_or_python_udfs(spark, sample_dir, plan_of, job):
    assert not re.search("Exchange|Python", plan_of(job(spark, sample_dir)))


def test_valid_review_filter_parses_dates_once(spark, sample_dir, plan_of):
    plan = plan_of(get_valid_reviews(read_table(spark, sample_dir, "raw_reviews")))
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_quality_summary_scans_each_export_once_without_joins(
    spark, sample_dir, plan_of
):
    plan = plan_of(quality_summary(spark, sample_dir))
    assert plan.count("FileScan") == 2 and "Join" not in plan


def test_pricing_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(get_current_prices(StarSchema.open(spark, sample_dir)), "formatted")
    assert "GreaterThan(price,0.00)" in plan and not re.search(
        "ReadSchema.*(name|availability_365)", plan
    )


def test_pricing_materializes_star_schema_join(spark, sample_dir):
    assert all(
        "/priced_" in file
        for file in pricing_intelligence(spark, sample_dir).inputFiles()
    )


def test_duplicate_coordinates_do_not_skew_partitions(spark, set_option, tmp_path):
    snapshots = [
        {"listing_id": key, "name": "Loft", "latitude": 1.0, "longitude": 2.0}
        for key in range(4000)
    ]
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", False)
    result_df = relisted_properties(
        spark, write_tables(tmp_path, **make_star_tables(snapshots))
    )
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1200
    )


def test_top_hosts_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(top_hosts_per_neighbourhood(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[neighbourhood.*3, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "pricing_intelligence",
        "host_performance",
        "market_opportunities",
        "nearby_price_comparison",
    ],
)
def test_reports_run_without_auto_broadcast_or_global_windows(
    spark, set_option, messy_dir, plan_of, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    report_df = discover_jobs()[name](spark, messy_dir)
    assert not re.search(
        r"NestedLoop|Cartesian|Python|Sort .*\n.*Exchange SinglePartition",
        plan_of(report_df),
    )
    assert_matches_spec(report_df, messy_dir, name)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("pricing_intelligence", "price_difference_pct"),
        ("market_opportunities", "opportunity_score"),
    ],
)
def test_reports_are_sorted_descending(spark, sample_dir, name, column):
    values = [row[column] for row in discover_jobs()[name](spark, sample_dir).collect()]
    assert values == sorted(values, reverse=True)


def test_join_to_aggregate_splits_skewed_partition(spark, set_option, plan_of):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("count_if(id < count)")
    assert joined_df.collect() == [(38_400,)]
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    ["load_listing_snapshots", "listing_version_changes", "warehouse_integrity_audit"],
)
def test_slicing_hot_listing_and_host_keys_preserves_results(
    spark, set_option, messy_dir, name
):
    set_option(HOT_GROUP_OPTION, 10)
    assert_matches_spec(discover_jobs()[name](spark, messy_dir), messy_dir, name)


def test_latest_load_filter_prunes_fact_partitions(spark, tmp_path, plan_of):
    tables = make_star_tables(
        [{"listing_id": 1, "load_date": date(2025, 1, day)} for day in (1, 2)]
    )
    write_file(
        tmp_path / "dim_neighbourhood.parquet",
        "dim_neighbourhood",
        tables["dim_neighbourhood"],
    )
    write_file(tmp_path / "flat.parquet", SNAPSHOT_FACTS, tables[SNAPSHOT_FACTS])
    unpartitioned_df = spark.read.parquet(str(tmp_path / "flat.parquet"))
    unpartitioned_df.write.partitionBy("load_date").parquet(
        table_path(str(tmp_path), SNAPSHOT_FACTS)
    )
    plan = plan_of(neighbourhood_metrics(spark, str(tmp_path)), "formatted")
    assert re.search(r"PartitionFilters: .*load_date#\d+ = Subquery", plan)

"""Tests for data skew handling: tasks stay balanced even if one listing or host has a third of the rows."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgemart.operators.spreading import TASK_ROWS_OPTION, salted_join
from lodgemart.quality.rejects import QUARANTINED_REVIEWS, rejected_reviews
from lodgemart.quality.report import build_reports
from lodgemart.sources.tables import read_staged
from lodgemart.warehouse import loads
from tests.comparing import assert_matches_spec, assert_same_rows
from tests.tables import write_tables

LOAD_DATE = date(2026, 3, 2)
TASK_ROWS = 400


@pytest.fixture(autouse=True)
def small_tasks(set_option):
    set_option(TASK_ROWS_OPTION, TASK_ROWS)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed input tables.

    One unnamed host owns a third of the listings. A third of the reviews are duplicates,
    and another third have a null listing ID.
    """
    listings = [
        {
            "row_id": key,
            "load_date": LOAD_DATE,
            "id": key,
            "host_id": key if key % 3 else 0,
        }
        for key in range(3000)
    ]
    reviewed_ids = [*range(1500), *[7] * 1500, *[None] * 1500]
    reviews = [
        {"listing_id": key, "date": "2026-01-05", "load_date": LOAD_DATE}
        for key in reviewed_ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), raw_listings=listings, raw_reviews=reviews
    )


def assert_written_evenly(table_path: Path, expected_count: int) -> None:
    row_counts = [
        pq.read_metadata(file).num_rows for file in table_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == expected_count and max(row_counts) < 2 * TASK_ROWS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, how):
    skewed_df = spark.range(2000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("nullif(id div 2, 0) AS key", "id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", how).collect(),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_review_fact_load_balances_tasks(spark, crowded_dir, tmp_path):
    appended_df = loads.load_review_facts(spark, crowded_dir, output_dir=str(tmp_path))
    assert_written_evenly(tmp_path / "fact_reviews", 3000)
    assert_matches_spec(appended_df, crowded_dir, "load_review_facts")


def test_review_quarantine_balances_tasks_for_null_listing_ids(
    spark, crowded_dir, tmp_path
):
    rejected_df = rejected_reviews(spark, crowded_dir, output_dir=str(tmp_path))
    assert_written_evenly(tmp_path / QUARANTINED_REVIEWS, 1500)
    assert_matches_spec(rejected_df, crowded_dir, "rejected_reviews")


def test_warehouse_load_balances_tasks_for_both_fact_tables(
    spark, crowded_dir, tmp_path
):
    result_df = loads.warehouse_load(spark, crowded_dir, output_dir=str(tmp_path))
    assert_written_evenly(tmp_path / "fact_reviews", 3000)
    assert_written_evenly(tmp_path / "fact_listing_snapshots", 3000)
    assert_matches_spec(result_df, crowded_dir, "warehouse_load")


def test_duplicate_review_check_scales_partitions_with_row_count(
    spark, crowded_dir, capsys
):
    reports_df = build_reports(*read_staged(spark, crowded_dir))
    reports_df.explain()
    num_partitions = max(12, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"listing_id#\d+L, date#\d+, {num_partitions}\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    failures = {check.name: check.failures for check in reports_df.first().checks}
    assert (
        failures["reviews_unique_listing_date"] == 2999
        and failures["reviews_completeness"] == 1500
    )

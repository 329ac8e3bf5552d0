"""Tests for data quality job outputs and rule configuration."""

from __future__ import annotations

import json
from datetime import date, datetime

import pyarrow.parquet as pq

from lodgemart.config import QualityRules
from lodgemart.quality.headers import export_header_check
from lodgemart.quality.rejects import (
    PASSING_LISTINGS,
    QUARANTINED_LISTINGS,
    quarantine_listings,
)
from lodgemart.quality.report import quality_report
from lodgemart.sources.csv_exports import BYTE_ORDER_MARK
from lodgemart.sources.store import TableStore
from lodgemart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import make_staged_listing, write_tables

LOAD_DATE = date(2026, 1, 5)


def test_valid_load_writes_passing_json_report(spark, tmp_path):
    reviews = [{"listing_id": 10, "date": "2026-01-01", "load_date": LOAD_DATE}]
    data_dir = write_tables(
        tmp_path / "data",
        raw_listings=[make_staged_listing(1, LOAD_DATE, 10)],
        raw_reviews=reviews,
    )
    checks = quality_report(
        spark, data_dir, output_dir=str(tmp_path / "reports")
    ).collect()
    assert len(checks) == 8 and all(check.overall_pass for check in checks)

    (report,) = (
        json.loads(path.read_text())
        for path in tmp_path.glob(f"reports/*/load_date={LOAD_DATE}/*.json")
    )
    assert report["overall_pass"] and datetime.fromisoformat(report["run_ts"]).tzinfo
    assert report["summary"] == {
        "total_listings": 1,
        "valid_listings": 1,
        "total_reviews": 1,
        "valid_reviews": 1,
    }
    assert all(
        check["message"] and check["details"]["rows_checked"] == 1
        for check in report["checks"]
    )


def test_missing_columns_and_custom_bounds_fail_checks_without_raising(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_listings=[make_staged_listing(1, LOAD_DATE, 10)]
    )
    (path,) = tmp_path.glob("raw_listings.parquet/*")
    pq.write_table(
        pq.read_table(path).drop_columns(["neighbourhood", "room_type"]), path
    )
    rules = QualityRules(latitude=(0, 10), required_review_columns=("DATE", "rating"))
    failed_df = (
        quality_report(spark, data_dir, rules=rules)
        .filter("not passed")
        .select("check_name", "failures")
    )
    expected = {
        "listings_schema": 2,
        "listings_completeness": 1,
        "listings_range": 1,
        "reviews_schema": 1,
    }
    assert dict(failed_df.collect()) == expected


def test_union_of_quarantined_and_passing_rows_equals_input(spark, messy_dir, tmp_path):
    result_df = quarantine_listings(spark, messy_dir, output_dir=str(tmp_path))
    quarantined_df, passing_df = map(
        TableStore(spark, tmp_path).read, (QUARANTINED_LISTINGS, PASSING_LISTINGS)
    )
    assert result_df.count() == quarantined_df.count() > 0
    combined_df = quarantined_df.drop("reasons").unionByName(passing_df)
    assert_same_rows(
        combined_df.collect(), read_table(spark, messy_dir, "raw_listings").collect()
    )


def test_header_check_ignores_case_but_not_whitespace(spark, tmp_path):
    contents = [
        f'{BYTE_ORDER_MARK}"Listing_ID",date\r\n1,"a\nb"\r\n\r\n',
        "listing_id, date",
        "",
    ]
    files = [
        {"file_id": key, "load_date": LOAD_DATE, "file_name": "a.csv", "content": text}
        for key, text in enumerate(contents)
    ]
    result_df = export_header_check(
        spark, write_tables(tmp_path, review_files=files)
    ).drop("kind", "load_date")
    assert sorted(result_df.collect()) == [
        (0, "", True, 1, 1, True),
        (1, "date", False, 1, 0, False),
        (2, "listing_id,date", False, 0, 0, False),
    ]

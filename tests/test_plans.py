"""Tests for the end-to-end pipelines, their settings and the CLI."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from lodgemart.cli import main
from lodgemart.config import Settings
from lodgemart.ingest.staging import Delivery
from lodgemart.plans.daily import daily_run_ledger, daily_warehouse_run, run_daily
from lodgemart.plans.layout import OutputLayout
from lodgemart.schemas import LISTING_EXPORT_SCHEMA, REVIEW_EXPORT_SCHEMA, STAR_TABLES
from lodgemart.sources.csv_exports import MissingExportError
from lodgemart.sources.store import TableStore
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS, Warehouse
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.tables import write_tables

COUNTERS = ("minimum_nights", "number_of_reviews", "availability_365")
LISTINGS_CSV = """id,host_id,neighbourhood,price,availability_365
1,7,Docks,$80,365
2,7,Docks,$100,365
3,8,Docks,$120,365
"""


def reference_loaded_rows(tables):
    review_load_dates = {file["load_date"] for file in tables["review_files"]}
    review_counts = Counter(
        (record["load_date"], by_hand.integer(record["listing_id"]))
        for record in by_hand.iter_export_records(
            tables["review_files"], REVIEW_EXPORT_SCHEMA
        )
        if by_hand.date_value(record["date"])
    )
    rows_by_key = {}
    for record in by_hand.iter_export_records(
        tables["listing_files"], LISTING_EXPORT_SCHEMA
    ):
        key = (record["load_date"], by_hand.integer(record["id"]))
        host_id = by_hand.integer(record["host_id"])
        if key[0] in review_load_dates and None not in (key[1], host_id):
            rows_by_key[key] = (
                *key,
                host_id,
                by_hand.trimmed(record["name"]),
                by_hand.trimmed(record["neighbourhood"]),
                by_hand.trimmed(record["room_type"]) or "Unknown",
                by_hand.cents_price(record["price"]),
                *[by_hand.integer(record[name], 32) for name in COUNTERS],
                by_hand.date_value(record["last_review"]),
                review_counts[key],
            )
    return list(rows_by_key.values())


def test_daily_runs_load_last_record_per_listing(
    spark, messy_dir, messy_tables, tmp_path
):
    loaded_df = daily_warehouse_run(spark, messy_dir, output_dir=str(tmp_path))
    assert_same_rows(loaded_df.collect(), reference_loaded_rows(messy_tables))

    layout = OutputLayout.under(str(tmp_path))
    assert all(name in Warehouse(spark, layout.warehouse).store for name in STAR_TABLES)
    assert len(list(Path(layout.quality_reports).rglob("*.json"))) == 2
    for table in ("staging_listings", "staging_reviews"):
        staged_df = TableStore(spark, layout.staging).read(table)
        assert staged_df.select("load_date").distinct().collect() == [
            (date(2026, 3, 3),)
        ]


def test_run_ledger_reconciles_record_counts(spark, tmp_path, caplog):
    day1, day2 = date(2026, 3, 2), date(2026, 3, 3)
    listings = {
        day1: "id,host_id,name\n1,7,A\n1,7, A\n1,7,B\n,7,C\n2,x,D\n",
        day2: "id,host_id\n2,7\n",
    }
    reviews = {
        day1: "listing_id,date\n1,2026-03-01\n1,2026-03-01\n2,2026-03-01\n1,soon\n",
        day2: "listing_id,date\n1,2026-03-01\n2,3/2/2026\n,2026-03-01\n",
        date(2026, 3, 4): "listing_id,date\n",
    }
    archives = {
        table: [
            {
                "file_id": day.day,
                "load_date": day,
                "file_name": "a.csv",
                "content": files[day],
            }
            for day in files
        ]
        for table, files in [("listing_files", listings), ("review_files", reviews)]
    }
    caplog.set_level("INFO", "lodgemart")
    ledger = sorted(
        daily_run_ledger(
            spark, write_tables(tmp_path / "in", **archives), output_dir=tmp_path
        ).collect()
    )
    assert [row[:-1] for row in ledger] == [
        (day1, "listings", 5, 5, 2, 1, 2),
        (day1, "reviews", 4, 4, 2, 0, 2),
        (day2, "listings", 1, 1, 0, 0, 1),
        (day2, "reviews", 3, 3, 1, 0, 2),
    ]
    assert "rows_dropped=2" in caplog.text and ledger[0].report_path in caplog.text

    report = json.loads(Path(ledger[0].report_path).read_text())
    details = {check["name"]: check["details"] for check in report["checks"]}
    assert details["listings_schema"]["required"] == [
        "id",
        "host_id",
        "neighbourhood",
        "room_type",
    ]
    assert details["listings_schema"]["missing"] == ["neighbourhood", "room_type"]
    assert details["reviews_schema"]["missing"] == []
    assert (
        details["listings_unique_id"]["total"],
        details["listings_unique_id"]["distinct"],
    ) == (5, 2)


def test_reads_paths_and_encoding_from_settings_file(spark, tmp_path):
    (tmp_path / "listings/load_date=2026-03-02").mkdir(parents=True)
    (tmp_path / "listings/load_date=2026-03-02/a.csv").write_bytes(
        "id,host_id,name\n1,7,Œuvre\n".encode("cp1252")
    )
    (tmp_path / "reviews").write_text("listing_id,date\n")
    paths = "".join(
        f"{name} = '{tmp_path / name}'\n" for name in ("listings", "reviews", "output")
    )
    (tmp_path / "settings.toml").write_text(f"encoding = 'cp1252'\n[paths]\n{paths}")
    assert (
        main(
            [
                "daily",
                "--settings",
                str(tmp_path / "settings.toml"),
                "--load-date",
                "2026-03-02",
            ]
        )
        == 0
    )
    assert (
        Warehouse(spark, tmp_path / "output/warehouse")
        .table("dim_listing")
        .first()
        .name
        == "Œuvre"
    )
    with pytest.raises(SystemExit):
        main(["daily"])


def test_missing_export_fails_run_without_writing_tables(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(LISTINGS_CSV)
    layout = OutputLayout.under(str(tmp_path / "out"))
    delivery = Delivery(
        date(2026, 3, 2), f"{tmp_path}/listings.csv", f"{tmp_path}/reviews.csv"
    )
    result = run_daily(spark, delivery, layout)
    assert not result.succeeded and isinstance(result.error, MissingExportError)
    assert (
        TableStore(spark, layout.staging).version == 0
        and not Warehouse(spark, layout.warehouse).exists
    )


def test_empty_delivery_is_validated_and_marked_finished(spark, tmp_path):
    (tmp_path / "export.csv").write_text("listing_id,date\n")
    load_date = date(2026, 3, 2)
    layout = OutputLayout.under(str(tmp_path / "out"))
    result = run_daily(
        spark,
        Delivery(load_date, f"{tmp_path}/export.csv", f"{tmp_path}/export.csv"),
        layout,
    )
    assert result.succeeded and result.failed_checks == ["listings_schema"]
    assert Warehouse(spark, layout.warehouse).finished_loads == [load_date]


def test_cli_runs_end_to_end_from_csv_to_reports(spark, tmp_path, capsys):
    (tmp_path / "listings.csv").write_text(LISTINGS_CSV)
    (tmp_path / "reviews.csv").write_text(
        "listing_id,date\n1,2026-03-01\n9,2026-03-01\n"
    )
    (tmp_path / "settings.toml").write_text(
        "fair_band_pct = 25\n[tiers]\nbudget = 90\n[quality]\nprice = [0, 110]\n"
    )
    output_dir = tmp_path / "out"
    common_args = [
        "--output",
        str(output_dir),
        "--settings",
        str(tmp_path / "settings.toml"),
    ]
    daily_args = [
        "daily",
        *common_args,
        "--load-date",
        "2026-03-02",
        "--listings",
        str(tmp_path / "listings.csv"),
        "--reviews",
    ]

    assert main(["reports", *common_args]) == 1
    assert main([*daily_args, str(tmp_path / "absent.csv")]) == 1
    assert main([*daily_args, str(tmp_path / "reviews.csv")]) == 0
    (report,) = (
        json.loads(path.read_text())
        for path in output_dir.glob("quality_reports/*/*/*.json")
    )
    failed = {
        check["name"]: check["failures"]
        for check in report["checks"]
        if not check["passed"]
    }
    assert failed == {
        "listings_schema": 1,
        "listings_completeness": 3,
        "listings_range": 1,
        "referential_integrity": 1,
    }
    warehouse = Warehouse(spark, output_dir / "warehouse")
    assert sorted(
        row.price_tier for row in warehouse.table(SNAPSHOT_FACTS).collect()
    ) == ["budget", "mid", "mid"]
    assert warehouse.table(REVIEW_FACTS).count() == 1

    assert main(["reports", *common_args]) == 0
    report_store = TableStore(spark, output_dir / "reports")
    assert {row.recommendation for row in report_store.read("pricing").collect()} == {
        "fair"
    }
    assert sorted(
        report_store.read("host_performance").select("ranking", "host_id").collect()
    ) == [(1, 7), (2, 8)]
    assert report_store.read("market_opportunities").count() == 1

    assert main(["run", "pricing_intelligence", "--data", warehouse.root]) == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.index("overpriced") < stdout.index("fair") < stdout.index("underpriced")
    )

    query_file = tmp_path / "query.sql"
    result_path = str(tmp_path / "result")
    query_file.write_text(
        f"SELECT max(price) AS top FROM {SNAPSHOT_FACTS} JOIN dim_host USING (host_sk) WHERE host_id = 7"
    )
    assert (
        main(
            ["sql", str(query_file), "--data", warehouse.root, "--result", result_path]
        )
        == 0
    )
    assert spark.read.parquet(result_path).collect() == [(100,)]


def test_staging_is_idempotent_and_feeds_downstream_jobs(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(LISTINGS_CSV)
    (tmp_path / "reviews.csv").write_text("listing_id,date\n")
    data_args = ["--data", str(tmp_path / "data")]
    result_path = str(tmp_path / "result")
    export_args = [
        "--listings",
        str(tmp_path / "listings.csv"),
        "--reviews",
        str(tmp_path / "reviews.csv"),
    ]
    for _ in range(2):
        assert (
            main(["stage", *data_args, *export_args, "--load-date", "2026-03-02"]) == 0
        )
    (tmp_path / "listings.csv").write_text(LISTINGS_CSV.replace("$80", "$85"))
    assert main(["stage", *data_args, *export_args, "--load-date", "2026-03-02"]) == 1
    assert (
        main(["run", "stream_quality_monitor", *data_args, "--result", result_path])
        == 0
    )
    assert spark.read.parquet(result_path).collect() == [
        (date(2026, 3, 2), 3, 3, 0, 3, 0)
    ]


def test_list_command_prints_job_summaries(capsys):
    assert main(["list"]) == 0
    assert "pricing_intelligence: Label each live listing" in capsys.readouterr().out


def test_example_settings_match_defaults():
    assert (
        Settings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == Settings()
    )


@pytest.mark.parametrize(
    "text",
    [
        "band = 3",
        'encoding = "utf-16"',
        "[tiers]\nbudget = 300",
        "[quality]\nprice = [5, 1]",
    ],
)
def test_rejects_unknown_or_inconsistent_settings(text):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_toml(text)

"""Verify that streaming jobs produce the same tables regardless of arrival order, batching, restarts or crashes."""

from __future__ import annotations

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgemart.schemas import LISTING_EXPORT_SCHEMA
from lodgemart.sources import store
from lodgemart.streaming import listings, monitors, reviews
from lodgemart.streaming.runner import Pace
from tests import by_hand
from tests.comparing import assert_matches_spec, assert_same_rows
from tests.tables import make_staged_listing, write_file, write_tables

STAGED_TABLES = ("raw_listings", "raw_reviews")


def crash_at_batch(monkeypatch, batch_id, *, committed):
    """Inject a failure in the given micro-batch, just before or just after its tables are committed."""
    original_publish = store.TableStore.publish

    def publish_or_crash(table_store, *writes, **progress):
        should_crash = progress.get("last_batch") == batch_id
        if committed or not should_crash:
            original_publish(table_store, *writes, **progress)
        if should_crash:
            raise OSError("power cut")

    monkeypatch.setattr(store.TableStore, "publish", publish_or_crash)


@pytest.mark.parametrize(
    ("job", "committed"),
    [
        (listings.stream_current_listings, True),
        (listings.stream_listing_versions, False),
        (reviews.stream_review_dedup, False),
        (reviews.stream_rolling_demand, True),
        (reviews.stream_review_listing_match, True),
        (monitors.stream_quality_monitor, True),
        (monitors.stream_price_alerts, True),
    ],
)
def test_stream_matches_spec_after_out_of_order_input_and_crash(
    spark, set_option, monkeypatch, messy_tables, tmp_path, job, committed
):
    set_option("spark.sql.shuffle.partitions", 2)
    data_path = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    trigger = Pace(max_files=1)
    shuffled = {
        name: random.Random(9).sample(messy_tables[name], len(messy_tables[name]))
        for name in STAGED_TABLES
    }
    data_dir = write_tables(
        data_path,
        files=2,
        **messy_tables | {name: shuffled[name][200:] for name in STAGED_TABLES},
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        crash_at_batch(patch, 1, committed=committed)
        job(spark, data_dir, output_dir=output_dir, pace=trigger)

    for name in STAGED_TABLES:
        write_file(
            data_path / f"{name}.parquet" / "late.parquet", name, shuffled[name][:200]
        )
    assert_matches_spec(
        job(spark, data_dir, output_dir=output_dir, pace=trigger),
        data_dir,
        job.__name__,
    )
    assert store.TableStore(spark, output_dir).progress == {"last_batch": 2}


def test_late_record_creates_version_from_previously_unchanged_record(spark, tmp_path):
    rows = [
        make_staged_listing(day, date(2026, 1, day), 10, name=name)
        for day, name in enumerate("AABA", 1)
    ]
    data_dir = write_tables(tmp_path / "data", raw_listings=[rows[0], rows[1], rows[3]])
    output_dir = str(tmp_path / "out")
    assert (
        listings.stream_listing_versions(spark, data_dir, output_dir=output_dir).count()
        == 1
    )

    write_file(
        tmp_path / "data/raw_listings.parquet/late.parquet", "raw_listings", [rows[2]]
    )
    history = sorted(
        listings.stream_listing_versions(
            spark, data_dir, output_dir=output_dir
        ).collect()
    )
    expected = [("A", 1, False), ("B", 3, False), ("A", 4, True)]
    assert [
        (row.name, row.effective_from.day, row.is_current) for row in history
    ] == expected


def test_reviews_match_late_listings_only_within_wait_limit(spark, tmp_path):
    pending_reviews = [
        {"listing_id": key, "load_date": date(2026, 1, 1)} for key in (35, 36)
    ]
    data_dir = write_tables(tmp_path / "data", raw_reviews=pending_reviews)
    output_dir = str(tmp_path / "out")

    def compute_wait_days():
        matches_df = reviews.stream_review_listing_match(
            spark, data_dir, output_dir=output_dir
        )
        return dict(matches_df.select("listing_id", "wait_days").collect())

    assert compute_wait_days() == {35: None, 36: None}
    late_listings = [
        make_staged_listing(1, date(2026, 2, 5), 35),
        make_staged_listing(2, date(2026, 2, 6), 36),
    ]
    write_file(
        tmp_path / "data/raw_listings.parquet/late.parquet",
        "raw_listings",
        late_listings,
    )
    assert compute_wait_days() == {35: 35, 36: None}


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert (
        listings.ingest_listing_files(spark, str(landing_dir), output_dir).count() == 0
    )
    for file_id, content in [(2, 'id,price\n1,"$1,250"\n'), (1, "price,id\n$5,2.0\n")]:
        partition_dir = landing_dir / "load_date=2026-03-02" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "listings.csv").write_text(content)
        ingested_df = listings.ingest_listing_files(spark, str(landing_dir), output_dir)
    assert sorted(ingested_df.select("id", "file_id", "price_clean").collect()) == [
        (1, 2, 1250.0),
        (2, 1, 5.0),
    ]


def test_archive_is_ingested_exactly_once_after_crash(
    spark, monkeypatch, messy_dir, messy_tables, tmp_path
):
    record_counts = Counter()
    loadable_counts = Counter()
    for record in by_hand.iter_export_records(
        messy_tables["listing_files"], LISTING_EXPORT_SCHEMA
    ):
        key = (
            record["file_id"],
            by_hand.price_tier(by_hand.price_value(record["price"])),
            record["load_date"],
        )
        record_counts[key] += 1
        loadable_counts[key] += None not in (
            by_hand.integer(record["id"]),
            by_hand.integer(record["host_id"]),
        )
    partial_dir = write_tables(
        tmp_path / "early", listing_files=messy_tables["listing_files"][:4]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        crash_at_batch(patch, 0, committed=True)
        listings.stream_export_ingest(
            spark, partial_dir, output_dir=str(tmp_path / "out")
        )
    result_df = listings.stream_export_ingest(
        spark, messy_dir, output_dir=str(tmp_path / "out")
    )
    assert_same_rows(
        result_df.collect(),
        [(*key, count, loadable_counts[key]) for key, count in record_counts.items()],
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "out")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            store.TableStore(spark, output_dir).progress.get("last_batch") != batch_id
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            listings.stream_current_listings,
            spark,
            data_dir,
            output_dir=output_dir,
            pace=trigger,
        )
        try:
            wait_for_batch(0)
            write_file(
                tmp_path / "new.parquet",
                "raw_listings",
                [make_staged_listing(1, date(2026, 1, 5), 10)],
            )
            (tmp_path / "new.parquet").rename(
                tmp_path / "data/raw_listings.parquet/new.parquet"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [row.listing_id for row in future.result().collect()] == [10]


def test_resume_fails_without_checkpoint(spark, messy_dir, tmp_path):
    store.TableStore(spark, tmp_path).publish(last_batch=5)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        listings.stream_current_listings(spark, messy_dir, output_dir=str(tmp_path))


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (listings.stream_current_listings, listings.CURRENT_LISTINGS, 20),
        (listings.stream_listing_versions, listings.LISTING_VERSIONS, 29),
    ],
)
def test_micro_batches_do_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path, job, table, rows
):
    initial_listings = [
        make_staged_listing(key, date(2026, 1, 1), key) for key in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", raw_listings=initial_listings)
    output_dir = tmp_path / "out"
    files = job(spark, data_dir, output_dir=str(output_dir), buckets=4).inputFiles()
    paths = [Path(file.removeprefix("file://")) for file in files]
    unaffected_files = {
        path: path.read_bytes()
        for path in paths
        if 0 not in pq.read_table(path)["listing_id"].to_pylist()
    }
    assert len(unaffected_files) == 3

    # Temporarily corrupt the unaffected buckets so the stream fails if it reads any of them.
    for path in unaffected_files:
        path.write_bytes(b"corrupted for the test")
    for day in range(2, 11):
        renamed_listing = make_staged_listing(
            100 + day, date(2026, 1, day), 0, name=f"Loft {day}"
        )
        write_file(
            tmp_path / f"data/raw_listings.parquet/{day}.parquet",
            "raw_listings",
            [renamed_listing],
        )
    job(spark, data_dir, output_dir=str(output_dir), buckets=4, pace=Pace(max_files=1))
    for path, content in unaffected_files.items():
        path.write_bytes(content)

    table_store = store.TableStore(spark, output_dir)
    assert (
        table_store.progress == {"last_batch": 9}
        and table_store.read(table).count() == rows
    )
    assert {f"file://{path}" for path in unaffected_files} < set(
        table_store.read(table).inputFiles()
    )
    assert len(table_store.unused_folders()) == 1

"""Tests for loading and maintaining a persisted warehouse."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgemart.quality.integrity import warehouse_integrity_audit
from lodgemart.schemas import DIMENSIONS, STAR_TABLES
from lodgemart.session import run_concurrently
from lodgemart.sources.tables import read_staged
from lodgemart.warehouse import loader, loads, maintenance
from lodgemart.warehouse.batch import Batch
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS, Warehouse
from tests.tables import make_staged_listing, make_star_tables, write_file, write_tables

FIRST, SECOND = date(2026, 1, 5), date(2026, 1, 6)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    listings = [
        make_staged_listing(1, FIRST, 10, last_review="2026-01-02"),
        make_staged_listing(2, FIRST, 20, host_id=None),
        make_staged_listing(3, SECOND, 10, name="Renamed", host_name="Bo", price="$99"),
        make_staged_listing(4, SECOND, 10, price="$600", room_type=" "),
        make_staged_listing(5, SECOND, 20, price="$1"),
        make_staged_listing(6, SECOND, 20, price="$100.004"),
    ]
    reviews = [
        {"listing_id": key, "date": "2026-01-03", "load_date": day}
        for key in (10, 20)
        for day in (FIRST, SECOND)
    ]
    return write_tables(
        tmp_path_factory.mktemp("staged"), raw_listings=listings, raw_reviews=reviews
    )


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    warehouse = Warehouse.create(spark)
    loader.load_incremental(warehouse, *read_staged(spark, data_dir))
    return warehouse


def read_staged_for_date(spark, data_dir, load_date):
    return [
        df.filter(F.col("load_date") == load_date)
        for df in read_staged(spark, data_dir)
    ]


def read_normalized_tables(spark, root):
    """Collect all tables, replacing surrogate keys with their rank because key gaps depend on load batching."""
    warehouse = Warehouse(spark, root)
    tables = dict(
        zip(
            STAR_TABLES,
            run_concurrently(
                spark, *[warehouse.table(name).collect for name in STAR_TABLES]
            ),
        )
    )
    keys = {
        f"{name.removeprefix('dim_')}_sk": [
            None,
            *sorted(row[0] for row in tables[name]),
        ]
        for name in DIMENSIONS
    }
    keys["last_review_date_sk"] = keys["date_sk"]

    def normalize_keys(row):
        return frozenset(
            (name, keys[name].index(value) if name in keys else value)
            for name, value in row.items()
        )

    return {
        name: Counter(normalize_keys(row.asDict()) for row in rows)
        for name, rows in tables.items()
    }


def test_snapshots_reference_matching_dimension_versions_and_include_measures(loaded):
    snapshots = loaded.table(SNAPSHOT_FACTS).join(loaded.table("dim_host"), "host_sk")
    actual = StarSchema.of(loaded).resolve(
        snapshots,
        "load_date",
        "listing_id",
        "name",
        "host_name",
        "room_type",
        "price",
        "estimated_revenue_365",
        "occupancy_rate",
        "price_tier",
    )
    assert sorted(actual.collect()) == [
        (
            FIRST,
            10,
            "Loft",
            "Ana",
            "Private room",
            Decimal("150.00"),
            82.19,
            0.4521,
            "mid",
        ),
        (
            SECOND,
            10,
            "Loft",
            "Ana",
            "Unknown",
            Decimal("600.00"),
            328.77,
            0.4521,
            "luxury",
        ),
        (
            SECOND,
            10,
            "Renamed",
            "Bo",
            "Private room",
            Decimal("99.00"),
            54.25,
            0.4521,
            "budget",
        ),
        (
            SECOND,
            20,
            "Loft",
            "Ana",
            "Private room",
            Decimal("100.00"),
            54.8,
            0.4521,
            "mid",
        ),
    ]


def test_reverted_change_creates_three_scd2_versions(loaded):
    first_noon = datetime(2026, 1, 5, 12)
    second_noon = datetime(2026, 1, 6, 12)
    history = (
        loaded.table("dim_listing").filter("listing_id = 10").orderBy("listing_sk")
    )
    assert history.select(
        "name", "effective_from", "effective_to", "is_current"
    ).collect() == [
        ("Loft", first_noon, second_noon, False),
        ("Renamed", second_noon, second_noon, False),
        ("Loft", second_noon, None, True),
    ]


def test_loaded_warehouse_has_valid_scd2_history_and_keys(spark, loaded):
    violations = {
        name: count
        for name, count in warehouse_integrity_audit(spark, loaded.root).collect()
        if count
    }
    assert violations == {"snapshot_grain": 1, "latest_on_closed": 1}


def test_warehouse_lists_loads_without_scanning_facts(loaded):
    load_history = StarSchema.of(loaded).loads()
    assert load_history.inputFiles() == []
    assert sorted(load_history.collect()) == [
        (FIRST, None, SECOND, 1),
        (SECOND, FIRST, None, 0),
    ]


def test_load_is_atomic_and_resumes_after_fact_write_failure(spark, data_dir, loaded):
    warehouse = Warehouse.create(spark)
    loader.load_incremental(warehouse, *read_staged_for_date(spark, data_dir, FIRST))
    before = read_normalized_tables(spark, warehouse.root)
    batch = Batch.of(*read_staged_for_date(spark, data_dir, SECOND))
    loader.write_dimensions(warehouse, batch)
    with pytest.raises(Exception, match="executor lost"):
        loader.write_facts(
            warehouse, batch.reviews.filter(F.raise_error("executor lost").isNull())
        )
    assert read_normalized_tables(spark, warehouse.root) == before

    restarted = Warehouse(spark, warehouse.root)
    pending_files = restarted.store.rows_of(
        restarted.pending_load.writes["dim_listing"]
    ).inputFiles()
    assert not any(
        folder in file
        for folder in restarted.unused_folders()
        for file in pending_files
    )
    loader.load_incremental(restarted, *read_staged(spark, data_dir))
    assert sorted(restarted.table("dim_listing").inputFiles()) == sorted(pending_files)
    assert read_normalized_tables(spark, warehouse.root) == read_normalized_tables(
        spark, loaded.root
    )

    version = restarted.store.version
    loader.load_incremental(restarted, *read_staged(spark, data_dir))
    assert restarted.store.version == version

    maintenance.roll_back(restarted, SECOND)
    assert read_normalized_tables(spark, warehouse.root) | {
        "dim_room_type": None
    } == before | {"dim_room_type": None}
    assert restarted.finished_loads == [FIRST]


def test_interrupted_load_restarts_when_new_rows_arrive(spark, data_dir, loaded):
    warehouse, (listings, reviews) = Warehouse.create(spark), read_staged(
        spark, data_dir
    )
    loader.write_dimensions(
        warehouse, Batch.of(listings.filter("row_id != 4"), reviews)
    )
    loader.load_incremental(Warehouse(spark, warehouse.root), listings, reviews)
    assert read_normalized_tables(spark, warehouse.root) == read_normalized_tables(
        spark, loaded.root
    )


def test_interrupted_load_uses_corrected_row_on_retry(spark, tmp_path):
    rows = [
        make_staged_listing(1, FIRST, 10, name="Wrong", price="$9999"),
        make_staged_listing(1, FIRST, 10, name="Fixed", price="$99"),
    ]
    original, corrected = (
        read_staged(spark, write_tables(tmp_path / row["name"], raw_listings=[row]))
        for row in rows
    )
    warehouse = Warehouse.create(spark)
    loader.write_dimensions(warehouse, Batch.of(*original))
    loader.load_incremental(Warehouse(spark, warehouse.root), *corrected)
    assert StarSchema.of(warehouse).latest_snapshots("name", "price").collect() == [
        ("Fixed", 99)
    ]


def test_late_arriving_rows_are_accepted_only_for_latest_load_date(spark, tmp_path):
    rows = [make_staged_listing(1, FIRST, 1), make_staged_listing(2, SECOND, 1)]
    reviews = [
        {"listing_id": key, "date": "2026-01-03", "load_date": SECOND} for key in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "data", raw_listings=rows, raw_reviews=reviews)
    output_dir = str(tmp_path / "out")
    loads.warehouse_load(spark, data_dir, output_dir=output_dir)

    write_file(
        tmp_path / "data/raw_listings.parquet/tail.parquet",
        "raw_listings",
        [make_staged_listing(3, SECOND, 2)],
    )
    states = loads.warehouse_load(spark, data_dir, output_dir=output_dir)
    assert sorted(
        states.select(
            "listing_id", "versions", "snapshot_rows", "review_rows"
        ).collect()
    ) == [
        (1, 1, 2, 1),
        (2, 1, 1, 1),
    ]

    partial_batch_dir = write_tables(
        tmp_path / "tail", raw_listings=[make_staged_listing(4, SECOND, 3)]
    )
    with pytest.raises(loader.HistoryConflictError, match=str(SECOND)):
        loads.warehouse_load(spark, partial_batch_dir, output_dir=output_dir)
    write_file(
        tmp_path / "data/raw_listings.parquet/older.parquet",
        "raw_listings",
        [make_staged_listing(5, FIRST, 3)],
    )
    with pytest.raises(loader.HistoryConflictError, match=str(FIRST)):
        loads.warehouse_load(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize(
    "job",
    [
        loads.load_dim_host,
        loads.load_dim_listing,
        loads.load_listing_snapshots,
        loads.load_review_facts,
    ],
)
def test_single_table_load_is_idempotent(spark, data_dir, tmp_path, job):
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir=output_dir)
    before = read_normalized_tables(spark, output_dir)
    job(spark, data_dir, output_dir=output_dir)
    backfill_dir = write_tables(
        tmp_path / "older",
        raw_listings=[make_staged_listing(1, date(2026, 1, 1), 10, host_name="Cy")],
    )
    with pytest.raises(loader.HistoryConflictError, match="roll the later loads back"):
        job(spark, backfill_dir, output_dir=output_dir)
    assert read_normalized_tables(spark, output_dir) == before


def test_closed_versions_are_not_rewritten(spark, tmp_path):
    rows = [
        make_staged_listing(day, date(2026, 1, day), 10, name=f"Loft {day}")
        for day in (1, 2, 3)
    ]
    listings, reviews = read_staged(spark, write_tables(tmp_path, raw_listings=rows))
    warehouse = Warehouse.create(spark)
    loader.load_incremental(warehouse, listings.filter("row_id < 3"), reviews)
    closed_version_files = {
        file
        for file in warehouse.table("dim_listing").inputFiles()
        if "is_current=false" in file
    }
    loader.load_incremental(warehouse, listings, reviews)
    versions = warehouse.table("dim_listing")
    assert closed_version_files and closed_version_files < set(versions.inputFiles())
    assert dict(versions.select("name", "is_current").collect()) == {
        "Loft 1": False,
        "Loft 2": False,
        "Loft 3": True,
    }


def test_new_commit_invalidates_pending_load(spark, data_dir):
    warehouse = Warehouse.create(spark)
    loader.write_dimensions(warehouse, Batch.of(*read_staged(spark, data_dir)))
    assert set(DIMENSIONS) <= set(warehouse.pending_load.writes)
    warehouse.store.publish()
    with pytest.raises(RuntimeError, match="no load that waits"):
        loader.write_facts(warehouse, None)


def test_rejects_out_of_order_load(spark, data_dir, loaded):
    with pytest.raises(ValueError, match="roll the later loads back"):
        loader.load(loaded, Batch.of(*read_staged_for_date(spark, data_dir, FIRST)))


def test_large_backlog_is_committed_in_batches(spark, tmp_path):
    load_dates = [date(2026, 1, day) for day in range(1, 21)]
    listings = [
        make_staged_listing(row_id, day, 10, name=f"Loft {row_id // 5}")
        for row_id, day in enumerate(load_dates)
    ]
    reviews = [
        {"listing_id": 10, "date": str(day), "load_date": day}
        for day in load_dates
        for _ in range(3)
    ]
    backlog_dir = write_tables(
        tmp_path, files=3, raw_listings=listings, raw_reviews=reviews
    )
    warehouse = Warehouse.create(spark)
    loader.load_incremental(warehouse, *read_staged(spark, backlog_dir))
    assert warehouse.finished_loads == load_dates
    assert sum(REVIEW_FACTS in folder for folder in warehouse.store.used_folders()) == 2
    assert [
        row["count"]
        for row in warehouse.table(REVIEW_FACTS).groupBy("listing_sk").count().collect()
    ] == [15] * 4


def test_create_raises_if_warehouse_exists(spark, loaded):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, loaded.root)


def test_new_surrogate_keys_do_not_collide_with_orphaned_fact_keys(spark, tmp_path):
    star_tables = make_star_tables(
        [{"listing_id": 1}, {"listing_id": 2}], [(3, FIRST, FIRST)]
    )
    star_tables["dim_listing"] = star_tables["dim_listing"][:1]
    data_dir = write_tables(
        tmp_path,
        **star_tables,
        raw_listings=[make_staged_listing(key, SECOND, key) for key in (10, 11)],
    )
    states = loads.warehouse_load(spark, data_dir).select(
        "listing_id", "snapshot_rows", "review_rows"
    )
    assert sorted(states.collect()) == [(1, 1, 0), (10, 1, 0), (11, 1, 0)]


def test_sparse_row_ids_do_not_exhaust_surrogate_keys(spark, tmp_path):
    rows = [
        make_staged_listing(2**62, FIRST, 1),
        make_staged_listing(-(2**62), FIRST, 2),
        make_staged_listing(0, SECOND, 3),
    ]
    batch = Batch.of(*read_staged(spark, write_tables(tmp_path, raw_listings=rows)))
    assert sorted(batch.listings.select("arrival", "listing_id").collect()) == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "job", [loads.load_dim_date, loads.load_dim_room_type, loads.load_dim_neighbourhood]
)
def test_lookup_dimension_load_is_idempotent(spark, messy_dir, tmp_path, job):
    first_run, second_run = (
        job(spark, messy_dir, output_dir=str(tmp_path)).collect() for _ in range(2)
    )
    assert any(row.is_new for row in first_run) and not any(
        row.is_new for row in second_run
    )
    assert len(first_run) == len(second_run)


def test_review_merge_is_idempotent(spark, messy_dir, messy_tables, tmp_path):
    inserted_count, rerun_count = (
        maintenance.merge_new_reviews(
            spark, messy_dir, output_dir=str(tmp_path)
        ).count()
        for _ in range(2)
    )
    assert inserted_count > 0 and rerun_count == 0
    assert (
        Warehouse(spark, tmp_path).table(REVIEW_FACTS).count()
        == len(messy_tables[REVIEW_FACTS]) + inserted_count
    )


def test_compaction_preserves_reviews_and_is_idempotent(spark, messy_dir, tmp_path):
    first_run = maintenance.compact_review_facts(
        spark, messy_dir, output_dir=str(tmp_path)
    ).collect()
    second_run = maintenance.compact_review_facts(
        spark, messy_dir, output_dir=str(tmp_path)
    ).collect()
    assert sorted(row[:-1] + (0,) for row in first_run) == sorted(second_run)
    assert (
        Warehouse(spark, tmp_path).table(REVIEW_FACTS).count()
        == StarSchema.open(spark, messy_dir).reviews().count()
    )


def test_rollback_also_drops_review_facts_loaded_after_last_snapshot(
    spark, messy_dir, tmp_path
):
    remaining_versions = maintenance.rollback_last_load(
        spark, messy_dir, output_dir=str(tmp_path)
    )
    warehouse = Warehouse(spark, tmp_path)
    for fact_table in (SNAPSHOT_FACTS, REVIEW_FACTS):
        assert warehouse.table(fact_table).agg(F.max("load_date")).first()[0] == date(
            2025, 10, 2
        )
    scd_cols = ["effective_from", "effective_to", "is_current"]
    reported = remaining_versions.filter("dimension = 'host'").select("sk", *scd_cols)
    assert sorted(
        warehouse.table("dim_host").select("host_sk", *scd_cols).collect()
    ) == sorted(reported.collect())
    assert all(
        str(tmp_path) in file
        for name in STAR_TABLES
        for file in warehouse.table(name).inputFiles()
    )

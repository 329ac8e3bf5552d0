"""Load batches into the warehouse.

A load has two phases. The first writes the dimensions and the version assignments of the batch's rows.
The second builds the facts from those and publishes all seven tables atomically, so readers never see new
versions without their snapshots. If a load fails between the phases, ``load_incremental`` resumes it
without merging the dimensions again, unless its staged rows have since changed.

The warehouse stores a fingerprint of every load. Rows staged or corrected after their load was applied
are therefore detected and either loaded or rejected, never silently skipped.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from lodgemart.ingest.cleaning import get_valid_reviews
from lodgemart.schemas import DIMENSIONS
from lodgemart.session import run_concurrently
from lodgemart.sources import store
from lodgemart.sources.scratch import scratch_scope
from lodgemart.sources.store import PendingWrite
from lodgemart.warehouse import dimensions, facts
from lodgemart.warehouse.batch import (
    Batch,
    StagedLoad,
    fingerprints,
    in_loads,
    summarize_staged_loads,
)
from lodgemart.warehouse.maintenance import roll_back
from lodgemart.warehouse.storage import (
    ALL_TABLES,
    REVIEW_FACTS,
    SNAPSHOT_FACTS,
    PendingLoad,
    Warehouse,
    replace_versions,
)

log = logging.getLogger(__name__)

HOST_VERSION_ASSIGNMENTS = "host_trace"
LISTING_VERSION_ASSIGNMENTS = "listing_trace"

# Maps each SCD Type 2 dimension to the targets of the jobs that write it.
_TARGETS_BY_DIMENSION = {
    "dim_host": (ALL_TABLES, SNAPSHOT_FACTS, "dim_host"),
    "dim_listing": (ALL_TABLES, SNAPSHOT_FACTS, REVIEW_FACTS, "dim_listing"),
}


class HistoryConflictError(ValueError):
    """Raised when staged rows cannot be applied without rewriting loads already in the warehouse."""


@dataclass(frozen=True)
class LoadedRows:
    """The rows written by a published load."""

    listings: DataFrame
    """The loadable listing rows. Those flagged ``last_of_load`` became snapshots and superseded the others."""
    review_facts: DataFrame | None


def load(warehouse: Warehouse, batch: Batch, *, replace_reviews: bool = False) -> None:
    """Load a batch. It may rerun the latest finished load, but must not contain earlier ones.

    Snapshots are upserted by listing version and load date. Reviews are appended, so a rerun duplicates
    them unless ``replace_reviews`` is set to overwrite the review facts for the batch's dates.
    """
    write_dimensions(warehouse, batch, replace_reviews=replace_reviews)
    write_facts(warehouse, batch.reviews)


def load_incremental(
    warehouse: Warehouse,
    listings: DataFrame,
    reviews: DataFrame,
    *,
    loads_per_batch: int = 16,
) -> None:
    """Load staged rows incrementally: resume any interrupted load, then apply all new load dates.

    A long backlog is published ``loads_per_batch`` loads at a time. This bounds the work lost on failure,
    the number of partitions a task writes to, and the number of versions a review is compared with.

    If the latest finished load has late-arriving rows or corrections, it is rolled back and reloaded. Any other
    change to a finished load raises ``HistoryConflictError``.
    """
    staged_loads = summarize_staged_loads(listings, reviews)
    _roll_back_if_restated(warehouse, staged_loads)
    unapplied_loads = get_unapplied_loads(warehouse, ALL_TABLES, staged_loads)
    for start in range(0, len(unapplied_loads), loads_per_batch):
        loads = unapplied_loads[start : start + loads_per_batch]
        pending = warehouse.pending_load
        if pending and pending.loads == fingerprints(loads):
            log.info("resuming the load of %s at its facts", _days(pending.loads))
        else:
            with scratch_scope(warehouse.spark):
                write_dimensions(
                    warehouse, Batch.of(listings, reviews, warehouse.tiers, loads)
                )
        write_facts(warehouse, get_valid_reviews(reviews.filter(in_loads(loads))))


def get_unapplied_loads(
    warehouse: Warehouse, target: str, staged_loads: Sequence[StagedLoad]
) -> list[StagedLoad]:
    """Return the staged loads not yet applied to ``target``. Raise if an applied load has changed."""
    applied_fingerprints = warehouse.applied(target)
    if changed_dates := [
        load.day
        for load in staged_loads
        if applied_fingerprints.get(load.day, load.fingerprint) != load.fingerprint
    ]:
        raise HistoryConflictError(
            f"the staged rows of {_days(changed_dates)} differ from those that were loaded; "
            f"stage the loads from {changed_dates[0]} on in full, and roll them back first"
        )
    loaded_dates = {*applied_fingerprints, *warehouse.finished_loads}
    return [load for load in staged_loads if load.day not in loaded_dates]


def write_dimensions(
    warehouse: Warehouse, batch: Batch, *, replace_reviews: bool = False
) -> None:
    """Phase one: write the five merged dimensions concurrently and record the load as pending."""
    merge_tasks = [
        partial(write_dimension, warehouse, name, batch) for name in DIMENSIONS
    ]
    with scratch_scope(warehouse.spark):
        dimension_writes = run_concurrently(warehouse.spark, *merge_tasks)
    warehouse.save_pending(
        PendingLoad(
            fingerprints(batch.loads),
            replace_reviews,
            dict(ChainMap(*dimension_writes)),
        )
    )
    log.info("dimensions written for %s", _days(batch.load_dates))


def write_facts(warehouse: Warehouse, reviews: DataFrame | None) -> LoadedRows:
    """Phase two: write the facts of the pending load, given its valid reviews, and publish it.

    If ``reviews`` is ``None``, the review fact table is unchanged and the load is not marked as finished.
    """
    pending = warehouse.pending_load
    if pending is None:
        raise RuntimeError(f"{warehouse.root} has no load that waits for its facts")
    (
        host_assignments,
        listing_assignments,
        dim_neighbourhood,
        dim_room_type,
        dim_date,
    ) = (
        warehouse.store.rows_of(pending.writes[name])
        for name in (
            HOST_VERSION_ASSIGNMENTS,
            LISTING_VERSION_ASSIGNMENTS,
            "dim_neighbourhood",
            "dim_room_type",
            "dim_date",
        )
    )
    with scratch_scope(warehouse.spark):
        listing_count = sum(
            fingerprint.listings for fingerprint in pending.loads.values()
        )
        snapshots = facts.snapshot_rows(
            listing_assignments,
            host_assignments,
            dim_neighbourhood,
            dim_room_type,
            dim_date,
            listing_count,
        )
        if SNAPSHOT_FACTS in warehouse.store:
            existing_snapshots = warehouse.table(SNAPSHOT_FACTS, pending.loads)
            snapshots = snapshots.unionByName(
                facts.drop_replaced_snapshots(existing_snapshots, listing_assignments)
            )
        changes = [
            store.replace_partitions(
                SNAPSHOT_FACTS, snapshots, "load_date", pending.loads
            )
        ]
        if reviews is not None:
            review_count = sum(
                fingerprint.reviews for fingerprint in pending.loads.values()
            )
            review_facts = facts.review_rows(
                reviews, listing_assignments, dim_date, review_count
            )
            dates_to_overwrite = pending.loads if pending.replace_reviews else []
            changes.append(
                store.replace_partitions(
                    REVIEW_FACTS, review_facts, "load_date", dates_to_overwrite
                )
            )
        writes = [
            *[pending.writes[name] for name in DIMENSIONS],
            *warehouse.store.write_all(*changes),
        ]

    warehouse.publish(
        writes, SNAPSHOT_FACTS if reviews is None else ALL_TABLES, pending.loads
    )
    log.info("facts written and load published for %s", _days(pending.loads))
    loaded_listings = listing_assignments.filter(~dimensions.is_stored_version())
    return LoadedRows(
        loaded_listings,
        None if reviews is None else warehouse.store.rows_of(writes[-1]),
    )


def write_dimension(
    warehouse: Warehouse, name: str, batch: Batch
) -> dict[str, PendingWrite]:
    """Merge the batch into one dimension and write it, along with any version assignments, without publishing."""
    latest_date = max(
        (
            load_date
            for target in _TARGETS_BY_DIMENSION.get(name, ())
            for load_date in warehouse.applied(target)
        ),
        default=date.min,
    )
    if late_dates := [
        load_date for load_date in batch.load_dates if load_date < latest_date
    ]:
        raise HistoryConflictError(
            f"{name} cannot take {_days(late_dates)} after {latest_date}; roll the later loads back first"
        )
    tables, writes = warehouse.store, {}

    def save_table(table_name: str, df: DataFrame) -> DataFrame:
        writes[table_name] = tables.write(store.replace(table_name, df))
        return tables.rows_of(writes[table_name])

    def build_scd_change(
        assignments: DataFrame, surrogate_key: str
    ) -> store.TableChange:
        if name not in tables or tables.is_linked(name):
            return replace_versions(
                name, dimensions.merge_versions(existing_df, assignments, surrogate_key)
            )
        # Closed versions are immutable, so newly closed ones are appended to their partition.
        merged_df = dimensions.merge_versions(
            existing_df.filter("is_current"), assignments, surrogate_key
        )
        return store.replace_partitions(name, merged_df, "is_current", ["true"])

    existing_df = warehouse.table(name)
    max_key = warehouse.highest_key(name)
    listing_count = batch.staged_listings
    match name:
        case "dim_date":
            change = store.replace(
                name,
                dimensions.extend_calendar(existing_df, max_key, batch.calendar_spans),
            )
        case "dim_room_type":
            change = store.replace(
                name, dimensions.add_room_types(existing_df, max_key, batch.listings)
            )
        case "dim_neighbourhood":
            change = store.replace(
                name,
                dimensions.add_neighbourhoods(existing_df, max_key, batch.listings),
            )
        case "dim_host":
            assignments = dimensions.assign_host_versions(
                existing_df,
                max_key,
                batch.listings,
                listing_count,
                partial(save_table, HOST_VERSION_ASSIGNMENTS),
            )
            change = build_scd_change(assignments, "host_sk")
        case "dim_listing":
            assignments = dimensions.assign_listing_versions(
                existing_df,
                max_key,
                batch.listings,
                listing_count,
                partial(save_table, LISTING_VERSION_ASSIGNMENTS),
            )
            change = build_scd_change(assignments, "listing_sk")
        case _:
            raise ValueError(f"{name} is not a dimension")
    return {**writes, name: warehouse.write_with_new_keys(change, max_key)}


def _roll_back_if_restated(
    warehouse: Warehouse, staged_loads: Sequence[StagedLoad]
) -> None:
    """Roll back the latest load if it is the only one that changed and it can be fully reloaded from staging."""
    applied_fingerprints = warehouse.applied()
    changed_loads = [
        load
        for load in staged_loads
        if applied_fingerprints.get(load.day, load.fingerprint) != load.fingerprint
    ]
    if not changed_loads or changed_loads[0].day != (
        latest_date := max(applied_fingerprints)
    ):
        return
    is_in_order = all(
        load.day in applied_fingerprints or load.day > latest_date
        for load in staged_loads
    )
    if (
        is_in_order
        and changed_loads[0].fingerprint.may_restate(applied_fingerprints[latest_date])
        and not warehouse.adopted_rows_since(latest_date)
    ):
        log.warning(
            "the staged rows of %s have changed, so that day is loaded again",
            latest_date,
        )
        roll_back(warehouse, latest_date)


def _days(load_dates: Collection[date]) -> str:
    return ", ".join(map(str, load_dates)) or "no load dates"

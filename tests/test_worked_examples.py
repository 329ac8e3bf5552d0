"""Test jobs on small synthetic inputs against hand-calculated results covering nulls, ties and boundary values."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, time
from decimal import Decimal
from typing import NamedTuple

import pytest

from lodgemart.catalog import discover_jobs
from tests.comparing import assert_same_rows
from tests.tables import Rows, make_staged_listing, make_star_tables, write_tables

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))


class Example(NamedTuple):
    """A test case with input tables, result columns to compare, and the rows expected after the ``where`` filter."""

    tables: dict[str, Rows]
    columns: str
    rows: list[tuple]
    where: str = "true"


def at_noon(day):
    return day and datetime.combine(day, time(12))


def staged(*listings, reviews=(), **existing_tables):
    """Build staging tables from tuples.

    Listings are (load_date, id, column values) in file order; reviews are (load_date, listing_id, date).
    """
    return {
        "raw_listings": [
            make_staged_listing(row_id, load_date, key, **values)
            for row_id, (load_date, key, values) in enumerate(listings, 1)
        ],
        "raw_reviews": [
            {"load_date": load_date, "listing_id": key, "date": raw_date}
            for load_date, key, raw_date in reviews
        ],
        **existing_tables,
    }


def make_star_schema(columns, *snapshots, reviews=(), **overrides):
    """Build a star schema from snapshot rows with the given columns, applying any table overrides."""
    return (
        make_star_tables(
            [dict(zip(columns.split(), row)) for row in snapshots], reviews
        )
        | overrides
    )


def version(
    entity, surrogate_key, natural_key, start=date(2020, 1, 1), end=None, **attributes
):
    """Build an SCD Type 2 row for ``dim_listing`` or ``dim_host``."""
    validity = {
        "effective_from": at_noon(start),
        "effective_to": at_noon(end),
        "is_current": end is None,
    }
    return {
        f"{entity}_sk": surrogate_key,
        f"{entity}_id": natural_key,
        **validity,
        **attributes,
    }


LOAD_EXAMPLES = {
    "load_dim_host": Example(
        staged(
            *[(JAN, 1, {"host_name": name}) for name in ("A", "B", " A ")],
            (JAN, 2, {"host_id": 2, "host_name": " "}),
            (FEB, 2, {"host_id": 2, "host_name": "b"}),
            (FEB, None, {"host_name": "Z"}),
            dim_host=[version("host", 5, 2, host_name=None)],
        ),
        "host_id version_no host_name effective_to is_current",
        [
            (1, 1, "A", at_noon(JAN), False),
            (1, 2, "B", None, True),
            (2, 1, None, at_noon(FEB), False),
            (2, 2, "b", None, True),
        ],
    ),
    "load_dim_listing": Example(
        staged(
            *[
                (JAN, 1, {"latitude": latitude})
                for latitude in (0.0, 6e-10, 1e-9, None, None)
            ],
            (FEB, 1, {"latitude": None, "name": " Loft "}),
            (FEB, 1, {"name": "Skipped", "host_id": None}),
            (MAR, 1, {"latitude": None, "name": "LOFT"}),
        ),
        "version_no name latitude effective_from effective_to",
        [
            (1, "Loft", 0.0, at_noon(JAN), at_noon(JAN)),
            (2, "Loft", 1e-9, at_noon(JAN), at_noon(JAN)),
            (3, "Loft", None, at_noon(JAN), at_noon(MAR)),
            (4, "LOFT", None, at_noon(MAR), None),
        ],
    ),
    "load_review_facts": Example(
        staged(
            (JAN, 1, {"name": "A"}),
            (JAN, 1, {"name": " B "}),
            (FEB, 2, {}),
            reviews=[
                (JAN, 1, "2025-01-01"),
                (JAN, 1, "1/1/2025"),
                (JAN, 1, "2025-02-30"),
                (JAN, 2, "2025-01-01"),
                (FEB, 2, "2025-01-01"),
                (FEB, 3, "2025-01-01"),
                (FEB, None, "2025-01-01"),
            ],
            dim_listing=[version("listing", 9, 3, name="Stored")],
        ),
        "load_date listing_id review_date listing_name fact_rows",
        [(JAN, 1, JAN, "B", 2), (FEB, 2, JAN, "Loft", 1), (FEB, 3, JAN, "Stored", 1)],
    ),
    "warehouse_load_restart": Example(
        staged(
            (JAN, 1, {}),
            (FEB, 1, {"name": "B"}),
            (FEB, 1, {}),
            (FEB, 2, {}),
            reviews=[
                (JAN, 2, "2025-01-01"),
                (FEB, 2, "2025-01-01"),
                (FEB, 2, "2025-01-01"),
            ],
        ),
        "load_date versions_added snapshot_listings review_rows",
        [(JAN, 1, 1, 0), (FEB, 3, 2, 2)],
    ),
    "warehouse_same_day_rerun": Example(
        staged(
            (JAN, 2, {}),
            (FEB, 1, {"name": "Old"}),
            (FEB, 1, {"price": "$9.995"}),
            reviews=[
                (FEB, 1, "2025-01-01"),
                (FEB, 1, "2025-01-01"),
                (FEB, 1, None),
                (JAN, 1, "2025-01-01"),
            ],
        ),
        "run_no listing_id versions snapshot_rows price review_rows",
        [(1, 1, 1, 1, 10, 2), (2, 1, 1, 1, 10, 4), (3, 1, 1, 1, 10, 2)],
    ),
    "rebuild_warehouse_and_reports": Example(
        staged(
            (JAN, 9, {}),
            (FEB, 1, {"price": "1"}),
            (FEB, 8, {"neighbourhood": "Hill"}),
            *[
                (FEB, key, {"price": price})
                for key, price in enumerate(["0", "85", "115", "85.01", "114.99"])
            ],
        ),
        "neighbourhood listings market_average underpriced fair overpriced",
        [("Docks", 4, 100.0, 1, 2, 1)],
    ),
    "new_listing_keys": Example(
        staged(
            (FEB, 3, {}),
            (JAN, 4, {"host_id": None}),
            (JAN, 5, {}),
            (JAN, 5, {}),
            (JAN, 1, {}),
            (FEB, 4, {}),
            dim_listing=[version("listing", 70, 1, end=JAN)],
        ),
        "listing_id listing_sk first_load_date first_row_id",
        [(5, 71, JAN, 3), (3, 72, FEB, 1), (4, 73, FEB, 6)],
    ),
    "neighbourhood_respelling_versions": Example(
        staged(
            *[
                (JAN, 1, {"neighbourhood": name})
                for name in ("Łąka", "ŁĄKA", " Łąka", None)
            ],
            (FEB, None, {}),
        ),
        "place_name version_no neighbourhood effective_to",
        [
            ("łąka", 1, "Łąka", at_noon(JAN)),
            ("łąka", 2, "ŁĄKA", None),
            (None, 1, None, None),
        ],
    ),
}

QUALITY_EXAMPLES = {
    "export_change_feed": Example(
        staged(
            (JAN, 1, {"price": "$90.00"}),
            (JAN, 2, {}),
            (JAN, 3, {}),
            (FEB, 1, {"price": "90", "name": " Loft"}),
            (FEB, 2, {}),
            (FEB, 2, {"name": "LOFT", "price": None}),
            (FEB, 3, {"host_id": None}),
            (FEB, 4, {}),
        ),
        "load_date id change changed_fields",
        [
            (FEB, 2, "changed", "name,price"),
            (FEB, 3, "removed", None),
            (FEB, 4, "added", None),
        ],
    ),
    "export_drift": Example(
        staged(
            *[
                (JAN, key, {"neighbourhood_group": "NS"[key % 2], "latitude": key % 2})
                for key in range(40)
            ],
            *[
                (FEB, key, {"neighbourhood_group": "NS"[key % 2], "latitude": key % 2})
                for key in range(30)
            ],
            *[
                (MAR, key, {"neighbourhood_group": "N", "latitude": 0})
                for key in range(29)
            ],
        ),
        "load_date feature",
        [(FEB, "volume"), (MAR, "ward"), (MAR, "area")],
        where="drifted",
    ),
    "duplicate_listing_ids": Example(
        staged(
            *[(JAN, key, {}) for key in (1, 1, 2, None, None, 3)],
            (JAN, 2, {"name": "Loft "}),
            (FEB, 3, {}),
        ),
        "id row_count variants conflicting first_row_id last_row_id",
        [(1, 2, 1, False, 1, 2), (2, 2, 2, True, 3, 7)],
    ),
    "duplicate_reviews": Example(
        staged(
            reviews=[
                *[(JAN, None, None)] * 3,
                *[(JAN, 1, "1/2/2025"), (FEB, 1, "1/2/2025")] * 2,
                (JAN, 1, "01/2/2025"),
            ]
        ),
        "load_date listing_id date copies other_loads",
        [
            (JAN, None, None, 3, 0),
            (JAN, 1, "1/2/2025", 2, 1),
            (FEB, 1, "1/2/2025", 2, 1),
        ],
    ),
    "listing_column_profile": Example(
        staged(
            *[
                (JAN, 1, {"name": name, "latitude": latitude})
                for name, latitude in [("🌿🌿", 0.0), (" ", -0.0), (None, 2.5)]
            ]
        ),
        "column_name row_count null_count distinct_count blank_count max_length min_value max_value",
        [
            ("id", 3, 0, 1, None, None, None, None),
            ("name", 3, 1, 2, 1, 2, None, None),
            ("latitude", 3, 0, 2, None, None, 0.0, 2.5),
            ("license", 3, 3, 0, 0, None, None, None),
        ],
        where="column_name IN ('id', 'name', 'latitude', 'license')",
    ),
    "price_text_audit": Example(
        staged(
            *[
                (JAN, 1, {"price": price})
                for price in ("$1,250.00", "1e2", "1.005", "1.005", "free", None)
            ]
        ),
        "price price_value checked_price verdict row_count",
        [
            ("1e2", 100.0, None, "cleaning_only", 1),
            ("1.005", 1.005, Decimal("1.01"), "rounded", 2),
            ("free", None, None, "unreadable", 1),
        ],
    ),
    "rejected_reviews": Example(
        staged(
            (JAN, 1, {}),
            (JAN, 2, {"host_id": None}),
            (FEB, 2, {}),
            reviews=[
                (JAN, None, None),
                (JAN, 1, None),
                *[
                    (JAN, key, raw_date)
                    for key in (1, 2)
                    for raw_date in ("1/1/2025", "x")
                ],
            ],
        ),
        "listing_id date reason retry_load_date",
        [
            (None, None, "missing_listing_id", None),
            (1, None, "missing_date", None),
            (1, "x", "bad_date", None),
            (2, "1/1/2025", "unknown_listing", FEB),
            (2, "x", "unknown_listing", None),
        ],
    ),
    "orphan_reviews": Example(
        staged(
            (JAN, 1, {}),
            (JAN, 2, {}),
            (MAR, 2, {}),
            (MAR, 3, {}),
            (FEB, 5, {"host_id": None}),
            reviews=[(FEB, key, "x") for key in (1, 2, 3, 4, 4, 5, None)],
            dim_listing=[version("listing", 1, 1, end=JAN)],
        ),
        "listing_id review_rows known_from",
        [
            (1, 1, "warehouse"),
            (2, 1, "earlier_load"),
            (3, 1, "later_load"),
            (4, 2, "nowhere"),
        ],
    ),
    "host_count_reconciliation": Example(
        make_star_schema(
            "listing_id host_id calculated_host_listings_count",
            (1, 1, 3),
            (2, 1, 5),
            (3, 1, None),
            (4, 2, None),
        ),
        "host_id actual_listings disagreeing min_reported max_reported",
        [(1, 3, 1, 3, 5)],
    ),
    "review_counter_reconciliation": Example(
        make_star_schema(
            "listing_id load_date number_of_reviews number_of_reviews_ltm",
            (1, APR, 3, 2),
            (2, APR, 0, 0),
            (3, APR),
            reviews=[
                (1, day, APR)
                for day in (
                    date(2024, 4, 1),
                    date(2024, 4, 2),
                    APR,
                    APR,
                    date(2025, 4, 2),
                )
            ],
        ),
        "listing_id counted_total counted_ltm counted_last agrees",
        [(1, 3, 2, APR, False), (2, 0, 0, None, True), (3, 0, 0, None, False)],
    ),
}

HOST_AND_LISTING_EXAMPLES = {
    "host_concentration": Example(
        make_star_schema(
            "listing_id host_id neighbourhood",
            (1, 8, "Docks"),
            (2, 7, "Docks"),
            (3, 8, None),
        ),
        "neighbourhood listings hosts concentration top_host_id top_share multi_host_share",
        [("Docks", 2, 2, 0.5, 7, 0.5, 0.5), (None, 1, 1, 1.0, 8, 1.0, 1.0)],
    ),
    "host_portfolios_as_of": Example(
        make_star_schema(
            "listing_id load_date",
            (1, MAR),
            (1, APR),
            (2, APR),
            dim_host=[
                version("host", 1, 1, end=APR, host_name="Ana"),
                version("host", 2, 1, APR, host_name="ANA"),
            ],
        ),
        "as_of listings host_name current_name renamed_since",
        [(APR, 1, "Ana", "ANA", True), (date(2025, 7, 1), 2, "ANA", "ANA", False)],
        where="as_of < '2025-08-01'",
    ),
    "shared_licenses": Example(
        make_star_schema(
            "listing_id host_id license",
            (1, 1, "STR-1"),
            (2, 2, "str 1"),
            (3, 1, "Exempt"),
            (4, 2, "Exempt"),
            (5, 1, "7"),
            (6, 1, "#7"),
            (7, 1, "8"),
        ),
        "license_key listings hosts first_listing_id across_hosts",
        [("STR1", 2, 2, 1, True), ("7", 2, 1, 5, False)],
    ),
    "operator_networks": Example(
        make_star_schema(
            "listing_id host_id license load_date",
            (1, 3, "a1", JAN),
            (1, 3, "a1", FEB),
            (2, 9, "A-1", FEB),
            (3, 9, "b2"),
            (4, 2, "B2"),
            (5, 2, "x"),
            (6, 1, "x"),
        ),
        "host_id operator_id operator_hosts operator_listings",
        [(1, 1, 1, 1), (2, 2, 3, 5), (3, 2, 3, 5), (9, 2, 3, 5)],
    ),
    # At the equator, 0.0008 degrees is 89 m and 0.001 degrees is 111 m.
    "relisted_properties": Example(
        make_star_schema(
            "listing_id name latitude longitude",
            (4, "Loft", 0, 179.9988),
            (2, " LOFT", 0, 179.9996),
            (3, "loft", 0, -179.9996),
            (1, "Loft", 0, -179.9986),
            (5, "Lo ft", 0, 179.9996),
            (6, None, 0, 0),
            (7, None, 0, 0),
        ),
        "listing_id property_id listings",
        [(2, 2, 3), (3, 2, 3), (4, 2, 3)],
    ),
    "current_listing_view": Example(
        make_star_schema(
            "listing_id price availability_365",
            (1, 100, 73),
            (2, 100.01, None),
            (3, None, 400),
            dim_host=[
                version("host", 1, 1, end=JAN, host_name="Old"),
                version("host", 2, 1, JAN, host_name="New"),
            ],
        ),
        "listing_id host_name estimated_revenue_365 occupancy_rate price_tier",
        [
            (1, "New", 20.0, 0.8, "budget"),
            (2, "New", 0.0, 1.0, "mid"),
            (3, "New", None, 0.0, "unknown"),
        ],
    ),
    "listing_presence_spells": Example(
        make_star_schema(
            "listing_id load_date", (1, JAN), (1, FEB), (2, MAR), (1, APR)
        ),
        "listing_id spell_no first_load_date last_load_date loads ended_on",
        [(1, 1, JAN, FEB, 2, MAR), (1, 2, APR, APR, 1, None), (2, 1, MAR, MAR, 1, APR)],
    ),
    "listing_cohort_retention": Example(
        make_star_schema(
            "listing_id load_date", (1, JAN), (2, JAN), (3, FEB), (1, MAR)
        ),
        "cohort load_date listings retention",
        [
            (JAN, JAN, 2, 1.0),
            (JAN, FEB, 0, 0.0),
            (JAN, MAR, 1, 0.5),
            (FEB, FEB, 1, 1.0),
            (FEB, MAR, 0, 0.0),
        ],
    ),
    "listing_transfers": Example(
        make_star_schema(
            "listing_id load_date host_id price",
            (1, JAN, 1, 50),
            (1, FEB, 99, 60),
            (1, MAR, 2, 70),
            (1, APR, 2, 80),
            dim_host=[version("host", 1, 1), version("host", 2, 2)],
        ),
        "load_date host_id price previous_load_date previous_host_id previous_price",
        [(MAR, 2, 70, JAN, 1, 50)],
    ),
}

MARKET_EXAMPLES = {
    "market_stats": Example(
        make_star_schema(
            "listing_id neighbourhood price",
            *[
                (key, None, price)
                for key, price in enumerate([10, 10, 21, 59, 0, None])
            ],
            (8, "Hill", 5),
            (9, "Hill", 5),
        ),
        "neighbourhood comparable_count market_avg_price median_price min_price max_price",
        [(None, 4, 25.0, 15.5, 10, 59)],
    ),
    "opportunity_history": Example(
        make_star_schema(
            "listing_id load_date neighbourhood number_of_reviews",
            (1, JAN, "A", 9),
            (2, JAN, "B", 9),
            (3, JAN, "C", None),
            (4, JAN, "C", 1),
            (1, FEB, "A", 0),
            (2, FEB, "A", 0),
            (3, FEB, "C", 4),
            (1, MAR, "A", 1),
            (2, MAR, None, 5),
        ),
        "load_date neighbourhood opportunity_score ranking rank_gain",
        [
            (JAN, "A", 100.0, 1, None),
            (JAN, "B", 100.0, 1, None),
            (JAN, "C", -100.0, 3, None),
            (FEB, "A", -100.0, 2, -1),
            (FEB, "C", 100.0, 1, 2),
            (MAR, "A", None, None, None),
        ],
    ),
    "revenue_rollup": Example(
        make_star_schema(
            "listing_id neighbourhood price availability_365",
            (1, "A", 100, 73),
            (2, None, 0, 5),
            (3, None, None, 5),
        ),
        "level neighbourhood room_type listings hosts revenue mean_price",
        [
            (3, "A", "Tent", 1, 1, 20.0, 100.0),
            (3, None, "Tent", 2, 1, 0.0, None),
            (2, "A", None, 1, 1, 20.0, 100.0),
            (2, None, None, 2, 1, 0.0, None),
            (1, None, None, 3, 1, 20.0, 100.0),
            (0, None, None, 3, 1, 20.0, 100.0),
        ],
    ),
    "license_coverage": Example(
        make_star_schema(
            "listing_id license minimum_nights availability_365 price",
            (1, "R-1", 29, 73, 50),
            (2, "Exempt", None, 73, 100),
            (3, " ", 1, 365, 7),
            (4, None, 30, 9),
            (5, None, 1, 0),
        ),
        "listings licensed self_declared undeclared unlicensed_revenue licensed_share",
        [(3, 1, 1, 1, 27.0, 1 / 3)],
    ),
    "price_trend": Example(
        make_star_schema(
            "listing_id load_date price",
            (1, JAN, 80),
            (1, MAR, 0),
            (1, APR, 5),
            (2, JAN, None),
            (2, FEB, 9),
        ),
        "listing_id load_date previous_load_date price_change change_pct",
        [
            (1, JAN, None, None, None),
            (1, MAR, JAN, -80, -100.0),
            (1, APR, MAR, 5, None),
            (2, JAN, None, None, None),
            (2, FEB, JAN, None, None),
        ],
    ),
    "price_tier_mix": Example(
        make_star_schema(
            "listing_id price availability_365",
            (1, 0, None),
            (2, 100, 999),
            (3, 500, 73),
            (4, -1, 73),
        ),
        "price_tier listings share mean_occupancy",
        [("budget", 2, 0.5, 0.5), ("premium", 1, 0.25, 0.8), ("unknown", 1, 0.25, 0.8)],
    ),
    "price_tier_migration": Example(
        make_star_schema(
            "listing_id load_date price",
            (1, JAN, 200),
            (2, JAN, 101),
            (1, FEB, 200.01),
            (3, FEB, None),
        ),
        "load_date from_tier to_tier listings share",
        [
            (FEB, "mid", "premium", 1, 0.5),
            (FEB, "mid", "absent", 1, 0.5),
            (FEB, "absent", "unknown", 1, 1.0),
        ],
    ),
    "pricing_label_outcomes": Example(
        make_star_schema(
            "listing_id load_date price",
            (1, JAN, 85),
            (2, JAN, 115),
            (3, JAN, 100),
            (4, JAN, 100),
            (2, FEB, 0),
            (3, FEB, 800),
            (4, FEB, 50),
            (1, MAR, 85),
            reviews=[
                (1, JAN, FEB),
                (1, JAN, MAR),
                (1, FEB, FEB),
                (3, date(2025, 1, 31), FEB),
            ],
        ),
        "load_date recommendation listings left_market raised lowered price_ratio reviews",
        [
            (JAN, "underpriced", 1, 1, 0, 0, None, 1),
            (JAN, "overpriced", 1, 0, 0, 0, None, 0),
            (JAN, "fair", 2, 0, 1, 1, 2.0, 1),
        ],
    ),
    # 0.001 degrees of latitude is 111 m, and 0.018 degrees is just over 2,000 m.
    "nearest_comparables": Example(
        make_star_schema(
            "listing_id latitude longitude price",
            (1, 0, 0, 10),
            *[(key, 0.001, 0, 10) for key in range(2, 7)],
            (7, 0, 0, 70),
            (8, 0, 0, 0),
            (20, 50, 0, 10),
            (21, 50.018, 0, 10),
            (22, 49.983, 0, 10),
        ),
        "listing_id position comparable_id distance_m",
        [
            (1, 1, 7, 0),
            (1, 2, 2, 111),
            (1, 3, 3, 111),
            (1, 4, 4, 111),
            (1, 5, 5, 111),
            (20, 1, 22, 1890),
        ],
        where="listing_id IN (1, 20)",
    ),
    "demand_supply_grid": Example(
        make_star_schema(
            "listing_id latitude longitude number_of_reviews_ltm",
            (1, 0, 180, 3),
            (2, -0.001, 179.999, None),
            (3, 2 / 128, -180, 8),
            (4, 91, 0, 1),
        ),
        "cell_y cell_x listings reviews_ltm area_listings area_reviews area_demand",
        [
            (0, -23040, 1, 3, 2, 3, 1.5),
            (-1, 23039, 1, 0, 2, 3, 1.5),
            (2, -23040, 1, 8, 1, 8, 8.0),
        ],
    ),
}

REVIEW_EXAMPLES = {
    # In 2025, February 1 and March 1 were Saturdays, and April 1 was a Tuesday.
    "review_seasonality": Example(
        make_star_schema(
            "listing_id", (1,), reviews=[(1, day, APR) for day in (FEB, MAR, MAR, APR)]
        ),
        "quarter day_of_week is_weekend reviews share",
        [
            (1, 2, False, 0, 0.0),
            (1, 6, True, 2, 2 / 3),
            (2, 2, False, 1, 1 / 3),
            (2, 6, True, 0, 0.0),
        ],
        where="quarter < 3 AND day_of_week IN (2, 6)",
    ),
    "reviews_by_listing_version": Example(
        make_star_schema(
            "listing_id",
            reviews=[
                (2, JAN, APR),
                (2, FEB, APR),
                (1, MAR, APR),
                (2, MAR, APR),
                (1, APR, APR),
            ],
            dim_listing=[
                version("listing", 1, 7, FEB, MAR, name="A"),
                version("listing", 2, 7, MAR, name="B"),
            ],
        ),
        "listing_id listing_sk name reviews first_review last_review",
        [
            (7, None, None, 1, JAN, JAN),
            (7, 1, "A", 1, FEB, FEB),
            (7, 2, "B", 2, MAR, APR),
        ],
    ),
    "review_arrival_delay": Example(
        make_star_schema(
            "listing_id",
            (1,),
            reviews=[
                (1, JAN, FEB),
                (1, JAN, MAR),
                (1, FEB, MAR),
                (1, APR, MAR),
                (1, JAN, APR),
            ],
        ),
        "load_date fact_rows new_reviews late_reviews median_delay max_delay",
        [
            (FEB, 1, 1, 0, 31.0, 31),
            (MAR, 3, 2, 1, -1.5, 28),
            (APR, 1, 0, 0, None, None),
        ],
    ),
}

EXAMPLES = (
    LOAD_EXAMPLES
    | QUALITY_EXAMPLES
    | HOST_AND_LISTING_EXAMPLES
    | MARKET_EXAMPLES
    | REVIEW_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_example(job_name, data_dir):
        example = EXAMPLES[job_name]
        result_df = discover_jobs()[job_name](
            spark, write_tables(data_dir, **example.tables)
        )
        return result_df.filter(example.where).select(example.columns.split()).collect()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)

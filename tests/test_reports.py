"""Tests for the reports' business rules, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from lodgemart.analytics import hosts, markets, price_history, pricing, reviews, spatial
from lodgemart.quality.drift import export_drift
from tests.tables import make_staged_listing, make_star_tables, write_tables

LOAD_DATES = [date(2025, month, 1) for month in (1, 2, 4, 5, 9)]


@pytest.fixture
def market(tmp_path):
    """Return a helper that writes a star schema from column names and snapshot rows; default listing IDs start at 1."""

    def write_star_schema(columns, rows, review_facts=()):
        snapshots = [
            {"listing_id": key} | dict(zip(columns.split(), row))
            for key, row in enumerate(rows, 1)
        ]
        return write_tables(tmp_path, **make_star_tables(snapshots, review_facts))

    return write_star_schema


def test_fair_band_applies_to_rounded_price_difference(spark, market):
    eligible_rows = [
        ("A", 170.01),
        ("A", 200),
        ("A", 229.99),
        ("B", 170.02),
        ("B", 200),
        ("B", 229.98),
    ]
    ineligible_rows = [
        ("Pair", 1),
        ("Pair", 900),
        ("Pair", 0),
        (None, 1),
        (None, 2),
        (None, 900),
    ]
    data_dir = market("neighbourhood price", eligible_rows + ineligible_rows)
    report_df = pricing.pricing_intelligence(spark, data_dir).drop("current_price")
    assert report_df.collect() == [
        (3, 200.0, 15.0, "overpriced"),
        (6, 200.0, 14.99, "fair"),
        (2, 200.0, 0.0, "fair"),
        (5, 200.0, 0.0, "fair"),
        (4, 200.0, -14.99, "fair"),
        (1, 200.0, -15.0, "underpriced"),
    ]


def test_market_action_thresholds_are_exclusive(spark, market):
    supply_and_demand = {
        "Hot": (1, 100),
        "Edge": (2, 60),
        "Even": (3, 50),
        "Full": (6, 0),
        "Quiet": (6, 30),
    }
    rows = [
        (name, demand if listing_idx == 0 else None)
        for name, (supply, demand) in supply_and_demand.items()
        for listing_idx in range(supply)
    ]
    assert markets.market_opportunities(
        spark, market("neighbourhood number_of_reviews", rows)
    ).collect() == [
        ("Hot", 100.0, 0.0, 100.0, markets.EXPAND),
        ("Edge", 60.0, 20.0, 40.0, markets.CONSIDER),
        ("Even", 50.0, 40.0, 10.0, markets.MONITOR),
        ("Quiet", 30.0, 100.0, -70.0, markets.MONITOR),
        ("Full", 0.0, 100.0, -100.0, markets.SATURATED),
    ]


def test_host_score_weights_revenue_reviews_and_size_50_30_20(spark, market):
    rows = [
        (1, 100, 365, 0),
        (2, 100, None, 40),
        (3, None, 365, 0),
        (3, 100, 0, 0),
        (4, 60, 365, None),
        (5, 0, 0, 0),
    ]
    report_df = hosts.host_performance(
        spark, market("host_id price availability_365 number_of_reviews", rows)
    )
    result = sorted(
        report_df.select("host_id", "performance_score", "ranking").collect()
    )
    assert result == [
        (1, 50.0, 1),
        (2, 30.0, 2),
        (3, 20.0, 3),
        (4, 30.0, 2),
        (5, 0.0, 4),
    ]


def test_price_correlation_is_null_when_host_mean_prices_are_equal(spark, market):
    rows = [
        (1, 0.1, 365, 1),
        (1, 0.1, 365, 1),
        (1, 0.1, 365, 1),
        (2, 0.05, 0, 0),
        (2, 0.15, 0, 0),
    ]
    data_dir = market("host_id price availability_365 number_of_reviews", rows)
    (result,) = hosts.host_success_drivers(spark, data_dir).collect()
    assert (result.portfolio, result.corr_reviews, result.corr_price) == (
        "2-5",
        pytest.approx(1),
        None,
    )


def test_price_at_iqr_bound_is_not_an_outlier(spark, market):
    data_dir = market("price", [(9.8,), (10.1,), (10.2,), (10.3,), (10.61,)])
    result_df = pricing.segment_price_outliers(spark, data_dir).select(
        "listing_id", "q1", "q3", "side"
    )
    assert result_df.collect() == [(5, 10.1, 10.3, "high")]


def test_missing_snapshot_ends_mispricing_streak(spark, market):
    rows = [(key, day, 100) for key in range(10, 30) for day in LOAD_DATES]
    rows += [(1, day, 150) for day in LOAD_DATES if day != LOAD_DATES[1]] + [
        (2, day, 50) for day in LOAD_DATES if day != LOAD_DATES[2]
    ]
    result_df = price_history.persistent_mispricing(
        spark, market("listing_id load_date price", rows)
    )
    assert result_df.drop("price_difference_pct").collect() == [
        (1, "overpriced", 3, LOAD_DATES[2])
    ]


def test_expensive_new_listing_does_not_affect_price_index(spark, market):
    rows = [
        (1, LOAD_DATES[0], 100),
        (1, LOAD_DATES[1], 110),
        (1, LOAD_DATES[2], 121),
        (2, LOAD_DATES[2], 9000),
    ]
    result_df = price_history.matched_price_index(
        spark, market("listing_id load_date price", rows)
    )
    assert sorted(row.price_index for row in result_df.collect()) == pytest.approx(
        [110, 121]
    )


def test_review_window_bounds_are_inclusive(spark, market):
    facts = [
        (1, LOAD_DATES[1] + timedelta(days), LOAD_DATES[1])
        for days in (-305, -61, -60, -1, 0, 59, 60)
    ]
    data_dir = market(
        "listing_id load_date price",
        [(1, LOAD_DATES[0], 100), (1, LOAD_DATES[1], 110)],
        facts,
    )
    (price_change,) = reviews.reviews_around_price_changes(spark, data_dir).collect()
    assert (
        price_change.reviews_before,
        price_change.reviews_after,
        price_change.complete,
    ) == (2, 2, False)
    trailing_counts = [
        row.reviews_last_365
        for row in sorted(reviews.trailing_year_reviews(spark, data_dir).collect())
    ]
    assert trailing_counts == [1, 2, 3, 4, 5, 6, 6]


def test_border_listing_gets_lowest_hotspot_id_without_merging_hotspots(spark, market):
    metres_east = [500] * 4 + [380, 190, 0] + [-120] * 4 + [5000]
    data_dir = market(
        "latitude longitude", [(0.0, metres / 111_195) for metres in metres_east]
    )
    result = sorted(spatial.listing_hotspots(spark, data_dir).collect())
    expected = (
        [("core", 1, 6)] * 5
        + [("border", 1, 6)]
        + [("core", 7, 5)] * 5
        + [("noise", None, None)]
    )
    assert [row[1:] for row in result] == expected


def test_detects_drift_in_export_with_missing_prices(spark, tmp_path):
    rows = [make_staged_listing(key, LOAD_DATES[0], key) for key in range(4)] + [
        make_staged_listing(9, LOAD_DATES[1], 0, price=None)
    ]
    data_dir = write_tables(tmp_path, raw_listings=rows)

    def get_drifted_features(**thresholds):
        drifted_df = export_drift(spark, data_dir, **thresholds).filter("drifted")
        return sorted(drifted_df.select("feature", "volume_change_pct").collect())

    assert get_drifted_features() == [("price_tier", -75.0), ("volume", -75.0)]
    assert get_drifted_features(alarm_volume_pct=80) == [("price_tier", -75.0)]

"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lodgemart import specs
from lodgemart.analytics.markets import approx_active_supply
from lodgemart.analytics.price_history import QUANTILES, approx_price_quantiles
from lodgemart.quality.sketches import approx_dominant_keys, approx_uniqueness_check
from tests.comparing import run_sql


@pytest.fixture(params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, exact, estimates):
    """Assert that the last ``estimates`` columns match within tolerance and all other columns match exactly."""
    actual, exact = (
        {tuple(row[:-estimates]): tuple(row[-estimates:]) for row in rows}
        for rows in (actual, exact)
    )
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_active_supply(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT 2 - bit_count(GROUPING(neighbourhood_group, quarter_start)), neighbourhood_group, quarter_start,
               count(*), count(DISTINCT listing_id), count(DISTINCT host_id)
        FROM (SELECT *, date_trunc('quarter', load_date)::DATE AS quarter_start
              FROM ({specs.build_query("resolved_snapshots")}))
        WHERE availability_365 > 0 GROUP BY ROLLUP (neighbourhood_group, quarter_start) HAVING count(*) > 0
    """,
    )
    assert_close_counts(
        approx_active_supply(spark, data_dir).collect(), exact, estimates=2
    )


def test_uniqueness(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        WITH keys AS (
            SELECT 'listings' AS source, load_date, id::VARCHAR AS key FROM raw_listings
            UNION ALL SELECT 'reviews', load_date, (listing_id, hex("date"))::VARCHAR FROM raw_reviews)
        SELECT source, load_date, count(*), count(DISTINCT key),
               (SELECT count(DISTINCT key) FROM keys e WHERE e.source = k.source AND e.load_date <= k.load_date)
        FROM keys k GROUP BY source, load_date
    """,
    )
    actual = approx_uniqueness_check(spark, data_dir).collect()
    assert_close_counts(actual, exact, estimates=2)
    assert all(row.distinct_keys <= row.total_rows for row in actual)


def test_dominant_keys(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT kind, key, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (SELECT 'host' AS kind, host_id AS key FROM raw_listings
              UNION ALL SELECT 'listing', listing_id FROM raw_reviews)
        WHERE key IS NOT NULL GROUP BY kind, key
    """,
    )
    actual = {
        (row.kind, row.key_id): row
        for row in approx_dominant_keys(spark, data_dir).collect()
    }
    for kind, key, count, total in exact:
        if row := actual.pop((kind, key), None):
            assert (
                count >= 0.001 * total
                and row.total_rows == total
                and abs(row.estimated_rows - count) <= 0.001 * total
            )
        else:
            assert count < 0.002 * total
    assert not actual


def test_price_quantiles(spark, data_dir):
    snapshots_sql = specs.build_query("resolved_snapshots")
    prices_by_group = defaultdict(list)
    _, priced_rows = run_sql(
        data_dir,
        f"SELECT load_date, room_type, price FROM ({snapshots_sql}) WHERE price > 0 ORDER BY 3",
    )
    for *group_key, price in priced_rows:
        prices_by_group[tuple(group_key)].append(price)
    actual = approx_price_quantiles(spark, data_dir).collect()
    assert (
        len({row[:3] for row in actual})
        == len(actual)
        == len(prices_by_group) * len(QUANTILES)
    )
    for row in actual:
        prices = prices_by_group[row.load_date, row.room_type]
        lower_rank = bisect_left(prices, row.price)
        upper_rank = bisect_right(prices, row.price)
        assert row.priced_rows == len(prices) and lower_rank < upper_rank
        assert (
            lower_rank <= (row.quantile + 0.001) * len(prices) + 1
            and upper_rank >= (row.quantile - 0.001) * len(prices) - 1
        )

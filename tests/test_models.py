"""Tests for the models: holdout accuracy, recovery of synthetic effects, data leakage and edge cases."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from lodgemart.models.anomalies import suspicious_listing_scores
from lodgemart.models.delisting import delisting_risk
from lodgemart.models.demand_forecast import review_demand_forecast
from lodgemart.models.elasticity import price_elasticity_of_demand
from lodgemart.models.fair_price import fair_price_model
from lodgemart.models.host_segments import host_segments
from lodgemart.models.neighbourhoods import neighbourhood_from_coordinates
from lodgemart.models.price_effects import location_and_room_price_effects
from lodgemart.warehouse.storage import SNAPSHOT_FACTS
from tests.comparing import assert_same_rows, run_spec
from tests.tables import make_star_tables, write_tables


@pytest.mark.parametrize(
    "model",
    [
        delisting_risk,
        fair_price_model,
        host_segments,
        location_and_room_price_effects,
        neighbourhood_from_coordinates,
        price_elasticity_of_demand,
        review_demand_forecast,
        suspicious_listing_scores,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.fixture
def unconnected_dir(tmp_path):
    """Write two markets with no room type in common, so the fixed effects have more than one free constant."""
    listings = [
        ("A", "x", 10),
        ("A", "y", 30),
        ("B", "x", 20),
        ("B", "y", 90),
        ("B", "y", 80),
        ("C", "z", 7),
    ]
    snapshots = [
        {
            "listing_id": key,
            "neighbourhood": neighbourhood,
            "room_type": room_type,
            "price": price,
        }
        for key, (neighbourhood, room_type, price) in enumerate(listings)
    ]
    return write_tables(tmp_path, **make_star_tables(snapshots))


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "unconnected_dir"])
def test_price_effects_match_dense_least_squares_fit(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    log_prices = defaultdict(list)
    for row in run_spec(data_dir, "latest_snapshots"):
        if (row["price"] or 0) > 0 and None not in (
            row["neighbourhood"],
            row["room_type"],
        ):
            log_prices[row["neighbourhood"], row["room_type"]].append(
                math.log(row["price"])
            )
    terms = sorted({term for segment in log_prices for term in enumerate(segment)})
    dummies = {
        segment: [float(term in enumerate(segment)) for term in terms]
        for segment in log_prices
    }
    design, targets = zip(
        *[
            (dummies[segment], price)
            for segment in log_prices
            for price in log_prices[segment]
        ]
    )
    effects = np.linalg.lstsq(np.array(design), np.array(targets))[0]
    expected = [
        (
            *segment,
            len(values),
            math.exp(np.mean(values)),
            math.exp(effects @ dummies[segment]),
        )
        for segment, values in log_prices.items()
    ]
    assert_same_rows(
        location_and_room_price_effects(spark, data_dir).collect(), expected
    )


def test_price_effects_handle_high_cardinality_room_types(spark, tmp_path):
    prices = np.random.default_rng(3).integers(20, 400, (2, 2001))
    snapshots = [
        {
            "listing_id": key,
            "neighbourhood": f"Place {place}",
            "room_type": f"Room {room}",
            "price": price,
        }
        for key, ((place, room), price) in enumerate(np.ndenumerate(prices))
    ]
    result_df = location_and_room_price_effects(
        spark, write_tables(tmp_path, **make_star_tables(snapshots))
    )
    # With one listing per segment, the fitted value is row mean + column mean - grand mean.
    log_prices = np.log(prices)
    fitted = np.exp(
        log_prices.mean(axis=1, keepdims=True)
        + log_prices.mean(axis=0)
        - log_prices.mean()
    )
    expected = [
        (f"Place {place}", f"Room {room}", fitted[place, room].item())
        for place, room in np.ndindex(2, 2001)
    ]
    assert_same_rows(
        result_df.select("neighbourhood", "room_type", "fitted_price").collect(),
        expected,
    )


def test_elasticity_counts_all_reviews_when_price_triples(spark, tmp_path):
    loads = [date(2025, month, 1) for month in (1, 2, 3, 4)]
    snapshots = [
        {"listing_id": 1, "load_date": day, "price": price}
        for day, price in zip(loads, [100, 100, 300, 300])
    ]
    reviews = [
        (1, load_date + timedelta(days), load_date)
        for load_date in loads[:3]
        for days in range(5)
    ]
    result_df = price_elasticity_of_demand(
        spark, write_tables(tmp_path, **make_star_tables(snapshots, reviews))
    )
    assert result_df.select("listings", "repriced_listings", "reviews").collect() == [
        (1, 1, 15)
    ]


def test_fair_price_beats_median_baseline_on_holdout(spark, sample_dir):
    priced_pdf = fair_price_model(spark, sample_dir).where("price > 0").toPandas()
    actual = np.log(priced_pdf.price.astype(float))
    is_holdout = priced_pdf.held_out
    mae = (np.log(priced_pdf.predicted_price) - actual)[is_holdout].abs().mean()
    assert mae <= 0.6 * (actual[~is_holdout].median() - actual)[is_holdout].abs().mean()


def test_fair_price_scores_all_listings_without_holdout_leakage(
    spark, messy_dir, messy_tables, tmp_path
):
    holdout_sks = {
        row["listing_sk"]
        for row in messy_tables["dim_listing"]
        if row["listing_id"] % 5 == 0
    }
    repriced = [
        row | {"price": Decimal(7)} if row["listing_sk"] in holdout_sks else row
        for row in messy_tables[SNAPSHOT_FACTS]
    ]
    baseline, perturbed = (
        dict(
            fair_price_model(spark, data_dir)
            .select("listing_id", "predicted_price")
            .collect()
        )
        for data_dir in (
            messy_dir,
            write_tables(
                tmp_path, files=2, **messy_tables | {SNAPSHOT_FACTS: repriced}
            ),
        )
    )
    assert set(baseline) == {
        row["listing_id"] for row in run_spec(messy_dir, "latest_snapshots")
    }
    assert all(
        0 < price < math.inf for price in baseline.values()
    ) and perturbed == pytest.approx(baseline, rel=1e-9)


@pytest.mark.parametrize(
    ("known_price", "expected"), [(80, pytest.approx(80)), (None, None)]
)
def test_fair_price_with_one_or_no_training_rows(
    spark, tmp_path, known_price, expected
):
    snapshots = [{"listing_id": 1, "price": known_price}, {"listing_id": 5, "price": 9}]
    data_dir = write_tables(tmp_path, **make_star_tables(snapshots))
    assert [
        row.predicted_price for row in fair_price_model(spark, data_dir).collect()
    ] == [expected] * 2


def test_forecast_is_accurate_on_holdout_months(spark, sample_dir):
    result = review_demand_forecast(spark, sample_dir).collect()
    series = run_spec(sample_dir, "monthly_review_demand")
    holdout_months = [date(2025, month, 1) for month in (9, 10, 11)]
    actual = {
        (row["neighbourhood"], row["month_start"]): row["reviews"] for row in series
    }
    train_names = {name for name, month in actual if month < holdout_months[0]}
    expected = [
        (name, month, actual.get((name, month), 0))
        for name in train_names
        for month in holdout_months
    ]
    assert_same_rows([row[:3] for row in result], expected)
    total_abs_error = sum(abs(row.forecast - row.actual_reviews) for row in result)
    assert total_abs_error <= 0.3 * sum(row.actual_reviews for row in result)


def test_forecast_extrapolates_short_constant_series_without_leakage(spark, tmp_path):
    days = [date(2025, month, day) for month in (6, 7, 8) for day in (1, 2)]
    days += [date(2025, 10, day) for day in range(1, 21)]
    data_dir = write_tables(
        tmp_path,
        **make_star_tables(
            [{"listing_id": 1}], [(1, day, date(2025, 12, 1)) for day in days]
        ),
    )
    result = sorted(review_demand_forecast(spark, data_dir).collect())
    assert [(row.actual_reviews, row.forecast) for row in result] == [
        (count, pytest.approx(2)) for count in (0, 20, 0)
    ]


def test_delisting_risk_ranks_delisted_above_retained(spark, large_sample_dir):
    scored_pdf = delisting_risk(spark, large_sample_dir).toPandas()
    n_delisted = scored_pdf.left_market.sum()
    n_retained = (~scored_pdf.left_market).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.left_market].sum()
    roc_auc = (rank_sum - n_delisted * (n_delisted + 1) / 2) / (n_delisted * n_retained)
    assert n_delisted >= 100 and roc_auc >= 0.68


def test_latest_load_sets_delisting_label_without_affecting_risk(
    spark, messy_dir, messy_tables, tmp_path
):
    latest_load = date(2025, 12, 1)
    previous_load = date(2025, 10, 2)
    filtered = [
        row
        for row in messy_tables[SNAPSHOT_FACTS]
        if row["load_date"] < latest_load or row["listing_sk"] < 30
    ]
    baseline, perturbed = (
        sorted(delisting_risk(spark, data_dir).collect())
        for data_dir in (
            messy_dir,
            write_tables(tmp_path, **messy_tables | {SNAPSHOT_FACTS: filtered}),
        )
    )
    snapshot_keys = {
        (row["listing_id"], row["load_date"])
        for row in run_spec(messy_dir, "listing_snapshots")
    }
    labels = [
        (key, (key, latest_load) not in snapshot_keys)
        for key, day in snapshot_keys
        if day == previous_load
    ]
    assert [row[:2] for row in baseline] == sorted(labels)
    assert all(0 < row.risk < 1 for row in baseline)
    assert [row.risk for row in perturbed] == pytest.approx(
        [row.risk for row in baseline], rel=1e-9
    )


@pytest.mark.parametrize(("loads", "expected"), [(2, []), (3, [(1, False, 0.0)])])
def test_delisting_risk_with_short_history_and_no_delistings(
    spark, tmp_path, loads, expected
):
    snapshots = [
        {"listing_id": 1, "load_date": date(2025, 1, day + 1)} for day in range(loads)
    ]
    assert (
        delisting_risk(
            spark, write_tables(tmp_path, **make_star_tables(snapshots))
        ).collect()
        == expected
    )


def test_neighbourhood_classifier_is_accurate_on_holdout(spark, sample_dir):
    holdout = (
        neighbourhood_from_coordinates(spark, sample_dir).where("held_out").collect()
    )
    assert (
        len(holdout) >= 200
        and np.mean(
            [row.predicted_neighbourhood == row.neighbourhood for row in holdout]
        )
        >= 0.85
    )


@pytest.mark.parametrize("known_name", ["Docks", None])
def test_antipodal_listing_gets_the_only_training_label(spark, tmp_path, known_name):
    snapshots = [
        {
            "listing_id": 1,
            "latitude": 50.0,
            "longitude": 10.0,
            "neighbourhood": known_name,
        },
        {"listing_id": 2, "latitude": 95.0, "longitude": 10.0, "neighbourhood": None},
        {
            "listing_id": 5,
            "latitude": -50.0,
            "longitude": -170.0,
            "neighbourhood": "Hill",
        },
    ]
    result_df = neighbourhood_from_coordinates(
        spark, write_tables(tmp_path, **make_star_tables(snapshots))
    )
    assert result_df.where("listing_id > 1").collect() == [
        (5, True, "Hill", known_name)
    ]


def test_host_segments_explain_most_variance(spark, sample_dir):
    hosts_pdf = host_segments(spark, sample_dir).toPandas()
    expected_totals = [
        (row["host_id"], row["listings"], row["reviews"], float(row["revenue"]))
        for row in run_spec(sample_dir, "host_portfolios")
    ]
    assert_same_rows(
        hosts_pdf.drop(columns="segment").itertuples(index=False), expected_totals
    )

    per_listing = (
        hosts_pdf[["revenue", "reviews"]].clip(lower=0).div(hosts_pdf.listings, axis=0)
    )
    features = np.log1p(per_listing).assign(size=np.log(hosts_pdf.listings))
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(hosts_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(hosts_pdf.segment) == set(range(5))
        and inertia <= 0.4 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("reviews", [[3, 3], [0, 0, 50]])
def test_host_segments_with_fewer_distinct_points_than_clusters(
    spark, tmp_path, reviews
):
    snapshots = [
        {"listing_id": key, "host_id": key, "number_of_reviews": count}
        for key, count in enumerate(reviews)
    ]
    result = sorted(
        host_segments(
            spark, write_tables(tmp_path, **make_star_tables(snapshots))
        ).collect()
    )
    assert [row.segment for row in result] == [
        sorted(set(reviews)).index(count) for count in reviews
    ]


def test_recovers_true_elasticities_despite_season_and_quality_confounders(
    spark, tmp_path
):
    rng = np.random.default_rng(11)
    elasticities = {"Keen": -2.0, "Loyal": 0.0}
    snapshots = []
    reviews = []
    for listing_id in range(300):
        name, quality = list(elasticities)[listing_id % 2], rng.uniform(0.5, 1.5)
        for period, seasonality in enumerate([0.6, 1.0, 1.4, 1.2, 0.8, 1.0, 1.0]):
            start, markup = date(2024, 1, 1) + timedelta(60 * period), rng.choice(
                [0.8, 1.0, 1.25]
            )
            price = 100 * quality * seasonality**0.5 * markup
            snapshots.append(
                {
                    "listing_id": listing_id,
                    "neighbourhood": name,
                    "load_date": start,
                    "price": price,
                }
            )
            day_offsets = rng.permutation(60)[
                : rng.poisson(5 * quality * seasonality * markup ** elasticities[name])
            ]
            reviews += [
                (listing_id, start + timedelta(int(offset)), start)
                for offset in day_offsets
            ]
    snapshots.append(
        {
            "listing_id": 999,
            "neighbourhood": "New",
            "load_date": date(2024, 1, 1),
            "price": 50,
        }
    )

    data_dir = write_tables(tmp_path, **make_star_tables(snapshots, reviews))
    result = {
        row.neighbourhood: row
        for row in price_elasticity_of_demand(spark, data_dir).collect()
    }
    assert {name: result[name].elasticity for name in elasticities} == pytest.approx(
        elasticities, abs=0.25
    )
    assert [result[name].advice for name in ("Keen", "Loyal", "New")] == [
        "lower",
        "raise",
        "inconclusive",
    ]
    assert result["New"].own_elasticity is None


def test_injected_anomalies_rank_first_with_reasons(spark, tmp_path):
    valid_fields = {
        "latitude": 48.1,
        "longitude": 11.5,
        "number_of_reviews": 0,
        "number_of_reviews_ltm": 0,
    }
    anomalies = {
        0: ({"price": 9000}, "price_far_from_own_history,price_far_from_segment"),
        1: (
            {"latitude": 0.0, "longitude": 0.0},
            "far_from_neighbourhood,placed_at_zero",
        ),
        2: ({"number_of_reviews_ltm": 5}, "contradicting_review_counters"),
        3: ({"minimum_nights": 999}, "extreme_minimum_stay"),
        4: ({"price": 0}, "free_of_charge"),
        5: ({"availability_365": 400}, None),
    }
    snapshots = [
        {
            "listing_id": key,
            "load_date": date(2025, 1, day),
            "price": 95 + key % 10,
            **valid_fields,
        }
        | (anomalies[key][0] if day == 3 and key in anomalies else {})
        for key in range(300)
        for day in (1, 2, 3)
    ]
    result = suspicious_listing_scores(
        spark, write_tables(tmp_path, **make_star_tables(snapshots))
    ).collect()
    expected = {key: reasons for key, (_, reasons) in anomalies.items() if reasons}
    assert {row.listing_id: row.reasons for row in result[:5]} == expected
    assert len(result) == 299 and {
        (row.suspicion_score, row.reasons) for row in result[5:]
    } == {(0.0, "")}


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (review_demand_forecast, "forecast"),
        (price_elasticity_of_demand, "elasticity"),
        (suspicious_listing_scores, "suspicion_score"),
    ],
)
def test_outputs_are_finite_on_messy_data(spark, messy_dir, model, column):
    values = [row[column] for row in model(spark, messy_dir).collect()]
    assert values and all(map(math.isfinite, values))

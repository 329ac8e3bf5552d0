"""Compare radius searches with an all-pairs reference. A small fanout forces a deep index, as dense data would."""

from __future__ import annotations

import random

import pytest

from lodgemart.functions.geo import to_cartesian
from lodgemart.operators.proximity import (
    find_nearest_neighbours,
    with_connected_components,
    with_min_within_radius,
    sum_within_radius,
)
from lodgemart.operators.site_index import SiteIndex
from tests import by_hand

RADIUS_M = 150


@pytest.fixture(scope="module")
def sites():
    """Return (id, group, latitude, longitude) rows for a dense town, a tight cluster, the antimeridian and a pole."""
    rng, positions = random.Random(8), []
    for lat, lon, stddev, count in [
        (48, 11, 0.003, 350),
        (48, 11, 1e-5, 50),
        (-16, 180, 0.002, 80),
    ]:
        for _ in range(count):
            positions.append(
                (rng.gauss(lat, stddev), (rng.gauss(lon, stddev) + 180) % 360 - 180)
            )
    positions += [(90 - rng.random() / 400, rng.uniform(-180, 180)) for _ in range(40)]
    rng.shuffle(positions)
    return [
        (site_id, rng.choice("aaab"), *position)
        for site_id, position in enumerate(positions)
    ]


@pytest.fixture(scope="module")
def index(spark, sites):
    site_index = SiteIndex.build(
        make_points_df(spark, sites), RADIUS_M, ["kind"], fanout=4
    )
    assert site_index.depth > 1
    return site_index


def make_points_df(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, kind string, latitude double, longitude double"
    ).withColumns(to_cartesian())


def neighbours_within_radius(site, candidates):
    distances = [
        (by_hand.distance_m(site[2:], other[2:]), other[0])
        for other in candidates
        if other[1] == site[1]
    ]
    return [(dist_m, site_id) for dist_m, site_id in distances if dist_m <= RADIUS_M]


def test_sum_within_radius(index, sites):
    result_df = sum_within_radius(index, {"total": "id"}).select("id", "total")
    assert sorted(result_df.collect()) == [
        (site[0], sum(site_id for _, site_id in neighbours_within_radius(site, sites)))
        for site in sites
    ]


def test_min_within_radius_over_subset(index, sites):
    subset_index = index.over(
        index.sites.filter("id < 60").withColumnRenamed("id", "lowest")
    )
    result_df = with_min_within_radius(
        index.sites.filter("id >= 60"), subset_index, "lowest"
    ).select("id", "lowest")
    neighbour_ids = {
        site[0]: [site_id for _, site_id in neighbours_within_radius(site, sites[:60])]
        for site in sites[60:]
    }
    assert sorted(result_df.collect()) == [
        (site_id, min(ids)) for site_id, ids in neighbour_ids.items() if ids
    ]


def test_connected_components_within_radius(index, sites):
    expected = by_hand.components(
        [
            (site[0], site_id)
            for site in sites
            for _, site_id in neighbours_within_radius(site, sites)
        ]
    )
    assert sorted(
        with_connected_components(index, "id").select("id", "component").collect()
    ) == sorted(expected.items())


def test_nearest_neighbours_with_duplicate_coordinates(spark, sites):
    points = sites + [(1000 + offset, *sites[0][1:]) for offset in range(8)]
    expected = []
    for site in points:
        neighbours = sorted(
            (int(dist_m + 0.5), site_id)
            for dist_m, site_id in neighbours_within_radius(site, points)
            if site_id != site[0]
        )
        expected += [
            (site[0], rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:3], 1)
        ]
    result_df = find_nearest_neighbours(
        make_points_df(spark, points), "id", 3, RADIUS_M, ["kind"], fanout=4
    )
    assert (
        sorted(result_df.select("id", "position", "distance_m", "neighbour").collect())
        == expected
    )

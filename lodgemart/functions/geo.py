"""Coordinate and distance expressions on a spherical Earth.

Positions are converted to Earth-centred Cartesian coordinates in metres. Euclidean (chord) distance has
the same ordering as great-circle distance and needs no special handling at the poles or the
antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check whether both coordinates are non-null and within their valid ranges."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` columns."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def length(offsets: Iterable[Column]) -> Column:
    """Return the Euclidean norm of three axis offsets."""
    dx_sq, dy_sq, dz_sq = (F.pow(offset, 2) for offset in offsets)
    return F.sqrt(dx_sq + dy_sq + dz_sq)


def chord_to_arc(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def arc_to_chord(arc: Column | float) -> Column:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * F.sin(F.lit(arc) / (2 * EARTH_RADIUS_M))


def distance_m(origin: tuple[str, str], dest: tuple[str, str]) -> Column:
    """Return the haversine distance in metres between two (latitude, longitude) pairs, or null if either is invalid."""
    hav_lat, hav_lon = (
        F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)
        for start, end in zip(origin, dest)
    )
    haversine = (
        hav_lat + F.cos(F.radians(origin[0])) * F.cos(F.radians(dest[0])) * hav_lon
    )
    return F.when(
        located(*origin) & located(*dest),
        chord_to_arc(2 * EARTH_RADIUS_M * F.sqrt(haversine)),
    )

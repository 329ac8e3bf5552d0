"""Decompose prices into neighbourhood and room type fixed effects with an exact two-way least-squares fit.

The fit converges when the mean residual is zero for every neighbourhood and room type. Neighbourhood means
are subtracted directly, and conjugate gradient removes the room type means in fewer iterations than there are
room types. Every vector is a column of the segment table, so either factor can have arbitrary cardinality.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.pricing import SEGMENT_COLUMNS
from lodgemart.operators.joins import join_skewed
from lodgemart.sources.scratch import materialize_with_metric
from lodgemart.warehouse.star import StarSchema

# Convergence tolerance for the weighted RMS of the room types' mean log-price residuals.
_TOLERANCE = 1e-12


def location_and_room_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's observed geometric mean price and the price predicted by its location and room type.

    The prediction is a neighbourhood factor times a room type factor, fitted to all live priced listings.
    This provides a market price even for segments with only one or two listings.
    """
    priced = (
        StarSchema.open(spark, data_dir)
        .latest_snapshots(*SEGMENT_COLUMNS, "price")
        .filter(F.col("price") > 0)
        .dropna()
    )
    means = priced.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("listings"), F.avg(F.log("price")).alias("log_price")
    )
    return _solve_residuals(means).select(
        *SEGMENT_COLUMNS,
        "listings",
        F.exp("log_price").alias("observed_price"),
        F.exp(F.col("log_price") - F.col("residual")).alias("fitted_price"),
    )


def _solve_residuals(segments: DataFrame) -> DataFrame:
    initial_state = segments.withColumns(
        {"residual": F.col("log_price"), "direction": F.lit(0.0)}
    )
    segments, listing_count = materialize_with_metric(
        initial_state, "segments", F.sum("listings")
    )
    segments = _demean_by_neighbourhood(segments)
    previous_error = math.inf
    while True:
        room_means = segments.groupBy("room_type").agg(
            F.sum("listings").alias("listings"),
            _weighted_mean("residual").alias("pull"),
        )
        room_means, error = materialize_with_metric(
            room_means, "room_means", _weighted_squared_norm("pull")
        )
        if not error or error <= listing_count * _TOLERANCE**2:
            return segments
        direction = F.col("pull") + error / previous_error * F.col("direction")
        updated = (
            segments.join(room_means.drop("listings"), "room_type")
            .withColumn("direction", direction)
            .drop("pull")
        )
        segments, squared_norm = materialize_with_metric(
            _demean_by_neighbourhood(updated),
            "step",
            _weighted_squared_norm("direction"),
        )
        segments = segments.withColumn(
            "residual", F.col("residual") - error / squared_norm * F.col("direction")
        )
        previous_error = error


def _demean_by_neighbourhood(segments: DataFrame) -> DataFrame:
    """Subtract each neighbourhood's weighted mean from the residual and the search direction."""
    vector_columns = ("residual", "direction")
    means = segments.groupBy("neighbourhood").agg(
        F.struct([_weighted_mean(name).alias(name) for name in vector_columns]).alias(
            "mean"
        )
    )
    centred = {name: F.col(name) - F.col("mean")[name] for name in vector_columns}
    return (
        join_skewed(segments, means, ["neighbourhood"])
        .withColumns(centred)
        .drop("mean")
    )


def _weighted_mean(column: str) -> Column:
    return F.sum(F.col(column) * F.col("listings")) / F.sum("listings")


def _weighted_squared_norm(column: str) -> Column:
    return F.sum(F.col(column) * F.col(column) * F.col("listings"))

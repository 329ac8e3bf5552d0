"""Predict a listing's neighbourhood from its coordinates by weighted voting over multi-resolution grids.

Each grid cell is labelled with the most frequent neighbourhood among its listings. The cells containing
a point vote with weights proportional to listing density, so small cells dominate wherever they have
data. This approximates nearest-neighbour classification without pairwise comparisons, and handles
distant neighbourhoods that share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.spatial import get_geolocated_listings
from lodgemart.functions.geo import AXES, EARTH_RADIUS_M
from lodgemart.models.holdout import is_held_out
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.selection import first_per_group
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema

# Cell sizes in metres. The finer grids share few boundaries; the coarsest covers the Earth with one cell.
_CELL_SIZES_M = (
    250,
    320,
    410,
    530,
    680,
    870,
    1100,
    1450,
    1900,
    2500,
    4100,
    16e3,
    250e3,
    2e6,
    16e6,
)


def neighbourhood_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the neighbourhood of geolocated live listings that lack one or are in the ``held_out`` test set."""
    is_labelled = F.col("neighbourhood").isNotNull()
    listings = materialize(
        get_geolocated_listings(
            StarSchema.open(spark, data_dir), "neighbourhood"
        ).select(
            "listing_id",
            (is_labelled & is_held_out()).alias("held_out"),
            "neighbourhood",
            *AXES,
        ),
        "positions",
    )
    is_train = is_labelled & ~F.col("held_out")
    inference_df = listings.filter(~is_train)
    return inference_df.drop(*AXES).join(
        _predict_by_vote(listings.filter(is_train), inference_df), "listing_id", "left"
    )


def _predict_by_vote(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    counts = _assign_grid_cells(train_df).groupBy("cell", "neighbourhood").count()
    cell_labels = first_per_group(counts, ["cell"], [F.desc("count"), "neighbourhood"])
    votes = (
        join_skewed(
            _assign_grid_cells(inference_df.drop("neighbourhood")),
            cell_labels,
            ["cell"],
        )
        .groupBy("listing_id", "neighbourhood")
        .agg(F.sum(F.col("count") / F.pow("size", 3)).alias("votes"))
    )
    predictions = first_per_group(
        votes, ["listing_id"], [F.desc("votes"), "neighbourhood"]
    )
    return predictions.select(
        "listing_id", F.col("neighbourhood").alias("predicted_neighbourhood")
    )


def _assign_grid_cells(points: DataFrame) -> DataFrame:
    """Explode each point into one row per grid, with the cell ``size`` and a hashed ``cell`` id."""
    indices = [F.floor((F.col(axis) + EARTH_RADIUS_M) / F.col("size")) for axis in AXES]
    sizes = F.lit([float(size) for size in _CELL_SIZES_M])
    return points.withColumn("size", F.explode(sizes)).withColumn(
        "cell", F.xxhash64("size", *indices)
    )

"""Host segmentation using k-means on portfolio size, revenue per listing and reviews per listing.

Hosts are first binned into a fine grid, and k-means runs on the cells, weighted by host count. Standardised
log features occupy a bounded number of cells, so iteration cost is independent of the number of hosts.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.hosts import portfolios
from lodgemart.session import run_concurrently
from lodgemart.sources.scratch import materialize, materialize_with_metric
from lodgemart.warehouse.star import StarSchema

_CELLS_PER_STDDEV = 8
# K-means can converge to a poor local optimum, so keep the best of several runs.
_NUM_INITIALIZATIONS = 4


def host_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Assign each host in the latest load to a segment. Segments are numbered from 0 by typical portfolio size."""
    totals = portfolios(StarSchema.open(spark, data_dir)).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    hosts = materialize(totals, "portfolios")
    listing_count = F.col("listings")
    features = [
        F.log(listing_count),
        *[
            F.log1p(F.greatest(name, F.lit(0)) / listing_count)
            for name in ("revenue", "reviews")
        ],
    ]
    feature_stats = hosts.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return hosts.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    squared_distances = F.array(
        [
            sum(
                F.pow(feature - centre_value, 2)
                for feature, centre_value in zip(scaled_features, centre)
            )
            for centre in _find_centres(hosts, scaled_features, segments)
        ]
    )
    return hosts.withColumn(
        "segment",
        (F.array_position(squared_distances, F.array_min(squared_distances)) - 1).cast(
            "int"
        ),
    )


def _find_centres(
    hosts: DataFrame, scaled_features: list[Column], num_clusters: int
) -> list[list[float]]:
    cell = F.array(
        [F.floor(feature * _CELLS_PER_STDDEV) for feature in scaled_features]
    ).alias("cell")
    cell_centroid = F.array([F.avg(feature) for feature in scaled_features]).alias(
        "middle"
    )
    cell_stats = (
        hosts.groupBy(cell)
        .agg(cell_centroid, F.count("*").alias("hosts"))
        .sortWithinPartitions("cell")
    )
    cells, num_cells = materialize_with_metric(cell_stats, "host_cells", F.count("*"))
    train_df = cells.select(array_to_vector(F.col("middle")).alias("features"), "hosts")
    estimators = [
        KMeans(
            k=min(num_clusters, num_cells),
            weightCol="hosts",
            initMode="random",
            seed=seed,
            maxIter=15,
            tol=0.02,
        )
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        hosts.sparkSession,
        *[partial(estimator.fit, train_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())

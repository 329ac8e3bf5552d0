"""Predict a fair nightly price for every listing, using a model trained on priced listings.

Log price is fitted in stages. Room type, region, neighbourhood and block each add their group's mean
residual, shrunk toward zero for small groups. These stages are plain aggregations, so they scale to any
number of locations. An elastic net regression on title tokens and count features then fits the
remaining residual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import clamp
from lodgemart.functions.geo import located
from lodgemart.models.holdout import is_held_out
from lodgemart.operators.joins import join_null_safe
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema

_COUNT_FEATURES = (
    "minimum_nights",
    "number_of_reviews",
    "number_of_reviews_ltm",
    "calculated_host_listings_count",
    "availability_365",
)
# (grouping keys, prior count), from coarse to fine. A group of that many listings has its mean shrunk by half.
_GROUP_EFFECTS = (
    (("room_type",), 1),
    (("region",), 3),
    (("region", "neighbourhood_group", "neighbourhood"), 3),
    (("block",), 20),
)
# Clip log residuals at this value (a factor of 4.5) to limit the influence of mistyped prices.
_MAX_RESIDUAL = 1.5
_NUM_HASH_FEATURES = 512
# Regularisation strength, expressed as the number of listings a term needs to carry meaningful weight.
_TERM_PRIOR = 4.0


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every live listing, priced or not, from its location, room type, title and count features.

    The ``held_out`` listings are excluded from training, so they can be used to evaluate the model.
    """
    snapshots = StarSchema.open(spark, data_dir).latest_snapshots(
        "listing_id",
        "price",
        "name",
        "latitude",
        "longitude",
        "neighbourhood_group",
        "neighbourhood",
        "room_type",
        *_COUNT_FEATURES,
    )
    features = {
        "held_out": is_held_out(),
        "log_price": F.when((F.col("price") > 0) & ~is_held_out(), F.log("price")),
        "region": _grid_cell(per_degree=1),
        "block": _grid_cell(per_degree=128),
    }
    listings = materialize(snapshots.withColumns(features), "price_features")
    label = F.col("log_price")
    train_count, mean_label, min_label, max_label = listings.agg(
        F.count(label), F.avg(label), F.min(label), F.max(label)
    ).first()
    output_columns = ["listing_id", "held_out", "price"]
    if not train_count:
        return listings.select(
            *output_columns, F.lit(None).cast("double").alias("predicted_price")
        )

    listings = listings.withColumn("estimate", F.lit(mean_label))
    for keys, prior_count in _GROUP_EFFECTS:
        listings = _add_group_effect(listings, keys, prior_count)
    predictions = _add_term_effects(listings, train_count)
    return predictions.select(
        *output_columns,
        F.exp(clamp(F.col("estimate"), min_label, max_label)).alias("predicted_price"),
    )


def _grid_cell(per_degree: int) -> Column:
    lat_index, lon_index = (
        F.floor(F.col(name) * per_degree) for name in ("latitude", "longitude")
    )
    return F.when(located(), lat_index * (361 * per_degree) + lon_index)


def _residual() -> Column:
    """Return the clipped log-price residual, or null for listings outside the training set."""
    return clamp(F.col("log_price") - F.col("estimate"), -_MAX_RESIDUAL, _MAX_RESIDUAL)


def _add_group_effect(
    listings: DataFrame, keys: Sequence[str], prior_count: int
) -> DataFrame:
    train_df = listings.filter(F.col("log_price").isNotNull())
    effects = train_df.groupBy(*keys).agg(
        (F.sum(_residual()) / (F.count("*") + prior_count)).alias("effect")
    )
    joined = join_null_safe(
        listings, materialize(effects, "price_effects"), keys, "left"
    )
    return joined.withColumn(
        "estimate", F.col("estimate") + F.coalesce("effect", F.lit(0))
    ).drop("effect")


def _add_term_effects(listings: DataFrame, train_count: int) -> DataFrame:
    # One-hot encode each count by its log2 bucket, with a separate bucket for missing or negative values.
    bucket_tokens = [
        F.concat_ws("=", F.lit(name), F.floor(F.log2(F.col(name) + 1.0)))
        for name in _COUNT_FEATURES
    ]
    bucket_vocabulary = [
        *_COUNT_FEATURES,
        *[f"{name}={power}" for name in _COUNT_FEATURES for power in range(32)],
    ]
    title_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{N}-]+"), 0
    )
    features_df = listings.withColumns(
        {
            "words": title_tokens,
            "magnitudes": F.array(bucket_tokens),
            "residual": _residual(),
        }
    )
    for transformer in (
        HashingTF(
            inputCol="words",
            outputCol="title",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        CountVectorizerModel.from_vocabulary(
            bucket_vocabulary, inputCol="magnitudes", outputCol="counters"
        ),
        VectorAssembler(inputCols=["title", "counters"], outputCol="features"),
    ):
        features_df = transformer.transform(features_df)
    regression = LinearRegression(
        labelCol="residual",
        regParam=_TERM_PRIOR / train_count,
        elasticNetParam=0.25,
        standardization=False,
    )
    model = regression.fit(features_df.filter(F.col("log_price").isNotNull()))
    return model.transform(features_df).withColumn(
        "estimate", F.col("estimate") + F.col("prediction")
    )

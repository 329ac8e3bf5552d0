"""Predict delisting risk with a logistic regression on binary features.

The full snapshot history is pre-aggregated into counts per combination of features and label. The regression
then trains on at most a few thousand weighted rows and produces the same fit as it would on the raw snapshots.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.sources.scratch import materialize, materialize_with_metric
from lodgemart.warehouse.star import StarSchema

# L2 penalty strength, as an equivalent number of snapshots. Keeps the coefficients of rare features finite.
_PRIOR_SNAPSHOTS = 2.0


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted delisting risk and actual outcome for each listing in the second-to-last load.

    The model is trained only on earlier snapshots, so the result is a backtest against the last load.
    Returns no rows if there are fewer than three loads.
    """
    features = _risk_features()
    loads_ago = F.col("loads_ago")
    snapshots = materialize(
        _label_snapshots(StarSchema.open(spark, data_dir), features), "delisting_signs"
    )
    training_df = (
        snapshots.filter(loads_ago > 1)
        .groupBy(*features, "left_market")
        .count()
        .orderBy(*features, "left_market")
    )
    training_df, n_examples = materialize_with_metric(
        training_df, "delisting_patterns", F.sum("count")
    )
    log_odds = (
        _fit_log_odds(training_df, list(features), n_examples)
        if n_examples
        else F.lit(0.0)
    )
    holdout_df = snapshots.filter((loads_ago == 1) & F.col("has_earlier_load"))
    return holdout_df.select(
        "listing_id", "left_market", (1 / (1 + F.exp(-log_odds))).alias("risk")
    )


def _risk_features() -> dict[str, Column]:
    """Return point-in-time feature expressions that use only data available as of each snapshot."""
    listing_window = Window.partitionBy("listing_id").orderBy("load_date")
    price = F.when(F.col("price") > 0, F.col("price"))
    recent_reviews = F.col("number_of_reviews_ltm")
    return {
        "unbookable": F.col("availability_365") <= 0,
        "was_unbookable": F.lag("availability_365").over(listing_window) <= 0,
        "unpriced": F.col("price").isNull(),
        "price_cut": price < F.lag(price).over(listing_window) * 0.9,
        "never_reviewed": F.col("number_of_reviews") == 0,
        "no_recent_review": recent_reviews == 0,
        "often_reviewed": recent_reviews >= 5,
        "long_stays_only": F.col("minimum_nights") >= 28,
        "newcomer": F.row_number().over(listing_window) <= 3,
        "just_returned": F.lag("load_date").over(listing_window)
        < F.col("previous_load_date"),
    }


def _label_snapshots(star: StarSchema, features: dict[str, Column]) -> DataFrame:
    """Return each snapshot's features and ``left_market`` label, true if the listing is absent from the next load."""
    next_snapshot_date = F.lead("load_date").over(
        Window.partitionBy("listing_id").orderBy("load_date")
    )
    snapshots = star.listing_snapshots(
        "listing_id",
        "load_date",
        "price",
        "availability_365",
        "minimum_nights",
        "number_of_reviews",
        "number_of_reviews_ltm",
    )
    return snapshots.join(star.loads(), "load_date").select(
        "listing_id",
        "loads_ago",
        F.col("previous_load_date").isNotNull().alias("has_earlier_load"),
        (~next_snapshot_date.eqNullSafe(F.col("next_load_date"))).alias("left_market"),
        *[
            F.coalesce(condition, F.lit(False)).alias(name)
            for name, condition in features.items()
        ],
    )


def _fit_log_odds(
    training_df: DataFrame, feature_cols: list[str], n_examples: int
) -> Column:
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(training_df)
    penalty = _PRIOR_SNAPSHOTS / n_examples
    regression = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, tol=1e-4
    )
    model = regression.fit(
        assembled_df.withColumn("label", F.col("left_market").cast("double"))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (
            F.col(name).cast("int") * weight
            for name, weight in zip(feature_cols, weights)
        ),
        F.lit(model.intercept),
    )

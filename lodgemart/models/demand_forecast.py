"""Seasonal forecast of review counts per neighbourhood, backtested on the latest complete months.

A neighbourhood's level is the exponentially weighted average of its review counts over the last twelve months.
The forecast multiplies that level by the same calendar month's reviews-to-level ratio in prior years, which
captures both seasonality and growth. Ratios for small neighbourhoods are shrunk towards the market-wide ratio.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.analytics.reviews import aggregate_monthly_reviews
from lodgemart.sources.scratch import materialize
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS

_MONTHLY_DECAY = 0.9
_SEASONAL_LAG_YEARS = (1, 2)
# Shrinkage strength: the historical level at which the neighbourhood and market ratios have equal weight.
_PRIOR_LEVEL = 100


def review_demand_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 3
) -> DataFrame:
    """Return out-of-sample forecasts and actual review counts for the ``months`` before the latest load's month."""
    if not 1 <= months <= 12:
        raise ValueError("the forecast reaches 1 to 12 months ahead")
    star = StarSchema.open(spark, data_dir)
    origin = (
        star[REVIEW_FACTS]
        .agg(F.add_months(F.trunc(F.max("load_date"), "month"), -months))
        .scalar()
    )
    history = materialize(
        _aggregate_forecast_inputs(
            aggregate_monthly_reviews(star).withColumn("origin", origin), months
        ),
        "demand_history",
    )

    market_ratio = F.coalesce(
        F.try_divide(F.sum("earlier_reviews"), F.sum("earlier_level")), F.lit(1.0)
    )
    market_by_month = F.broadcast(
        history.groupBy("month_start").agg(market_ratio.alias("market_ratio"))
    )
    smoothed_ratio = (
        F.col("earlier_reviews") + _PRIOR_LEVEL * F.col("market_ratio")
    ) / (F.col("earlier_level") + _PRIOR_LEVEL)
    return history.join(market_by_month, "month_start").select(
        "neighbourhood",
        "month_start",
        "actual_reviews",
        (F.col("level") * smoothed_ratio).alias("forecast"),
    )


def _aggregate_forecast_inputs(monthly_reviews: DataFrame, months: int) -> DataFrame:
    """Compute the level, review count and their prior-year totals for each neighbourhood and forecast month.

    Months are indexed relative to ``origin``, the first forecast month. A prior year is included only if the
    series covers the full twelve-month window for its level.
    """
    month = F.col("month")
    first_month = F.min("month")

    def sum_reviews(target_month: int) -> Column:
        return F.sum(F.when(month == target_month, F.col("reviews")).otherwise(0))

    def compute_level(end: int) -> Column:
        weighted_reviews = F.when(
            month.between(end - 12, end - 1),
            F.col("reviews") * F.pow(_MONTHLY_DECAY, end - 1 - month),
        )
        observed_months = F.least(end - first_month, F.lit(12))
        total_weight = (1 - F.pow(_MONTHLY_DECAY, observed_months)) / (
            1 - _MONTHLY_DECAY
        )
        return F.try_divide(F.sum(weighted_reviews.otherwise(0)), total_weight)

    def sum_prior_years(measure: Callable[[int], Column], offset: int) -> Column:
        return sum(
            F.when(
                first_month <= -12 * (lag_years + 1), measure(offset - 12 * lag_years)
            ).otherwise(0)
            for lag_years in _SEASONAL_LAG_YEARS
        )

    horizons = [
        F.struct(
            F.add_months("origin", horizon).alias("month_start"),
            sum_reviews(horizon).alias("actual_reviews"),
            sum_prior_years(sum_reviews, horizon).alias("earlier_reviews"),
        )
        for horizon in range(months)
    ]
    return (
        monthly_reviews.withColumn(
            "month", F.months_between("month_start", "origin").cast("int")
        )
        .groupBy("neighbourhood", "origin")
        .agg(
            first_month.alias("first_month"),
            compute_level(0).alias("level"),
            sum_prior_years(compute_level, 0).alias("earlier_level"),
            F.array(horizons).alias("horizons"),
        )
        .filter(F.col("first_month") < 0)
        .select("neighbourhood", "level", "earlier_level", F.inline("horizons"))
    )

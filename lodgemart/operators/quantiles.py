"""Exact quantiles per group. Spark's ``percentile`` holds all of a group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.operators.joins import join_null_safe

# Log-scale bins, each about 0.1 percent wide, keep the number of bins per group bounded.
_BINS_PER_LOG_UNIT = 1024


def exact_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group, with the keys and a double column for each named quantile.

    ``value_counts`` is ``groupBy(*keys, column).count()`` over non-null values, so duplicates are counted rather
    than shuffled. The quantile of ``n`` sorted values is at zero-based position ``probability * (n - 1)``,
    with linear interpolation. Cumulative bin counts identify the bins containing the target ranks, and only
    the distinct values in those few bins are sorted.
    """
    value, row_count = F.col("_value"), F.col("_rows")
    histogram = value_counts.select(
        *keys,
        F.col(column).cast("double").alias("_value"),
        F.col("count").alias("_rows"),
    )
    histogram = histogram.withColumn(
        "_bin", F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    )

    positions = {
        name: (F.col("_total") - 1) * probability
        for name, probability in probabilities.items()
    }
    target_ranks = F.array(
        [
            round_fn(position)
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )

    def contains_rank(rank: Column) -> Column:
        return (F.col("_before") <= rank) & (rank < F.col("_before") + row_count)

    group_window = Window.partitionBy(*keys)
    target_bins = (
        histogram.groupBy(*keys, "_bin")
        .agg(F.sum(row_count).alias("_rows"))
        .withColumns(
            {
                "_before": F.sum(row_count).over(group_window.orderBy("_bin"))
                - row_count,
                "_total": F.sum(row_count).over(group_window),
            }
        )
        .filter(F.exists(target_ranks, contains_rank))
        .drop("_rows")
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(round_fn(position)), value))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    bin_window = Window.partitionBy(*keys, "_bin").orderBy("_value")
    return (
        join_null_safe(histogram, target_bins, [*keys, "_bin"])
        .withColumn(
            "_before", F.col("_before") + F.sum(row_count).over(bin_window) - row_count
        )
        .filter(F.exists(target_ranks, contains_rank))
        .groupBy(*keys)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )

"""Global min-max scores and rankings, computed without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import (
    rounded_percent,
    round_with_exact_fallback,
    integer_divide,
    wide,
)
from lodgemart.operators.joins import computed_once, join_skewed

# Weighted scores are summed in units of 1e-15 points.
_UNITS_PER_POINT = 10**15


@dataclass(frozen=True)
class MinMaxScore:
    """A min-max score from 0 to 100, stored as the exact fraction ``above_min / span``."""

    above_min: Column
    span: Column

    @classmethod
    def of(cls, col_name: str) -> MinMaxScore:
        """Build the score for an integer column whose bounds were added by ``with_min_max``."""
        bounds = F.col("extremes")[col_name]
        return cls(
            wide(F.col(col_name)) - bounds["min"], wide(bounds["max"]) - bounds["min"]
        )

    def rounded(self) -> Column:
        """Return the score rounded to 2 decimals, or null if all rows have the same value."""
        return rounded_percent(self.above_min, self.span)

    def minus(self, other: MinMaxScore) -> MinMaxScore:
        """Subtract ``other`` from this score."""
        return MinMaxScore(
            self.above_min * other.span - other.above_min * self.span,
            self.span * other.span,
        )

    def above(self, threshold: int) -> Column:
        """Return whether the unrounded score is defined and greater than ``threshold``."""
        return self.above_min * 100 > self.span * threshold

    def below(self, threshold: int) -> Column:
        """Return whether the unrounded score is defined and less than ``threshold``."""
        return self.above_min * 100 < self.span * threshold


def with_min_max(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add an ``extremes`` struct with each column's min and max, computed globally or per ``within`` group."""
    bounds = F.struct(
        *[
            F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
            for name in columns
        ]
    ).alias("extremes")
    if within:
        return join_skewed(df, df.groupBy(*within).agg(bounds), within)
    return df.withColumn("extremes", df.agg(bounds).scalar())


def weighted_score(weights: Mapping[str, int]) -> Column:
    """Sum min-max scores, each scaled from 0 to its weight, and round half up to 2 decimals.

    A constant column contributes nothing. Near a rounding midpoint, the sum uses fixed-point arithmetic with
    each term rounded up, so that a score exactly on the midpoint (common with small counts) rounds up.
    """
    fixed_point_sum, float_sum = F.lit(0), F.lit(0.0)
    for name, weight in weights.items():
        score = MinMaxScore.of(name)
        term = integer_divide(
            score.above_min * (weight * _UNITS_PER_POINT) + score.span - 1, score.span
        )
        fixed_point_sum = fixed_point_sum + F.when(score.span > 0, term).otherwise(0)
        float_sum = float_sum + weight * score.above_min.cast("double") / F.greatest(
            score.span.cast("double"), F.lit(1)
        )
    units_per_hundredth = _UNITS_PER_POINT // 100
    return round_with_exact_fallback(
        float_sum,
        integer_divide(fixed_point_sum + units_per_hundredth // 2, units_per_hundredth)
        / 100,
    )


def with_dense_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a descending dense rank for a 2-decimal score in 0..100.

    The score has at most 10,001 distinct values, so those are ranked and broadcast instead of ranking every row.
    """
    scores_df = (
        df.select(score_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(score_col), asc=False).alias("scores"))
    )
    ranks_df = scores_df.select(F.posexplode("scores").alias(rank_col, score_col))
    return (
        computed_once(df, score_col)
        .join(F.broadcast(ranks_df), score_col)
        .withColumn(rank_col, F.col(rank_col).cast("bigint") + 1)
    )


def with_rank(
    df: DataFrame, score_col: str, rank_col: str, within: Sequence[str]
) -> DataFrame:
    """Add a rank for a 2-decimal score: 1 plus the number of higher-scoring rows in the group.

    Null scores get a null rank. The window runs over counts per distinct score, which bounds the partition size.
    """
    higher_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy(F.desc(score_col))
    ) - F.col("count")
    counts_df = (
        df.filter(F.col(score_col).isNotNull()).groupBy(*within, score_col).count()
    )
    return df.join(
        counts_df.select(*within, score_col, (higher_count + 1).alias(rank_col)),
        [*within, score_col],
        "left",
    )

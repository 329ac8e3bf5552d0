"""Top-N selection and deduplication per group, reducing large groups before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

_FIXED_WIDTH = (BooleanType, DateType, NumericType)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark also applies a row number limit before the shuffle, so a large group sends only ``limit``
    rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. The ``order_by`` columns must have no ties or nulls.

    Fixed-width rows ordered by a single column use hash aggregation, which avoids a sort.
    """
    if len(order_by) > 1 or not all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema
    ):
        return first_per_group(df, keys, [F.desc(name) for name in order_by])
    return df.groupBy(*keys).agg(
        *[
            F.max_by(name, *order_by).alias(name)
            for name in df.columns
            if name not in keys
        ]
    )


def distinct_days(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return distinct (key, date) pairs, partitioned by key for downstream windows and joins.

    A key's dates are shuffled as one set instead of one row each. The date range bounds the size of the set.
    """
    date_sets_df = df.groupBy(key).agg(F.collect_set(date_col).alias(date_col))
    return date_sets_df.withColumn(date_col, F.explode(date_col))

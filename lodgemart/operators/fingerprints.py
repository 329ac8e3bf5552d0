"""Order-independent checksums for comparing DataFrames without shuffling their rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> Column:
    """Return a row hash that is sensitive to null positions and can be summed without overflow."""
    return F.xxhash64(
        *[part for name in columns for part in (F.col(name).isNull(), name)]
    ).cast("decimal(20, 0)")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether row counts and checksums match over the columns of ``left``, including duplicates."""
    aggregates = F.count("*"), F.sum(row_hash(left.columns))
    return left.agg(*aggregates).first() == right.agg(*aggregates).first()

"""Joins on nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.session import get_shuffle_partitions


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was just grouped by the join keys.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partition, but only if both sides come directly from a shuffle, which is skipped for a side already
    partitioned by the keys. Hiding that partitioning enables skew handling at the cost of one lookup shuffle.
    """
    return rows.join(computed_once(lookup, keys[0]), list(keys), how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join with a salt hashed from column ``salt_by``, distributing each key's rows across all tasks.

    AQE detects skewed partitions by compressed size, so it misses those with many near-identical rows. The
    lookup is first replicated for each distinct key and salt, then joined to the salted rows.
    """
    salted_rows = rows.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(salt_by), F.lit(8 * get_shuffle_partitions(rows.sparkSession))
        ),
    )
    salted_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(
        computed_once(salted_lookup, keys[0]), [*keys, "_salt"]
    ).drop("_salt")


def computed_once(frame: DataFrame, column: str) -> DataFrame:
    """Return the same rows, preventing downstream filters and joins from recomputing an expensive column.

    Predicate pushdown inlines a projected expression into the filter, but Spark never pushes a filter
    on a generated column below its generator.
    """
    return frame.withColumn(column, F.explode(F.array(column)))

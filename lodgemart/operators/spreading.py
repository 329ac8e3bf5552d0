"""Repartitioning and salted joins sized by row count, for large tables with narrow rows.

Adaptive query execution coalesces and splits partitions by compressed size. A review compresses to a few bytes but
takes over a hundred when sorted in a task. With AQE alone, a task gets many millions of rows and skew goes undetected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.joins import join_null_safe
from lodgemart.sources.scratch import materialize, materialize_with_metric

# Session option: the approximate number of rows per task in these shuffles.
TASK_ROWS_OPTION = "spark.lodgemart.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

# Salt buckets are hash-partitioned, so keep them small enough for several to fit in one task.
_SALT_BUCKETS_PER_TASK = 8


def spread(df: DataFrame, keys: Sequence[str], at_most: int) -> DataFrame:
    """Repartition up to ``at_most`` rows by non-skewed ``keys``, unless they all fit in one task."""
    spark = df.sparkSession
    num_tasks = -(-at_most // _get_rows_per_task(spark))
    return (
        df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
        if num_tasks > 1
        else df
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Run an inner or left join with a bounded number of ``df`` rows per task, even with skewed or null keys.

    Rows with a hot key are split into salt buckets, and the key's few ``lookup_df`` rows are replicated to each.
    There are at most eight hot keys per task, so the list is broadcast. Passing ``at_most``, a known upper bound
    on the row count, can avoid the counting pass.
    """
    rows_per_task = _get_rows_per_task(df.sparkSession)
    if at_most is not None and at_most <= rows_per_task:
        return df.join(lookup_df, join_key, how)
    # Materialize to fix the row positions, so a retried task assigns the same salts.
    df, row_count = materialize_with_metric(df, "spread", F.count("*"))
    if row_count <= rows_per_task:
        return df.join(lookup_df, join_key, how)
    bucket_counts_df = df.groupBy(join_key).agg(
        F.ceil(F.count("*") * _SALT_BUCKETS_PER_TASK / rows_per_task).alias("_slices")
    )
    hot_keys_df = F.broadcast(
        materialize(bucket_counts_df.filter(F.col("_slices") > 1), "frequent_keys")
    )
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = join_null_safe(df, hot_keys_df, [join_key], "left").withColumn(
        "_slice", F.monotonically_increasing_id() % num_buckets
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_keys = [join_key, "_slice"]
    # Use a sort-merge join: the rows are shuffled anyway, and a lookup that is small on disk can take hundreds of MB to broadcast.
    return (
        spread(salted_df, salted_keys, row_count)
        .join(replicated_df.drop("_slices").hint("merge"), salted_keys, how)
        .drop("_slice", "_slices")
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_OPTION, None) or _DEFAULT_TASK_ROWS)

"""Gapless global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.sources.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_column: str,
    start: int = 1,
    project: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition and materialized, which freezes the sampled
    range bounds. Only one count per partition is then collected, to offset the local numbers. If
    ``order_by`` has no ties, the numbers are independent of input partitioning. Compute expensive columns in
    ``project``, which is applied after the sort, to avoid also evaluating them during range sampling.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        project(sorted_df).withColumn(output_column, F.monotonically_increasing_id()),
        "numbered",
    )
    partition_id = F.shiftright(output_column, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())

    offsets, next_number = [], start
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(next_number - (index << _ROW_OFFSET_BITS))
        next_number += partition_sizes.get(index, 0)
    offset_array = F.from_json(F.lit(str(offsets)), "array<bigint>")
    return numbered_df.withColumn(
        output_column, F.col(output_column) + F.get(offset_array, partition_id)
    )

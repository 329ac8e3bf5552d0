"""Window functions over skewed groups that may be too large for a single task.

A window sorts each group in a single task, and adaptive query execution cannot split it. ``order_groups``
therefore checks the largest group's size first. Below the skew threshold, plain windows are used. Otherwise
the rows are range-partitioned into even slices, each window runs per group and slice, and state is
propagated between slices through a carry table with at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgemart.operators.joins import join_null_safe
from lodgemart.session import get_shuffle_partitions
from lodgemart.sources.scratch import materialize

# Session option: the row count at which a group is split. Defaults to the average shuffle partition size,
# with a lower bound so that groups a single task can sort quickly are not split.
HOT_GROUP_OPTION = "spark.lodgemart.hotGroupRows"
_MIN_HOT_GROUP_ROWS = 100_000

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_CARRY_COLUMN = "_carried"


def order_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_group_size: int | None = None,
) -> OrderedGroups:
    """Group rows by ``keys`` (null-safe) and sort each group by ``order_by``, which must have no ties.

    Passing a known upper bound as ``max_group_size`` skips the counting pass if it is below the skew threshold.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    configured_threshold = spark.conf.get(HOT_GROUP_OPTION, None)

    def is_below_threshold(group_size: int | None, total_rows: int | None = 0) -> bool:
        return (group_size or 0) < int(
            configured_threshold
            or max(_MIN_HOT_GROUP_ROWS, (total_rows or 0) // num_partitions)
        )

    size_stats = df.groupBy(*keys).count().agg(F.max("count"), F.sum("count"))
    if (
        max_group_size is not None and is_below_threshold(max_group_size)
    ) or is_below_threshold(*size_stats.first()):
        return OrderedGroups(df, tuple(keys), tuple(order_by))
    sorted_df = df.repartitionByRange(
        num_partitions, *keys, *order_by
    ).sortWithinPartitions(*keys, *order_by)
    sliced_df = sorted_df.withColumns(
        {
            _SLICE_COLUMN: F.spark_partition_id(),
            _POSITION_COLUMN: F.monotonically_increasing_id(),
        }
    )
    return OrderedGroups(materialize(sliced_df, "slices"), tuple(keys), tuple(order_by))


@dataclass(frozen=True)
class GroupFunction:
    """A window function and the logic to propagate its state across the slices of a group."""

    within_slice: Column
    of_slice: Column
    """The partial aggregate computed for each slice."""
    across_slices: Callable[[Column, WindowSpec], Column]
    """The window function that derives each slice's carry value from the partial aggregates."""
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous(value: Column) -> GroupFunction:
    """Return a window function for the nearest non-null ``value`` in the group's preceding rows."""
    return _nearest_non_null(value, "lag", F.max_by)


def next_non_null(value: Column) -> GroupFunction:
    """Return a window function for the nearest non-null ``value`` in the group's following rows."""
    return _nearest_non_null(value, "lead", F.min_by)


def running_sum(value: Column) -> GroupFunction:
    """Return a window function that sums the non-null ``value`` up to and including the current row."""
    return GroupFunction(
        within_slice=F.sum(value),
        of_slice=F.sum(value),
        across_slices=lambda slice_total, window: F.sum(slice_total).over(window)
        - slice_total,
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A chainable builder for adding columns over ordered groups. Call ``rows`` to get the result."""

    _frame: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self._frame.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return replace(self, _frame=self._frame.withColumn(name, value))

    def with_windows(self, **functions: GroupFunction) -> OrderedGroups:
        """Add a column for each window function in a single pass."""
        if _SLICE_COLUMN not in self._frame.columns:
            group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            columns = {
                name: function.within_slice.over(group_window)
                for name, function in functions.items()
            }
            return replace(self, _frame=self._frame.withColumns(columns))

        slice_window = Window.partitionBy(*self._keys, _SLICE_COLUMN).orderBy(
            _POSITION_COLUMN
        )
        columns = {
            name: function.combine(
                function.within_slice.over(slice_window), F.col(_CARRY_COLUMN)[name]
            )
            for name, function in functions.items()
        }
        joined = join_null_safe(
            self._frame, self._carry(functions), [*self._keys, _SLICE_COLUMN], "left"
        )
        return replace(self, _frame=joined.withColumns(columns).drop(_CARRY_COLUMN))

    def _carry(self, functions: Mapping[str, GroupFunction]) -> DataFrame:
        """Compute each slice's carry values for groups that span multiple slices.

        Only a slice's first and last group can cross its boundaries, so the table has at most two rows per slice.
        """
        group_window = Window.partitionBy(*self._keys)
        carry_values = [
            function.across_slices(
                F.col(name), group_window.orderBy(_SLICE_COLUMN)
            ).alias(name)
            for name, function in functions.items()
        ]
        carry_df = (
            self._frame.groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *[function.of_slice.alias(name) for name, function in functions.items()]
            )
            .select(
                *self._keys,
                _SLICE_COLUMN,
                F.struct(carry_values).alias(_CARRY_COLUMN),
                F.count("*").over(group_window).alias("slices"),
            )
            .filter(F.col("slices") > 1)
            .drop("slices")
        )
        return F.broadcast(materialize(carry_df, "carried"))


def _nearest_non_null(
    value: Column, function_name: str, boundary_agg: Callable[[Column, Column], Column]
) -> GroupFunction:
    def shift_ignoring_nulls(column: Column) -> Column:
        # The Python wrappers for lag and lead do not expose the final ignoreNulls argument.
        return F.call_function(
            function_name, column, F.lit(1), F.lit(None), F.lit(True)
        )

    boundary_value = boundary_agg(
        value, F.when(value.isNotNull(), F.col(_POSITION_COLUMN))
    )
    return GroupFunction(
        shift_ignoring_nulls(value),
        boundary_value,
        lambda column, window: shift_ignoring_nulls(column).over(window),
    )

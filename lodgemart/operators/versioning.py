"""Set-based processing of slowly changing dimensions (SCD Type 2).

Each key's observations are compared, in arrival order, with the version current at that point. A change
closes that version and opens a new one. Any number of loads can be processed in one pass.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import noon
from lodgemart.operators.joins import join_null_safe
from lodgemart.operators.ordered_groups import (
    OrderedGroups,
    next_non_null,
    order_groups,
    previous,
    running_sum,
)
from lodgemart.operators.selection import last_per_group
from lodgemart.sources.scratch import Saver, materialize, save_with_metric

# Number of rows compared with their version's baseline at a time when scanning for drift.
_LOOKAHEAD = 256


@dataclass(frozen=True)
class ScdConfig:
    """A dimension's natural keys and the columns tracked for changes. Comparisons are null-safe."""

    keys: tuple[str, ...]
    exact: tuple[str, ...]
    approximate: tuple[str, ...] = ()
    tolerance: float = 1e-9
    """Values in the ``approximate`` columns count as equal if they differ by less than this."""

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.exact + self.approximate

    def differs_from(self, other: Column, tolerance: float) -> Column:
        """Return whether any tracked column differs from its value in the struct ``other``."""
        differences = [~F.col(name).eqNullSafe(other[name]) for name in self.exact]
        for name in self.approximate:
            outside_tolerance = F.abs(F.col(name) - other[name]) >= tolerance
            differences.append(
                F.coalesce(outside_tolerance, ~F.col(name).eqNullSafe(other[name]))
            )
        return reduce(operator.or_, differences)


def current_versions(
    dimension_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return each key's ``is_current`` version, taking the highest surrogate key if there are several."""
    return last_per_group(
        dimension_df.filter("is_current"), [natural_key], [surrogate_key]
    )


def valid_at(timestamp: Column) -> Column:
    """Return whether ``timestamp`` is in a version's validity period (start inclusive, end exclusive)."""
    return (F.col("effective_from") <= timestamp) & F.coalesce(
        F.col("effective_to") > timestamp, F.lit(True)
    )


def validity_columns() -> dict[str, Column]:
    """Return ``effective_from``, ``effective_to`` and ``is_current`` expressions for a version's first row."""
    return {
        "effective_from": noon(F.col("load_date")),
        "effective_to": noon(F.col("closed_on")),
        "is_current": F.col("closed_on").isNull(),
    }


def assign_versions(
    observations_df: DataFrame,
    config: ScdConfig,
    order_by: Sequence[str],
    save: Saver,
    at_most: int | None = None,
) -> DataFrame:
    """Assign each observation to an SCD Type 2 version.

    The input must have the tracked columns, ``load_date`` and the ``order_by`` columns, with no ties
    within a key. ``at_most`` is an optional upper bound on the rows per key. The result is written by
    ``save`` and has five additional columns:

    - ``opens``: whether the row starts a version, always true for a key's first row;
    - ``opened_by``: a struct of the ``order_by`` columns of the row that started its version;
    - ``version_no``: the 1-based number of that version among the key's versions in this input;
    - ``closed_on``: the load date of the next row that starts a version, null if there is none;
    - ``last_of_load``: whether it is the last row of its version within its load.

    Comparing with the previous row is enough for exact columns. Approximate equality is not transitive,
    though: changes below the tolerance can accumulate past it. The first pass therefore opens versions only
    for unambiguous changes. The rare segments that then drift from their first row are scanned sequentially,
    and versions are recomputed for only those keys.
    """
    previous_row = F.col("_previous")
    is_definite_change = previous_row.isNull() | config.differs_from(
        previous_row, 3 * config.tolerance
    )
    groups = (
        order_groups(observations_df, config.keys, order_by, at_most)
        .with_windows(_previous=previous(F.struct(*config.attributes)))
        .with_column("opens", is_definite_change)
    )
    versioned_df, drifted_count = save_with_metric(
        _with_version_boundaries(groups, config, order_by), save, F.count_if("_drifted")
    )
    if drifted_count:
        drifted_keys_df = materialize(
            versioned_df.filter("_drifted").select(*config.keys).distinct(),
            "drifting_keys",
        )
        affected_df = materialize(
            join_null_safe(versioned_df, drifted_keys_df, config.keys, "left_semi"),
            "drifting_rows",
        )
        version_starts_df = _find_drift_version_starts(
            affected_df, config, order_by
        ).withColumn("_moved", F.lit(True))
        corrected_df = join_null_safe(
            affected_df, version_starts_df, [*config.keys, *order_by], "left"
        ).select(
            *observations_df.columns,
            (F.col("opens") | F.col("_moved").isNotNull()).alias("opens"),
        )
        recomputed_df = _with_version_boundaries(
            order_groups(materialize(corrected_df, "replayed"), config.keys, order_by),
            config,
            order_by,
        )
        versioned_df = save(
            join_null_safe(
                versioned_df, drifted_keys_df, config.keys, "left_anti"
            ).unionByName(recomputed_df)
        )
    return versioned_df.drop("_drifted")


def with_version_numbers(
    versions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``version_no``, numbering each key's versions from 1."""
    numbered_df = (
        order_groups(versions_df, keys, order_by)
        .with_windows(version_no=running_sum(F.lit(1)))
        .rows()
    )
    return numbered_df.withColumn("version_no", F.col("version_no").cast("int"))


def build_version_history(
    observations_df: DataFrame, config: ScdConfig, order_by: Sequence[str]
) -> DataFrame:
    """Build numbered versions for an empty dimension, keeping the ``order_by`` columns of each one's first row."""
    versioned_df = assign_versions(
        observations_df, config, order_by, partial(materialize, label="versions")
    )
    validity_cols = validity_columns()
    history_df = versioned_df.filter("opens").withColumns(validity_cols)
    return history_df.select(
        *config.keys, "version_no", *config.attributes, *validity_cols, *order_by
    )


def _with_version_boundaries(
    groups: OrderedGroups, config: ScdConfig, order_by: Sequence[str]
) -> DataFrame:
    """Use the ``opens`` flag to add each row's version number and boundaries, and flag rows that drifted."""
    is_version_start = F.col("opens")
    start_row = F.col("_opener")
    next_row = F.col("_next")
    start_values = F.when(is_version_start, F.struct(*order_by, *config.approximate))
    drift_conditions = [
        F.abs(F.col(name) - start_row[name]) >= config.tolerance
        for name in config.approximate
    ]
    same_version_and_load = ~next_row["opens"] & (
        next_row["load_date"] == F.col("load_date")
    )
    return (
        groups.with_windows(
            _opener=previous(start_values),
            version_no=running_sum(is_version_start.cast("int")),
            closed_on=next_non_null(F.when(is_version_start, F.col("load_date"))),
            _next=next_non_null(F.struct("opens", "load_date")),
        )
        .rows()
        .withColumn("_opener", F.coalesce(start_values, start_row))
        .withColumns(
            {
                "version_no": F.col("version_no").cast("int"),
                "opened_by": F.struct(
                    *[start_row[name].alias(name) for name in order_by]
                ),
                "last_of_load": ~F.coalesce(same_version_and_load, F.lit(False)),
                "_drifted": reduce(operator.or_, drift_conditions, F.lit(False)),
            }
        )
        .drop("_previous", "_opener", "_next")
    )


def _find_drift_version_starts(
    versioned_df: DataFrame, config: ScdConfig, order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of the rows where accumulated drift starts a new version.

    Each version start depends on the previous one, so a drifted segment is processed by one task, in batches.
    """
    segment_keys = [*config.keys, "opened_by"]
    row_keys = [*config.keys, *order_by]
    approx_cols = list(config.approximate)
    tolerance = config.tolerance
    segments_df = join_null_safe(
        versioned_df,
        versioned_df.filter("_drifted").select(*segment_keys).distinct(),
        segment_keys,
        "left_semi",
    )

    def scan_for_drift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baseline = np.full(len(approx_cols), np.nan)
        for batch in batches:
            is_version_start, *columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ["opens", *approx_cols]
            )
            values = np.column_stack(columns)
            is_drift_start = np.zeros(len(batch), bool)
            offset = 0
            while offset < len(batch):
                lookahead = slice(offset, offset + _LOOKAHEAD)
                is_boundary = is_version_start[lookahead] | (
                    np.abs(values[lookahead] - baseline) >= tolerance
                ).any(axis=1)
                if is_boundary.any():
                    offset += is_boundary.argmax()
                    baseline, is_drift_start[offset] = (
                        values[offset],
                        not is_version_start[offset],
                    )
                offset += 1 if is_boundary.any() else _LOOKAHEAD
            yield batch.filter(is_drift_start).select(row_keys)

    return (
        segments_df.select(*row_keys, "opened_by", "opens", *approx_cols)
        .repartition(*segment_keys)
        .sortWithinPartitions(*row_keys)
        .mapInArrow(scan_for_drift, segments_df.select(*row_keys).schema)
    )

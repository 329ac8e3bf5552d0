"""A spatial index for geographic radius joins that avoids all-pairs comparisons in dense areas.

A plain grid join produces too many pairs in a town centre. This index sorts each cell's sites along a
space-filling curve and packs them into a tree of bounding boxes, each with aggregates of the sites it
contains. A search traverses the tree top-down with one join per level. Boxes outside the radius are
pruned, boxes whose sites all give the same result are resolved from their aggregates, and only boxes on
the search boundary are expanded. No row holds more than ``fanout`` entries, and no candidate is ever
missed.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import integer_divide
from lodgemart.functions.geo import AXES, length
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.numbering import number_rows
from lodgemart.session import get_shuffle_partitions
from lodgemart.sources.scratch import materialize

DEFAULT_FANOUT = 32

# Maps a site column to the aggregate function that summarizes it per bounding box.
Aggregations = Mapping[str, Callable[[Column], Column]]

_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
# Padding for cell lookups, in metres, so that rounding errors never exclude a site.
_TOLERANCE_M = 1e-6
# Maps each 7-bit index to its bits placed at every third position, for interleaving three coordinates.
_BIT_INTERLEAVE_TABLE = [
    sum((value >> bit & 1) << 3 * bit for bit in range(7)) for value in range(128)
]


@dataclass(frozen=True)
class SiteIndex:
    """A spatial index of sites, numbered in Z-order by the ``place`` column.

    A site is a distinct position within a group, given as ``x``, ``y`` and ``z`` from
    ``functions.geo.to_cartesian``. Sites match only if their ``groups`` columns, which must not be null,
    are equal. Box ``n`` of a level holds the entries ``n * fanout`` up to ``(n + 1) * fanout`` of the
    level below that share a cell.
    """

    sites: DataFrame
    groups: tuple[str, ...]
    radius_m: float
    fanout: int
    depth: int
    """Number of bounding box levels between a cell and its sites; 0 if no cell has more than ``fanout`` sites."""

    @classmethod
    def build(
        cls,
        sites_df: DataFrame,
        radius_m: float,
        groups: Sequence[str] = (),
        fanout: int = DEFAULT_FANOUT,
    ) -> SiteIndex:
        """Index the sites for searches with a radius of at most ``radius_m``."""
        if radius_m <= 0 or fanout < 2:
            raise ValueError("the radius must be positive and the fanout at least 2")
        cell_size_m = 2.0 * radius_m
        cell_exprs = {
            cell_col: F.floor(F.col(axis) / cell_size_m)
            for cell_col, axis in zip(_CELL_COLUMNS, AXES)
        }
        indexed_df = sites_df.withColumns(
            {**cell_exprs, "curve": _z_order_value(cell_size_m)}
        )
        indexed_df = number_rows(
            indexed_df, [*_CELL_COLUMNS, *groups, "curve", *AXES], "place", start=0
        ).drop("curve")
        max_sites_per_cell = (
            indexed_df.groupBy(*_CELL_COLUMNS, *groups)
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        depth = 0
        while fanout ** (depth + 1) < max_sites_per_cell:
            depth += 1
        return cls(indexed_df, tuple(groups), radius_m, fanout, depth)

    def over(self, sites_df: DataFrame) -> SiteIndex:
        """Return this index restricted to a subset of its sites, without re-sorting. Extra columns are allowed."""
        return replace(self, sites=sites_df)

    def search(
        self,
        probes_df: DataFrame,
        summaries: Aggregations,
        settled: Column,
        relevant: Column | None = None,
    ) -> DataFrame:
        """Join each probe to boxes and sites that together cover every site within its ``reach`` exactly once.

        A probe has the group columns, a position and a ``reach`` (the search radius as a chord length). The
        result has the probe columns, the summaries and ``nearest``, the chord distance to the box or site.
        Both predicates can reference those columns: ``settled`` (which can also use ``farthest``) marks boxes
        that need no expansion, and ``relevant`` keeps only boxes and sites that can affect the result.
        """
        # Probes in dense areas are the most expensive, so repartition them across all tasks. The outer
        # joins below preserve that distribution: Spark may broadcast the boxes, but not the probes.
        frontier_df = probes_df.repartition(
            get_shuffle_partitions(probes_df.sparkSession), *AXES
        )
        for name, axis in zip(_CELL_COLUMNS, AXES):
            bounds = (
                F.col(axis) + sign * (F.col("reach") + _TOLERANCE_M) for sign in (-1, 1)
            )
            cell_range = F.sequence(
                *[F.floor(bound / (2.0 * self.radius_m)) for bound in bounds]
            )
            frontier_df = frontier_df.withColumn(name, F.explode(cell_range))
        frontier_df = frontier_df.withColumn("box", F.lit(0).cast("bigint"))

        match_dfs = []
        for level, boxes_df in reversed(list(enumerate(self._levels(summaries)))):
            entries_df = (
                join_skewed(
                    frontier_df, boxes_df, [*_CELL_COLUMNS, *self.groups, "box"], "left"
                )
                .select(*probes_df.columns, *_CELL_COLUMNS, F.inline_outer("entries"))
                .withColumns(_chords_to_box() if level else _chord_to_site())
                .filter(F.col("nearest") <= F.col("reach"))
            )
            if relevant is not None:
                entries_df = entries_df.filter(relevant)
            if level:
                # Each level feeds both the result and the level below, so materialize it to avoid recomputation.
                projected_df = entries_df.select(
                    *probes_df.columns,
                    *_CELL_COLUMNS,
                    "box",
                    "nearest",
                    *summaries,
                    settled.alias("settled"),
                )
                evaluated_df = materialize(projected_df, "boxes_met")
                entries_df = evaluated_df.filter("settled")
                frontier_df = evaluated_df.filter(~F.col("settled")).select(
                    *probes_df.columns, *_CELL_COLUMNS, "box"
                )
            match_dfs.append(
                entries_df.select(*probes_df.columns, "nearest", *summaries)
            )
        return reduce(DataFrame.unionByName, match_dfs)

    def _levels(self, summaries: Aggregations) -> list[DataFrame]:
        """Build the tree levels from the leaves up to the cells, with one row and ``entries`` array per box."""
        cell_keys = [*_CELL_COLUMNS, *self.groups]
        low_cols = [f"low_{axis}" for axis in AXES]
        high_cols = [f"high_{axis}" for axis in AXES]
        corners = [
            F.col(axis).alias(name)
            for name, axis in zip(low_cols + high_cols, AXES * 2)
        ]
        agg_exprs = [
            *[F.min(name).alias(name) for name in low_cols],
            *[F.max(name).alias(name) for name in high_cols],
            *[
                agg_func(F.col(name)).alias(name)
                for name, agg_func in summaries.items()
            ],
        ]
        entries_df = self.sites.select(
            *cell_keys, F.col("place").alias("box"), *corners, *summaries
        )
        levels = []
        for level in range(self.depth + 1):
            parent = (
                integer_divide(F.col("box"), self.fanout)
                if level < self.depth
                else F.lit(0).cast("bigint")
            )
            by_parent = entries_df.groupBy(*cell_keys, parent.alias("parent"))
            entry = (
                F.struct("box", *low_cols, *high_cols, *summaries)
                if level
                else F.struct(*low_cols, *summaries)
            )
            levels.append(
                by_parent.agg(F.collect_list(entry).alias("entries")).withColumnRenamed(
                    "parent", "box"
                )
            )
            entries_df = by_parent.agg(*agg_exprs).withColumnRenamed("parent", "box")
        return levels


def _z_order_value(cell_size_m: float) -> Column:
    """Compute a site's Z-order value within its cell by interleaving 21 bits of each coordinate."""
    interleave_table = F.from_json(F.lit(str(_BIT_INTERLEAVE_TABLE)), "array<bigint>")
    parts = []
    for axis_index, axis in enumerate(AXES):
        quantized = F.floor(F.col(axis) / cell_size_m * 2**21)
        for chunk_index in range(3):
            chunk = F.shiftright(quantized, 7 * chunk_index).bitwiseAND(127).cast("int")
            parts.append(
                F.shiftleft(
                    F.get(interleave_table, chunk), 21 * chunk_index + axis_index
                )
            )
    return reduce(operator.add, parts)


def _chord_to_site() -> dict[str, Column]:
    return {"nearest": length(F.col(f"low_{axis}") - F.col(axis) for axis in AXES)}


def _chords_to_box() -> dict[str, Column]:
    gaps = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in AXES
    ]
    return {
        "nearest": length(
            F.greatest(below, above, F.lit(0.0)) for below, above in gaps
        ),
        "farthest": length(F.least(below, above) for below, above in gaps),
    }

"""Exact fixed-radius spatial queries: aggregations, nearest neighbours and connected components."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import integer_divide
from lodgemart.functions.geo import AXES, chord_to_arc, arc_to_chord, length
from lodgemart.operators.components import connected_components, relabel
from lodgemart.operators.joins import join_skewed
from lodgemart.operators.selection import top_per_group
from lodgemart.operators.site_index import DEFAULT_FANOUT, SiteIndex
from lodgemart.sources.scratch import materialize


def sum_within_radius(index: SiteIndex, measures: Mapping[str, str]) -> DataFrame:
    """Add sums of ``measures`` (output name to source column) within each site's radius, including the site itself."""
    chord_radius = arc_to_chord(index.radius_m)
    matches = index.search(
        index.sites.select("place", *index.groups, *AXES, chord_radius.alias("reach")),
        summaries={measure: F.sum for measure in measures.values()},
        settled=F.col("farthest") <= chord_radius,
    )
    sums = matches.groupBy("place").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    return index.sites.join(sums, "place")


def with_min_within_radius(
    probes: DataFrame, index: SiteIndex, column: str
) -> DataFrame:
    """Add the minimum of ``column`` over the indexed sites within each probe's radius.

    Probes must have distinct positions. Those with no site in range are dropped.
    """
    chord_radius = arc_to_chord(index.radius_m)
    join_keys = [*index.groups, *AXES]
    matches = index.search(
        probes.select(*join_keys, chord_radius.alias("reach")),
        summaries={column: F.min},
        settled=F.col("farthest") <= chord_radius,
    )
    return probes.join(
        matches.groupBy(*join_keys).agg(F.min(column).alias(column)), join_keys
    )


def with_connected_components(index: SiteIndex, label: str) -> DataFrame:
    """Add ``component`` to each site: the minimum ``label`` (a unique bigint) reachable by hops within the radius.

    Sites in a cube whose diagonal is the radius are connected without comparison, so only edges between cubes
    are searched for. For dense data, a first pass with one representative per cube merges most cubes. The
    subsequent full search then prunes every bounding box with no component id lower than the probe's.
    """
    chord_radius = arc_to_chord(index.radius_m)
    component = F.col("component")
    cube_keys = [*index.groups, "cube"]
    cube_size_m = 0.999 * index.radius_m / math.sqrt(3)
    binned = index.sites.withColumn(
        "cube", F.array([F.floor(F.col(axis) / cube_size_m) for axis in AXES])
    )
    labelled = join_skewed(
        binned,
        binned.groupBy(*cube_keys).agg(F.min(label).alias("component")),
        cube_keys,
    ).drop("cube")

    first_pass_filters = [F.col(label) == component] if index.depth > 1 else []
    for probe_filter in [*first_pass_filters, F.lit(True)]:
        labelled = materialize(labelled, "linked_sites")
        matches = index.over(
            labelled.withColumns({"lowest": component, "highest": component})
        ).search(
            labelled.filter(probe_filter).select(
                *index.groups, *AXES, chord_radius.alias("reach"), component
            ),
            summaries={"lowest": F.min, "highest": F.max},
            settled=(F.col("farthest") <= chord_radius)
            & (F.col("lowest") == F.col("highest")),
            relevant=F.col("lowest") < component,
        )
        labelled = relabel(
            labelled,
            "component",
            connected_components(matches.select("component", "lowest")),
        )
    return labelled


def find_nearest_neighbours(
    points: DataFrame,
    label: str,
    k: int,
    radius_m: float,
    group_keys: Sequence[str] = (),
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours in the same group and within the radius, excluding itself.

    Neighbours are ranked by distance rounded to whole metres, with ties broken by the lowest ``label``, a unique
    column that may be a struct. Returns the input columns plus ``position`` (1-based rank), ``neighbour``
    (its label) and ``distance_m``.
    """
    site_keys, search_k = [*group_keys, *AXES], k + 1

    def merge_smallest_labels(labels: Column) -> Column:
        return F.slice(F.sort_array(F.flatten(F.collect_list(labels))), 1, search_k)

    # Co-located points share one search, which fetches k + 1 points so that each can exclude itself.
    sites = (
        top_per_group(points, site_keys, [label], search_k)
        .groupBy(*site_keys)
        .agg(F.collect_list(label).alias("labels"))
    )
    index = SiteIndex.build(sites, radius_m, group_keys, fanout)
    min_chord = F.col("nearest")
    max_chord = F.col("farthest")
    matches = index.search(
        _with_knn_search_radius(index, search_k),
        summaries={"labels": merge_smallest_labels},
        settled=(max_chord <= arc_to_chord(radius_m))
        & (_chord_to_rounded_metres(min_chord) == _chord_to_rounded_metres(max_chord)),
    )
    distance = _chord_to_rounded_metres(min_chord).alias("distance_m")
    candidates = matches.select(
        "place", distance, F.explode("labels").alias("neighbour")
    )
    nearest_by_site = (
        top_per_group(candidates, ["place"], ["distance_m", "neighbour"], search_k)
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda entry: entry["neighbour"] != F.col(label)), 1, k
    )
    return (
        points.join(index.sites.select(*site_keys, "place"), site_keys)
        .transform(join_skewed, nearest_by_site, ["place"])
        .select(*points.columns, F.posexplode(neighbours).alias("position", "entry"))
        .select(*points.columns, (F.col("position") + 1).alias("position"), "entry.*")
    )


def _chord_to_rounded_metres(chord: Column) -> Column:
    return F.floor(chord_to_arc(chord) + 0.5).cast("int")


def _with_knn_search_radius(index: SiteIndex, k: int) -> DataFrame:
    """Add a search radius, ``reach``, that covers each site's ``k`` nearest sites, including itself.

    Any ``k`` sites give an upper bound on that distance; adjacent sites on the space-filling curve give a tight one.
    """
    curve_window = Window.partitionBy(
        integer_divide(F.col("place"), 4096), *index.groups
    ).orderBy("place")
    curve_neighbours = F.collect_list(F.struct(*AXES)).over(
        curve_window.rowsBetween(-k, k)
    )
    chords = F.transform(
        "along_curve",
        lambda neighbour: length(F.col(axis) - neighbour[axis] for axis in AXES),
    )
    upper_bound = F.coalesce(F.get(F.sort_array(chords), k - 1), F.lit(math.inf))
    chord_radius = arc_to_chord(
        F.least(
            _chord_to_rounded_metres(upper_bound) + 0.501, F.lit(float(index.radius_m))
        )
    ).alias("reach")
    return index.sites.withColumn("along_curve", curve_neighbours).select(
        "place", *index.groups, *AXES, chord_radius
    )

"""Connected components by graph contraction.

Each iteration relabels every node with the minimum of itself and its neighbours under some ordering, then drops
self-loops. A random ordering shrinks any graph by a constant factor on average (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Alternate iterations order by node id instead, which
immediately collapses the stars and cliques found in real graphs. An iteration is just a min aggregation and two
joins, so high-degree nodes are partially aggregated before the shuffle and split by adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import join_skewed
from lodgemart.sources.scratch import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list of two bigint columns.

    Returns ``node`` and ``component`` (the minimum node id in its component) for every node that has an
    edge to another node.
    """
    mappings = []
    edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"))
    while edge_count:
        mappings.append(
            materialize(_choose_component_labels(edges, step=len(mappings)), "renaming")
        )
        edges, edge_count = _deduplicate_edges(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    labels = materialize(labels, "components")
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_skewed(labels, min_nodes, ["component"]).select(
        "node", F.col("lowest").alias("component")
    )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    relabelled = join_skewed(df, mapping, [column], "left").withColumn(
        column, F.coalesce("_component", column)
    )
    return relabelled.select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )
    return materialize_with_metric(distinct_edges, "edges", F.count("*"))


def _choose_component_labels(edges: DataFrame, step: int) -> DataFrame:
    sort_key_a, sort_key_b = (
        F.xxhash64(endpoint, F.lit(step)) if step % 2 else F.col(endpoint)
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(sort_key_a < sort_key_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(sort_key_a, sort_key_b).alias("place"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "place").alias("component"))

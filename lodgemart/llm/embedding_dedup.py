"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into shards of bounded
size, so a skewed label just gets more shards. Each shard is indexed once, and every vector is compared with every
shard of its label; links are symmetric, so each shard pair is searched in one direction only. Each search first
measures its recall against brute force and doubles the beam width until it meets the target. Candidates are
verified in double precision. Tasks emit only link counts and spanning forests, which are merged into connected
components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import materialize_lookup_table, read_corpus_table
from lodgemart.llm.forests import UnionFind
from lodgemart.llm.small_world import SmallWorldGraph, paired_dot_products
from lodgemart.llm.tasks import prepare_workers
from lodgemart.operators.components import connected_components, relabel
from lodgemart.operators.joins import join_skewed
from lodgemart.sources.scratch import materialize

_INITIAL_BEAM_WIDTH = 16
_AUDIT_QUERIES = 128
# The graph uses single precision, so search slightly below the threshold to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-4
_LINKS_SCHEMA = "node long, root long, n_links long, beam long, recall double"


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a cosine similarity of 0.98, count their links and flag the rows to keep."""
    return find_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def find_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    min_recall: float = 0.98,
    shard_rows: int = 16_384,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept``, ``beam`` and ``audited_recall`` for each row.

    Rows are linked if they share a label and dimension and their cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is marked ``kept``.
    ``beam`` and ``audited_recall`` are the maximum beam width and minimum measured recall across the searches that
    included the row. ``shard_rows`` bounds memory use per task.

    A row whose label is null, or whose vector is null, empty, all zeros or has a null or non-finite element, has no
    links or audit metrics. Duplicate rows are linked to each other like any identical vectors. A row with a null id
    is never kept. Empty input produces empty output, and other columns are ignored.
    """
    if not -1 <= threshold <= 1 or not 0 <= min_recall <= 1 or shard_rows < 1:
        raise ValueError(
            "threshold must be a cosine, min_recall a share, and shard_rows positive"
        )
    prepare_workers(embeddings.sparkSession)
    rows = _add_blocking_keys(embeddings, vec_id, vector, label)
    index = materialize(_build_index(_assign_shards(rows, shard_rows)), "graphs")
    links = materialize(_search(index, threshold, min_recall), "links")

    audit_aggs = F.max("beam").alias("beam"), F.min("recall").alias("audited_recall")
    node_stats = links.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), *audit_aggs
    )
    nodes = index.select("key", "node", "copies").join(node_stats, "node")
    nodes = relabel(nodes, "node", connected_components(links.select("node", "root")))
    members = materialize(
        join_skewed(rows.select("vec_id", "key"), nodes, ["key"], "left").drop("key"),
        "members",
    )

    min_ids = (
        members.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("vec_id").alias("lowest"))
    )
    component_id = F.coalesce("lowest", "vec_id")
    return join_skewed(members, min_ids, ["node"], "left").select(
        "vec_id",
        F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
        "beam",
        "audited_recall",
    )


def tune_beam_width(
    graph: SmallWorldGraph,
    indexed_vectors: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    min_recall: float,
) -> tuple[int, float]:
    """Double the beam width until sampled recall against brute force reaches ``min_recall``; return width and recall.

    Most real queries have no match, so the sample also includes indexed vectors perturbed by almost as much as the
    threshold allows. Recall is the lower of the micro-average (per link) and the macro-average (per query).
    """
    rng = np.random.default_rng(0)
    perturbed = indexed_vectors[rng.permutation(len(indexed_vectors))[:_AUDIT_QUERIES]]
    noise_scale = 0.95 * np.sqrt(1 - max(threshold, 0) ** 2)
    perturbed = _l2_normalize(
        perturbed + noise_scale * _l2_normalize(rng.normal(size=perturbed.shape))
    )
    sample = np.vstack(
        [queries[rng.permutation(len(queries))[:_AUDIT_QUERIES]], perturbed]
    )
    is_linked = sample @ indexed_vectors.T >= threshold - _ROUNDING_TOLERANCE / 2
    sample = sample[is_linked.any(axis=1)]
    is_linked = is_linked[is_linked.any(axis=1)]

    beam_width = _INITIAL_BEAM_WIDTH
    expected = is_linked.sum(axis=1)
    while True:
        hits = np.zeros(len(sample))
        for query_idx, neighbour_idx in graph.within(
            sample, threshold - _ROUNDING_TOLERANCE, beam_width
        ):
            hits += np.bincount(
                query_idx[is_linked[query_idx, neighbour_idx]], minlength=len(sample)
            )
        recall = min(hits.sum() / expected.sum(), np.mean(hits / expected))
        if recall >= min_recall or beam_width >= graph.size:
            return beam_width, float(recall)
        beam_width *= 2


def _add_blocking_keys(
    embeddings: DataFrame, vec_id: str, vector: str, label: str
) -> DataFrame:
    """Add ``block`` (dimension and label) and ``key`` (hash of block and vector). Both are null for invalid rows."""
    values = F.col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col(label).isNotNull()
        & is_finite
        & F.exists(values, lambda value: value != 0)
    )
    block = F.when(
        is_valid, F.concat_ws(":", F.size(values), F.col(label).cast("string"))
    )
    rows = embeddings.select(
        F.col(vec_id).alias("vec_id"),
        F.col(vector).alias("vector"),
        block.alias("block"),
    )
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), "block", "vector")), 16, "0")
        for seed in range(2)
    )
    return rows.withColumn("key", F.when(F.col("block").isNotNull(), F.concat(*hashes)))


def _assign_shards(rows: DataFrame, shard_rows: int) -> DataFrame:
    deduplicated = (
        rows.filter(F.col("key").isNotNull())
        .groupBy("key", "block", "vector")
        .agg(F.count("*").alias("copies"))
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    shard_counts = nodes.groupBy("block").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    with_shard_counts = nodes.join(
        materialize_lookup_table(shard_counts, "blocks"), "block"
    )
    return with_shard_counts.withColumn("shard", F.pmod(F.xxhash64("key"), "shards"))


def _build_index(vectors: DataFrame) -> DataFrame:
    """Add ``links``: each vector's adjacency list per graph layer, as row indices into its shard sorted by key."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        layers = SmallWorldGraph.build(_l2_normalize(_to_scaled_matrix(shard))).layers
        links = [
            [layer[row_idx] for layer in layers if row_idx < len(layer)]
            for row_idx in range(len(shard))
        ]
        return shard.append_column(
            "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
        )

    schema = vectors.withColumn("links", F.lit(None).cast("array<array<int>>")).schema
    return vectors.groupBy("block", "shard").applyInArrow(build_shard_graph, schema)


def _search(index: DataFrame, threshold: float, min_recall: float) -> DataFrame:
    """For each shard pair in a block, query the higher-numbered shard's graph with the other shard's vectors."""

    def search_shard_pair(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        query_shard, index_shard = (
            rows.filter(pc.equal(rows["shard"], shard)).sort_by("key")
            for shard in group_key[1:]
        )
        return _link_shard_pair(
            query_shard,
            index_shard,
            group_key[1] == group_key[2],
            threshold,
            min_recall,
        )

    shard_pairs = index.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    ).withColumns(
        {
            "asking": F.least("shard", "other"),
            "asked": F.greatest("shard", "other"),
            "links": F.when(F.col("shard") >= F.col("other"), F.col("links")),
        }
    )
    return shard_pairs.groupBy("block", "asking", "asked").applyInArrow(
        search_shard_pair, _LINKS_SCHEMA
    )


def _link_shard_pair(
    query_shard: pa.Table,
    index_shard: pa.Table,
    same_shard: bool,
    threshold: float,
    min_recall: float,
) -> pa.Table:
    rows = index_shard if same_shard else pa.concat_tables([index_shard, query_shard])
    vectors = _to_scaled_matrix(rows)
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    query_offset = len(rows) - len(query_shard)
    unit_vectors = _l2_normalize(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    indexed_vectors = unit_vectors[: len(index_shard)]
    queries = unit_vectors[query_offset:]
    graph = SmallWorldGraph(indexed_vectors, _unpack_layers(index_shard["links"]))
    beam_width, recall = tune_beam_width(
        graph, indexed_vectors, queries, threshold, min_recall
    )

    union_find = UnionFind(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    query_nodes = np.arange(len(index_shard)) if same_shard else None
    for query_idx, neighbour_idx in graph.within(
        queries, threshold - _ROUNDING_TOLERANCE, beam_width, query_nodes
    ):
        # Within a single shard, keep only pairs whose query has the lower index to avoid double counting.
        left, right = np.array([query_idx + query_offset, neighbour_idx])[
            :, (query_idx < neighbour_idx) | (not same_shard)
        ]
        is_link = (
            paired_dot_products(vectors, left, vectors, right)
            / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_link], right[is_link]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.link(left, right)
    audit_columns = {
        "beam": np.full(len(rows), beam_width),
        "recall": np.full(len(rows), recall),
    }
    return pa.table(
        {
            "node": nodes,
            "root": nodes[union_find.root],
            "n_links": n_links,
            **audit_columns,
        }
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpack_layers(links: pa.ChunkedArray) -> list[np.ndarray]:
    layers_per_node = pc.list_value_length(links).to_numpy()
    layer_sizes = [
        np.count_nonzero(layers_per_node > level)
        for level in range(layers_per_node.max())
    ]
    layers = (
        pc.list_flatten(pc.list_element(links[:size], level))
        for level, size in enumerate(layer_sizes)
    )
    return [
        layer.to_numpy().reshape(size, -1) for layer, size in zip(layers, layer_sizes)
    ]

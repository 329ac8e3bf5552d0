"""Test embedding similarity links and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.llm.embedding_dedup import (
    tune_beam_width,
    embedding_groups,
    find_similar_embeddings,
)
from lodgemart.llm.small_world import SmallWorldGraph
from tests import by_hand
from tests.comparing import assert_same_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, rows, element_type="double"):
    embeddings = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>, label int"
    )
    return embeddings.withColumns(
        dict.fromkeys(["key", "node", "shard", "kept"], F.lit("theirs"))
    )


@pytest.mark.parametrize("shard_rows", [10_000, 500])
def test_similarity_search_has_high_recall_and_no_false_positives(spark, shard_rows):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    source_ids = np.concatenate([np.arange(400), np.zeros(300, int)])
    perturbed = base_vectors[source_ids] + rng.uniform(
        0.05, 0.22, (700, 1)
    ) * l2_normalize(rng.normal(size=(700, 32)))
    vectors = (
        np.vstack([base_vectors, perturbed, base_vectors[[1] * 200]])
        .astype(np.float32)
        .astype(float)
    )
    labels = (np.arange(len(vectors)) % 5 == 4).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels == labels[:, None]
    )
    components = by_hand.components(np.argwhere(np.triu(adjacency)).tolist())

    embeddings = table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        "float",
    )
    actual = (
        find_similar_embeddings(embeddings, shard_rows=shard_rows)
        .toPandas()
        .sort_values("vec_id")
    )
    expected_degrees = adjacency.sum(axis=1) - 1
    assert (
        actual.n_links <= expected_degrees
    ).all() and actual.n_links.sum() >= 0.99 * expected_degrees.sum()
    assert (
        actual.n_links[expected_degrees == 1].mean() >= 0.97
        and actual.audited_recall.min() >= 0.98
    )
    assert (actual.component_id.map(components) == actual.vec_id.map(components)).all()
    assert (actual.component_id == actual.vec_id.map(components)).mean() >= 0.99


def test_beam_width_increases_until_target_recall_is_met():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(1500, 48)))
    default_graph = SmallWorldGraph.build(vectors)
    sparse_graph = SmallWorldGraph.build(vectors, degree=2, beam=4)
    default_width, default_recall = tune_beam_width(
        default_graph, vectors, vectors, 0.98, 0.99
    )
    sparse_width, sparse_recall = tune_beam_width(
        sparse_graph, vectors, vectors, 0.98, 0.99
    )
    assert (
        default_width <= 64 < sparse_width
        and min(default_recall, sparse_recall) >= 0.99
    )
    assert [len(layer) for layer in default_graph.layers] == [1500, 93, 5]


def test_invalid_vectors_are_isolated_and_transitive_links_form_one_component(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (90, [1.0, 0.0], None),
        (91, [1.0, 0.0], None),
        (92, [1.0, 0.0], 2),
        (93, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(94, [-1.0, 0.0], 1)]
    chain = [
        (3, [1e300, 0.0], 1),
        (2, [1.0, 0.19], 1),
        (2, [1.0, 0.19], 1),
        (None, [1e-300, 0.39e-300], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected += [
        (3, 2, 2, False),
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 2, 2, False),
    ]
    assert_same_rows(
        find_similar_embeddings(table(spark, rows + chain))
        .select(*RESULT_COLUMNS)
        .collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = embedding_groups(spark, str(tmp_path))
    assert result_df.collect() == [] and tuple(result_df.columns[:4]) == RESULT_COLUMNS

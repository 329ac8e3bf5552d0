"""Compare the generic operators with brute-force references, on both the default and skewed-group code paths."""

from __future__ import annotations

import random
from datetime import date, timedelta
from functools import partial
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.operators.components import connected_components
from lodgemart.operators.numbering import number_rows
from lodgemart.operators.ordered_groups import (
    HOT_GROUP_OPTION,
    next_non_null,
    order_groups,
    previous,
    running_sum,
)
from lodgemart.operators.quantiles import exact_quantiles
from lodgemart.operators.scoring import (
    MinMaxScore,
    weighted_score,
    with_dense_rank,
    with_min_max,
)
from lodgemart.operators.versioning import ScdConfig, assign_versions
from lodgemart.sources.scratch import materialize
from tests import by_hand
from tests.comparing import assert_same_rows


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_size(request, set_option):
    if request.param == "sliced groups":
        set_option(HOT_GROUP_OPTION, 2)


def test_row_numbers_are_contiguous_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = random.Random(1).sample(range(-5000, 5000), 900)
    numbered_df = number_rows(
        spark.createDataFrame(zip(values), "value int"), ["value"], "number", start=11
    )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.select("number", "value").collect()) == list(
        enumerate(sorted(values), 11)
    )


def test_window_functions_span_slice_boundaries(spark, any_group_size):
    rng = random.Random(2)
    keys = ["hot"] * 9 + ["a", "z", None]
    rows = [
        (rng.choice(keys), step, step if step % 170 == 3 else None)
        for step in range(500)
    ]
    df = spark.createDataFrame(rows, "key string, step int, mark int")
    mark = F.col("mark")
    groups = order_groups(df, ["key"], ["step"])
    result_df = groups.with_windows(
        before=previous(mark),
        after=next_non_null(mark),
        total=running_sum(F.col("step")),
    ).rows()

    expected = []
    for key, step, row_mark in rows:
        group_marks = [row[2] for row in rows if row[0] == key and row[2] is not None]
        before = max((value for value in group_marks if value < step), default=None)
        after = min((value for value in group_marks if value > step), default=None)
        expected.append(
            (
                key,
                step,
                row_mark,
                before,
                after,
                sum(row[1] for row in rows[: step + 1] if row[0] == key),
            )
        )
    assert_same_rows(result_df.collect(), expected)


def test_scd_versioning_matches_sequential_processing(spark, any_group_size):
    rng, rows, coordinate = random.Random(4), [], 0.0
    for step in range(9000):
        coordinate += rng.choice([0, 0, 0.4, -0.4, 0.7])
        name = rng.choice(["a"] * 20 + ["b", None])
        position = rng.choice([coordinate] * 20 + [None])
        rows.append(
            (
                rng.choice([1, 1, 1, 2, None]),
                step,
                date(2026, 1, 1) + timedelta(step // 50),
                name,
                position,
            )
        )

    def is_unchanged(row, base) -> bool:
        return row[3] == base[3] and (
            row[4] == base[4]
            or None not in (row[4], base[4])
            and abs(row[4] - base[4]) < 1
        )

    expected = []
    for key in (1, 2, None):
        history, version_starts = [], []
        for row in (row for row in rows if row[0] == key):
            if not version_starts or not is_unchanged(row, version_starts[-1]):
                version_starts.append(row)
            history.append((len(version_starts), row[2], row[1]))
        for (version_no, _), load_entries in groupby(
            history, key=lambda entry: entry[:2]
        ):
            steps, opened_by = [entry[2] for entry in load_entries], version_starts[
                version_no - 1
            ][1]
            closed_on = (
                version_starts[version_no][2]
                if version_no < len(version_starts)
                else None
            )
            expected += [
                (
                    step,
                    step == opened_by,
                    opened_by,
                    version_no,
                    closed_on,
                    step == steps[-1],
                )
                for step in steps
            ]

    df = spark.createDataFrame(
        rows, "key int, step int, load_date date, name string, position double"
    )
    scd_config = ScdConfig(
        keys=("key",), exact=("name",), approximate=("position",), tolerance=1.0
    )
    versioned_df = assign_versions(
        df, scd_config, ["step"], partial(materialize, label="trace")
    )
    result_df = versioned_df.select(
        "step", "opens", "opened_by.step", "version_no", "closed_on", "last_of_load"
    )
    assert_same_rows(result_df.collect(), expected)


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(6)
    groups = {
        "wide": rng.normal(0, 1e4, 999).tolist(),
        "narrow": (1000 + rng.random(400) / 100).tolist(),
        "tied": rng.integers(0, 4, 500).astype(float).tolist(),
        None: [7.0],
    }
    rows = [(key, value) for key in groups for value in groups[key]]
    values_df = spark.createDataFrame(rows, "key string, value double")
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }
    result_df = exact_quantiles(
        values_df.groupBy("key", "value").count(), ["key"], "value", probabilities
    )
    expected = [
        (key, *np.quantile(groups[key], list(probabilities.values())).tolist())
        for key in groups
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_on_chains_stars_and_loops(spark):
    rng = random.Random(7)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**60, leaf) for leaf in range(1000, 1100)],
        (1000, 2**60),
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)]
    result_df = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a bigint, b bigint")
    )
    assert sorted(result_df.collect()) == sorted(by_hand.components(edges).items())


@pytest.mark.parametrize(
    "edges", [[], [(4, 4)], [(1, 3), (1, 2), (7, 5)], [(3, 1), (3, 2)]]
)
def test_connected_components_on_graphs_that_converge_early(spark, edges):
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sorted(result_df.collect()) == sorted(
        by_hand.components([(a, b) for a, b in edges if a != b]).items()
    )


def test_scores_round_half_up_and_ties_share_a_rank(spark):
    totals_df = spark.createDataFrame(
        [(0, 5), (1, 5), (1, 5), (29, 5), (4000, 5)], "size bigint, flat bigint"
    )
    scored_df = with_min_max(totals_df, ["size", "flat"]).withColumn(
        "score", weighted_score({"size": 20, "flat": 80})
    )
    ranked_df = with_dense_rank(scored_df, "score", "rank").select(
        "size", "score", "rank", MinMaxScore.of("flat").rounded()
    )
    expected = [(0, 0.0, 4), (1, 0.01, 3), (1, 0.01, 3), (29, 0.15, 2), (4000, 20.0, 1)]
    assert_same_rows(ranked_df.collect(), [(*row, None) for row in expected])

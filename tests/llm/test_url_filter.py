"""Test URL rules against hand-computed cases and score propagation against an exact solution. Hosts are synthetic."""

from __future__ import annotations

import os
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    DEFAULT_RULES,
    compute_host_reputation,
    classify_pages,
    create_rules_table,
    url_verdicts,
)
from tests.comparing import assert_same_rows


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.withColumns(dict.fromkeys(["host", "verdict", "linked"], F.lit("theirs")))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://plain.com?next=http://x.net/es/": ("plain.com", "", None, ALLOW),
        "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", BLOCK),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "file:///fr/": ("", "/fr/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(page_id, url, None) for page_id in (None, 1, 1) for url in cases]
    result_df = classify_pages(
        pages(spark, rows), create_rules_table(spark, DEFAULT_RULES)
    ).drop("trust", "distrust")
    assert_same_rows(
        result_df.collect(), [(page_id, *cases[url]) for page_id, url, _ in rows]
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    html = {
        "good.test": "<a href='https://vouched.test/'>",
        "vouched.test": '<A class="x"\nHREF = "//SPAM.test/offer">',
        "feeder.test": "<a <a " * 50_000 + "<a href=http://spam.test>",
        "indirect.test": '<a href="http://feeder.test/">',
        "apart.test": '<a href="/spam.test"> <a data-href="//spam.test"> http://spam.test/ <a href="//apart.test">',
    }
    rows = [
        (page_id, f"http://{host}/", text)
        for page_id, (host, text) in enumerate(html.items())
    ]
    rules = create_rules_table(
        spark,
        [
            (ALLOW, "good.test", "/"),
            (BLOCK, "spam.test", "/"),
            (ALLOW, "spam.test", "/"),
        ],
    )
    result_df = classify_pages(
        pages(spark, [*rows, (9, None, html["feeder.test"])]), rules
    )
    assert {row.host for row in result_df.collect() if row.verdict == BLOCK} == {
        "feeder.test",
        "indirect.test",
    }


@pytest.mark.parametrize("slice_edges", [1000, 4])
def test_scores_match_exact_personalised_pagerank(spark, slice_edges):
    n_hosts, damping = 30, 0.25
    adjacency = np.random.default_rng(3).random((n_hosts, n_hosts)) < 0.1
    adjacency[:, 0] = True
    edges = [(str(source), str(target)) for source, target in np.argwhere(adjacency)]
    links = spark.createDataFrame(
        [*edges, *edges[:9], ("1", None)], "source string, target string"
    )
    seeds = spark.createDataFrame(
        [("1", ALLOW), ("2", ALLOW), ("2", ALLOW), ("3", BLOCK)], ["host", "verdict"]
    )
    reputation = compute_host_reputation(
        links, seeds, damping=damping, slice_edges=slice_edges
    )
    actual = {int(host): scores for host, *scores in reputation.collect()}

    np.fill_diagonal(adjacency, False)
    for column, (graph, seed_ids) in enumerate(
        [(adjacency, [1, 2]), (adjacency.T, [3])]
    ):
        transition = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(
            np.eye(n_hosts) - damping * transition.T,
            (1 - damping) * np.isin(range(n_hosts), seed_ids),
        )
        assert [
            actual.get(host, (0, 0))[column] for host in range(n_hosts)
        ] == pytest.approx(exact, abs=1e-4)


def test_pagerank_converges_early_on_complete_graph(spark):
    n_hosts, damping = 20, 0.85
    links = spark.createDataFrame(
        list(permutations(map(str, range(n_hosts)), 2)), ["source", "target"]
    )
    reputation = compute_host_reputation(
        links,
        spark.createDataFrame([("0", ALLOW)], ["host", "verdict"]),
        damping=damping,
    )
    transition = (1 - np.eye(n_hosts)) / (n_hosts - 1)
    exact = np.linalg.solve(
        np.eye(n_hosts) - damping * transition, (1 - damping) * np.eye(n_hosts)[0]
    )
    assert {int(row.host): row.trust for row in reputation.collect()} == pytest.approx(
        dict(enumerate(exact)), abs=1e-5
    )
    assert len({os.path.dirname(path) for path in reputation.inputFiles()}) < 10


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_pages(pages(spark, []), create_rules_table(spark, [])).collect() == []
    )


def test_classifies_every_crawled_page(spark, sample_dir):
    actual = url_verdicts(spark, sample_dir).collect()
    assert len(actual) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    for page in actual:
        matching_rules = [
            (host + path, verdict)
            for verdict, host, path in DEFAULT_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        ]
        score_fallback = None, BLOCK if page.distrust > page.trust else ALLOW
        assert (page.rule, page.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=score_fallback
        )

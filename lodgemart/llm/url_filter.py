"""Allow or block web pages using URL rules and the host link graph. Uses only built-in DataFrame functions.

A page that matches a rule gets that rule's verdict. The rules also define the seed hosts: a host is trusted if most
of its pages are allowed, and distrusted if most are blocked. Trust propagates along links by personalised PageRank,
since good hosts rarely link to bad ones (Gyongyi et al., "Combating web spam with TrustRank", 2004). Distrust
propagates in reverse, since linking to bad hosts is suspicious. Unmatched pages are classified by their host's scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.corpus import (
    ascii_lower,
    materialize_lookup_table,
    read_corpus_table,
)
from lodgemart.operators.joins import join_skewed
from lodgemart.session import get_shuffle_partitions
from lodgemart.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

# The (verdict, host, path) rules applied by ``url_verdicts``.
DEFAULT_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Trust and distrust propagate in the same pass, so the graph has one node per verdict and host.
_NODE_KEYS = ["verdict", "host"]
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict, with its host's trust and distrust scores."""
    return classify_pages(
        read_corpus_table(spark, data_dir, "pages"),
        create_rules_table(spark, DEFAULT_RULES),
    )


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for ``classify_pages`` from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    *,
    min_distrust: float = 0.01,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each page.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches its host and all
    subdomains by path prefix. The longest match takes precedence, and blocking rules win ties. Rules containing a
    null are ignored. An unmatched page is blocked if its host's distrust exceeds its trust and is at least
    ``min_distrust``; see ``compute_host_reputation`` for the scale.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph, and is allowed. Null
    or empty HTML has no links, and long HTML is not truncated. Every input row produces an output row, even with a
    null or duplicate ID. Empty input produces empty output, and extra columns are ignored.
    """
    url_col = F.coalesce(F.col(url).cast("string"), F.lit(""))
    parsed = pages.select(
        F.col(page_id).alias("page_id"),
        ascii_lower(F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.array_distinct(
            F.regexp_extract_all(
                F.col(html).cast("string"), F.lit(_LINKED_HOST_PATTERN), 1
            )
        ).alias("linked"),
    )
    parsed = materialize(parsed, "addresses")
    pages_with_rules = materialize(_match_rules(parsed.drop("linked"), rules), "ruled")

    links = parsed.select(
        F.col("host").alias("source"), F.explode("linked").alias("target")
    )
    links = links.filter(F.col("source") != "").withColumn(
        "target", ascii_lower(F.col("target"))
    )
    reputation = compute_host_reputation(
        links,
        _select_seed_hosts(pages_with_rules, links, rules),
        damping=damping,
        tolerance=tolerance,
    )

    scored = pages_with_rules.join(
        materialize_lookup_table(reputation, "reputation"), "host", "left"
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") > F.col("trust")) & (
        F.col("distrust") >= min_distrust
    )
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    slice_edges: int = 16_384,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed, using personalised PageRank.

    ``links`` has ``source`` and ``target`` hosts; duplicates, nulls and self-loops are ignored. ``seeds`` has
    ``host`` and ``verdict``. Each seed starts with unit mass, so scores do not shrink as the graph grows. A host
    retains ``1 - damping`` of its incoming mass and distributes the rest: trust along its outbound links, and
    distrust back along its inbound links.

    Scores are initialised to the seed mass, and each iteration propagates only the previous iteration's deltas.
    Positive and negative deltas usually cancel long before the seed mass decays. Iteration stops when no delta
    exceeds ``(1 - damping) * tolerance`` in magnitude, or each seed's residual mass is at most ``tolerance``. To limit
    skew, the edges of high-degree hosts are salted across tasks in slices of about ``slice_edges``.
    """
    if not 0 <= damping < 1 or tolerance <= 0 or slice_edges < 1:
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance and slice_edges positive"
        )
    seed_mass = materialize(
        seeds.select(_NODE_KEYS).dropna().distinct().withColumn("mass", F.lit(1.0)),
        "seeds",
    )
    deltas = []
    with _mass_propagator(links, damping, slice_edges) as propagate:
        contributions = propagate(seed_mass).union(
            seed_mass.withColumn("mass", F.lit(-damping))
        )
        while True:
            net_mass = contributions.groupBy(_NODE_KEYS).agg(
                F.sum("mass").alias("mass")
            )
            delta, max_delta = materialize_with_metric(
                net_mass, "changes", F.max(F.abs("mass"))
            )
            deltas.append(delta)
            if (
                min((max_delta or 0) / (1 - damping), damping ** len(deltas))
                <= tolerance
            ):
                break
            contributions = propagate(delta)

    def sum_mass(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0))

    by_host = reduce(DataFrame.union, deltas, seed_mass).groupBy("host")
    return by_host.agg(
        sum_mass(ALLOW).alias("trust"), sum_mass(BLOCK).alias("distrust")
    )


@contextmanager
def _mass_propagator(
    links: DataFrame, damping: float, slice_edges: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates each host's trust or distrust ``mass`` to its neighbours.

    Edges are repartitioned, sorted and cached once, so each iteration shuffles only the masses. If an executor is
    lost, its cached partitions are recomputed from materialized tables.
    """
    edges = (
        links.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    directions = [
        F.struct(
            F.lit(verdict).alias("verdict"),
            F.col(host).alias("host"),
            F.col(next_host).alias("next_host"),
        )
        for verdict, host, next_host in (
            (ALLOW, "source", "target"),
            (BLOCK, "target", "source"),
        )
    ]
    edges = materialize(edges.select(F.inline(F.array(*directions))), "host_edges")
    degrees = materialize(edges.groupBy(_NODE_KEYS).count(), "degrees")
    n_slices = F.ceil(F.col("count") / slice_edges)
    hubs = materialize_lookup_table(degrees.filter(n_slices > 1), "hubs")
    salted_keys = [*_NODE_KEYS, "slice"]

    salted_edges = edges.join(degrees, _NODE_KEYS).withColumn(
        "slice", F.pmod(F.xxhash64("next_host"), n_slices)
    )
    weighted_edges = salted_edges.select(
        *salted_keys, "next_host", (damping / F.col("count")).alias("share")
    )
    weighted_edges = (
        weighted_edges.repartition(
            get_shuffle_partitions(links.sparkSession), *salted_keys
        )
        .sortWithinPartitions(salted_keys)
        .cache()
    )

    def propagate(masses: DataFrame) -> DataFrame:
        salts = F.explode(F.sequence(F.lit(0), F.coalesce(n_slices, F.lit(1)) - 1))
        joined = weighted_edges.join(
            masses.join(hubs, _NODE_KEYS, "left").withColumn("slice", salts),
            salted_keys,
        )
        return joined.select(
            "verdict",
            F.col("next_host").alias("host"),
            F.expr("mass * share").alias("mass"),
        )

    try:
        yield propagate
    finally:
        weighted_edges.unpersist()


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path``, or null if none matches."""
    valid_rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
    )
    valid_rules = materialize_lookup_table(
        valid_rules.dropna().filter(F.col("verdict").isin(ALLOW, BLOCK)).distinct(),
        "rules",
    )
    max_labels = (
        valid_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    distinct_urls = urls.select("host", "path").filter(F.col("host") != "").distinct()
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = distinct_urls.withColumn("domain", F.explode(domains)).join(
        valid_rules, "domain"
    )
    rule = F.concat("domain", "prefix").alias("rule")
    longest_match = F.max(F.struct(F.length(rule), "verdict", rule)).alias("longest")
    matches = (
        candidates.filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("host", "path")
        .agg(longest_match)
    )
    matches = matches.select("host", "path", "longest.rule", "longest.verdict")
    return join_skewed(urls, matches, ["host", "path"], "left")


def _select_seed_hosts(
    pages_with_rules: DataFrame, links: DataFrame, rules: DataFrame
) -> DataFrame:
    """Assign each host the majority verdict of its pages, if any. Uncrawled link targets use their root path's."""
    verdict_rates = [
        (F.count_if(F.col("verdict") == verdict) / F.count("*")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    majority = F.when(F.col(ALLOW) > 0.5, ALLOW).when(F.col(BLOCK) > 0.5, BLOCK)
    crawled_hosts = materialize(
        pages_with_rules.groupBy("host")
        .agg(*verdict_rates)
        .select("host", majority.alias("verdict")),
        "hosts",
    )
    uncrawled_hosts = (
        links.select(F.col("target").alias("host"))
        .distinct()
        .join(crawled_hosts, "host", "anti")
    )
    root_pages = _match_rules(
        materialize(uncrawled_hosts.withColumn("path", F.lit("/")), "front_pages"),
        rules,
    )
    return crawled_hosts.union(root_pages.select("host", "verdict"))

"""Integrity checks for the stored star schema, whose key and grain constraints are not enforced."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.arithmetic import coalesce_zero, integer_divide
from lodgemart.operators.ordered_groups import order_groups, running_sum
from lodgemart.quality.rules import any_of
from lodgemart.schemas import get_foreign_keys
from lodgemart.session import run_concurrently
from lodgemart.warehouse.star import StarSchema
from lodgemart.warehouse.storage import REVIEW_FACTS, SNAPSHOT_FACTS


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nine integrity checks on the star schema and return the violation count for each.

    - ``host_current``, ``listing_current``: ids without exactly one current version;
    - ``host_overlap``, ``listing_overlap``: pairs of versions of the same id with overlapping validity intervals;
    - ``snapshot_dangling``, ``review_dangling``: facts with a foreign key that matches no dimension row;
    - ``snapshot_grain``: listings with multiple snapshots in one load;
    - ``review_grain``: duplicate review facts for the same listing version and date;
    - ``latest_on_closed``: snapshots in the latest load that reference a closed version.
    """
    star = StarSchema.open(spark, data_dir)
    results = run_concurrently(
        spark,
        *[
            partial(check, star, entity)
            for check in (
                _count_current_version_violations,
                _count_overlapping_versions,
            )
            for entity in ("host", "listing")
        ],
        *[
            partial(check, star)
            for check in (
                _count_snapshot_key_violations,
                _count_snapshot_grain_violations,
                _review_facts,
            )
        ],
    )
    counts = [
        result.unpivot([], result.columns, "check_name", "violations")
        for result in results
    ]
    return reduce(DataFrame.unionByName, counts).withColumn(
        "violations", coalesce_zero("violations")
    )


def _count_current_version_violations(star: StarSchema, entity: str) -> DataFrame:
    current_counts = (
        star[f"dim_{entity}"]
        .groupBy(f"{entity}_id")
        .agg(F.count_if("is_current").alias("current"))
    )
    return current_counts.agg(
        F.count_if(F.col("current") != 1).alias(f"{entity}_current")
    )


def _count_overlapping_versions(star: StarSchema, entity: str) -> DataFrame:
    """Count overlapping version pairs with a sweep line, avoiding a self-join.

    Each version overlaps every other version that is open when it starts.
    """
    key = f"{entity}_id"
    start = F.col("effective_from")
    end = F.col("effective_to")
    boundaries = (
        star[f"dim_{entity}"]
        .filter(F.coalesce(start < end, F.lit(True)))
        .select(key, F.posexplode(F.array(start, end)).alias("is_end", "instant"))
        .filter(F.col("instant").isNotNull())
        .groupBy(key, "instant")
        .agg(
            F.sum(1 - F.col("is_end")).alias("starting"),
            F.sum("is_end").alias("ending"),
        )
    )
    start_count = F.col("starting")
    open_counts = (
        order_groups(boundaries, [key], ["instant"])
        .with_windows(open=running_sum(start_count - F.col("ending")))
        .rows()
    )
    pair_count = start_count * (F.col("open") - start_count) + integer_divide(
        start_count * (start_count - 1), 2
    )
    return open_counts.agg(F.sum(pair_count).alias(f"{entity}_overlap"))


def _look_up(
    star: StarSchema, facts: DataFrame, foreign_keys: Mapping[str, str]
) -> tuple[DataFrame, Column, Column]:
    """Return the facts left-joined to their dimensions, plus conditions for dangling keys and closed versions."""
    dangling_conditions, closed_conditions = [], []
    for key, table in foreign_keys.items():
        dimension = star[table]
        is_open_col = f"{key}_is_open"
        is_current = (
            F.col("is_current") if "is_current" in dimension.columns else F.lit(True)
        )
        facts = facts.join(
            dimension.select(
                F.col(dimension.columns[0]).alias(key), is_current.alias(is_open_col)
            ),
            key,
            "left",
        )
        dangling_conditions.append(F.col(key).isNotNull() & F.col(is_open_col).isNull())
        closed_conditions.append(~F.col(is_open_col))
    return facts, any_of(dangling_conditions), any_of(closed_conditions)


def _count_snapshot_key_violations(star: StarSchema) -> DataFrame:
    facts, is_dangling, references_closed_version = _look_up(
        star, star[SNAPSHOT_FACTS], get_foreign_keys(SNAPSHOT_FACTS)
    )
    return facts.withColumn(
        "is_latest", F.col("load_date") == star.latest_load_date()
    ).agg(
        F.count_if(is_dangling).alias("snapshot_dangling"),
        F.count_if(F.col("is_latest") & references_closed_version).alias(
            "latest_on_closed"
        ),
    )


def _count_snapshot_grain_violations(star: StarSchema) -> DataFrame:
    snapshot_counts = (
        star.identify_listings(star[SNAPSHOT_FACTS])
        .groupBy("listing_id", "load_date")
        .count()
    )
    return snapshot_counts.agg(F.count_if(F.col("count") > 1).alias("snapshot_grain"))


def _review_facts(star: StarSchema) -> DataFrame:
    foreign_keys = get_foreign_keys(REVIEW_FACTS)
    review_counts, is_dangling, _ = _look_up(
        star, star[REVIEW_FACTS].groupBy(*foreign_keys).count(), foreign_keys
    )
    return review_counts.agg(
        F.sum(F.when(is_dangling, F.col("count"))).alias("review_dangling"),
        F.sum(F.col("count") - 1).alias("review_grain"),
    )

"""Drift detection between consecutive loads. A truncated or corrupt export can pass every row-level check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.config import PriceTiers
from lodgemart.functions.geo import located
from lodgemart.ingest.cleaning import clean_listing_rows
from lodgemart.operators.load_order import load_sequence, compute_load_transitions
from lodgemart.sources.tables import read_table

# Lower bound on shares in the log ratio, since a bucket may be empty in one of the loads.
_MIN_SHARE = 1e-4


def export_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    tiers: PriceTiers = PriceTiers(),
    psi_threshold: float = 0.1,
    alarm_volume_pct: float = 25,
) -> DataFrame:
    """Measure drift in volume and in price, availability, review and location distributions between staged loads.

    Each load is compared with the previous one. ``stability_index`` is the population stability index (PSI) over a
    ``feature``'s buckets: 0 for identical distributions, with 0.1 or more commonly treated as a real shift. Location
    is bucketed by ward and by one-degree grid cell, which also covers towns without wards. The ``volume`` feature is
    flagged if the row count rose or fell by at least ``alarm_volume_pct`` percent, which catches truncated exports
    whose distributions are unchanged.
    """
    staged_df = read_table(spark, data_dir, "raw_listings")
    features = _features()
    # Small enough to broadcast: there is at most one load per day.
    row_counts_df = F.broadcast(
        staged_df.groupBy("load_date").agg(F.count("*").alias("rows"))
    )
    shares_df = (
        clean_listing_rows(staged_df, tiers)
        .unpivot(
            "load_date",
            [expr.alias(name) for name, expr in features.items()],
            "feature",
            "band",
        )
        .groupBy("load_date", "feature", "band")
        .count()
        .join(row_counts_df, "load_date")
        .withColumns(
            {
                "class": F.struct("feature", "band"),
                "share": F.col("count") / F.col("rows"),
            }
        )
        .select("load_date", "class", "rows", "share")
    )
    previous_share, current_share = (
        F.coalesce(f"{side}.share", F.lit(0.0)) for side in ("before", "after")
    )
    log_ratio = F.log(
        F.greatest(current_share, F.lit(_MIN_SHARE))
        / F.greatest(previous_share, F.lit(_MIN_SHARE))
    )
    has_volume_drift = (F.col("feature") == "volume") & (
        F.abs("volume_change_pct") >= alarm_volume_pct
    )
    return (
        compute_load_transitions(shares_df, "class", load_sequence(staged_df))
        .groupBy("load_date", "previous_load_date", "class.feature")
        .agg(
            (
                (F.max("after.rows") - F.max("before.rows"))
                * 100
                / F.max("before.rows")
            ).alias("volume_change_pct"),
            F.sum((current_share - previous_share) * log_ratio).alias(
                "stability_index"
            ),
        )
        .withColumn(
            "drifted", has_volume_drift | (F.col("stability_index") >= psi_threshold)
        )
    )


def _features() -> dict[str, Column]:
    def bucketize(col_name: str, few_max: int) -> Column:
        count = F.col(col_name)
        return (
            F.when(count <= 0, "none")
            .when(count <= few_max, "few")
            .when(count > few_max, "many")
            .otherwise("missing")
        )

    grid_cell = F.concat_ws("/", F.floor("latitude"), F.floor("longitude"))
    return {
        "volume": F.lit("all"),
        "price_tier": F.col("price_tier"),
        "availability": bucketize("availability_365", few_max=180),
        "reviews": bucketize("number_of_reviews", few_max=10),
        "coordinates": F.when(located(), "located").otherwise("missing"),
        "neighbourhood": F.when(F.col("neighbourhood").isNotNull(), "named").otherwise(
            "missing"
        ),
        "ward": F.coalesce("neighbourhood_group", F.lit("")),
        "area": F.when(located(), grid_cell).otherwise("missing"),
    }

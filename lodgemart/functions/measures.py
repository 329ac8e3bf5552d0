"""Measures derived from a listing's price, availability and review counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.config import FAIR_BAND_PCT, PriceTiers
from lodgemart.functions.arithmetic import (
    coalesce_zero,
    rounded_percent,
    round_with_exact_fallback,
    wide,
)

DAYS_PER_YEAR = 365


def estimated_revenue(price: Column) -> Column:
    """Multiply the price by the available fraction of the year, rounding half to even to 2 decimals."""
    return F.bround(
        price.cast("double") * coalesce_zero("availability_365") / DAYS_PER_YEAR, 2
    )


def exact_revenue() -> Column:
    """Return a snapshot's estimated revenue (0 if unknown) as a decimal, so sums do not depend on row order."""
    return F.round(
        coalesce_zero("price") * coalesce_zero("availability_365") / DAYS_PER_YEAR, 2
    )


def occupancy_rate() -> Column:
    """Return the unavailable fraction of the year, rounded to 4 decimals and clamped to ``[0, 1]``."""
    rate = F.bround(1 - coalesce_zero("availability_365") / DAYS_PER_YEAR, 4)
    return F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0))


def price_tier(price: Column, tiers: PriceTiers = PriceTiers()) -> Column:
    """Return the tier of a nightly price, or ``unknown`` if the price is null or negative."""
    return (
        F.when(price < 0, "unknown")
        .when(price <= tiers.budget, "budget")
        .when(price <= tiers.mid, "mid")
        .when(price <= tiers.premium, "premium")
        .when(price.isNotNull(), "luxury")
        .otherwise("unknown")
    )


def derived_measures(
    price: Column, tiers: PriceTiers = PriceTiers()
) -> dict[str, Column]:
    """Return revenue, occupancy and price tier expressions keyed by column name. Requires ``availability_365``."""
    return {
        "estimated_revenue_365": estimated_revenue(price),
        "occupancy_rate": occupancy_rate(),
        "price_tier": price_tier(price, tiers),
    }


def review_activity() -> Column:
    """Return a snapshot's demand score: total reviews, with those from the last twelve months counted twice."""
    return coalesce_zero("number_of_reviews").cast("bigint") + coalesce_zero(
        "number_of_reviews_ltm"
    )


def cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return wide(amount * 100)


def price_in_cents() -> Column:
    """Return a snapshot's price as bigint cents, which doubles can store and average without rounding."""
    return (F.col("price") * 100).cast("bigint")


def difference_from_mean_pct(price: Column, total: Column, count: Column) -> Column:
    """Return the percentage difference of ``price`` from the mean ``total / count``, exact to 2 decimals."""
    estimate = (price.cast("double") * count / total.cast("double") - 1) * 100
    return round_with_exact_fallback(
        estimate, rounded_percent(cents(price) * count - cents(total), cents(total))
    )


def recommendation(difference_pct: Column, band_pct: float = FAIR_BAND_PCT) -> Column:
    """Return ``underpriced`` or ``overpriced`` for deviations of at least ``band_pct`` percent, else ``fair``."""
    return (
        F.when(difference_pct <= -band_pct, "underpriced")
        .when(difference_pct >= band_pct, "overpriced")
        .otherwise("fair")
    )

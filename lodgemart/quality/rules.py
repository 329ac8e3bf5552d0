"""Row-level validation rules for staged listings, shared by reporting, quarantine and monitoring."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.config import QualityRules
from lodgemart.functions.parsing import checked_price
from lodgemart.functions.text import concat_matching_labels
from lodgemart.operators.joins import computed_once


def missing_value_conditions() -> dict[str, Column]:
    """Return null checks for required values, keyed by rejection reason. Blank strings do not count as missing."""
    return {
        f"missing_{name}": F.col(name).isNull()
        for name in ("id", "host_id", "room_type")
    }


def range_violation_conditions(
    rules: QualityRules, price: Column | None = None
) -> dict[str, Column]:
    """Return out-of-range conditions, keyed by rejection reason. Null or unparseable values are not violations.

    The price is parsed from the staged string unless a numeric ``price`` column is provided.
    """
    parsed_price = checked_price(F.col("price")) if price is None else price
    return {
        "price_range": ~parsed_price.between(*rules.price),
        "latitude_range": ~F.col("latitude").between(*rules.latitude),
        "longitude_range": ~F.col("longitude").between(*rules.longitude),
        "availability_range": ~F.col("availability_365").between(*rules.availability),
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def with_rejection_reasons(
    listings: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``reasons`` column with all rejection reasons, comma-separated, or an empty string for valid rows."""
    reasons = concat_matching_labels(
        {**missing_value_conditions(), **range_violation_conditions(rules)}
    )
    return computed_once(listings.withColumn("reasons", reasons), "reasons")

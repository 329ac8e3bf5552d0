"""Deterministic train/test split of listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return true for listing ids divisible by 5, so the split is consistent across runs and models."""
    return F.col("listing_id") % 5 == 0

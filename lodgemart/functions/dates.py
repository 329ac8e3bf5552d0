"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_id(load_date: Column) -> Column:
    """The stamp of the load of that day, like ``20260302_000000``."""
    return F.concat(F.replace(load_date.cast("string"), F.lit("-")), F.lit("_000000"))


def noon(date_col: Column) -> Column:
    """Return noon on the given date. Loads use this fixed effective time so that reruns write the same history."""
    return date_col.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")


def first_noon_on_or_after(timestamp: Column) -> Column:
    """Return the date of the first noon at or after the timestamp."""
    date_col = timestamp.cast("date")
    return F.when(timestamp <= noon(date_col), date_col).otherwise(
        F.date_add(date_col, 1)
    )


def day_of_week(date_col: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def is_weekend(iso_weekday: Column) -> Column:
    """Check whether a ``day_of_week`` value is Saturday or Sunday."""
    return iso_weekday >= 6


def calendar_fields(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes keyed by column name."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": day_of_week(date_col),
        "is_weekend": is_weekend(day_of_week(date_col)),
    }

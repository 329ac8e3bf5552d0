"""Exact division and rounding helpers, so that values on a threshold are classified consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that products of totals do not overflow."""
    return value.cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate toward zero without converting to floating point."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Compute ``numerator * 100 / denominator`` for integers, rounded half away from zero to 2 decimals.

    Returns null unless ``denominator`` is positive.
    """
    basis_points = integer_divide(
        F.abs(wide(numerator)) * 20_000 + wide(denominator), wide(denominator) * 2
    )
    return F.when(
        denominator > 0, basis_points * F.when(numerator < 0, -1).otherwise(1) / 100
    )


def round_with_exact_fallback(estimate: Column, exact_fallback: Column) -> Column:
    """Round a floating-point ``estimate`` to 2 decimals, using ``exact_fallback`` if the result is ambiguous.

    The expensive decimal arithmetic in ``exact_fallback`` is only evaluated for rows very close to a rounding tie.
    """
    scaled = estimate * 100
    is_unambiguous = F.abs(scaled - F.rint(scaled)) + F.abs(scaled) * 1e-14 < 0.4999
    return F.when(is_unambiguous, F.floor(scaled + 0.5) / 100).otherwise(exact_fallback)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def coalesce_zero(column_name: str) -> Column:
    """Return the column with nulls replaced by 0."""
    return F.coalesce(F.col(column_name), F.lit(0))

"""Ratios rounded half up using integer arithmetic.

Floating-point rounding is unreliable at ties: 23/160 is exactly 14.375%, but rounds to 14.37.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _basis_points(numerator: str, denominator: str) -> Column:
    return F.expr(
        f"(20000L * {numerator} + {denominator}) div nullif(2L * {denominator}, 0)"
    )


def rate(numerator: str, denominator: str) -> Column:
    """Return the ratio to four decimal places, or null if ``denominator`` is 0."""
    return _basis_points(numerator, denominator) / 10_000


def percent(numerator: str, denominator: str) -> Column:
    """Return the percentage to two decimal places, or null if ``denominator`` is 0."""
    return _basis_points(numerator, denominator) / 100

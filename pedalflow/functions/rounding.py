"""Exact two-place rounding of ratios of integers.

Binary floating point cannot round 0.125 or 2.675 the way decimal arithmetic does, and engines
disagree on such ties. These helpers round half up on exact integers instead:
``round(a / b, 2) == floor((200 * a + b) / (2 * b)) / 100`` for ``a >= 0`` and ``b > 0``.
The floor is taken in DECIMAL(38, 0) as ``(n - n mod d) / d``, an exact division, so neither
``200 * a`` nor the quotient is limited to 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_2dp(numerator: str, denominator: str, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to 2 places, as a double.

    Arguments are SQL expressions over non-negative integers. The result is null when the
    denominator is 0 or null.
    """
    n = f"(CAST({numerator} AS DECIMAL(38, 0)) * {200 * scale} + CAST({denominator} AS DECIMAL(38, 0)))"
    d = f"(2 * CAST({denominator} AS DECIMAL(38, 0)))"
    return F.expr(
        f"CASE WHEN {denominator} > 0 THEN "
        f"CAST(({n} - pmod({n}, {d})) / {d} AS DOUBLE) / 100 END"
    )


def percent_2dp(part: str, whole: str) -> Column:
    """``100 * part / whole`` to 2 places, halves up; null when ``whole`` is 0."""
    return ratio_2dp(part, whole, scale=100)

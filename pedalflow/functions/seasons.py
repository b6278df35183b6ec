"""Calendar seasons of a month number, as the trip studies define them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season of each month: January-February winter, March-May spring, June-August summer and
# September-December autumn (December counts as autumn).
SEASON_OF_MONTH = {
    1: "winter", 2: "winter",
    3: "spring", 4: "spring", 5: "spring",
    6: "summer", 7: "summer", 8: "summer",
    9: "autumn", 10: "autumn", 11: "autumn", 12: "autumn",
}

# Seasons in key order (alphabetical), the order reports and tie-breaks use.
SEASONS = sorted(set(SEASON_OF_MONTH.values()))


def season_of(month: Column, mapping: dict[int, str] | None = None) -> Column:
    """The season name of a month number 1-12; null for any other value."""
    mapping = mapping or SEASON_OF_MONTH
    expr = None
    for month_number, name in sorted(mapping.items()):
        cond = month == F.lit(month_number)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr

"""Interval overlap self-join on time buckets instead of a nested loop.

A pure range condition (``a.start < b.end AND b.start < a.end``) plans as a nested-loop join.
Each interval is exploded into the fixed-width time buckets it touches, the join is an equi-join on
(group keys, bucket) plus the range test, and a pair is kept only in the bucket where the later of
the two starts falls. That bucket is shared by both intervals, so each overlapping pair comes out
exactly once and no ``distinct`` is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucket(ts, width_us: int):
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def overlapping_pairs(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    pair_condition,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Pairs (a, b) of non-empty intervals ``[start, end)`` of the same keys that overlap.

    ``pair_condition(a, b)`` gets the two aliased sides and must make the pair unordered (for
    instance ``a.kind < b.kind``). Columns of each side come out prefixed ``a_`` and ``b_``.
    """
    width = bucket_seconds * 1_000_000
    live = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    last_us = F.unix_micros(F.col(end)) - 1
    spread = live.withColumn(
        "_bkt",
        F.explode(F.sequence(_bucket(F.col(start), width), F.floor(last_us / F.lit(width)).cast("bigint"))),
    )
    a = spread.select(*[F.col(c).alias(f"a_{c}") for c in intervals.columns], F.col("_bkt").alias("a_bkt"))
    b = spread.select(*[F.col(c).alias(f"b_{c}") for c in intervals.columns], F.col("_bkt").alias("b_bkt"))
    on = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys] + [F.col("a_bkt") == F.col("b_bkt")]
    later_start = F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))
    cond = (
        (F.col(f"a_{start}") < F.col(f"b_{end}"))
        & (F.col(f"b_{start}") < F.col(f"a_{end}"))
        & (F.col("a_bkt") == _bucket(later_start, width))
        & pair_condition
    )
    joined = a.join(b, on=on, how="inner").filter(cond)
    return joined.drop("a_bkt", "b_bkt")

"""Ordered scans (running sums, latest earlier value) that stay parallel on huge or skewed keys.

A window over ``partitionBy(key).orderBy(...)`` puts each key in one task; a key holding a third
of the rows would then stall the job, and a window with no partition at all sends every row to
one task. These scans cut the order into buckets (a function of the order columns that never
decreases along the order, e.g. a time slice or a range of sequence numbers):

1. the window runs per (key, bucket), in parallel;
2. each bucket is summarised by one aggregated row;
3. a window over the summaries (one row per bucket) carries totals from earlier buckets;
4. the carry is joined back on (key, bucket). Adaptive execution broadcasts it when small.

The result is exact: it equals the plain window over each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Epoch-aligned slice number of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def number_bucket(n: Column, width: int) -> Column:
    return F.floor(n / F.lit(width)).cast("bigint")


def _prefix(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, specs: dict, include_current: bool):
    """Shared skeleton: ``specs`` maps output name -> (per-row value, window fn, combine fn, finish)."""
    tmp = df.withColumn("_bkt", bucket)
    end = 0 if include_current else -1
    local_w = Window.partitionBy(*keys, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    for name, (value, agg, _, _) in specs.items():
        tmp = tmp.withColumn(f"_r_{name}", value)
    # The bucket summary is a grouped aggregate of the raw rows: it is combined map-side, so its
    # shuffle carries one row per (key, bucket) and task, while only the window moves whole rows.
    summary = tmp.groupBy(*keys, "_bkt").agg(*[agg(F.col(f"_r_{n}")).alias(f"_s_{n}") for n, (_, agg, _, _) in specs.items()])
    for name, (value, agg, _, _) in specs.items():
        tmp = tmp.withColumn(f"_l_{name}", agg(F.col(f"_r_{name}")).over(local_w))
    carry_w = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_bkt", *[agg(F.col(f"_s_{n}")).over(carry_w).alias(f"_c_{n}") for n, (_, agg, _, _) in specs.items()]
    )
    joined = tmp.join(carry, on=[*keys, "_bkt"], how="left")
    for name, (_, _, combine, finish) in specs.items():
        joined = joined.withColumn(name, finish(combine(F.col(f"_l_{name}"), F.col(f"_c_{name}"))))
    drop = ["_bkt"] + [f"_{p}_{n}" for n in specs for p in ("r", "l", "c")]
    return joined.drop(*drop)


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: dict[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add, per key in ``order``, the running sum of each value column (nulls count as 0)."""
    specs = {
        name: (
            F.coalesce(v.cast("bigint"), F.lit(0)),
            F.sum,
            lambda local, carried: F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0)),
            lambda c: c.cast("bigint"),
        )
        for name, v in values.items()
    }
    return _prefix(df, keys, order, bucket, specs, include_current)


def latest_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: dict[str, Column],
    include_current: bool = False,
) -> DataFrame:
    """Add, per key, the most recent non-null value of each column among earlier rows.

    The result of each name is a struct ``(o, v)``: ``o`` is the order key of the row it came
    from (a struct of the ``order`` columns) and ``v`` the value; null when no earlier row has one.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    specs = {
        name: (
            F.when(v.isNotNull(), F.struct(order_key.alias("o"), v.alias("v"))),
            F.max,
            lambda local, carried: F.coalesce(local, carried),
            lambda c: c,
        )
        for name, v in values.items()
    }
    return _prefix(df, keys, order, bucket, specs, include_current)

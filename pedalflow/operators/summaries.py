"""Frequency tables, shares over a fixed key domain, extremes and ordered series.

All of these run on grouped aggregates, never on raw rows: the raw table is reduced by a partial
(map-side) aggregation first, so the windows and global aggregates here see at most one row per
key and stay small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.rounding import percent_2dp


def extremes(
    counts: DataFrame,
    key: str,
    measure: str,
    groups: Sequence[str] = (),
    labels: tuple[str, str] = ("most", "least"),
    tie_key: Column | None = None,
    key_alias: str | None = None,
    measure_alias: str | None = None,
) -> DataFrame:
    """The rows with the largest and the smallest ``measure`` of each group, two rows per group.

    ``extreme`` holds the label. On equal measures the smallest key wins for both, by
    ``tie_key`` when given (for instance a numeric key behind a text label). Rows whose key is
    null do not compete.
    """
    tie = tie_key if tie_key is not None else F.col(key)
    ranked = counts.filter(F.col(key).isNotNull() & F.col(measure).isNotNull())
    hi = F.min(F.struct((-F.col(measure)).alias("m"), tie.alias("t"), F.col(key).alias("k"), F.col(measure).alias("v")))
    lo = F.min(F.struct(F.col(measure).alias("m"), tie.alias("t"), F.col(key).alias("k"), F.col(measure).alias("v")))
    agg = ranked.groupBy(*groups).agg(hi.alias("hi"), lo.alias("lo"))
    rows = F.explode(
        F.array(
            F.struct(F.lit(labels[0]).alias("extreme"), F.col("hi.k").alias("k"), F.col("hi.v").alias("v")),
            F.struct(F.lit(labels[1]).alias("extreme"), F.col("lo.k").alias("k"), F.col("lo.v").alias("v")),
        )
    )
    out = agg.select(*groups, rows.alias("e")).filter(F.col("e.k").isNotNull())
    return out.select(
        *groups,
        F.col("e.extreme").alias("extreme"),
        F.col("e.k").alias(key_alias or key),
        F.col("e.v").alias(measure_alias or measure),
    )


def flag_extremes(
    counts: DataFrame,
    measure: str,
    order_keys: Sequence[Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_most`` and ``is_least``: exactly one row of each flag per group.

    Ties go to the row that sorts first by ``order_keys``. The window runs over the aggregate,
    one row per key, so it stays small.
    """
    part = Window.partitionBy(*groups) if groups else Window.partitionBy()
    most = F.row_number().over(part.orderBy(F.col(measure).desc(), *order_keys))
    least = F.row_number().over(part.orderBy(F.col(measure).asc(), *order_keys))
    return counts.withColumn("is_most", most == 1).withColumn("is_least", least == 1)


def counts_over_domain(
    rows: DataFrame,
    key: str,
    domain: Sequence[int],
    groups: Sequence[str] = (),
    measure: Column | None = None,
    total_name: str = "total",
) -> DataFrame:
    """One aggregate row per group with one column per domain value, plus the group's total.

    ``measure`` defaults to counting rows. The per-value columns are conditional aggregates of a
    single pass, so filling missing keys needs no join with a domain table.
    """
    value = measure if measure is not None else F.lit(1)
    cols = [
        F.coalesce(F.sum(F.when(F.col(key) == F.lit(v), value)), F.lit(0)).cast("bigint").alias(f"_v{v}")
        for v in domain
    ]
    total = F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(total_name)
    return rows.groupBy(*groups).agg(total, *cols)


def explode_domain(agg: DataFrame, key: str, domain: Sequence[int], value_name: str, groups: Sequence[str] = ()) -> DataFrame:
    """Turn :func:`counts_over_domain` columns back into one row per domain value."""
    entries = F.array(*[F.struct(F.lit(v).cast("bigint").alias("k"), F.col(f"_v{v}").alias("v")) for v in domain])
    keep = [c for c in agg.columns if not c.startswith("_v")]
    out = agg.select(*keep, F.explode(entries).alias("e"))
    return out.select(*groups, *[c for c in keep if c not in groups], F.col("e.k").alias(key), F.col("e.v").alias(value_name))


def shares_over_domain(rows: DataFrame, key: str, domain: Sequence[int], groups: Sequence[str] = ()) -> DataFrame:
    """Count of each domain value and its percentage of the group's rows, to 2 places, halves up.

    Rows whose key lies outside the domain count only in the denominator.
    """
    agg = counts_over_domain(rows, key, domain, groups)
    long = explode_domain(agg, key, domain, "trips", groups)
    return long.withColumn("trip_pct", percent_2dp("trips", "total"))


def ordered_positions(df: DataFrame, series: str, order_keys: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of each series 1, 2, ... in key order (on an aggregate: one row per key)."""
    w = Window.partitionBy(series).orderBy(*order_keys)
    return df.withColumn(name, F.row_number().over(w))

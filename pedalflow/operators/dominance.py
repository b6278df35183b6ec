"""Counting, for each row, the rows that come later in one order and earlier in another.

Comparing all pairs of a group takes quadratic time, and sorting a group takes one task. Here both orders
are cut into slices. A pair of rows is counted in one of three places:

1. in their common slice of the first order,
2. if they have none, in their common slice of the second order,
3. if they have neither, between the cells (slice, slice) that they lie in, by the cells' sizes.

So a task holds one slice, or one row per cell of a group. Within a task pairs are counted by merging:
at each level, sorted halves are compared, never single rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = (1 << 62) - 1  # where rows without a place in the second order stand


def larger_and_smaller(x: np.ndarray, y: np.ndarray, weight: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each point the weight of the points of its group with larger ``x`` and smaller ``y``.

    Two points with different ranks in ``x`` meet once: at the highest bit in which the ranks differ.
    """
    total = np.zeros(len(x), dtype=np.int64)
    x, y, group = (np.unique(values, return_inverse=True)[1] for values in (x, y, group))
    width = int(y.max(initial=0)) + 1
    for level in range(int(x.max(initial=0)).bit_length()):
        upper = (x >> level & 1).astype(bool)
        start = (group * len(x) + (x >> level + 1)) * width
        place = start + y
        order = np.argsort(place[upper])
        places, sums = place[upper][order], np.concatenate(([0], np.cumsum(weight[upper][order])))
        total[~upper] += sums[np.searchsorted(places, place[~upper])] - sums[np.searchsorted(places, start[~upper])]
    return total


def _add_counts(rows: pd.DataFrame, x: str, y: str) -> pd.DataFrame:
    x, y, weight = rows[x].to_numpy(), rows[y].to_numpy(), rows["_weight"].to_numpy()
    kinds = pd.factorize(rows["_kind"], use_na_sentinel=False)[0]
    rows["_all"] += larger_and_smaller(x, y, weight, np.zeros_like(kinds))
    rows["_same"] += larger_and_smaller(x, y, weight, kinds)
    return rows


def count_overtaking(
    rows: DataFrame, row_id: str, keys: Sequence[str], kind: str, first: Column, second: Column, first_slice: Column, second_slice: Column
) -> DataFrame:
    """(row_id, overtaking, same_kind): how many rows of the same keys are later in ``first`` and earlier in
    ``second``, and how many of these have the same kind.

    Both orders are bigint. Rows without a value in ``second`` come after all others there and overtake
    none. Equal values are neither later nor earlier. The slices must not decrease along their order.
    """
    zero = F.lit(0).cast("bigint")
    points = rows.select(
        F.col(row_id).alias("_id"), *keys, F.col(kind).alias("_kind"), first.alias("_x"), F.coalesce(second, F.lit(LAST)).alias("_y"),
        first_slice.alias("_xs"), F.coalesce(second_slice, F.lit(LAST)).alias("_ys"),
        second.isNotNull().cast("bigint").alias("_weight"), zero.alias("_all"), zero.alias("_same"),
    )
    counted = points.groupBy(*keys, "_xs").applyInPandas(lambda part: _add_counts(part, "_x", "_y"), points.schema)
    # Rows that are last in the second order overtake none of each other, so they may stay apart.
    apart = F.when(F.col("_ys") == LAST, F.col("_xs"))
    counted = counted.groupBy(*keys, "_ys", apart).applyInPandas(lambda part: _add_counts(part, "_xs", "_y"), points.schema)
    cells = points.groupBy(*keys, "_kind", "_xs", "_ys").agg(F.sum("_weight").alias("_weight"), zero.alias("_all"), zero.alias("_same"))
    cells = cells.groupBy(*keys).applyInPandas(lambda part: _add_counts(part, "_xs", "_ys"), cells.schema)
    cells = cells.select(*keys, "_kind", "_xs", "_ys", F.col("_all").alias("_more"), F.col("_same").alias("_more_same")).where("_more > 0")
    return counted.join(cells, [*keys, "_kind", "_xs", "_ys"], "left").select(
        F.col("_id").alias(row_id), (F.col("_all") + F.coalesce("_more", zero)).alias("overtaking"),
        (F.col("_same") + F.coalesce("_more_same", zero)).alias("same_kind"),
    )

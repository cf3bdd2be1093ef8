"""Global ranking without funnelling every row through one task.

``rank()`` over an unpartitioned window sorts the whole input in a single task.
Here the input is first reduced to its distinct order values with their
multiplicities (a map-side combined aggregate, so a hot value costs nothing),
the distinct values are split into value ranges at approximate quantiles, and
each range is ranked in its own task after adding the row count of all earlier
ranges. The result equals SQL ``RANK()``: ties share a rank and leave a gap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.sources.staging import stage

# Distinct values ranked by one task; above this the values are range-split.
VALUES_PER_TASK = 1_000_000


def _bucket_of(value: Column, bounds: list, lo: int, hi: int) -> Column:
    """Number of ``bounds`` that are <= value, by a balanced binary search."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value >= F.lit(bounds[mid]), _bucket_of(value, bounds, mid + 1, hi)).otherwise(
        _bucket_of(value, bounds, lo, mid)
    )


def global_rank(
    df: DataFrame,
    col: str,
    out: str = "rank",
    descending: bool = True,
    nulls_first: bool = False,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Add ``out`` (bigint): SQL RANK() of ``col`` over all rows of ``df``.

    ``df`` is read twice (to size the value ranges and to attach the ranks),
    so it is staged; pass aggregated rows, not raw facts.
    """
    v = F.col(col)
    df = stage(df, "ranking")
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    value_order = v.desc() if descending else v.asc()
    n_values = counts.count()
    buckets = max(1, math.ceil(n_values / values_per_task))

    if buckets == 1:
        order = (v.desc_nulls_first() if nulls_first else v.desc_nulls_last()) if descending else (
            v.asc_nulls_first() if nulls_first else v.asc_nulls_last()
        )
        w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumn(out, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("long"))
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = counts.where(v.isNotNull()).agg(
            F.percentile_approx(v, fractions, 10_000).alias("b")
        ).first()["b"]
        bounds = sorted(bounds) if bounds else []
        nb = len(bounds) + 1
        position = _bucket_of(v, bounds, 0, len(bounds))
        if descending:
            position = F.lit(nb - 1) - position
        position = F.when(v.isNull(), F.lit(-1 if nulls_first else nb)).otherwise(position)
        keyed = counts.withColumn("__b", position)
        totals = keyed.groupBy("__b").agg(F.sum("__n").alias("__t"))
        # One row per value range: a fixed, small number of rows.
        before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0)))
        within = Window.partitionBy("__b").orderBy(value_order).rowsBetween(Window.unboundedPreceding, -1)
        ranked = (
            keyed.join(F.broadcast(offsets.select("__b", "__off")), "__b")
            .withColumn(
                out,
                (F.col("__off") + F.coalesce(F.sum("__n").over(within), F.lit(0)) + 1).cast("long"),
            )
        )
    ranked = ranked.select(F.col(col).alias("__v"), out)
    return df.join(ranked, df[col].eqNullSafe(ranked["__v"]), "inner").drop("__v")

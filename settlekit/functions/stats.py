"""Exact medians that stay exact and distributed at any size.

A first pass brackets the middle of every column with approximate quantiles, a
second counts the rows below each bracket and the rows of each distinct value
inside it. The two middle values follow from the running counts, so neither ties
nor the number of rows change the plan, and no task ever holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def count_aggs(cols: list[str]) -> list:
    """Aggregates giving non-null (n_) and null (z_) counts; pass their result
    row to ``exact_medians`` to save a pass when combined with other checks."""
    return [
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.count_if(F.col(c).isNull()).alias(f"z_{c}") for c in cols],
    ]


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = ACCURACY,
                  counts=None) -> dict[str, tuple[int, float | None]]:
    """For each column: (null count, exact median as double or None).

    The median of an even number of values is the mean of the two middle ones.
    Values are compared as doubles. ``counts`` may carry the result row of
    ``count_aggs(cols)`` computed earlier over ``df``.
    """
    doubles = df.select([F.col(c).cast("double").alias(c) for c in cols])
    if counts is None:
        counts = doubles.agg(*count_aggs(cols)).first()
    result = {c: (counts[f"z_{c}"], None) for c in cols}
    left = [c for c in cols if counts[f"n_{c}"]]
    margin = 3.0 / accuracy
    while left:
        found = _middles(doubles, left, counts, margin, accuracy)
        for c, value in found.items():
            result[c] = (counts[f"z_{c}"], value)
        left = [c for c in left if c not in found]
        margin *= 10  # the sketch missed the middle: bracket it more widely
    return result


def _middles(df: DataFrame, cols: list[str], counts, margin: float, accuracy: int) -> dict[str, float]:
    """The medians of those columns whose bracket holds both middle values."""
    ends = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    bracket = df.agg(*[F.percentile_approx(c, ends, accuracy).alias(c) for c in cols]).first()
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).alias("v"), F.lit(bracket[c][0]).alias("lo"), F.lit(bracket[c][1]).alias("hi"))
        for i, c in enumerate(cols)])
    values = df.select(F.inline(cells)).where(F.col("v").isNotNull() & (F.col("v") <= F.col("hi")))
    per_value = values.groupBy("i", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v")).agg(F.count("*").alias("n"))
    # Rows here are the distinct values of narrow brackets, not the column's rows.
    up_to = F.sum("n").over(Window.partitionBy("i").orderBy(F.col("v").asc_nulls_first()))
    ranks = F.array(*[F.array(F.lit((counts[f"n_{c}"] - 1) // 2), F.lit(counts[f"n_{c}"] // 2)) for c in cols])[F.col("i")]
    placed = per_value.withColumn("end", up_to).withColumn("ranks", ranks)
    hits = placed.select("i", "v", F.size(F.filter("ranks", lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))).alias("times"))
    middle: dict[int, list[float]] = {}
    for row in hits.where((F.col("times") > 0) & F.col("v").isNotNull()).collect():
        middle.setdefault(row["i"], []).extend([row["v"]] * row["times"])
    return {cols[i]: sum(v) / 2.0 for i, v in middle.items() if len(v) == 2}

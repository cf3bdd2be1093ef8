"""Approximate aggregates for very large trade volumes.

Each replaces an exact aggregate whose state grows with the data (a distinct
set, a sorted column) by a mergeable sketch of fixed size: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles. Partial sketches are combined map-side, so a hot key costs one
sketch, not one task full of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.numeric import count_if
from settlekit.schemas import NUMERIC_COLUMNS

# Relative standard deviation of the distinct-count sketch (0.5%: errors well
# inside 5%, and linear counting keeps small counts exact in practice).
DISTINCT_RSD = 0.005
# Estimates below this are replaced by exact counts.
EXACT_BELOW = 120
# percentile_approx accuracy: rank error at most 1 / ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def approx_active_counterparties(clean: DataFrame) -> DataFrame:
    """Estimated distinct counterparties per (region, year_month), exact below 100.

    Groups whose estimate is small are counted exactly; their distinct ids are few.
    """
    keys = ["region", "year_month"]
    estimates = clean.groupBy(*keys).agg(F.approx_count_distinct("counterparty_id", DISTINCT_RSD).alias("estimate"))
    few = estimates.where(F.col("estimate") < EXACT_BELOW).select(*[F.col(k).alias(f"of_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    exact = clean.join(few, same, "left_semi").groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(
        F.count_distinct("counterparty_id").alias("exact"))
    return estimates.join(exact, same, "left").select(
        *keys, F.coalesce("exact", "estimate").cast("double").alias("approx_active_counterparties"))


def approx_processing_time_quantiles(trades: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact count and approximate 50th/90th/99th percentile minutes per region."""
    pt = F.col("processing_time").cast("double")
    agg = trades.where(pt.isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.percentile_approx(pt, list(quantiles), QUANTILE_ACCURACY).alias("__q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select("region", "trade_count", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_impute_medians(trades: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Exact null counts and approximate medians of the numeric columns."""
    one = trades.agg(
        *[count_if(F.col(c).isNull()).alias(f"z_{c}") for c in cols],
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, QUANTILE_ACCURACY).alias(f"m_{c}") for c in cols],
    )
    stack = ", ".join(f"'{c}', `z_{c}`, `m_{c}`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count, approx_median)").select(
        "column_name", F.col("null_count").cast("long"), F.col("approx_median").cast("double")
    )

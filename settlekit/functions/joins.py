"""Join helpers: size-checked broadcasts, input spreading and grand totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dimensions with a fixed size (calendar days, currencies, rule tables) are
# broadcast only when the planner's size estimate is under this bound.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and column widths)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size) if isinstance(size, int) else int(str(size))


def sized_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df``.

    The estimate needs no job. A larger or unknown size falls back to whatever
    join Catalyst and adaptive execution pick at run time.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least the cluster's default parallelism when it
    arrives in fewer partitions (a small file read as one split), so per-row work
    uses every core; inputs that already have enough splits are left alone."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def with_totals(df: DataFrame, *cols: str, prefix: str = "__all_") -> DataFrame:
    """Add the grand total of each of ``cols`` to every row.

    An unpartitioned window sum, so all rows meet in one task: use it only on
    aggregated rows whose number is bounded by the data's domain (regions,
    asset classes, failure reasons), never on fact rows.
    """
    w = Window.partitionBy()
    out = df
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(w))
    return out


def scalar(df: DataFrame, expr) -> object:
    """One aggregate value of ``df`` computed by a small job (e.g. a grand total
    over rows too many to meet in one task)."""
    return df.agg(expr.alias("v")).first()["v"]

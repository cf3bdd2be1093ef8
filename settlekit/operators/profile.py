"""Data-profile statistics over deduplicated trades (local currency)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import with_totals
from settlekit.functions.numeric import count_if, safe_div
from settlekit.operators.clean import DEDUPE_TRADES_SQL


def processing_time_by_status(trades: DataFrame) -> DataFrame:
    """Per status as stored: all rows, and the unrounded mean processing time."""
    return trades.groupBy("status").agg(
        F.count(F.lit(1)).alias("trade_count"),
        safe_div(F.sum("processing_time").cast("double"), F.count("processing_time"))
        .alias("avg_processing_time"),
    )


def value_time_correlation(trades: DataFrame) -> DataFrame:
    """Pearson correlation of trade value and processing time over complete pairs.

    NULL with fewer than two pairs or a constant column (no division error).
    """
    x = F.col("trade_value").cast("double")
    y = F.col("processing_time").cast("double")
    pairs = trades.where(F.col("trade_value").isNotNull() & F.col("processing_time").isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
    )
    r = safe_div(F.col("cov"), F.col("sx") * F.col("sy"))
    return stats.select(
        "pair_count",
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"),
    )


def overall_rates(trades: DataFrame) -> DataFrame:
    """One row: trade_count, failure_rate and sla_rate as fractions."""
    n = F.count(F.lit(1))
    return trades.agg(
        n.alias("trade_count"),
        safe_div(count_if(F.col("status") == "Failed").cast("double"), n).alias("failure_rate"),
        safe_div(count_if(F.col("sla_met")).cast("double"), n).alias("sla_rate"),
    )


def region_share(trades: DataFrame) -> DataFrame:
    """Per region as stored: trade count and its fraction of all rows."""
    counts = trades.groupBy("region").agg(F.count(F.lit(1)).alias("trade_count"))
    return with_totals(counts, "trade_count").select(
        "region", "trade_count",
        safe_div(F.col("trade_count").cast("double"), F.col("__all_trade_count")).alias("share"),
    )


# Reference SQL (DuckDB) for the profile statistics.
PROCESSING_TIME_BY_STATUS_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL})
SELECT status, count(*)::BIGINT AS trade_count, avg(processing_time::DOUBLE) AS avg_processing_time
FROM d GROUP BY status
"""

VALUE_TIME_CORRELATION_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL}),
p AS (SELECT trade_value::DOUBLE AS x, processing_time::DOUBLE AS y FROM d
      WHERE trade_value IS NOT NULL AND processing_time IS NOT NULL)
SELECT count(*)::BIGINT AS pair_count,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN corr(x, y) END
         AS correlation
FROM p
"""

OVERALL_RATES_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL})
SELECT count(*)::BIGINT AS trade_count,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate,
       count(*) FILTER (WHERE sla_met) / count(*) AS sla_rate
FROM d
"""

REGION_SHARE_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL})
SELECT region, count(*)::BIGINT AS trade_count, count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY region
"""

"""KPI tables over cleaned trades: daily, monthly and regional.

Money totals are exact sums of whole cents, so they do not depend on how rows
are partitioned. Means and rates are rounded half to even from their exact
rational value (1 failure in 32 trades gives 3.12).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.numeric import (
    cents, scaled_half_even, sql_half_even, sql_money_sum,
)
from settlekit.operators.clean import CLEAN_TRADES_SQL

TOTAL_COLUMNS = [
    "transaction_count", "total_trade_value_usd", "total_revenue_usd",
    "total_operational_cost_usd", "profit_usd", "avg_processing_time",
    "avg_settlement_delay_days",
]
RATE_COLUMNS = ["failure_rate_pct", "sla_adherence_pct"]
KPI_COLUMNS = TOTAL_COLUMNS + RATE_COLUMNS


MONEY_TOTALS = {
    "total_trade_value_usd": "trade_value_usd", "total_revenue_usd": "revenue_usd",
    "total_operational_cost_usd": "operational_cost_usd", "profit_usd": "profit_usd",
}


def _partial_aggs() -> list:
    """Whole-number sums (money in cents), so that those of parts of the rows add up."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        *[F.sum(cents(c)).alias(total) for total, c in MONEY_TOTALS.items()],
        # Filled processing times are multiples of 0.05 minutes: hundredths are exact.
        F.sum(F.rint(F.col("processing_time") * 100.0).cast("long")).alias("__pt"),
        F.count("processing_time").alias("__ptn"),
        F.sum(F.col("settlement_delay_days").cast("long")).alias("__dd"),
        F.count("settlement_delay_days").alias("__ddn"),
        F.sum(F.col("is_failed").cast("long")).alias("__f"),
        F.sum(F.col("is_sla_met").cast("long")).alias("__s"),
    ]


def _finish(df: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    n = F.col("transaction_count")
    return df.select(
        *keys,
        "transaction_count",
        *[(F.col(total).cast("double") / 100.0).alias(total) for total in MONEY_TOTALS],
        scaled_half_even("__pt", F.col("__ptn") * 100, 1).alias("avg_processing_time"),
        scaled_half_even("__dd", "__ddn", 2).alias("avg_settlement_delay_days"),
        *extra,
        scaled_half_even(F.col("__f") * 100, n, 2).alias("failure_rate_pct"),
        scaled_half_even(F.col("__s") * 100, n, 2).alias("sla_adherence_pct"),
    )


DAILY_KEYS = ["trade_date", "region"]


def daily_kpi(clean: DataFrame) -> DataFrame:
    """KPIs per (trade_date, region), region as stored, sorted on both."""
    return _finish(daily_sums(clean), DAILY_KEYS).orderBy(*DAILY_KEYS)


def daily_sums(clean: DataFrame) -> DataFrame:
    """The sums per (trade_date, region) that the daily KPIs of ``clean`` follow from."""
    return clean.groupBy(*DAILY_KEYS).agg(*_partial_aggs())


def daily_kpi_from_sums(sums: DataFrame) -> DataFrame:
    """``daily_kpi`` of all rows that went into ``sums``, the ``daily_sums`` of one or more tables."""
    added = sums.groupBy(*DAILY_KEYS).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in DAILY_KEYS])
    return _finish(added, DAILY_KEYS).orderBy(*DAILY_KEYS)


def monthly_kpi(clean: DataFrame) -> DataFrame:
    """KPIs per year_month over all regions, from trade rows (never from daily)."""
    keys = ["year_month"]
    agg = clean.groupBy(*keys).agg(*_partial_aggs())
    return _finish(agg, keys).orderBy(*keys)


def region_kpi(clean: DataFrame) -> DataFrame:
    """KPIs per region plus the exact count of distinct active counterparties."""
    keys = ["region"]
    agg = clean.groupBy(*keys).agg(
        *_partial_aggs(), F.count_distinct("counterparty_id").alias("active_counterparties")
    )
    return _finish(agg, keys, ["active_counterparties"]).orderBy(*keys)


def latest_months(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recent months (text order is time order), newest first."""
    return monthly.orderBy(F.col("year_month").desc()).limit(n)


DIGEST_COLUMNS = ["grain", "region", "year_month"] + TOTAL_COLUMNS + ["active_counterparties"] + RATE_COLUMNS


DIGEST_SCHEMA = (
    "grain string, region string, year_month string, transaction_count bigint, total_trade_value_usd "
    "double, total_revenue_usd double, total_operational_cost_usd double, profit_usd double, "
    "avg_processing_time double, avg_settlement_delay_days double, active_counterparties bigint, "
    "failure_rate_pct double, sla_adherence_pct double"
)


def performance_digest(region: DataFrame, monthly: DataFrame, n_months: int = 3) -> DataFrame:
    """Regional rows tagged 'region_total', then the latest months tagged
    'last_3_months'; a union by name with missing columns NULL."""
    regional = region.withColumn("grain", F.lit("region_total")).withColumn(
        "year_month", F.lit(None).cast("string")
    )
    recent = (
        latest_months(monthly, n_months)
        .withColumn("grain", F.lit("last_3_months"))
        .withColumn("region", F.lit(None).cast("string"))
        .withColumn("active_counterparties", F.lit(None).cast("long"))
    )
    return regional.select(*DIGEST_COLUMNS).unionByName(recent.select(*DIGEST_COLUMNS))


# Reference SQL (DuckDB) for the KPI tables, over the cleaned-trades SQL.
def _kpi_select(keys: str, extra: str = "") -> str:
    he = sql_half_even
    return f"""
WITH clean AS ({CLEAN_TRADES_SQL})
SELECT {keys}, count(*)::BIGINT AS transaction_count,
  {sql_money_sum("trade_value_usd")} AS total_trade_value_usd,
  {sql_money_sum("revenue_usd")} AS total_revenue_usd,
  {sql_money_sum("operational_cost_usd")} AS total_operational_cost_usd,
  {sql_money_sum("profit_usd")} AS profit_usd,
  {he("10 * sum(round_even(processing_time * 100, 0)::BIGINT)", "100 * count(processing_time)")}::DOUBLE / 10
    AS avg_processing_time,
  {he("100 * sum(settlement_delay_days)", "count(settlement_delay_days)")}::DOUBLE / 100
    AS avg_settlement_delay_days,
  {extra}
  {he("10000 * sum(is_failed)", "count(*)")}::DOUBLE / 100 AS failure_rate_pct,
  {he("10000 * sum(is_sla_met)", "count(*)")}::DOUBLE / 100 AS sla_adherence_pct
FROM clean GROUP BY {keys}
"""


DAILY_KPI_SQL = _kpi_select("trade_date, region")
MONTHLY_KPI_SQL = _kpi_select("year_month")
REGION_KPI_SQL = _kpi_select("region", "count(DISTINCT counterparty_id)::BIGINT AS active_counterparties,")
LATEST_MONTHS_SQL = f"SELECT * FROM ({MONTHLY_KPI_SQL}) ORDER BY year_month DESC LIMIT 3"
PERFORMANCE_DIGEST_SQL = f"""
SELECT 'region_total' AS grain, region, NULL::VARCHAR AS year_month, transaction_count,
       total_trade_value_usd, total_revenue_usd, total_operational_cost_usd, profit_usd,
       avg_processing_time, avg_settlement_delay_days, active_counterparties, failure_rate_pct,
       sla_adherence_pct
FROM ({REGION_KPI_SQL})
UNION ALL
SELECT 'last_3_months', NULL, year_month, transaction_count, total_trade_value_usd, total_revenue_usd,
       total_operational_cost_usd, profit_usd, avg_processing_time, avg_settlement_delay_days,
       NULL::BIGINT, failure_rate_pct, sla_adherence_pct
FROM ({LATEST_MONTHS_SQL})
"""

"""The eight analytic views, in local currency with exact decimals.

Inputs are trades reduced to their first delivery (``dedupe_trades``). Sums are
exact decimals; means and percentages are exact quotients of whole numbers,
rounded half away from zero. Views keyed by a dimension (counterparty,
employee) aggregate by key first and join the dimension afterwards, so the
fact rows never meet the dimension and a hot key only grows a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast
from settlekit.functions.numeric import count_if, scaled_half_away, sql_half_away, unscaled
from settlekit.operators.clean import DEDUPE_TRADES_SQL
from settlekit.functions.ranking import global_rank

MONEY = "decimal(38,2)"


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def _mean_parts(c: str, scale: int, prefix: str) -> list:
    """Exact pieces of a mean: unscaled sum and non-null count."""
    return [
        F.sum(unscaled(c, scale)).alias(f"__{prefix}_sum"),
        F.count(c).alias(f"__{prefix}_n"),
    ]


def _mean(prefix: str, scale: int, places: int) -> F.Column:
    return scaled_half_away(f"__{prefix}_sum", f"__{prefix}_n", places, num_scale=scale)


def _pct(part: str | F.Column, whole: str | F.Column, places: int = 2) -> F.Column:
    """100 * part / whole rounded half away from zero."""
    part = F.col(part) if isinstance(part, str) else part
    return scaled_half_away(part * 100, whole, places)


def _fiscal(cal: DataFrame, *cols: str) -> DataFrame:
    return sized_broadcast(cal.select("cal_date", *cols))


def daily_transaction_volume(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """Per (trade_date, fiscal period, holiday flag, region): count, total and
    average trade value."""
    fiscal = _fiscal(cal, "fiscal_quarter", "fiscal_year", "is_holiday")
    keys = ["trade_date", "fiscal_quarter", "fiscal_year", "is_holiday", "region"]
    dated = trades.join(fiscal, trades["trade_date"] == fiscal["cal_date"], "inner")
    agg = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum("trade_value").alias("total_trade_value"),
        *_mean_parts("trade_value", 2, "v"),
    )
    return agg.select(*keys, "transaction_count", "total_trade_value",
                      _mean("v", 2, 2).alias("avg_trade_value"))


def settlement_success_rate(trades: DataFrame) -> DataFrame:
    """Per (trade_date, region): total, settled and failed trades, success %."""
    keys = ["trade_date", "region"]
    agg = trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trades"),
        count_if(F.col("status") == "Settled").alias("settled_trades"),
        count_if(F.col("status") == "Failed").alias("failed_trades"),
    )
    return agg.select(*keys, "total_trades", "settled_trades", "failed_trades",
                      _pct("settled_trades", "total_trades").alias("settlement_success_pct"))


def failed_trades_by_region(trades: DataFrame) -> DataFrame:
    """Failed trades per (region, failure_reason) with averages and the share of
    the region's failures. The share window runs over the aggregated groups."""
    keys = ["region", "failure_reason"]
    agg = trades.where(F.col("status") == "Failed").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failed_trade_count"),
        *_mean_parts("trade_value", 2, "v"),
        *_mean_parts("processing_time", 1, "p"),
    )
    region_total = F.sum("failed_trade_count").over(Window.partitionBy("region"))
    return agg.select(
        *keys,
        "failed_trade_count",
        _mean("v", 2, 2).alias("avg_failed_trade_value"),
        _mean("p", 1, 1).alias("avg_processing_time"),
        _pct(F.col("failed_trade_count"), region_total).alias("pct_of_region_failures"),
    )


def revenue_trends(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """Per (trade_date, fiscal period, region, asset_class): revenue, cost and
    net profit, where a row with either amount NULL adds no profit."""
    fiscal = _fiscal(cal, "fiscal_quarter", "fiscal_year")
    keys = ["trade_date", "fiscal_quarter", "fiscal_year", "region", "asset_class"]
    dated = trades.join(fiscal, trades["trade_date"] == fiscal["cal_date"], "inner")
    agg = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _money_sum("revenue").alias("total_revenue"),
        _money_sum("operational_cost").alias("total_operational_cost"),
        F.sum(F.col("revenue") - F.col("operational_cost")).cast(MONEY).alias("net_profit"),
    )
    return agg


def _by_key_activity(trades: DataFrame, key: str) -> DataFrame:
    return trades.groupBy(key).agg(
        F.count(F.lit(1)).alias("__total"),
        _money_sum("revenue").alias("__revenue"),
        *_mean_parts("processing_time", 1, "p"),
        count_if(F.col("status") == "Failed").alias("__failed"),
        count_if(F.col("sla_met")).alias("__met"),
    )


def counterparty_ranking(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per counterparty with trades: volume, revenue, time, failures and the
    global revenue rank (ties share a rank; a NULL revenue ranks first)."""
    activity = _by_key_activity(trades, "counterparty_id")
    dim = counterparties.select("counterparty_id", "name", "region", "type", "risk_rating")
    joined = activity.join(dim, "counterparty_id", "inner").select(
        "counterparty_id", "name", "region", "type", "risk_rating",
        F.col("__total").alias("total_trades"),
        F.col("__revenue").alias("total_revenue"),
        _mean("p", 1, 1).alias("avg_processing_time"),
        F.col("__failed").alias("failed_trades"),
        _pct("__failed", "__total").alias("failure_rate_pct"),
    )
    return global_rank(joined, "total_revenue", out="revenue_rank", descending=True, nulls_first=True)


def sla_adherence(trades: DataFrame) -> DataFrame:
    """Per (trade_date, region, asset_class): SLA-met share of the stored flag
    and average processing time."""
    keys = ["trade_date", "region", "asset_class"]
    agg = trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trades"),
        count_if(F.col("sla_met")).alias("sla_met_count"),
        *_mean_parts("processing_time", 1, "p"),
    )
    return agg.select(*keys, "total_trades", "sla_met_count",
                      _pct("sla_met_count", "total_trades").alias("sla_adherence_pct"),
                      _mean("p", 1, 1).alias("avg_processing_time"))


def operational_cost_analysis(trades: DataFrame) -> DataFrame:
    """Per (region, asset_class, status): cost totals, average, and cost as a
    percentage of traded value (NULL when the value sum is zero or NULL)."""
    keys = ["region", "asset_class", "status"]
    agg = trades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trade_count"),
        _money_sum("operational_cost").alias("total_operational_cost"),
        *_mean_parts("operational_cost", 2, "c"),
        F.sum(unscaled("trade_value", 2)).alias("__value_cents"),
    )
    return agg.select(
        *keys, "trade_count", "total_operational_cost",
        _mean("c", 2, 2).alias("avg_operational_cost"),
        _pct(F.col("__c_sum"), F.col("__value_cents"), 4).alias("cost_pct_of_trade_value"),
    )


def employee_productivity(trades: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee with trades: trades handled, average time, failures, SLA %."""
    activity = _by_key_activity(trades, "employee_id")
    dim = employees.select("employee_id", "name", "region", "department")
    return activity.join(dim, "employee_id", "inner").select(
        "employee_id", "name", "region", "department",
        F.col("__total").alias("trades_handled"),
        _mean("p", 1, 1).alias("avg_processing_time"),
        F.col("__failed").alias("failed_trades"),
        _pct("__met", "__total").alias("sla_adherence_pct"),
    )


# Reference SQL (DuckDB) for the views, over trades reduced to first deliveries.
def _ha(p: str, q: str, places: int) -> str:
    return f"({sql_half_away(p, q)}::DOUBLE / {10 ** places})::DECIMAL(38,{places})"


def _avg(c: str, scale: int, places: int) -> str:
    return _ha(f"{10 ** places} * sum(({c} * {10 ** scale})::BIGINT)", f"{10 ** scale} * count({c})", places)


def _over(body: str) -> str:
    return f"WITH d AS ({DEDUPE_TRADES_SQL}) {body}"


DAILY_TRANSACTION_VOLUME_SQL = _over(f"""
SELECT d.trade_date, c.fiscal_quarter, c.fiscal_year, c.is_holiday, d.region,
       count(*)::BIGINT AS transaction_count, sum(trade_value)::DECIMAL(38,2) AS total_trade_value,
       {_avg("trade_value", 2, 2)} AS avg_trade_value
FROM d JOIN trade_calendar c ON c.cal_date = d.trade_date
GROUP BY d.trade_date, c.fiscal_quarter, c.fiscal_year, c.is_holiday, d.region
""")

SETTLEMENT_SUCCESS_RATE_SQL = _over(f"""
SELECT trade_date, region, count(*)::BIGINT AS total_trades,
       count(*) FILTER (WHERE status = 'Settled')::BIGINT AS settled_trades,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_trades,
       {_ha("10000 * count(*) FILTER (WHERE status = 'Settled')", "count(*)", 2)} AS settlement_success_pct
FROM d GROUP BY trade_date, region
""")

FAILED_TRADES_BY_REGION_SQL = _over(f"""
SELECT region, failure_reason, failed_trade_count, avg_failed_trade_value, avg_processing_time,
       {_ha("10000 * failed_trade_count", "sum(failed_trade_count) OVER (PARTITION BY region)", 2)}
         AS pct_of_region_failures
FROM (
  SELECT region, failure_reason, count(*)::BIGINT AS failed_trade_count,
         {_avg("trade_value", 2, 2)} AS avg_failed_trade_value,
         {_avg("processing_time", 1, 1)} AS avg_processing_time
  FROM d WHERE status = 'Failed' GROUP BY region, failure_reason
)
""")

REVENUE_TRENDS_SQL = _over("""
SELECT d.trade_date, c.fiscal_quarter, c.fiscal_year, d.region, d.asset_class,
       count(*)::BIGINT AS transaction_count, sum(revenue)::DECIMAL(38,2) AS total_revenue,
       sum(operational_cost)::DECIMAL(38,2) AS total_operational_cost,
       sum(revenue - operational_cost)::DECIMAL(38,2) AS net_profit
FROM d JOIN trade_calendar c ON c.cal_date = d.trade_date
GROUP BY d.trade_date, c.fiscal_quarter, c.fiscal_year, d.region, d.asset_class
""")

COUNTERPARTY_RANKING_SQL = _over(f"""
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS FIRST)::BIGINT AS revenue_rank FROM (
  SELECT p.counterparty_id, p.name, p.region, p.type, p.risk_rating, count(*)::BIGINT AS total_trades,
         sum(d.revenue)::DECIMAL(38,2) AS total_revenue,
         {_avg("d.processing_time", 1, 1)} AS avg_processing_time,
         count(*) FILTER (WHERE d.status = 'Failed')::BIGINT AS failed_trades,
         {_ha("10000 * count(*) FILTER (WHERE d.status = 'Failed')", "count(*)", 2)} AS failure_rate_pct
  FROM d JOIN counterparties p ON p.counterparty_id = d.counterparty_id
  GROUP BY p.counterparty_id, p.name, p.region, p.type, p.risk_rating
)
""")

SLA_ADHERENCE_SQL = _over(f"""
SELECT trade_date, region, asset_class, count(*)::BIGINT AS total_trades,
       count(*) FILTER (WHERE sla_met)::BIGINT AS sla_met_count,
       {_ha("10000 * count(*) FILTER (WHERE sla_met)", "count(*)", 2)} AS sla_adherence_pct,
       {_avg("processing_time", 1, 1)} AS avg_processing_time
FROM d GROUP BY trade_date, region, asset_class
""")

OPERATIONAL_COST_ANALYSIS_SQL = _over(f"""
SELECT region, asset_class, status, count(*)::BIGINT AS trade_count,
       sum(operational_cost)::DECIMAL(38,2) AS total_operational_cost,
       {_avg("operational_cost", 2, 2)} AS avg_operational_cost,
       {_ha("1000000 * sum((operational_cost * 100)::BIGINT)", "sum((trade_value * 100)::BIGINT)", 4)}
         AS cost_pct_of_trade_value
FROM d GROUP BY region, asset_class, status
""")

EMPLOYEE_PRODUCTIVITY_SQL = _over(f"""
SELECT e.employee_id, e.name, e.region, e.department, count(*)::BIGINT AS trades_handled,
       {_avg("d.processing_time", 1, 1)} AS avg_processing_time,
       count(*) FILTER (WHERE d.status = 'Failed')::BIGINT AS failed_trades,
       {_ha("10000 * count(*) FILTER (WHERE d.sla_met)", "count(*)", 2)} AS sla_adherence_pct
FROM d JOIN employees e ON e.employee_id = d.employee_id
GROUP BY e.employee_id, e.name, e.region, e.department
""")

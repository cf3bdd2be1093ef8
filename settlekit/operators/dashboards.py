"""The tables behind each dashboard visual.

All take the KPI tables or views as input, never the raw trades, except the
asset-class breakdown which needs trade-level USD revenue. Slicers (date range,
regions, dimension attributes) are plain filters applied before the measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast, with_totals
from settlekit.functions.numeric import safe_div, sql_money_sum, sum_money
from settlekit.operators.clean import CLEAN_TRADES_SQL
from settlekit.operators.kpi import REGION_KPI_SQL
from settlekit.operators.views import (
    COUNTERPARTY_RANKING_SQL, EMPLOYEE_PRODUCTIVITY_SQL, FAILED_TRADES_BY_REGION_SQL,
)
from settlekit.operators import measures as M

SCORECARD_COLUMNS = [
    "total_transactions", "total_revenue", "total_profit", "failed_trades", "failure_rate",
    "settlement_success", "sla_adherence", "weighted_processing_time",
]


def slice_rows(df: DataFrame, start=None, end=None, regions: list[str] | None = None,
               date_col: str = "trade_date", risk_ratings: list[str] | None = None,
               counterparties: DataFrame | None = None) -> DataFrame:
    """Dashboard slicers: an inclusive date range, a set of exact region values,
    and (for trade-level rows) counterparty risk ratings through a semi join.

    Literal date bounds reach the Parquet scan as pushed filters.
    """
    if start is not None:
        df = df.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(date_col) <= F.lit(end).cast("date"))
    if regions is not None:
        df = df.where(F.col("region").isin(list(regions)))
    if risk_ratings is not None:
        if counterparties is None:
            raise ValueError("risk_ratings needs the counterparties table")
        rated = counterparties.where(F.col("risk_rating").isin(list(risk_ratings))).select("counterparty_id")
        df = df.join(rated, "counterparty_id", "left_semi")
    return df


def executive_scorecard(daily: DataFrame) -> DataFrame:
    """One row of headline measures over all given daily KPI rows."""
    n = F.sum(M.N).cast("double")
    failure_rate = M.safe_div(M.failed_trades(), n)
    return daily.agg(
        M.total_transactions().alias("total_transactions"),
        M.total_revenue().alias("total_revenue"),
        M.total_profit().alias("total_profit"),
        M.failed_trades().alias("failed_trades"),
        failure_rate.alias("failure_rate"),
        (F.lit(1.0) - failure_rate).alias("settlement_success"),
        M.sla_adherence().alias("sla_adherence"),
        M.weighted("avg_processing_time").alias("weighted_processing_time"),
    )


def sliced_scorecard(daily: DataFrame, start=None, end=None,
                     regions: list[str] | None = None) -> DataFrame:
    """The executive scorecard over daily rows inside the slicers."""
    return executive_scorecard(slice_rows(daily, start, end, regions))


def revenue_drilldown(daily: DataFrame, cal: DataFrame) -> DataFrame:
    """Revenue and profit at year, quarter, month and day levels plus a total.

    One ``rollup`` over the daily rows joined to the (fixed-size) calendar.
    """
    fiscal = sized_broadcast(cal.select("cal_date", "fiscal_year", "fiscal_quarter"))
    dated = daily.join(fiscal, daily["trade_date"] == fiscal["cal_date"], "inner").withColumn(
        "month", F.month("trade_date")
    )
    agg = dated.rollup("fiscal_year", "fiscal_quarter", "month", "trade_date").agg(
        M.total_revenue().alias("total_revenue_usd"),
        M.total_profit().alias("profit_usd"),
        F.grouping_id().alias("__g"),
    )
    level = (
        F.when(F.col("__g") == 0, "day")
        .when(F.col("__g") == 1, "month")
        .when(F.col("__g") == 3, "quarter")
        .when(F.col("__g") == 7, "year")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "fiscal_year", "fiscal_quarter", "month", "trade_date",
                      "total_revenue_usd", "profit_usd")


def region_mix(daily: DataFrame) -> DataFrame:
    """Each region's share of trades, revenue and profit."""
    per = daily.groupBy("region").agg(
        M.total_transactions().alias("transactions"),
        M.total_revenue().alias("total_revenue"),
        M.total_profit().alias("total_profit"),
    )
    return with_totals(per, "transactions", "total_revenue", "total_profit").select(
        "region", "transactions", "total_revenue", "total_profit",
        safe_div(F.col("transactions").cast("double"), F.col("__all_transactions").cast("double"))
        .alias("trade_share"),
        safe_div(F.col("total_revenue"), F.col("__all_total_revenue")).alias("revenue_share"),
        safe_div(F.col("total_profit"), F.col("__all_total_profit")).alias("profit_share"),
    )


def revenue_by_asset_class(clean: DataFrame) -> DataFrame:
    """USD revenue and trade count per asset class, from cleaned trades."""
    return clean.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_money("revenue_usd").alias("total_revenue_usd"),
    )


def _period(grain: str) -> tuple[str, F.Column]:
    if grain == "month":
        return "year_month", M.month_of()
    if grain in ("quarter", "year"):
        return "period_start", F.trunc("trade_date", grain)
    raise ValueError(f"grain must be month, quarter or year, not {grain!r}")


def settlement_trend(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Trade count and settlement success per period."""
    name, period = _period(grain)
    return daily.groupBy(period.alias(name)).agg(
        M.total_transactions().alias("total_transactions"),
        M.settlement_success().alias("settlement_success"),
    )


def cost_trend(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Total USD operational cost per period."""
    name, period = _period(grain)
    return daily.groupBy(period.alias(name)).agg(
        M.total_operational_cost().alias("total_operational_cost")
    )


def region_trend(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Trade volume and count-weighted failure rate per period and region."""
    name, period = _period(grain)
    return daily.groupBy(period.alias(name), "region").agg(
        M.total_transactions().alias("total_transactions"),
        M.safe_div(M.failed_trades(), F.sum(M.N).cast("double")).alias("failure_rate"),
    )


def region_scorecard(region_kpi: DataFrame) -> DataFrame:
    """Per-region scorecard; it has no date, so date slicers do not apply."""
    return region_kpi.select("region", "transaction_count", "total_revenue_usd", "profit_usd",
                             "total_operational_cost_usd", "failure_rate_pct", "sla_adherence_pct")


def counterparty_risk_matrix(ranking: DataFrame, regions: list[str] | None = None,
                             types: list[str] | None = None,
                             risk_ratings: list[str] | None = None) -> DataFrame:
    """Revenue against failure rate per counterparty; ranks stay global."""
    out = ranking
    for col, values in (("region", regions), ("type", types), ("risk_rating", risk_ratings)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    return out.select("counterparty_id", "type", "risk_rating", "total_trades", "total_revenue",
                      "failure_rate_pct", "revenue_rank")


def department_drilldown(productivity: DataFrame) -> DataFrame:
    """Trades handled per employee, per department and overall (one rollup)."""
    agg = productivity.rollup("department", "employee_id").agg(
        F.sum("trades_handled").cast("long").alias("trades_handled"),
        F.grouping_id().alias("__g"),
    )
    level = F.when(F.col("__g") == 0, "employee").when(F.col("__g") == 1, "department").otherwise("all")
    return agg.select(level.alias("level"), "department", "employee_id", "trades_handled")


def failure_reason_mix(failed_by_region: DataFrame) -> DataFrame:
    """Share of all failures per reason, re-summed from counts across regions."""
    per = failed_by_region.groupBy("failure_reason").agg(
        F.sum("failed_trade_count").cast("long").alias("failed_trade_count")
    )
    return with_totals(per, "failed_trade_count").select(
        "failure_reason", "failed_trade_count",
        safe_div(F.col("failed_trade_count") * 100.0, F.col("__all_failed_trade_count").cast("double"))
        .alias("share_pct"),
    )


def top_counterparties(ranking: DataFrame, k: int = 15) -> DataFrame:
    """The k counterparties with the highest revenue (NULL last, id breaks ties).

    A sort with a limit plans as a distributed top-k, never a full sort.
    """
    return ranking.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("counterparty_id").asc()).limit(
        k
    ).select("counterparty_id", "name", "total_trades", "total_revenue", "failed_trades",
             "failure_rate_pct", "revenue_rank")


def most_failing_counterparties(ranking: DataFrame, k: int = 1) -> DataFrame:
    """The k counterparties with the most failed trades (a count, not a rate)."""
    return ranking.orderBy(F.col("failed_trades").desc_nulls_last(), F.col("counterparty_id").asc()).limit(
        k
    ).select("counterparty_id", "name", "failed_trades", "total_trades", "failure_rate_pct")


# Reference SQL (DuckDB) for the dashboard datasets.
_N = "transaction_count"

EXECUTIVE_SCORECARD_SQL = M.over_daily(f"""
SELECT total_transactions, total_revenue, total_profit, failed_trades,
       failed_trades / NULLIF(total_transactions, 0) AS failure_rate,
       1 - failed_trades / NULLIF(total_transactions, 0) AS settlement_success,
       sla_num / NULLIF(total_transactions, 0) AS sla_adherence,
       pt_num / NULLIF(total_transactions, 0) AS weighted_processing_time
FROM (
  SELECT sum({_N})::BIGINT AS total_transactions, {sql_money_sum("total_revenue_usd")} AS total_revenue,
         {sql_money_sum("profit_usd")} AS total_profit,
         sum({_N} * failure_rate_pct) / 100 AS failed_trades,
         sum({_N} * sla_adherence_pct) / 100 AS sla_num, sum({_N} * avg_processing_time) AS pt_num
  FROM daily
)
""")

SLICED_SCORECARD_SQL = EXECUTIVE_SCORECARD_SQL

REVENUE_DRILLDOWN_SQL = M.over_daily(f"""
SELECT CASE grouping(c.fiscal_year, c.fiscal_quarter, month(d.trade_date), d.trade_date)
         WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all' END
         AS level,
       c.fiscal_year, c.fiscal_quarter, month(d.trade_date)::INTEGER AS month, d.trade_date,
       {sql_money_sum("d.total_revenue_usd")} AS total_revenue_usd, {sql_money_sum("d.profit_usd")} AS profit_usd
FROM daily d JOIN trade_calendar c ON c.cal_date = d.trade_date
GROUP BY ROLLUP (c.fiscal_year, c.fiscal_quarter, month(d.trade_date), d.trade_date)
""")

REGION_MIX_SQL = M.over_daily(f"""
SELECT region, transactions, total_revenue, total_profit,
       transactions / NULLIF(sum(transactions) OVER (), 0) AS trade_share,
       total_revenue / NULLIF(sum(total_revenue) OVER (), 0) AS revenue_share,
       total_profit / NULLIF(sum(total_profit) OVER (), 0) AS profit_share
FROM (SELECT region, sum({_N})::BIGINT AS transactions, {sql_money_sum("total_revenue_usd")} AS total_revenue,
             {sql_money_sum("profit_usd")} AS total_profit FROM daily GROUP BY region)
""")

REVENUE_BY_ASSET_CLASS_SQL = f"""
WITH clean AS ({CLEAN_TRADES_SQL})
SELECT asset_class, count(*)::BIGINT AS transaction_count, {sql_money_sum("revenue_usd")} AS total_revenue_usd
FROM clean GROUP BY asset_class
"""

SETTLEMENT_TREND_SQL = M.over_daily(f"""
SELECT strftime(trade_date, '%Y-%m') AS year_month, sum({_N})::BIGINT AS total_transactions,
       1 - (sum({_N} * failure_rate_pct) / 100) / NULLIF(sum({_N}), 0) AS settlement_success
FROM daily GROUP BY 1
""")

COST_TREND_SQL = M.over_daily(f"""
SELECT strftime(trade_date, '%Y-%m') AS year_month,
       {sql_money_sum("total_operational_cost_usd")} AS total_operational_cost
FROM daily GROUP BY 1
""")

REGION_TREND_SQL = M.over_daily(f"""
SELECT strftime(trade_date, '%Y-%m') AS year_month, region, sum({_N})::BIGINT AS total_transactions,
       (sum({_N} * failure_rate_pct) / 100) / NULLIF(sum({_N}), 0) AS failure_rate
FROM daily GROUP BY 1, 2
""")

REGION_SCORECARD_SQL = f"""
SELECT region, transaction_count, total_revenue_usd, profit_usd, total_operational_cost_usd,
       failure_rate_pct, sla_adherence_pct
FROM ({REGION_KPI_SQL})
"""

COUNTERPARTY_RISK_MATRIX_SQL = f"""
SELECT counterparty_id, type, risk_rating, total_trades, total_revenue, failure_rate_pct, revenue_rank
FROM ({COUNTERPARTY_RANKING_SQL})
"""

TOP_COUNTERPARTIES_SQL = f"""
SELECT counterparty_id, name, total_trades, total_revenue, failed_trades, failure_rate_pct, revenue_rank
FROM ({COUNTERPARTY_RANKING_SQL})
ORDER BY total_revenue DESC NULLS LAST, counterparty_id ASC LIMIT 15
"""

MOST_FAILING_COUNTERPARTIES_SQL = f"""
SELECT counterparty_id, name, failed_trades, total_trades, failure_rate_pct
FROM ({COUNTERPARTY_RANKING_SQL})
ORDER BY failed_trades DESC NULLS LAST, counterparty_id ASC LIMIT 1
"""

COUNTERPARTY_REVENUE_SHARE_SQL = f"""
SELECT counterparty_id, total_revenue,
       total_revenue::DOUBLE / NULLIF(sum(total_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM ({COUNTERPARTY_RANKING_SQL})
"""

DEPARTMENT_DRILLDOWN_SQL = f"""
SELECT CASE grouping(department, employee_id) WHEN 0 THEN 'employee' WHEN 1 THEN 'department' ELSE 'all' END
         AS level,
       department, employee_id, sum(trades_handled)::BIGINT AS trades_handled
FROM ({EMPLOYEE_PRODUCTIVITY_SQL})
GROUP BY ROLLUP (department, employee_id)
"""

EMPLOYEE_SLA_MEAN_SQL = f"""
SELECT department, count(*)::BIGINT AS employee_count, avg(sla_adherence_pct::DOUBLE) AS mean_sla_adherence_pct
FROM ({EMPLOYEE_PRODUCTIVITY_SQL}) GROUP BY department
"""

FAILURE_REASON_MIX_SQL = f"""
SELECT failure_reason, failed_trade_count,
       failed_trade_count * 100.0 / sum(failed_trade_count) OVER () AS share_pct
FROM (SELECT failure_reason, sum(failed_trade_count)::BIGINT AS failed_trade_count
      FROM ({FAILED_TRADES_BY_REGION_SQL}) GROUP BY failure_reason)
"""

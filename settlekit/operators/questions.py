"""Answers to the desk's recurring questions, as parameterised operators.

``as_of`` defaults to the latest trade date in the input, never the clock. The
default is read with one small aggregate so that the date windows become
literal filters the scan can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.joins import with_totals
from settlekit.functions.numeric import count_if, safe_div
from settlekit.operators import measures as M
from settlekit.operators.clean import DEDUPE_TRADES_SQL
from settlekit.operators.kpi import DAILY_KPI_SQL, REGION_KPI_SQL
from settlekit.operators.views import SLA_ADHERENCE_SQL


def latest_date(df: DataFrame, col: str = "trade_date") -> dt.date | None:
    return df.agg(F.max(col)).first()[0]


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def failure_drivers(trades: DataFrame, as_of=None) -> DataFrame:
    """Failed trades in the 7 days to ``as_of`` against the 7 before, per
    (region, failure_reason); a NULL reason is its own group."""
    as_of = _as_date(as_of) or latest_date(trades)
    if as_of is None:
        as_of = dt.date(1970, 1, 1)
    recent_start = as_of - dt.timedelta(days=6)
    prior_start, prior_end = as_of - dt.timedelta(days=13), as_of - dt.timedelta(days=7)
    d = F.col("trade_date")
    recent = d.between(F.lit(recent_start), F.lit(as_of))
    prior = d.between(F.lit(prior_start), F.lit(prior_end))
    failed = trades.where((F.col("status") == "Failed") & d.between(F.lit(prior_start), F.lit(as_of)))
    agg = failed.groupBy("region", "failure_reason").agg(
        count_if(recent).alias("recent_failures"),
        count_if(prior).alias("prior_failures"),
    )
    return agg.withColumn("change", F.col("recent_failures") - F.col("prior_failures"))


def recent_revenue_trend(daily: DataFrame, region: str = "APAC", months: int = 6, as_of=None) -> DataFrame:
    """Monthly USD revenue of one region over the ``months`` ending with as_of's month."""
    as_of = _as_date(as_of) or latest_date(daily)
    if as_of is None:
        as_of = dt.date(1970, 1, 1)
    last = as_of.replace(day=1)
    y, m = divmod(last.year * 12 + last.month - 1 - (months - 1), 12)
    first = dt.date(y, m + 1, 1)
    month_end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    rows = daily.where(
        (F.col("region") == region)
        & F.col("trade_date").between(F.lit(first), F.lit(min(month_end, as_of)))
    )
    return rows.groupBy(M.month_of().alias("year_month")).agg(
        M.total_revenue().alias("total_revenue_usd")
    )


def day_over_day(daily: DataFrame, as_of=None) -> DataFrame:
    """Each region's KPIs on ``as_of`` against its previous date with a row.

    ``lag`` over the daily KPI rows partitioned by region: one row per date and
    region, so each window partition holds at most the days of the span.
    """
    as_of = _as_date(as_of) or latest_date(daily)
    if as_of is None:
        as_of = dt.date(1970, 1, 1)
    cols = ["transaction_count", "total_revenue_usd", "failure_rate_pct", "sla_adherence_pct"]
    w = Window.partitionBy("region").orderBy("trade_date")
    upto = daily.where(F.col("trade_date") <= F.lit(as_of)).select("region", "trade_date", *cols)
    lagged = upto.select(
        "region", "trade_date",
        F.lag("trade_date").over(w).alias("prev_trade_date"),
        *[x for c in cols for x in (F.col(c), F.lag(c).over(w).alias(f"prev_{c}"))],
    )
    return lagged.where(F.col("trade_date") == F.lit(as_of)).select(
        "region", "trade_date", "prev_trade_date",
        "transaction_count", "prev_transaction_count",
        "total_revenue_usd", "prev_total_revenue_usd",
        "failure_rate_pct", "prev_failure_rate_pct",
        "sla_adherence_pct", "prev_sla_adherence_pct",
        (F.col("total_revenue_usd") - F.col("prev_total_revenue_usd")).alias("revenue_change"),
    )


def sla_drivers(sla_view: DataFrame, as_of=None) -> DataFrame:
    """Each (region, asset_class)'s contribution to the change in the overall
    SLA rate between the 7 days to ``as_of`` and the 7 before."""
    as_of = _as_date(as_of) or latest_date(sla_view)
    if as_of is None:
        as_of = dt.date(1970, 1, 1)
    d = F.col("trade_date")
    cur = d.between(F.lit(as_of - dt.timedelta(days=6)), F.lit(as_of))
    pri = d.between(F.lit(as_of - dt.timedelta(days=13)), F.lit(as_of - dt.timedelta(days=7)))
    rows = sla_view.where(d.between(F.lit(as_of - dt.timedelta(days=13)), F.lit(as_of)))
    per = rows.groupBy("region", "asset_class").agg(
        F.sum(F.when(cur, F.col("sla_met_count")).otherwise(0)).cast("long").alias("met_current"),
        F.sum(F.when(pri, F.col("sla_met_count")).otherwise(0)).cast("long").alias("met_prior"),
        F.sum(F.when(cur, F.col("total_trades")).otherwise(0)).cast("long").alias("__tc"),
        F.sum(F.when(pri, F.col("total_trades")).otherwise(0)).cast("long").alias("__tp"),
    )
    j = with_totals(per, "__tc", "__tp")
    contribution = safe_div(F.col("met_current").cast("double"), F.col("__all___tc")) - safe_div(
        F.col("met_prior").cast("double"), F.col("__all___tp")
    )
    return j.select("region", "asset_class", "met_current", "met_prior", contribution.alias("contribution"))


def rank_regions(region_kpi: DataFrame) -> DataFrame:
    """Regions ranked by profit margin and by failure rate (1 fails most).

    The input has one row per region value, so an unpartitioned rank is cheap.
    """
    margin = safe_div(F.col("profit_usd"), F.col("total_revenue_usd"))
    df = region_kpi.select("region", margin.alias("profit_margin"), "failure_rate_pct")
    return df.select(
        "region", "profit_margin",
        F.rank().over(Window.orderBy(F.col("profit_margin").desc_nulls_last())).cast("long").alias("margin_rank"),
        "failure_rate_pct",
        F.rank().over(Window.orderBy(F.col("failure_rate_pct").desc_nulls_last())).cast("long").alias("failure_rank"),
    )


# Reference SQL (DuckDB) for the questions at their default parameters.
FAILURE_DRIVERS_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL}), a AS (SELECT max(trade_date) AS as_of FROM d)
SELECT region, failure_reason,
       count(*) FILTER (WHERE trade_date BETWEEN as_of - 6 AND as_of)::BIGINT AS recent_failures,
       count(*) FILTER (WHERE trade_date BETWEEN as_of - 13 AND as_of - 7)::BIGINT AS prior_failures,
       (count(*) FILTER (WHERE trade_date BETWEEN as_of - 6 AND as_of)
        - count(*) FILTER (WHERE trade_date BETWEEN as_of - 13 AND as_of - 7))::BIGINT AS change
FROM d, a WHERE status = 'Failed' AND trade_date BETWEEN as_of - 13 AND as_of
GROUP BY region, failure_reason
"""

RECENT_REVENUE_TREND_SQL = f"""
WITH daily AS ({DAILY_KPI_SQL}), a AS (SELECT max(trade_date) AS as_of FROM daily)
SELECT strftime(trade_date, '%Y-%m') AS year_month,
       (sum(round_even(total_revenue_usd * 100, 0)::BIGINT)::DOUBLE / 100) AS total_revenue_usd
FROM daily, a
WHERE region = 'APAC' AND trade_date <= as_of
  AND trade_date >= CAST(date_trunc('month', as_of) - INTERVAL 5 MONTH AS DATE)
GROUP BY 1
"""

DAY_OVER_DAY_SQL = f"""
WITH daily AS ({DAILY_KPI_SQL}), a AS (SELECT max(trade_date) AS as_of FROM daily),
l AS (
  SELECT region, trade_date,
         lag(trade_date) OVER w AS prev_trade_date,
         transaction_count, lag(transaction_count) OVER w AS prev_transaction_count,
         total_revenue_usd, lag(total_revenue_usd) OVER w AS prev_total_revenue_usd,
         failure_rate_pct, lag(failure_rate_pct) OVER w AS prev_failure_rate_pct,
         sla_adherence_pct, lag(sla_adherence_pct) OVER w AS prev_sla_adherence_pct
  FROM daily WINDOW w AS (PARTITION BY region ORDER BY trade_date)
)
SELECT l.*, total_revenue_usd - prev_total_revenue_usd AS revenue_change
FROM l, a WHERE trade_date = as_of
"""

SLA_DRIVERS_SQL = f"""
WITH v AS ({SLA_ADHERENCE_SQL}), a AS (SELECT max(trade_date) AS as_of FROM v),
per AS (
  SELECT region, asset_class,
         sum(CASE WHEN trade_date BETWEEN as_of - 6 AND as_of THEN sla_met_count ELSE 0 END)::BIGINT AS met_current,
         sum(CASE WHEN trade_date BETWEEN as_of - 13 AND as_of - 7 THEN sla_met_count ELSE 0 END)::BIGINT AS met_prior,
         sum(CASE WHEN trade_date BETWEEN as_of - 6 AND as_of THEN total_trades ELSE 0 END) AS tc,
         sum(CASE WHEN trade_date BETWEEN as_of - 13 AND as_of - 7 THEN total_trades ELSE 0 END) AS tp
  FROM v, a WHERE trade_date BETWEEN as_of - 13 AND as_of GROUP BY region, asset_class
)
SELECT region, asset_class, met_current, met_prior,
       met_current / NULLIF(sum(tc) OVER (), 0) - met_prior / NULLIF(sum(tp) OVER (), 0) AS contribution
FROM per
"""

RANK_REGIONS_SQL = f"""
WITH r AS (SELECT region, profit_usd / NULLIF(total_revenue_usd, 0) AS profit_margin, failure_rate_pct
           FROM ({REGION_KPI_SQL}))
SELECT region, profit_margin, rank() OVER (ORDER BY profit_margin DESC NULLS LAST)::BIGINT AS margin_rank,
       failure_rate_pct, rank() OVER (ORDER BY failure_rate_pct DESC NULLS LAST)::BIGINT AS failure_rank
FROM r
"""

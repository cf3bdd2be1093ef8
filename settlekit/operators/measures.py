"""Dashboard measures evaluated at any grain from the daily KPI table.

A measure is an aggregate expression, re-evaluated over whatever rows and
grouping the caller picks. Rates are rebuilt from counts: the daily rate times
its trade count, summed, over the summed count. Percentages are never summed or
averaged across rows. Ratios are fractions 0-1, unrounded, NULL on a zero
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.joins import scalar
from settlekit.functions.numeric import cents, safe_div, sql_money_sum, sum_money
from settlekit.operators.kpi import DAILY_KPI_SQL

N = "transaction_count"


def total_transactions() -> Column:
    return F.sum(N).cast("long")


def total_trade_value() -> Column:
    return sum_money("total_trade_value_usd")


def total_revenue() -> Column:
    return sum_money("total_revenue_usd")


def total_operational_cost() -> Column:
    return sum_money("total_operational_cost_usd")


def total_profit() -> Column:
    return sum_money("profit_usd")


def failed_trades() -> Column:
    """Trades failed, rebuilt from rounded daily rates, so usually not whole."""
    return F.sum(F.col(N) * F.col("failure_rate_pct")) / 100.0


def weighted(col: str) -> Column:
    """Daily value weighted by the day's trade count."""
    return safe_div(F.sum(F.col(N) * F.col(col)), F.sum(N).cast("double"))


def weighted_processing_time() -> Column:
    """Daily average processing minutes weighted by trade count."""
    return weighted("avg_processing_time")


def weighted_settlement_delay() -> Column:
    """Daily average settlement delay weighted by trade count."""
    return weighted("avg_settlement_delay_days")


def profit_margin() -> Column:
    return safe_div(total_profit(), total_revenue())


def settlement_success() -> Column:
    return F.lit(1.0) - safe_div(failed_trades(), F.sum(N).cast("double"))


def sla_adherence() -> Column:
    return safe_div(F.sum(F.col(N) * F.col("sla_adherence_pct")) / 100.0, F.sum(N).cast("double"))


def month_of(date_col: str = "trade_date") -> Column:
    return F.date_format(date_col, "yyyy-MM")


def kpi_measures(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The eleven measures per ``by`` (default region and trade month)."""
    df = daily.withColumn("year_month", month_of())
    by = by or ["region", "year_month"]
    return df.groupBy(*by).agg(
        total_transactions().alias("total_transactions"),
        total_trade_value().alias("total_trade_value"),
        total_revenue().alias("total_revenue"),
        total_operational_cost().alias("total_operational_cost"),
        total_profit().alias("total_profit"),
        profit_margin().alias("profit_margin"),
        settlement_success().alias("settlement_success"),
        sla_adherence().alias("sla_adherence"),
        weighted_processing_time().alias("weighted_processing_time"),
        weighted_settlement_delay().alias("weighted_settlement_delay"),
        failed_trades().alias("failed_trades"),
    )


def _monthly_revenue(daily: DataFrame, by: list[str]) -> DataFrame:
    return daily.groupBy(*by, month_of().alias("year_month")).agg(total_revenue().alias("total_revenue"))


def revenue_mom(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Month-over-month revenue change against the preceding calendar month, per ``by``.

    A self-join on the month start, so a missing month gives NULL instead of
    comparing with an older one; computed before any date filter.
    """
    by = by or []
    m = _monthly_revenue(daily, by).withColumn("__start", F.to_date(F.concat("year_month", F.lit("-01"))))
    prev = m.select(*by, F.add_months("__start", 1).alias("__start"), F.col("total_revenue").alias("__prev"))
    return m.join(prev, [*by, "__start"], "left").select(
        *by, "year_month", "total_revenue",
        safe_div(F.col("total_revenue") - F.col("__prev"), F.col("__prev")).alias("revenue_mom"),
    )


def revenue_ytd(daily: DataFrame, by: list[str] | None = None, grain: str = "year_month") -> DataFrame:
    """Running revenue per ``by``, restarting each January: one row per month, or
    per day with ``grain="trade_date"``."""
    by = by or []
    m = _monthly_revenue(daily, by) if grain == "year_month" else daily.groupBy(*by, grain).agg(total_revenue().alias("total_revenue"))
    m = m.withColumn("__year", F.substring(F.col(grain).cast("string"), 1, 4))
    w = Window.partitionBy(*by, "__year").orderBy(grain).rowsBetween(Window.unboundedPreceding, 0)
    return m.select(*by, grain, "total_revenue", F.sum("total_revenue").over(w).alias("revenue_ytd"))


def revenue_growth_by_region(daily: DataFrame) -> DataFrame:
    """Per region, by day and by month: revenue, year to date, and for months the change on
    the calendar month before and on the same month a year earlier.

    A change is NULL where that month has no rows or a zero total. Totals are kept in whole
    cents, so a month's year to date equals that of its last day.
    """
    days = daily.groupBy("region", F.col("trade_date").alias("period_start")).agg(F.sum(cents("total_revenue_usd")).alias("total"))
    months = days.groupBy("region", F.trunc("period_start", "month").alias("period_start")).agg(F.sum("total").alias("total"))
    rows = days.withColumn("grain", F.lit("day")).unionByName(months.withColumn("grain", F.lit("month")))
    rows = rows.withColumn("year", F.year("period_start")).withColumn("month", F.col("year") * 12 + F.month("period_start"))
    to_date = Window.partitionBy("grain", "region", "year").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)

    def change(months_back: int) -> Column:
        then = Window.partitionBy("grain", "region").orderBy("month").rangeBetween(-months_back, -months_back)
        before = F.first("total").over(then).cast("double")
        return F.when(F.col("grain") == "month", safe_div(F.col("total").cast("double") - before, before))

    return rows.select(
        "grain", "region", "period_start", (F.col("total").cast("double") / 100.0).alias("total_revenue"),
        (F.sum("total").over(to_date).cast("double") / 100.0).alias("revenue_ytd"),
        change(1).alias("revenue_mom"), change(12).alias("revenue_yoy"))


def counterparty_revenue_share(ranking: DataFrame, regions: list[str] | None = None,
                               risk_ratings: list[str] | None = None) -> DataFrame:
    """Each counterparty's share of all counterparties' revenue.

    The denominator is taken before the optional filters, so filtering removes
    rows without changing any share. It is one value over every counterparty,
    computed by a small aggregate job and attached as a literal.
    """
    total = scalar(ranking, F.sum("total_revenue"))
    out = ranking.withColumn("__all", F.lit(total).cast("decimal(38,2)"))
    if regions is not None:
        out = out.where(F.col("region").isin(regions))
    if risk_ratings is not None:
        out = out.where(F.col("risk_rating").isin(risk_ratings))
    return out.select(
        "counterparty_id", "total_revenue",
        safe_div(F.col("total_revenue").cast("double"), F.col("__all").cast("double")).alias("revenue_share"),
    )


def employee_sla_mean(productivity: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Unweighted mean of employees' SLA percentages (each employee once)."""
    by = by or ["department"]
    return productivity.groupBy(*by).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg(F.col("sla_adherence_pct").cast("double")).alias("mean_sla_adherence_pct"),
    )


# Reference SQL (DuckDB) for the measures, over the daily KPI SQL.
def over_daily(body: str) -> str:
    return f"WITH daily AS ({DAILY_KPI_SQL}) {body}"


KPI_MEASURES_SQL = over_daily(f"""
SELECT region, year_month, total_transactions, total_trade_value, total_revenue, total_operational_cost,
       total_profit, total_profit / NULLIF(total_revenue, 0) AS profit_margin,
       1 - failed_trades / NULLIF(total_transactions, 0) AS settlement_success,
       sla_num / NULLIF(total_transactions, 0) AS sla_adherence,
       pt_num / NULLIF(total_transactions, 0) AS weighted_processing_time,
       dd_num / NULLIF(total_transactions, 0) AS weighted_settlement_delay, failed_trades
FROM (
  SELECT region, strftime(trade_date, '%Y-%m') AS year_month,
         sum(transaction_count)::BIGINT AS total_transactions,
         {sql_money_sum("total_trade_value_usd")} AS total_trade_value,
         {sql_money_sum("total_revenue_usd")} AS total_revenue,
         {sql_money_sum("total_operational_cost_usd")} AS total_operational_cost,
         {sql_money_sum("profit_usd")} AS total_profit,
         sum(transaction_count * failure_rate_pct) / 100 AS failed_trades,
         sum(transaction_count * sla_adherence_pct) / 100 AS sla_num,
         sum(transaction_count * avg_processing_time) AS pt_num,
         sum(transaction_count * avg_settlement_delay_days) AS dd_num
  FROM daily GROUP BY region, strftime(trade_date, '%Y-%m')
)
""")

_MONTHLY_REVENUE = f"""
m AS (SELECT strftime(trade_date, '%Y-%m') AS year_month,
             {sql_money_sum("total_revenue_usd")} AS total_revenue,
             CAST(date_trunc('month', min(trade_date)) AS DATE) AS start
      FROM daily GROUP BY strftime(trade_date, '%Y-%m'))
"""

REVENUE_MOM_SQL = f"""WITH daily AS ({DAILY_KPI_SQL}), {_MONTHLY_REVENUE}
SELECT a.year_month, a.total_revenue,
       (a.total_revenue - b.total_revenue) / NULLIF(b.total_revenue, 0) AS revenue_mom
FROM m a LEFT JOIN m b ON b.start = CAST(a.start - INTERVAL 1 MONTH AS DATE)
"""

REVENUE_YTD_SQL = f"""WITH daily AS ({DAILY_KPI_SQL}), {_MONTHLY_REVENUE}
SELECT year_month, total_revenue,
       sum(total_revenue) OVER (PARTITION BY substr(year_month, 1, 4) ORDER BY year_month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_ytd
FROM m
"""

REVENUE_GROWTH_BY_REGION_SQL = f"""
WITH d AS (SELECT region, trade_date AS day, round_even(total_revenue_usd * 100, 0)::BIGINT AS c FROM ({DAILY_KPI_SQL})),
p AS (
  SELECT 'day' AS grain, region, day AS period_start, sum(c) AS c FROM d GROUP BY ALL
  UNION ALL SELECT 'month', region, date_trunc('month', day)::DATE, sum(c) FROM d GROUP BY ALL
)
SELECT p.grain, p.region, p.period_start, p.c::DOUBLE / 100 AS total_revenue,
       (sum(p.c) OVER (PARTITION BY p.grain, p.region, year(p.period_start) ORDER BY p.period_start))::DOUBLE / 100 AS revenue_ytd,
       (p.c - m.c)::DOUBLE / NULLIF(m.c, 0) AS revenue_mom, (p.c - y.c)::DOUBLE / NULLIF(y.c, 0) AS revenue_yoy
FROM p
LEFT JOIN p m ON p.grain = 'month' AND m.grain = 'month' AND m.region = p.region AND m.period_start = p.period_start - INTERVAL 1 MONTH
LEFT JOIN p y ON p.grain = 'month' AND y.grain = 'month' AND y.region = p.region AND y.period_start = p.period_start - INTERVAL 1 YEAR
"""

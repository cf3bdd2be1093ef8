"""How business develops from month to month: what moved profit, and how cohorts of counterparties do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.numeric import cents
from settlekit.operators.clean import CLEAN_TRADES_SQL
from settlekit.sources.staging import stage

FIGURES = ("n", "v", "r", "c")


def month_number(month: Column | str) -> Column:
    """Months since year 0 of a yyyy-MM text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def explain_profit_change(clean: DataFrame) -> DataFrame:
    """Per month, region and asset class: the change of USD profit on the calendar month
    before, split into what came from volume, mix, trade size, margin and cost.

    Months count if they and the one before have trades; a group needs trades in one of the
    two. Each month's sums serve it as its own and the next as the month before, so that one
    aggregate replaces a self-join. The effects add up to the change.
    """
    sums = [F.count(F.lit(1)).cast("double").alias("n")]
    sums += [(F.sum(cents(f"{name}_usd")).cast("double") / 100).alias(c) for name, c in (("trade_value", "v"), ("revenue", "r"), ("operational_cost", "c"))]
    groups = clean.groupBy(month_number("year_month").alias("month"), "region", "asset_class").agg(*sums)
    own = groups.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), "*")
    own = own.withColumn("month", F.col("month") + F.col("later"))
    both = [F.sum(F.when(F.col("later") == later, F.col(c)).otherwise(0.0)).alias(c + end) for c in FIGURES for later, end in ((0, ""), (1, "0"))]
    pairs = own.groupBy("month", "region", "asset_class").agg(*both)
    totals = own.groupBy(F.col("month").alias("of")).agg(*both[:2]).select("of", F.col("n").alias("all_n"), F.col("n0").alias("all_n0"))
    rows = pairs.join(totals.where("all_n > 0 and all_n0 > 0"), F.col("month") == F.col("of"))
    effects = {
        "volume_effect": "(r0 - c0) * (all_n / all_n0 - 1)",
        "mix_effect": "(r0 - c0) * (n / n0 - all_n / all_n0)",
        "size_effect": "if(v0 = 0, 0, r0 * (v / nullif(v0, 0) - n / n0))",
        "margin_effect": "r - r0 * if(v0 = 0, n / n0, v / nullif(v0, 0))",
        "cost_effect": "c0 * n / n0 - c",
    }
    change = F.expr("r - c - (r0 - c0)")
    return rows.select(
        F.format_string("%04d-%02d", F.expr("month div 12").cast("int"), F.expr("month % 12 + 1")).alias("year_month"), "region", "asset_class",
        change.alias("profit_change"),
        *(F.when(F.col("n0") == 0, change if name == "mix_effect" else F.lit(0.0)).otherwise(F.expr(e.replace("/ n0", "/ nullif(n0, 0)"))).alias(name)
          for name, e in effects.items()))


def onboarding_cohorts(clean: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per cohort (counterparties onboarded in one month) and month with any trade: its size,
    how many of it traded, their trades, USD profit and failure rate.

    Trades are added up per counterparty and month before they meet the counterparties, so
    that a busy one is one row a month. Months without trades of a cohort are listed too;
    both kinds of month are bounded by the calendar.
    """
    month = lambda day: F.date_format(day, "yyyy-MM")
    monthly = clean.groupBy("counterparty_id", "year_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("profit_usd")).alias("profit"), F.sum("is_failed").alias("failed"))
    joined = stage(monthly.join(counterparties.select("counterparty_id", month("onboard_date").alias("cohort_month")), "counterparty_id"), "cohorts")
    active = joined.groupBy("cohort_month", "year_month").agg(
        F.count(F.lit(1)).alias("active"), *(F.sum(c).alias(c) for c in ("n", "profit", "failed")))
    months = [r[0] for r in joined.select("year_month").distinct().collect()]
    sizes = counterparties.groupBy(month("onboard_date").alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("year_month", F.explode(F.array(*map(F.lit, months)).cast("array<string>")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "year_month"], "left").select(
        "cohort_month", "year_month", (month_number("year_month") - month_number("cohort_month")).alias("months_since_onboarding"),
        "cohort_size", count("active").alias("active_counterparties"), count("n").alias("transaction_count"),
        (F.coalesce(F.col("profit"), F.lit(0)).cast("double") / 100).alias("total_profit"),
        (F.col("failed").cast("double") / F.col("n")).alias("failure_rate"))


# Reference SQL (DuckDB) for what the reports return.
_CENTS = "sum(round_even({} * 100, 0)::BIGINT)::DOUBLE / 100"
EXPLAIN_PROFIT_CHANGE_SQL = f"""
WITH clean AS ({CLEAN_TRADES_SQL}),
g AS (SELECT year_month AS m, region, asset_class, count(*)::DOUBLE AS n, {_CENTS.format('trade_value_usd')} AS v,
             {_CENTS.format('revenue_usd')} AS r, {_CENTS.format('operational_cost_usd')} AS c FROM clean GROUP BY ALL),
t AS (SELECT m, sum(n) AS n FROM g GROUP BY m),
months AS (SELECT t.m, b.m AS before, t.n / b.n AS growth FROM t JOIN t b ON b.m = strftime((t.m || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m')),
keys AS (SELECT DISTINCT months.*, region, asset_class FROM months JOIN g ON g.m IN (months.m, months.before)),
x AS (SELECT k.m, k.growth, k.region, k.asset_class, coalesce(a.n, 0) AS n, coalesce(a.v, 0) AS v, coalesce(a.r, 0) AS r, coalesce(a.c, 0) AS c,
             coalesce(b.n, 0) AS n0, coalesce(b.v, 0) AS v0, coalesce(b.r, 0) AS r0, coalesce(b.c, 0) AS c0
      FROM keys k LEFT JOIN g a ON (a.m, a.region, a.asset_class) = (k.m, k.region, k.asset_class)
      LEFT JOIN g b ON (b.m, b.region, b.asset_class) = (k.before, k.region, k.asset_class))
SELECT m AS year_month, region, asset_class, r - c - (r0 - c0) AS profit_change,
       CASE WHEN n0 = 0 THEN 0 ELSE (r0 - c0) * (growth - 1) END AS volume_effect,
       CASE WHEN n0 = 0 THEN r - c - (r0 - c0) ELSE (r0 - c0) * (n / n0 - growth) END AS mix_effect,
       CASE WHEN n0 = 0 OR v0 = 0 THEN 0 ELSE r0 * (v / v0 - n / n0) END AS size_effect,
       CASE WHEN n0 = 0 THEN 0 WHEN v0 = 0 THEN r - r0 * n / n0 ELSE r - r0 * v / v0 END AS margin_effect,
       CASE WHEN n0 = 0 THEN 0 ELSE c0 * n / n0 - c END AS cost_effect
FROM x
"""

ONBOARDING_COHORTS_SQL = f"""
WITH t AS (SELECT c.*, strftime(p.onboard_date, '%Y-%m') AS cohort FROM ({CLEAN_TRADES_SQL}) c JOIN counterparties p USING (counterparty_id)),
cohorts AS (SELECT strftime(onboard_date, '%Y-%m') AS cohort, count(*) AS size FROM counterparties GROUP BY ALL)
SELECT k.cohort AS cohort_month, m.year_month,
       datediff('month', (k.cohort || '-01')::DATE, (m.year_month || '-01')::DATE)::INT AS months_since_onboarding, k.size AS cohort_size,
       count(DISTINCT t.counterparty_id) AS active_counterparties, count(t.transaction_id) AS transaction_count,
       coalesce({_CENTS.format('t.profit_usd')}, 0) AS total_profit, avg(t.is_failed) AS failure_rate
FROM cohorts k CROSS JOIN (SELECT DISTINCT year_month FROM t) m LEFT JOIN t ON t.cohort = k.cohort AND t.year_month = m.year_month
GROUP BY k.cohort, k.size, m.year_month
"""

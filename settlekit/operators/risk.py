"""Risk reports over cleaned trades: worsening KPIs and unsettled exposure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.numeric import WIDE, cents
from settlekit.operators.clean import CLEAN_TRADES_SQL


def flag_kpi_risks(clean: DataFrame) -> DataFrame:
    """Per region and month, and per month over all regions (region NULL): failure rate,
    SLA rate and profit, and whether each got worse than in the calendar month before.

    The flags are NULL when the month before has no trades. Rates are compared as whole
    numbers (failures times the other month's trades), so equal shares are no change.
    """
    sums = [F.count(F.lit(1)).cast(WIDE).alias("n"), F.sum("is_failed").cast(WIDE).alias("failed"),
            F.sum("is_sla_met").cast(WIDE).alias("met"), F.sum(cents("profit_usd")).alias("profit")]
    regional = clean.groupBy("region", "year_month").agg(*sums)
    overall = regional.groupBy("year_month").agg(*(F.sum(c).cast(WIDE).alias(c) for c in ("n", "failed", "met", "profit")))
    rows = (regional.withColumn("overall", F.lit(False))
            .unionByName(overall.withColumn("overall", F.lit(True)), allowMissingColumns=True)
            .withColumn("month", F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")))
    before = Window.partitionBy("overall", "region").orderBy("month").rangeBetween(-1, -1)

    def previous(name: str) -> Column:
        return F.first(name).over(before)

    rows = rows.select("*", *(previous(c).alias(f"last_{c}") for c in ("n", "failed", "met", "profit")))
    return rows.select(
        "region", "year_month",
        (F.col("failed").cast("double") / F.col("n").cast("double")).alias("failure_rate"),
        (F.col("met").cast("double") / F.col("n").cast("double")).alias("sla_rate"),
        (F.col("profit").cast("double") / 100.0).alias("total_profit"),
        _more("failed", "last_failed").alias("failure_rate_rising"),
        _more("last_met", "met").alias("sla_rate_falling"),
        (F.col("profit") < F.col("last_profit")).alias("profit_shrinking"),
    )


def _more(a: str, b: str) -> Column:
    """Whether the share ``a`` of its month's trades is above the share ``b`` of its own."""
    def trades(c: str) -> Column:
        return F.col("last_n" if c.startswith("last_") else "n")

    return F.col(a).cast("decimal(19,0)") * trades(b).cast("decimal(19,0)") > F.col(b).cast("decimal(19,0)") * trades(a).cast("decimal(19,0)")


def counterparty_peak_exposure(clean: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Per counterparty, the first day of its greatest USD value traded but not yet settled.

    A trade is open from its trade date until the day before its settlement date. It adds
    its value on the one and takes it off on the other; changes are summed per day before
    the running total, so a window holds one row per day, however busy the counterparty.
    """
    value = F.coalesce(cents("trade_value_usd"), F.lit(0)).cast("decimal(20,0)")
    changes = clean.where(F.col("settlement_date") > F.col("trade_date")).select(
        "counterparty_id", F.explode(F.array(
            F.struct(F.col("trade_date").alias("day"), value.alias("value"), F.lit(1).alias("trades")),
            F.struct(F.col("settlement_date").alias("day"), (-value).cast("decimal(20,0)").alias("value"), F.lit(-1).alias("trades")),
        )).alias("c"))
    daily = changes.groupBy("counterparty_id", F.col("c.day").alias("day")).agg(
        F.sum("c.value").alias("value"), F.sum("c.trades").alias("trades"))
    so_far = Window.partitionBy("counterparty_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    levels = daily.select("counterparty_id", "day", F.sum("value").over(so_far).alias("value"), F.sum("trades").over(so_far).alias("trades"))
    peaks = levels.where("trades > 0").groupBy("counterparty_id").agg(
        F.max(F.struct("value", (-F.unix_date("day")).alias("earliest"), "day", "trades")).alias("p"))
    return peaks.join(counterparties.select("counterparty_id", "risk_rating"), "counterparty_id", "left").select(
        "counterparty_id", "risk_rating", F.col("p.day").alias("peak_date"),
        (F.col("p.value").cast("double") / 100.0).alias("peak_exposure_usd"), F.col("p.trades").alias("open_trades"))


def counterparty_default_exposure(clean: DataFrame, counterparties: DataFrame, reason: str = "Counterparty Default") -> DataFrame:
    """Per counterparty and day it defaulted on a trade: the defaults, and what was open with
    it that day, in all and of trades that failed as well.

    A default is a failed trade whose reason begins with ``reason``, on its settlement date.
    A trade is open from its trade date until the day before it settles: it adds to the
    running totals on the one and takes off on the other. Changes are summed per day first,
    so the window holds one row per day, however busy the counterparty.
    """
    value = F.coalesce(cents("trade_value_usd"), F.lit(0)).cast("decimal(20,0)")
    none = F.lit(0).cast("decimal(20,0)")
    failed = F.col("is_failed") == 1

    def event(day: str, sign: int | None) -> Column:
        amount = none if sign is None else (value * sign).cast("decimal(20,0)")
        step, lost = F.lit(sign or 0), F.when(failed, sign or 0).otherwise(0)
        default = sign is None
        return F.struct(F.col(day).alias("day"), F.lit(int(default)).alias("defaults"), (value if default else none).alias("defaulted"),
                        step.alias("open"), amount.alias("value"), lost.alias("failed"), F.when(failed, amount).otherwise(none).alias("failed_value"))

    opened = F.col("settlement_date") > F.col("trade_date")
    events = F.array_compact(F.array(
        F.when(opened, event("trade_date", 1)), F.when(opened, event("settlement_date", -1)),
        F.when(failed & F.col("failure_reason").startswith(reason), event("settlement_date", None))))
    names = ["defaults", "defaulted", "open", "value", "failed", "failed_value"]
    daily = clean.select("counterparty_id", F.explode(events).alias("e")).groupBy("counterparty_id", F.col("e.day").alias("day")).agg(
        *(F.sum(f"e.{c}").alias(c) for c in names))
    so_far = Window.partitionBy("counterparty_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    levels = daily.select("counterparty_id", "day", "defaults", "defaulted", *(F.sum(c).over(so_far).alias(c) for c in names[2:])).where("defaults > 0")
    usd = lambda c: F.col(c).cast("double") / 100.0
    return levels.join(counterparties.select("counterparty_id", "risk_rating"), "counterparty_id", "left").select(
        "counterparty_id", F.col("day").alias("default_date"), "risk_rating",
        F.col("defaults").alias("defaulted_trades"), usd("defaulted").alias("defaulted_value_usd"),
        F.col("open").alias("open_trades"), usd("value").alias("open_value_usd"),
        F.col("failed").alias("failed_open_trades"), usd("failed_value").alias("failed_open_value_usd"))


# Reference SQL (DuckDB) for what the reports return.
FLAG_KPI_RISKS_SQL = f"""
WITH clean AS ({CLEAN_TRADES_SQL}),
m AS (
  SELECT region, year_month, grouping(region) AS overall, count(*) AS n, sum(is_failed) AS f, sum(is_sla_met) AS s,
         sum(round_even(profit_usd * 100, 0)::BIGINT) AS p
  FROM clean GROUP BY GROUPING SETS ((region, year_month), (year_month))
)
SELECT a.region, a.year_month, a.f::DOUBLE / a.n AS failure_rate, a.s::DOUBLE / a.n AS sla_rate,
       a.p::DOUBLE / 100 AS total_profit, a.f * b.n > b.f * a.n AS failure_rate_rising,
       a.s * b.n < b.s * a.n AS sla_rate_falling, a.p < b.p AS profit_shrinking
FROM m a LEFT JOIN m b ON a.overall = b.overall AND a.region IS NOT DISTINCT FROM b.region
  AND b.year_month = strftime((a.year_month || '-01')::DATE - INTERVAL 1 MONTH, '%Y-%m')
"""

COUNTERPARTY_PEAK_EXPOSURE_SQL = f"""
WITH clean AS ({CLEAN_TRADES_SQL}),
opened AS (SELECT * FROM clean WHERE settlement_date > trade_date),
days AS (SELECT DISTINCT counterparty_id, trade_date AS day FROM opened),
levels AS (
  SELECT d.counterparty_id, d.day, sum(round_even(o.trade_value_usd * 100, 0)::BIGINT) AS value, count(*) AS trades
  FROM days d JOIN opened o ON o.counterparty_id = d.counterparty_id AND o.trade_date <= d.day AND o.settlement_date > d.day
  GROUP BY ALL
),
peaks AS (SELECT *, row_number() OVER (PARTITION BY counterparty_id ORDER BY value DESC, day) AS rn FROM levels)
SELECT p.counterparty_id, c.risk_rating, p.day AS peak_date, p.value::DOUBLE / 100 AS peak_exposure_usd, p.trades AS open_trades
FROM peaks p LEFT JOIN counterparties c USING (counterparty_id) WHERE rn = 1
"""

_VALUE = "coalesce(sum(round_even({0}.trade_value_usd * 100, 0)::BIGINT){1}, 0)::DOUBLE / 100"
COUNTERPARTY_DEFAULT_EXPOSURE_SQL = f"""
WITH clean AS ({CLEAN_TRADES_SQL}),
defaults AS (SELECT c.counterparty_id, c.settlement_date AS day, count(*) AS n, {_VALUE.format('c', '')} AS v
             FROM clean c WHERE is_failed = 1 AND starts_with(failure_reason, 'Counterparty Default') GROUP BY ALL)
SELECT d.counterparty_id, d.day AS default_date, p.risk_rating, d.n AS defaulted_trades, d.v AS defaulted_value_usd,
       count(o.transaction_id) AS open_trades, {_VALUE.format('o', '')} AS open_value_usd,
       count(o.transaction_id) FILTER (o.is_failed = 1) AS failed_open_trades, {_VALUE.format('o', ' FILTER (o.is_failed = 1)')} AS failed_open_value_usd
FROM defaults d LEFT JOIN clean o ON o.counterparty_id = d.counterparty_id AND o.trade_date <= d.day AND o.settlement_date > d.day
LEFT JOIN counterparties p ON p.counterparty_id = d.counterparty_id
GROUP BY ALL
"""

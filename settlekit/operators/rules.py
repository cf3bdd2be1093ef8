"""Business rules of the trading desk as enrichment and audit operators.

Calendar building, T+n settlement, holiday proximity, counterparty newness,
rule-based failure risk, SLA, expected revenue / cost / processing time, and
regional booking rules. All are native column expressions; the only joins are
to the counterparty and employee dimensions and to the fixed-size holiday set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast
from settlekit.functions.numeric import count_if, rint_places, safe_div
from settlekit.operators.clean import DEDUPE_TRADES_SQL
from settlekit.schemas import (
    HOLIDAY_MONTH_DAYS, MARGIN_BPS, REGION_CURRENCIES, REGION_HOURS, RISK_BASE, RISK_CAP,
    RISK_NEAR_HOLIDAY, RISK_NEW_COUNTERPARTY, RISK_RATING_WEIGHT, SLA_MINUTES,
)


def build_calendar(bounds: DataFrame, holidays: list[str] = HOLIDAY_MONTH_DAYS) -> DataFrame:
    """One row per day between ``start`` and ``end`` of the one-row ``bounds``.

    The day list is generated from the bounds (one row per calendar day, so its
    size follows the date span, not the data volume).
    """
    days = bounds.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("cal_date"))
    return days.select(
        "cal_date",
        F.date_format("cal_date", "EEEE").alias("day_of_week"),
        F.dayofweek("cal_date").isin(1, 7).alias("is_weekend"),
        F.quarter("cal_date").cast("smallint").alias("fiscal_quarter"),
        F.year("cal_date").cast("smallint").alias("fiscal_year"),
        F.date_format("cal_date", "MM-dd").isin(list(holidays)).alias("is_holiday"),
    )


def calendar_bounds(cal: DataFrame, start=None, end=None) -> DataFrame:
    """A one-row (start, end) frame; missing bounds default to the calendar's."""
    agg = cal.agg(F.min("cal_date").alias("start"), F.max("cal_date").alias("end"))
    if start is not None:
        agg = agg.withColumn("start", F.lit(start).cast("date"))
    if end is not None:
        agg = agg.withColumn("end", F.lit(end).cast("date"))
    return agg


def trading_days(cal: DataFrame, end="2026-06-30") -> DataFrame:
    """Weekdays up to ``end``; holidays on weekdays remain trading days."""
    return cal.where(~F.col("is_weekend") & (F.col("cal_date") <= F.lit(end).cast("date"))).select(
        "cal_date", "is_holiday"
    )


def add_business_days(date: Column, n: int = 2) -> Column:
    """T+n on weekdays only: a weekend date rolls to Monday first; holidays are
    not skipped. With Monday = 0, T+n = rolled + n + 2 * ((weekday + n) div 5)."""
    dow = F.dayofweek(date)  # Sunday = 1 ... Saturday = 7
    rolled = F.when(dow == 7, F.date_add(date, 2)).when(dow == 1, F.date_add(date, 1)).otherwise(date)
    weekday = F.weekday(rolled)
    shift = F.lit(n) + F.lit(2) * F.floor((weekday + F.lit(n)) / F.lit(5)).cast("int")
    return F.date_add(rolled, shift)


def settlement_date_audit(trades: DataFrame, n: int = 2) -> DataFrame:
    """Each trade's settlement date against the T+n business-day rule."""
    expected = add_business_days(F.col("trade_date"), n)
    return trades.select(
        "transaction_id", "trade_date", "settlement_date",
        expected.alias("expected_settlement_date"),
        (F.col("settlement_date") == expected).alias("matches"),
    )


def holiday_neighbourhood(cal: DataFrame) -> DataFrame:
    """Distinct dates within one calendar day of a holiday (fixed, small set)."""
    hol = cal.where(F.col("is_holiday")).select("cal_date")
    near = hol.select(F.explode(F.array(
        F.date_sub("cal_date", 1), F.col("cal_date"), F.date_add("cal_date", 1)
    )).alias("__near")).distinct()
    return near


def flag_near_holiday(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """near_holiday: a holiday on settlement_date - 1, settlement_date or + 1."""
    near = sized_broadcast(holiday_neighbourhood(cal))
    j = trades.join(near, trades["settlement_date"] == near["__near"], "left")
    return j.withColumn("near_holiday", F.col("__near").isNotNull()).drop("__near")


def flag_new_counterparty(trades: DataFrame, counterparties: DataFrame, days: int = 90) -> DataFrame:
    """Trades with a known counterparty, its age in days at the trade, and the
    new flag (age below ``days``; a trade before onboarding counts as new)."""
    dim = counterparties.select("counterparty_id", "onboard_date", "risk_rating")
    j = trades.join(dim, "counterparty_id", "inner")
    age = F.datediff("trade_date", "onboard_date")
    return j.withColumn("days_since_onboard", age).withColumn("is_new_counterparty", age < days)


def failure_risk(is_new: Column, near_holiday: Column, risk_rating: Column) -> Column:
    """Rule-based failure probability, built in hundredths and clipped."""
    rating = reduce(
        lambda acc, kv: acc.when(risk_rating == kv[0], F.lit(kv[1])),
        RISK_RATING_WEIGHT.items(),
        F.when(F.lit(False), F.lit(0)),
    ).otherwise(F.lit(0))
    pts = (
        F.lit(RISK_BASE)
        + F.when(is_new, RISK_NEW_COUNTERPARTY).otherwise(0)
        + F.when(near_holiday, RISK_NEAR_HOLIDAY).otherwise(0)
        + rating
    )
    return F.greatest(F.lit(0), F.least(F.lit(RISK_CAP), pts)).cast("double") / 100.0


def scored_trades(trades: DataFrame, counterparties: DataFrame, cal: DataFrame) -> DataFrame:
    """Trades with a known counterparty, enriched with newness, holiday
    proximity, risk rating and the rule-based failure risk."""
    j = flag_near_holiday(flag_new_counterparty(trades, counterparties), cal)
    return j.withColumn(
        "failure_risk", failure_risk(F.col("is_new_counterparty"), F.col("near_holiday"), F.col("risk_rating"))
    )


def score_failure_risk(trades: DataFrame, counterparties: DataFrame, cal: DataFrame) -> DataFrame:
    return scored_trades(trades, counterparties, cal).select(
        "transaction_id", "is_new_counterparty", "near_holiday", "risk_rating", "failure_risk"
    )


def calibrate_failure_risk(trades: DataFrame, counterparties: DataFrame, cal: DataFrame) -> DataFrame:
    """Observed failure rate per rule cell against the rule's risk for the cell."""
    s = scored_trades(trades, counterparties, cal)
    keys = ["is_new_counterparty", "near_holiday", "risk_rating"]
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trade_count"),
        count_if(F.col("status") == "Failed").alias("failed_count"),
        F.max("failure_risk").alias("rule_failure_risk"),
    )
    observed = safe_div(F.col("failed_count").cast("double"), F.col("trade_count"))
    return agg.select(*keys, "trade_count", "failed_count", observed.alias("observed_failure_rate"),
                      "rule_failure_risk", (observed - F.col("rule_failure_risk")).alias("excess"))


def counterparty_risk_review(trades: DataFrame, counterparties: DataFrame, cal: DataFrame) -> DataFrame:
    """Per counterparty: failures, trades while new, observed rate against the
    mean rule risk. A hash aggregate, so the hottest counterparty is combined
    map-side before the shuffle."""
    s = scored_trades(trades, counterparties, cal)
    agg = s.groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("trade_count"),
        count_if(F.col("status") == "Failed").alias("failed_count"),
        count_if(F.col("is_new_counterparty")).alias("new_trade_count"),
        F.avg("failure_risk").alias("mean_failure_risk"),
    )
    rate = safe_div(F.col("failed_count").cast("double"), F.col("trade_count"))
    return agg.select("counterparty_id", "trade_count", "failed_count", "new_trade_count",
                      rate.alias("failure_rate"), "mean_failure_risk",
                      (rate - F.col("mean_failure_risk")).alias("excess"))


def sla_flag_audit(trades: DataFrame, minutes: int = SLA_MINUTES) -> DataFrame:
    """Recomputed SLA flag (at most ``minutes``) and disagreement with the stored one."""
    expected = F.col("processing_time") <= F.lit(minutes)
    return trades.select(
        "transaction_id", "processing_time", "sla_met",
        expected.alias("expected_sla_met"),
        (expected != F.col("sla_met")).alias("disagrees"),
    )


def _failed() -> Column:
    return F.col("status") == "Failed"


def expected_revenue_gap(trades: DataFrame, margins: dict[str, int] = MARGIN_BPS) -> DataFrame:
    """Value times the asset-class margin (halved on failure) and the gap to
    booked revenue; an unknown asset class gives NULL."""
    bps = reduce(lambda acc, kv: acc.when(F.col("asset_class") == kv[0], F.lit(float(kv[1]))),
                 margins.items(), F.when(F.lit(False), F.lit(0.0)))
    expected = F.col("trade_value").cast("double") * bps / 10000.0 * F.when(_failed(), 0.5).otherwise(1.0)
    return trades.select(
        "transaction_id", "asset_class", expected.alias("expected_revenue"),
        (F.col("revenue").cast("double") - expected).alias("revenue_gap"),
    )


def expected_cost_gap(trades: DataFrame) -> DataFrame:
    """15 + 0.00008 * value, doubled on failure, at least 5; and the gap."""
    v = F.col("trade_value").cast("double")
    raw = (F.lit(15.0) + F.lit(0.00008) * v) * F.when(_failed(), 2.0).otherwise(1.0)
    expected = F.when(raw.isNotNull(), F.greatest(raw, F.lit(5.0)))
    return trades.select(
        "transaction_id", expected.alias("expected_cost"),
        (F.col("operational_cost").cast("double") - expected).alias("cost_gap"),
    )


def expected_processing_time_gap(trades: DataFrame) -> DataFrame:
    """1.8 * ln(1 + value) + 8, plus 30 on failure, rounded to 0.1 and clipped
    to [1, 240]; and the gap to the booked time."""
    v = F.col("trade_value").cast("double")
    raw = rint_places(F.lit(1.8) * F.log1p(v) + 8.0 + F.when(_failed(), 30.0).otherwise(0.0), 1)
    expected = F.when(raw.isNotNull(), F.least(F.lit(240.0), F.greatest(F.lit(1.0), raw)))
    return trades.select(
        "transaction_id", expected.alias("expected_processing_time"),
        (F.col("processing_time").cast("double") - expected).alias("time_gap"),
    )


def _region_rule(region: Column, per_region: dict, test) -> Column:
    """True when the booking breaks the region's rule; unknown regions break it."""
    ok = reduce(lambda acc, kv: acc.when(region == kv[0], test(kv[1])), per_region.items(),
                F.when(F.lit(False), F.lit(True)))
    return ~F.coalesce(ok.otherwise(F.lit(False)), F.lit(False))


def audit_region_rules(trades: DataFrame, counterparties: DataFrame, employees: DataFrame) -> DataFrame:
    """Bookings outside the region's hours or currencies, or with a counterparty
    or employee from another region. Trades with both dimensions known."""
    cp = counterparties.select("counterparty_id", F.col("region").alias("__cp_region"))
    emp = employees.select("employee_id", F.col("region").alias("__emp_region"))
    j = trades.join(cp, "counterparty_id", "inner").join(emp, "employee_id", "inner")
    hour = F.col("trade_hour")
    bad_hour = _region_rule(F.col("region"), REGION_HOURS, lambda h: (hour >= h[0]) & (hour < h[1]))
    bad_ccy = _region_rule(F.col("region"), REGION_CURRENCIES, lambda cs: F.col("currency").isin(cs))
    cp_diff = F.col("region") != F.col("__cp_region")
    emp_diff = F.col("region") != F.col("__emp_region")
    return j.select(
        "transaction_id",
        bad_hour.alias("bad_hour"),
        bad_ccy.alias("bad_currency"),
        cp_diff.alias("counterparty_region_differs"),
        emp_diff.alias("employee_region_differs"),
        (bad_hour | bad_ccy | F.coalesce(cp_diff, F.lit(False)) | F.coalesce(emp_diff, F.lit(False)))
        .alias("any_violation"),
    )


# Reference SQL (DuckDB) for the rule operators, over first deliveries.
def _d(body: str) -> str:
    return f"WITH d AS ({DEDUPE_TRADES_SQL}) {body}"


_HOLIDAYS = ", ".join(f"'{h}'" for h in HOLIDAY_MONTH_DAYS)

BUILD_CALENDAR_SQL = f"""
WITH b AS (SELECT min(cal_date) AS s, max(cal_date) AS e FROM trade_calendar),
days AS (SELECT CAST(g AS DATE) AS cal_date FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) AS t(g))
SELECT cal_date, dayname(cal_date) AS day_of_week, isodow(cal_date) IN (6, 7) AS is_weekend,
       quarter(cal_date)::SMALLINT AS fiscal_quarter, year(cal_date)::SMALLINT AS fiscal_year,
       strftime(cal_date, '%m-%d') IN ({_HOLIDAYS}) AS is_holiday
FROM days
"""

TRADING_DAYS_SQL = """
SELECT cal_date, is_holiday FROM trade_calendar WHERE NOT is_weekend AND cal_date <= DATE '2026-06-30'
"""

SETTLEMENT_DATE_AUDIT_SQL = _d("""
, r AS (SELECT *, CASE isodow(trade_date) WHEN 6 THEN trade_date + 2 WHEN 7 THEN trade_date + 1
                      ELSE trade_date END AS rolled FROM d)
, e AS (SELECT *, rolled + CAST(2 + 2 * ((isodow(rolled) - 1 + 2) // 5) AS INTEGER) AS expected FROM r)
SELECT transaction_id, trade_date, settlement_date, expected AS expected_settlement_date,
       settlement_date = expected AS matches
FROM e
""")

_NEAR = ("EXISTS (SELECT 1 FROM trade_calendar c WHERE c.is_holiday "
         "AND c.cal_date BETWEEN d.settlement_date - 1 AND d.settlement_date + 1)")

FLAG_NEAR_HOLIDAY_SQL = _d(f"SELECT transaction_id, settlement_date, {_NEAR} AS near_holiday FROM d")

FLAG_NEW_COUNTERPARTY_SQL = _d("""
SELECT d.transaction_id, d.counterparty_id, (d.trade_date - p.onboard_date)::INTEGER AS days_since_onboard,
       (d.trade_date - p.onboard_date) < 90 AS is_new_counterparty
FROM d JOIN counterparties p ON p.counterparty_id = d.counterparty_id
""")

_SCORED = f"""
, s AS (
  SELECT d.transaction_id, d.counterparty_id, d.status, (d.trade_date - p.onboard_date) < 90 AS is_new_counterparty,
         {_NEAR} AS near_holiday, p.risk_rating
  FROM d JOIN counterparties p ON p.counterparty_id = d.counterparty_id
)
, scored AS (
  SELECT *, greatest(0, least(85, 3 + CASE WHEN is_new_counterparty THEN 15 ELSE 0 END
             + CASE WHEN near_holiday THEN 10 ELSE 0 END
             + CASE risk_rating WHEN 'High' THEN 8 WHEN 'Medium' THEN 3 ELSE 0 END)) / 100.0 AS failure_risk
  FROM s
)
"""

SCORE_FAILURE_RISK_SQL = _d(_SCORED + """
SELECT transaction_id, is_new_counterparty, near_holiday, risk_rating, failure_risk::DOUBLE AS failure_risk
FROM scored
""")

CALIBRATE_FAILURE_RISK_SQL = _d(_SCORED + """
SELECT is_new_counterparty, near_holiday, risk_rating, count(*)::BIGINT AS trade_count,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_count,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS observed_failure_rate,
       max(failure_risk)::DOUBLE AS rule_failure_risk,
       count(*) FILTER (WHERE status = 'Failed') / count(*) - max(failure_risk)::DOUBLE AS excess
FROM scored GROUP BY is_new_counterparty, near_holiday, risk_rating
""")

COUNTERPARTY_RISK_REVIEW_SQL = _d(_SCORED + """
SELECT counterparty_id, count(*)::BIGINT AS trade_count,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_count,
       count(*) FILTER (WHERE is_new_counterparty)::BIGINT AS new_trade_count,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate,
       avg(failure_risk::DOUBLE) AS mean_failure_risk,
       count(*) FILTER (WHERE status = 'Failed') / count(*) - avg(failure_risk::DOUBLE) AS excess
FROM scored GROUP BY counterparty_id
""")

SLA_FLAG_AUDIT_SQL = _d("""
SELECT transaction_id, processing_time, sla_met, processing_time <= 30 AS expected_sla_met,
       (processing_time <= 30) <> sla_met AS disagrees
FROM d
""")

_BPS = " ".join(f"WHEN '{k}' THEN {float(v)}" for k, v in MARGIN_BPS.items())

EXPECTED_REVENUE_GAP_SQL = _d(f"""
, e AS (SELECT *, trade_value::DOUBLE * (CASE asset_class {_BPS} END) / 10000.0
                  * CASE WHEN status = 'Failed' THEN 0.5 ELSE 1.0 END AS expected_revenue FROM d)
SELECT transaction_id, asset_class, expected_revenue, revenue::DOUBLE - expected_revenue AS revenue_gap FROM e
""")

EXPECTED_COST_GAP_SQL = _d("""
, e AS (SELECT *, CASE WHEN trade_value IS NOT NULL THEN greatest((15.0 + 0.00008 * trade_value::DOUBLE)
                           * CASE WHEN status = 'Failed' THEN 2.0 ELSE 1.0 END, 5.0) END AS expected_cost FROM d)
SELECT transaction_id, expected_cost, operational_cost::DOUBLE - expected_cost AS cost_gap FROM e
""")

EXPECTED_PROCESSING_TIME_GAP_SQL = _d("""
, e AS (SELECT *, CASE WHEN trade_value IS NOT NULL THEN least(240.0, greatest(1.0,
                  round_even((1.8 * ln(1 + trade_value::DOUBLE) + 8.0
                  + CASE WHEN status = 'Failed' THEN 30.0 ELSE 0.0 END) * 10, 0) / 10)) END AS expected FROM d)
SELECT transaction_id, expected AS expected_processing_time,
       processing_time::DOUBLE - expected AS time_gap FROM e
""")


def _rule_case(per_region: dict, test) -> str:
    whens = " ".join(f"WHEN '{r}' THEN {test(v)}" for r, v in per_region.items())
    return f"NOT coalesce(CASE d.region {whens} ELSE false END, false)"


_BAD_HOUR = _rule_case(REGION_HOURS, lambda h: f"(d.trade_hour >= {h[0]} AND d.trade_hour < {h[1]})")
_BAD_CCY = _rule_case(REGION_CURRENCIES, lambda cs: "d.currency IN (" + ", ".join(f"'{c}'" for c in cs) + ")")

AUDIT_REGION_RULES_SQL = _d(f"""
SELECT d.transaction_id, {_BAD_HOUR} AS bad_hour, {_BAD_CCY} AS bad_currency,
       d.region <> p.region AS counterparty_region_differs, d.region <> e.region AS employee_region_differs,
       ({_BAD_HOUR}) OR ({_BAD_CCY}) OR coalesce(d.region <> p.region, false)
         OR coalesce(d.region <> e.region, false) AS any_violation
FROM d JOIN counterparties p ON p.counterparty_id = d.counterparty_id
       JOIN employees e ON e.employee_id = d.employee_id
""")

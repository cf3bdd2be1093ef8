"""The star-schema joins: trades to calendar, counterparty, employee and dates.

Dimension attributes whose names clash with the fact's (``region``, ``name``)
are renamed with the dimension's prefix, so the trade's own region stays
``region``. Calendar-like tables of fixed size are broadcast after a size
check; the growing dimensions are left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast
from settlekit.functions.numeric import count_if, scaled_half_away, sql_half_away
from settlekit.operators.clean import DEDUPE_TRADES_SQL, on_calendar

EXTRACT_COLUMNS = [
    "transaction_id", "trade_date", "settlement_date", "asset_class", "counterparty_id", "region",
    "currency", "trade_value", "revenue", "operational_cost", "processing_time", "status",
    "failure_reason", "sla_met", "employee_id", "fiscal_quarter", "fiscal_year",
]


def extract_trades(trades: DataFrame, cal: DataFrame) -> DataFrame:
    """Fact columns (all but trade_hour) plus fiscal quarter and year of the trade date."""
    cols = [c for c in EXTRACT_COLUMNS if c in trades.columns or c.startswith("fiscal")]
    keep = cols + (["loaded_at"] if "loaded_at" in trades.columns else [])
    return on_calendar(trades, cal).select(*keep)


def with_counterparty(df: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Attach counterparty name, region, type, risk rating and onboarding date
    (inner join: trades of unknown counterparties drop out)."""
    dim = counterparties.select(
        "counterparty_id",
        F.col("name").alias("counterparty_name"),
        F.col("region").alias("counterparty_region"),
        F.col("type").alias("counterparty_type"),
        "risk_rating",
        "onboard_date",
    )
    return df.join(dim, "counterparty_id", "inner")


def with_employee(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach employee name, region, department and hire date (inner join)."""
    dim = employees.select(
        "employee_id",
        F.col("name").alias("employee_name"),
        F.col("region").alias("employee_region"),
        "department",
        "hire_date",
    )
    return df.join(dim, "employee_id", "inner")


def with_date_hierarchy(df: DataFrame, cal: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Year, quarter, month and day of ``date_col`` from the calendar, for drill-downs."""
    dates = sized_broadcast(cal.select(
        F.col("cal_date").alias("__d"), "fiscal_year", "fiscal_quarter", "day_of_week", "is_holiday",
    ))
    return (
        df.join(dates, F.col(date_col) == F.col("__d"), "inner").drop("__d")
        .withColumn("month", F.month(date_col))
        .withColumn("day", F.dayofmonth(date_col))
    )


def service_matrix(trades: DataFrame, cal: DataFrame, counterparties: DataFrame, employees: DataFrame) -> DataFrame:
    """Which department serves which counterparty region, by month of the trade date.

    Per fiscal year, fiscal quarter, month, counterparty region and department: trades,
    those handled from another region than the counterparty's, failed ones and their share.
    Trades are reduced to days first, and only the days meet the date hierarchy.
    """
    facts = with_employee(with_counterparty(extract_trades(trades, cal), counterparties), employees)
    counts = ["trades", "cross_region_trades", "failed_trades"]
    daily = facts.groupBy("trade_date", "counterparty_region", "department").agg(
        F.count("*").alias(counts[0]),
        count_if(F.col("employee_region") != F.col("counterparty_region")).alias(counts[1]),
        count_if(F.col("status") == "Failed").alias(counts[2]))
    return with_date_hierarchy(daily, cal).groupBy(
        "fiscal_year", "fiscal_quarter", "month", "counterparty_region", "department").agg(
        *[F.sum(c).alias(c) for c in counts]).withColumn(
        "failed_pct", scaled_half_away(F.col("failed_trades") * 100, F.col("trades"), 2))


SERVICE_MATRIX_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL})
SELECT k.fiscal_year, k.fiscal_quarter, month(d.trade_date)::INT AS month, c.region AS counterparty_region, e.department,
       count(*)::BIGINT AS trades, count(*) FILTER (WHERE e.region <> c.region)::BIGINT AS cross_region_trades,
       count(*) FILTER (WHERE d.status = 'Failed')::BIGINT AS failed_trades,
       ({sql_half_away("10000 * count(*) FILTER (WHERE d.status = 'Failed')", "count(*)")}::DOUBLE / 100)::DECIMAL(38,2) AS failed_pct
FROM d JOIN trade_calendar k ON k.cal_date = d.trade_date
JOIN counterparties c ON c.counterparty_id = d.counterparty_id
JOIN employees e ON e.employee_id = d.employee_id
GROUP BY ALL
"""

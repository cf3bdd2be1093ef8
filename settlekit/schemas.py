"""Declared schemas, column limits and business constants.

Every table is read with a declared schema, never inferred. The constants are the
defaults of the operators that use them; callers can pass their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("trade_hour", T.ShortType()),
        T.StructField("settlement_date", T.DateType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("counterparty_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("trade_value", T.DecimalType(18, 2)),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("operational_cost", T.DecimalType(18, 2)),
        T.StructField("processing_time", T.DecimalType(6, 1)),
        T.StructField("status", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("sla_met", T.BooleanType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The 16 columns of a landed trade file, in file order (no loaded_at).
TRADE_FILE_COLUMNS = [f.name for f in TRADES.fields if f.name != "loaded_at"]

COUNTERPARTIES = T.StructType(
    [
        T.StructField("counterparty_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("risk_rating", T.StringType()),
        T.StructField("onboard_date", T.DateType()),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("hire_date", T.DateType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("cal_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("fiscal_quarter", T.ShortType()),
        T.StructField("fiscal_year", T.ShortType()),
        T.StructField("is_holiday", T.BooleanType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("fx_rate", T.DoubleType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "trades": TRADES,
    "counterparties": COUNTERPARTIES,
    "employees": EMPLOYEES,
    "trade_calendar": CALENDAR,
    "fx_rates": FX_RATES,
    "trade_feed_lines": FEED_LINES,
    "trade_landing_lines": FEED_LINES,
}

# Primary key of each warehouse table.
PRIMARY_KEYS = {
    "trades": "transaction_id",
    "counterparties": "counterparty_id",
    "employees": "employee_id",
    "trade_calendar": "cal_date",
}

# Declared VARCHAR lengths of the warehouse columns, in characters.
TEXT_LIMITS = {
    "trades": {
        "transaction_id": 15,
        "asset_class": 20,
        "counterparty_id": 10,
        "region": 10,
        "currency": 5,
        "status": 10,
        "failure_reason": 50,
        "employee_id": 10,
    },
    "counterparties": {
        "counterparty_id": 10,
        "name": 150,
        "region": 10,
        "type": 30,
        "risk_rating": 10,
    },
    "employees": {
        "employee_id": 10,
        "name": 100,
        "region": 10,
        "department": 50,
    },
    "trade_calendar": {"day_of_week": 10},
}

# Columns that may hold NULL; every other warehouse column is required.
NULLABLE = {"trades": {"failure_reason", "loaded_at"}}

# The four numeric trade columns that cleaning fills with their median.
NUMERIC_COLUMNS = ["trade_value", "revenue", "operational_cost", "processing_time"]

# Holidays: month-days that are holidays every year, never moved off weekends.
HOLIDAY_MONTH_DAYS = [
    "01-01", "01-15", "02-19", "05-27", "06-19", "07-04",
    "09-02", "11-11", "11-27", "12-25", "12-26",
]

# Revenue margin in basis points of trade value, by asset class.
MARGIN_BPS = {
    "Equity": 8,
    "Fixed Income": 5,
    "FX": 3,
    "Derivatives": 12,
    "Commodities": 9,
}

# Booking rules by region: UTC trading hours [start, end) and allowed currencies.
REGION_HOURS = {"APAC": (0, 8), "EMEA": (7, 16), "NA": (13, 21)}
REGION_CURRENCIES = {
    "APAC": ["JPY", "AUD", "SGD", "HKD"],
    "EMEA": ["EUR", "GBP", "CHF"],
    "NA": ["USD", "CAD"],
}

# Processing-time SLA in minutes (met when at most this).
SLA_MINUTES = 30

# Failure-risk rule weights, in hundredths of probability.
RISK_BASE = 3
RISK_NEW_COUNTERPARTY = 15
RISK_NEAR_HOLIDAY = 10
RISK_RATING_WEIGHT = {"High": 8, "Medium": 3}
RISK_CAP = 85

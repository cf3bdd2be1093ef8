"""Constraint checks over the warehouse tables.

Spark enforces no keys, NOT NULL or CHECK constraints on files, so each
constraint is an operator returning its violations. Each check has a ``strict``
companion that raises when violations exist; it runs one bounded action.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import sized_broadcast
from settlekit.functions.numeric import count_if
from settlekit.operators.clean import DEDUPE_TRADES_SQL
from settlekit.schemas import NULLABLE, PRIMARY_KEYS, TABLE_SCHEMAS, TEXT_LIMITS

WAREHOUSE_TABLES = ["trades", "counterparties", "employees", "trade_calendar"]


class ConstraintViolation(ValueError):
    """Raised by a strict check when its constraint is broken."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(one_row: DataFrame, table: str, names: list[str], value: str,
                    extra: dict[str, str] | None = None) -> DataFrame:
    """Turn a one-row aggregate with one column per check into one row per check."""
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    out = one_row.selectExpr(f"stack({len(names)}, {stack}) as (column_name, {value})")
    out = out.withColumn("table_name", F.lit(table))
    for k, v in (extra or {}).items():
        out = out.withColumn(k, F.lit(v))
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every required column: table_name, column_name, null_count."""
    frames = []
    for t in WAREHOUSE_TABLES:
        cols = [f.name for f in TABLE_SCHEMAS[t].fields if f.name not in NULLABLE.get(t, set())]
        counts = tables[t].agg(*[count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_unpivot_counts(counts, t, cols, "null_count"))
    return _union(frames).select("table_name", "column_name", F.col("null_count").cast("long"))


def _key_text(table: str, df: DataFrame) -> F.Column:
    key = PRIMARY_KEYS[table]
    if dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[key] == "date":
        return F.date_format(key, "yyyy-MM-dd")
    return F.col(key).cast("string")


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring in two or more rows: table_name, key_value, row_count."""
    frames = []
    for t in WAREHOUSE_TABLES:
        df = tables[t]
        dup = (
            df.select(_key_text(t, df).alias("key_value"))
            .where(F.col("key_value").isNotNull())
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        frames.append(dup.select(F.lit(t).alias("table_name"), "key_value", "row_count"))
    return _union(frames)


def check_foreign_keys(trades: DataFrame, cal: DataFrame, counterparties: DataFrame,
                       employees: DataFrame) -> DataFrame:
    """One row per trade row and broken reference: fk_name, transaction_id, bad_value.

    One pass over the trades looks up all four references; a NULL one counts as broken, and
    a repeated dimension key matches the same rows. The calendar has a fixed size and is
    broadcast; the growing dimensions are left to the planner, and adaptive execution splits
    the partition of a hot counterparty.
    """
    day = cal.select("cal_date")
    refs = {"trade_date": day, "settlement_date": day, "counterparty_id": counterparties.select("counterparty_id"),
            "employee_id": employees.select("employee_id")}
    rows = trades.select("transaction_id", *refs)
    for name, known in refs.items():
        keys = known.toDF("__key").distinct().withColumn(f"__known_{name}", F.lit(True))
        rows = rows.join(sized_broadcast(keys) if known is day else keys, rows[name] == F.col("__key"), "left").drop("__key")
    # String casts write dates as yyyy-MM-dd.
    broken = F.array(*(F.when(F.col(f"__known_{name}").isNull(), F.struct(
        F.lit(name).alias("fk_name"), F.col(name).cast("string").alias("bad_value"))) for name in refs))
    return rows.select("transaction_id", F.explode(F.array_compact(broken)).alias("b")).select("b.fk_name", "transaction_id", "b.bad_value")


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, column_name, rule): hour range and text length."""
    frames = []
    for t in WAREHOUSE_TABLES:
        limits = TEXT_LIMITS[t]
        aggs = [count_if(F.length(c) > n).alias(c) for c, n in limits.items()]
        names = list(limits)
        rules = {c: "length" for c in names}
        if t == "trades":
            aggs.append(count_if(~F.col("trade_hour").between(0, 23)).alias("trade_hour"))
            names = ["trade_hour"] + names
            rules["trade_hour"] = "range"
        one = tables[t].agg(*aggs)
        stack = ", ".join(f"'{n}', '{rules[n]}', `{n}`" for n in names)
        frames.append(
            one.selectExpr(f"stack({len(names)}, {stack}) as (column_name, rule, violations)")
            .withColumn("table_name", F.lit(t))
        )
    return _union(frames).select("table_name", "column_name", "rule",
                                 F.col("violations").cast("long"))


def late_arrival_report(trades: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per (trade month, region): first deliveries, how many landed more than
    ``late_after_days`` UTC days after their trade date, their share, and the
    longest lag. Late rows revise published daily KPIs of past days.

    Days are counted on the UTC calendar from epoch seconds, so the result does
    not depend on the session time zone.
    """
    loaded_day = F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")
    trade_day = F.datediff("trade_date", F.lit("1970-01-01").cast("date"))
    lag = loaded_day - trade_day
    agg = trades.withColumn("__lag", lag).groupBy(
        F.date_format("trade_date", "yyyy-MM").alias("year_month"), "region"
    ).agg(
        F.count(F.lit(1)).alias("trade_count"),
        count_if(F.col("__lag") > late_after_days).alias("late_count"),
        F.max("__lag").alias("max_lag_days"),
    )
    return agg.select("year_month", "region", "trade_count", "late_count",
                      (F.col("late_count") / F.col("trade_count")).alias("late_share"), "max_lag_days")


def strict(check: DataFrame, what: str, count_col: str | None = None) -> DataFrame:
    """Raise ConstraintViolation when ``check`` reports a violation, else return it.

    With ``count_col`` a violation is a row whose count is above zero; without
    it, any row is one.
    """
    bad = check.where(F.col(count_col) > 0) if count_col else check
    sample = bad.limit(10).collect()
    if sample:
        raise ConstraintViolation(f"{what} failed: {[r.asDict() for r in sample]}")
    return check


# Reference SQL (DuckDB) for the checks.
def _not_null_sql() -> str:
    parts = []
    for t in WAREHOUSE_TABLES:
        for f in TABLE_SCHEMAS[t].fields:
            if f.name in NULLABLE.get(t, set()):
                continue
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


def _primary_key_sql() -> str:
    parts = []
    for t in WAREHOUSE_TABLES:
        k = PRIMARY_KEYS[t]
        text = f"strftime({k}, '%Y-%m-%d')" if k == "cal_date" else k
        parts.append(
            f"SELECT '{t}' AS table_name, {text} AS key_value, count(*)::BIGINT AS row_count FROM {t} "
            f"WHERE {k} IS NOT NULL GROUP BY {text} HAVING count(*) > 1"
        )
    return "\nUNION ALL ".join(parts)


def _domains_sql() -> str:
    parts = ["SELECT 'trades' AS table_name, 'trade_hour' AS column_name, 'range' AS rule, "
             "count(*) FILTER (WHERE trade_hour NOT BETWEEN 0 AND 23)::BIGINT AS violations FROM trades"]
    for t in WAREHOUSE_TABLES:
        for c, n in TEXT_LIMITS[t].items():
            parts.append(f"SELECT '{t}', '{c}', 'length', count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {t}")
    return "\nUNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'trade_date' AS fk_name, transaction_id, strftime(trade_date, '%Y-%m-%d') AS bad_value FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM trade_calendar c WHERE c.cal_date = t.trade_date)
UNION ALL
SELECT 'settlement_date', transaction_id, strftime(settlement_date, '%Y-%m-%d') FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM trade_calendar c WHERE c.cal_date = t.settlement_date)
UNION ALL
SELECT 'counterparty_id', transaction_id, counterparty_id FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM counterparties p WHERE p.counterparty_id = t.counterparty_id)
UNION ALL
SELECT 'employee_id', transaction_id, employee_id FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = t.employee_id)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL}),
l AS (SELECT *, (floor(epoch(loaded_at) / 86400) - (trade_date - DATE '1970-01-01'))::INTEGER AS lag FROM d)
SELECT strftime(trade_date, '%Y-%m') AS year_month, region, count(*)::BIGINT AS trade_count,
       count(*) FILTER (WHERE lag > 1)::BIGINT AS late_count,
       count(*) FILTER (WHERE lag > 1) / count(*) AS late_share, max(lag) AS max_lag_days
FROM l GROUP BY 1, 2
"""

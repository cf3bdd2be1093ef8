"""Parallel range reads from a relational database.

The table is split on one column into ``n`` ranges between ``lower`` and
``upper``; each range is one partition and one query. The first range also
takes values below ``lower`` and NULLs, the last takes values from the last
bound up, so every row is read exactly once whatever the bounds, and the
result does not depend on ``n``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def range_bounds(lower, upper, n: int) -> list:
    """``n - 1`` increasing interior bounds splitting [lower, upper] evenly."""
    if n < 1:
        raise ValueError("n must be at least 1")
    if isinstance(lower, dt.date) and not isinstance(lower, dt.datetime):
        span = (upper - lower).days
        return [lower + dt.timedelta(days=(span * i) // n) for i in range(1, n)]
    span = upper - lower
    return [lower + span * i / n for i in range(1, n)]


def range_predicates(column: str, lower, upper, n: int) -> list[str]:
    """WHERE clauses that together select every row exactly once."""
    bounds = sorted(set(range_bounds(lower, upper, n)))
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {_literal(bounds[0])} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {_literal(lo)} AND {column} < {_literal(hi)}")
    preds.append(f"{column} >= {_literal(bounds[-1])}")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower, upper, n: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``n`` parallel ranges of ``column``.

    The connection (URL, driver, credentials in ``properties``) comes from the
    caller. ``table`` may be a table name or a parenthesised subquery.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, n),
                           properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "overwrite") -> None:
    """Replace (or append to) a database table with ``df`` over JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})

"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, rel=1e-9, abs_=1e-9, label=""):
    """Same multiset of rows; floats (and decimals) compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width {len(ra)} vs {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            name = columns[j] if columns else j
            assert _close(x, y, rel, abs_), f"{label}: row {i} column {name}: {x!r} != {y!r}\n{ra}\n{re_}"


def assert_matches_sql(df, con, sql: str, label: str = "", rel=1e-9, abs_=1e-9):
    """``df`` has the same columns (by name, in order) and rows as DuckDB's ``sql``."""
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == names, f"{label}: columns {df.columns} != {names}"
    assert_same_rows(df.collect(), exp_rows, names, rel, abs_, label)

"""Monthly KPI forecasts by exponential smoothing: of yearly growth for volumes, and additive
Holt-Winters for rates and short series.

Monthly series are built with Spark aggregates from the daily KPI table; each
(series key, metric) pair is then fitted in its own pandas task with
``applyInPandas``. A series has one point per month, so a task holds at most
the months of the span whatever the trade volume. Smoothing weights are chosen
per series by least squares over a small grid; intervals come from the spread
of one-step-ahead errors, widened with the horizon.
"""

from __future__ import annotations

import itertools
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.numeric import safe_div, sum_money

OUTPUT_SCHEMA = (
    "metric string, year_month string, value double, lower double, upper double, is_forecast boolean"
)
METRIC_BOUNDS = {"revenue": (0.0, None), "trade_count": (0.0, None), "failure_rate": (0.0, 1.0)}
# The per-series fit runs in Python workers; ship this module's code with the
# task so executors need no copy of the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
BETAS = (0.05, 0.1, 0.2, 0.4)
GAMMAS = (0.1, 0.3, 0.5)
GROWTH_WEIGHT = 0.3


def _holt_winters(y: np.ndarray, season: int, a: float, b: float, g: float):
    """One pass of additive Holt-Winters; returns (one-step errors, final state)."""
    seasonal = len(y) >= 2 * season
    if seasonal:
        level = y[:season].mean()
        trend = (y[season:2 * season].mean() - y[:season].mean()) / season
        s = list(y[:season] - level)
    else:
        level = y[0]
        trend = y[1] - y[0] if len(y) > 1 else 0.0
        s = [0.0] * season
    errors = []
    for t in range(1, len(y)) if not seasonal else range(len(y)):
        st = s[t % season]
        pred = level + trend + st
        errors.append(y[t] - pred)
        new_level = a * (y[t] - st) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        if seasonal:
            s[t % season] = g * (y[t] - new_level) + (1 - g) * st
        level = new_level
    return np.asarray(errors), (level, trend, s, len(y))


def fit_forecast(y: np.ndarray, horizon: int, season: int, level: float):
    """Best-fit forecasts and interval half-widths for ``horizon`` steps."""
    best = None
    grid = itertools.product(ALPHAS, BETAS, GAMMAS if len(y) >= 2 * season else (0.0,))
    for a, b, g in grid:
        err, state = _holt_winters(y, season, a, b, g)
        sse = float(np.sum(err[season:] ** 2)) if len(err) > season else float(np.sum(err ** 2))
        if best is None or sse < best[0]:
            best = (sse, err, state, a, b)
    _, err, (lvl, trend, s, n), a, b = best
    sigma = float(np.std(err, ddof=1)) if len(err) > 1 else 0.0
    z = NormalDist().inv_cdf(0.5 + level / 2)
    out = []
    for h in range(1, horizon + 1):
        point = lvl + h * trend + s[(n + h - 1) % season]
        width = z * sigma * np.sqrt(1 + (h - 1) * a * a * (1 + h * b) ** 2)
        out.append((point, width))
    return out


def grow_forecast(y: np.ndarray, horizon: int, season: int, level: float):
    """Forecasts and interval half-widths for a volume: last year's months times the growth
    over a year, which is smoothed exponentially over the months seen so far."""
    rates = y[season:] / np.maximum(y[:-season], 1e-9)
    growth, misses = 1.0, []
    for i, rate in enumerate(rates):
        if i:
            misses.append(rate / max(growth, 1e-9) - 1)
        growth = rate if not i else GROWTH_WEIGHT * rate + (1 - GROWTH_WEIGHT) * growth
    if len(misses) < 3:  # too few to tell: how much months differ from their neighbours
        misses = np.diff(y) / np.maximum(y[:-1], 1e-9)
    spread = NormalDist().inv_cdf(0.5 + level / 2) * float(np.sqrt(np.mean(np.square(misses))))
    points = list(y)
    for _ in range(horizon):
        points.append(points[-season] * growth)
    return [(p, abs(p) * spread) for p in points[len(y):]]


def _forecasts(metric: str, y: np.ndarray, horizon: int, season: int, level: float):
    """Volumes grow from year to year; a rate, and a volume without a full year, is smoothed as it is."""
    grows = metric != "failure_rate" and len(y) >= season and (y > 0).all()
    return (grow_forecast if grows else fit_forecast)(y, horizon, season, level)


def _month_range(first: str, last: str) -> list[str]:
    return [p.strftime("%Y-%m") for p in pd.period_range(first, last, freq="M")]


def _forecast_group(horizon: int, season: int, level: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year_month")
        metric = pdf["metric"].iloc[0]
        # A trailing month whose last trade day is before its last weekday is partial.
        last = pdf.iloc[-1]
        month_end = pd.Period(last["year_month"], "M").end_time.normalize()
        last_weekday = month_end - pd.Timedelta(days=max(0, month_end.weekday() - 4))
        partial = len(pdf) > 1 and pd.Timestamp(last["last_day"]) < last_weekday
        months = _month_range(pdf["year_month"].iloc[0], pdf["year_month"].iloc[-1])
        series = pdf.set_index("year_month")["value"].reindex(months)
        series = series.ffill() if metric == "failure_rate" else series.fillna(0.0)
        y = series.to_numpy(dtype=float)
        lo_b, hi_b = METRIC_BOUNDS.get(metric, (None, None))
        rows = [(metric, m, float(v), None, None, False) for m, v in zip(months, y)]
        if partial:  # an actual like the others, but no basis for the fit
            months, y = months[:-1], y[:-1]
        if len(y) >= 2:
            future = pd.period_range(months[-1], periods=horizon + 1, freq="M")[1:]
            for p, (point, width) in zip(future, _forecasts(metric, y, horizon, season, level)):
                vals = np.clip([point, point - width, point + width], lo_b, hi_b)
                rows.append((metric, p.strftime("%Y-%m"), float(vals[0]), float(vals[1]),
                             float(vals[2]), True))
        return pd.DataFrame(rows, columns=["metric", "year_month", "value", "lower", "upper",
                                           "is_forecast"])

    return run


def monthly_series(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Long-format monthly revenue, trade count and failure rate per ``by``."""
    by = by or []
    n = F.sum("transaction_count")
    m = daily.groupBy(*by, F.date_format("trade_date", "yyyy-MM").alias("year_month")).agg(
        sum_money("total_revenue_usd").alias("revenue"),
        n.cast("double").alias("trade_count"),
        safe_div(F.sum(F.col("transaction_count") * F.col("failure_rate_pct")) / 100.0,
                 n.cast("double")).alias("failure_rate"),
        F.max("trade_date").alias("last_day"),
    )
    return m.selectExpr(
        *by, "year_month", "last_day",
        "stack(3, 'revenue', revenue, 'trade_count', trade_count, 'failure_rate', failure_rate) "
        "as (metric, value)",
    )


def forecast_kpis(daily: DataFrame, by: list[str] | None = None, horizon: int = 6,
                  season: int = 12, level: float = 0.95) -> DataFrame:
    """Actuals and ``horizon`` months of forecasts per metric (and ``by`` key),
    flagged with ``is_forecast``; forecasts carry a ``level`` interval."""
    by = by or []
    series = monthly_series(daily, by)
    fn = _forecast_group(horizon, season, level)
    if by:
        key_schema = ", ".join(f"{c} string" for c in by)

        def keyed(pdf: pd.DataFrame) -> pd.DataFrame:
            out = fn(pdf)
            for c in by:
                out.insert(0, c, pdf[c].iloc[0])
            return out

        series = series.select(*[F.col(c).cast("string") for c in by], "metric", "year_month",
                               "value", "last_day")
        return series.groupBy(*by, "metric").applyInPandas(keyed, f"{key_schema}, {OUTPUT_SCHEMA}")
    return series.groupBy("metric").applyInPandas(fn, OUTPUT_SCHEMA)


BACKTEST_SCHEMA = ("metric string, origin_month string, target_month string, horizon int, actual double, naive_forecast double, "
                   "forecast double, lower double, upper double")
BACKTEST_NAMES = {"trade_count": "transactions"}


def _backtest_group(horizon: int, first: int, season: int, level: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        metric = pdf["metric"].iloc[0]
        known = pdf.set_index("year_month")["value"]
        months = _month_range(known.index.min(), known.index.max())
        series = known.reindex(months)
        y = (series.ffill() if metric == "failure_rate" else series.fillna(0.0)).to_numpy(dtype=float)
        rows = []
        for origin in range(first - 1, len(y)):
            if months[origin] not in known.index:
                continue
            for h, (point, width) in enumerate(_forecasts(metric, y[: origin + 1], horizon, season, level), 1):
                target = origin + h
                if target < len(y) and months[target] in known.index:
                    point, low, high = np.clip([point, point - width, point + width], *METRIC_BOUNDS[metric])
                    year_before = known.get(months[target - season]) if target >= season else None
                    rows.append((BACKTEST_NAMES.get(metric, metric), months[origin], months[target], h, y[target], year_before, point, low, high))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])

    return run


def backtest_kpi_forecasts(daily: DataFrame, horizon: int = 6, first: int = 12, season: int = 12, level: float = 0.95) -> DataFrame:
    """Forecasts of past months beside what happened, to show how far they can be trusted.

    Every month with trades from the ``first`` calendar month on is an origin: the model is
    fitted on the months up to it and forecasts those of the next ``horizon`` that have
    trades. ``naive_forecast`` is the value a year before the target, if there was one.
    """
    return monthly_series(daily).groupBy("metric").applyInPandas(_backtest_group(horizon, first, season, level), BACKTEST_SCHEMA)

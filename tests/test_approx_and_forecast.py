"""Approximate aggregates within their error bounds, and forecasts that
recover a known trend and season. Exact answers are computed here by brute
force; the monthly series in the forecast test is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlekit.plans import analytics as AN
from settlekit.plans import kpis as KP
from settlekit.operators import forecast as FC


def _rank_bounds(sorted_vals, q, tol):
    n = len(sorted_vals)
    lo = sorted_vals[max(0, math.ceil((q - tol) * n) - 1)]
    hi = sorted_vals[min(n - 1, math.ceil((q + tol) * n) - 1)]
    return lo, hi


def test_approx_active_counterparties_within_five_percent(spark, sf001):
    approx = {(r["region"], r["year_month"]): r["approx_active_counterparties"]
              for r in AN.approx_active_counterparties(spark, sf001).collect()}
    clean = KP.clean_trades(spark, sf001)
    exact = {(r["region"], r["year_month"]): r["n"]
             for r in clean.groupBy("region", "year_month").agg(F.countDistinct("counterparty_id").alias("n"))
             .collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_approx_quantiles_within_one_percent_rank(spark, sf001):
    got = {r["region"]: r for r in AN.approx_processing_time_quantiles(spark, sf001).collect()}
    deduped = KP.dedupe_trades(spark, sf001).where("processing_time IS NOT NULL")
    by_region = {}
    for r in deduped.select("region", "processing_time").collect():
        by_region.setdefault(r["region"], []).append(float(r["processing_time"]))
    assert set(got) == set(by_region)
    for region, vals in by_region.items():
        vals.sort()
        assert got[region]["trade_count"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = _rank_bounds(vals, q, 0.01)
            assert lo <= got[region][name] <= hi, (region, name)


def test_approx_medians_between_exact_quantiles(spark, sf001):
    got = {r["column_name"]: r for r in AN.approx_impute_medians(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in KP.impute_medians(spark, sf001).collect()}
    deduped = KP.dedupe_trades(spark, sf001)
    for c in ("trade_value", "revenue", "operational_cost", "processing_time"):
        vals = sorted(float(r[0]) for r in deduped.select(c).where(f"{c} IS NOT NULL").collect())
        lo, hi = _rank_bounds(vals, 0.5, 0.005)
        assert got[c]["null_count"] == exact[c]["null_count"]
        assert lo <= got[c]["approx_median"] <= hi, c


def test_forecast_recovers_trend_and_season(spark):
    months = 36
    t = np.arange(months + 6)
    truth = 1000 + 10 * t + 100 * np.sin(2 * np.pi * t / 12)
    rows = []
    for i in range(months):
        y, m = divmod(i, 12)
        end = (dt.date(2023 + y, m + 1, 28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        day = end - dt.timedelta(days=max(0, end.weekday() - 4))  # last weekday of the month
        rows.append((day, "NA", 100, float(truth[i]), 5.0))
    daily = spark.createDataFrame(rows, "trade_date date, region string, transaction_count bigint, "
                                        "total_revenue_usd double, failure_rate_pct double")
    out = FC.forecast_kpis(daily, horizon=6).where("metric = 'revenue'").orderBy("year_month").collect()
    actual = [r for r in out if not r["is_forecast"]]
    fc = [r for r in out if r["is_forecast"]]
    assert len(actual) == months and len(fc) == 6
    assert fc[0]["year_month"] == "2026-01"
    for h, r in enumerate(fc):
        assert r["value"] == pytest.approx(truth[months + h], rel=0.03)
        assert r["lower"] <= r["value"] <= r["upper"]
    rate = [r for r in FC.forecast_kpis(daily, horizon=3).where("metric = 'failure_rate'").collect()
            if r["is_forecast"]]
    assert all(0.0 <= r["value"] <= 1.0 for r in rate)

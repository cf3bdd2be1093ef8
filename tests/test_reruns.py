"""Jobs run again: new data is seen, interrupted runs recover, nothing stays cached."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from settlekit.operators import clean, forecast, kpi, measures
from settlekit.operators.approx import approx_active_counterparties
from settlekit.plans import analytics, catalog, kpis, merge, refresh
from settlekit.sources import sinks
from settlekit.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import TABLES


def test_a_replaced_table_is_seen_by_the_next_call(spark, sf0001, sf001, work_dir):
    folder = f"{work_dir}/data"
    os.mkdir(folder)
    for table in TABLES:  # contents only: the tables may be read-only
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{folder}/{table}.parquet")
    jobs = (kpis.daily_kpi, analytics.counterparty_ranking)
    before = [job(spark, folder).count() for job in jobs]
    for table in ("trades", "counterparties"):
        shutil.copyfile(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    after = [job(spark, folder).count() for job in jobs]
    assert after == [job(spark, sf001).count() for job in jobs] != before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_no_registered_name_can_be_written(spark, sf0001, work_dir):
    folder = f"{work_dir}/tables"
    for table in ("trades", "counterparties", "employees", "trade_calendar", "fx_rates"):
        read_table(spark, sf0001, table).write.parquet(f"{folder}/{table}.parquet")
    names = [r["name"] for r in catalog.register_analytics_views(spark, folder).collect()]
    assert len(names) == 15
    for name in names:
        with pytest.raises(Exception, match="(?i)insert|view|write"):
            spark.sql(f"INSERT INTO {name} SELECT * FROM {name}")


def test_an_interrupted_merge_is_completed_by_the_next(spark, sf0001, work_dir, monkeypatch):
    trades, cal, rates = (read_table(spark, sf0001, t) for t in ("trades", "trade_calendar", "fx_rates"))
    first, second = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (3, 9))
    early = trades.where(F.col("loaded_at") <= F.lit(second))
    refresh.incremental_kpi_merge_to(spark, early, cal, rates, work_dir, first)
    with monkeypatch.context() as stop:
        stop.setattr(merge, "upsert_touched_groups", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.incremental_kpi_merge_to(spark, trades, cal, rates, work_dir, first)
    refresh.incremental_kpi_merge_to(spark, trades, cal, rates, work_dir, first)
    assert_same_rows(sinks.read_published(spark, work_dir, "daily_kpi").collect(),
                     kpis.daily_kpi(spark, sf0001).collect(), label="recovered")


def test_a_failing_digest_leaves_an_empty_result(spark, sf0001, work_dir, monkeypatch):
    monkeypatch.setattr(kpi, "performance_digest", lambda *a: 1 / 0)
    spark.conf.set("settlekit.kpi.root", work_dir)
    try:
        digest = refresh.daily_refresh_with_digest(spark, sf0001)
    finally:
        spark.conf.unset("settlekit.kpi.root")
    assert digest.count() == 0 and digest.columns == kpi.DIGEST_COLUMNS


def test_small_groups_are_counted_exactly(spark):
    rows = spark.range(400 * 95).select(
        (F.col("id") % 400).cast("string").alias("region"), F.lit("2025-01").alias("year_month"),
        F.concat(F.lit("CP"), F.col("id")).alias("counterparty_id"))
    counts = approx_active_counterparties(rows).collect()
    assert len(counts) == 400 and {r["approx_active_counterparties"] for r in counts} == {95.0}


def test_a_partial_last_month_is_shown_but_not_fitted():
    months = pd.DataFrame({"metric": "revenue", "year_month": ["2025-01", "2025-02", "2025-03"], "value": [10.0, 10.0, 1.0],
                           "last_day": pd.to_datetime(["2025-01-31", "2025-02-28", "2025-03-05"])})
    out = forecast._forecast_group(3, 12, 0.95)(months)
    assert out[~out["is_forecast"]]["value"].tolist() == [10.0, 10.0, 1.0]
    assert out[out["is_forecast"]]["value"].tolist() == pytest.approx([10.0] * 3)


def test_revenue_measures_by_region_skip_missing_months(spark):
    day = lambda m: dt.date(2025, m, 3)
    daily = spark.createDataFrame(
        [(day(1), "NA", 10.0), (day(2), "NA", 15.0), (day(1), "EMEA", 4.0), (day(3), "EMEA", 8.0)],
        "trade_date date, region string, total_revenue_usd double")
    mom = {(r["region"], r["year_month"]): r["revenue_mom"] for r in measures.revenue_mom(daily, ["region"]).collect()}
    assert mom == {("NA", "2025-01"): None, ("NA", "2025-02"): 0.5, ("EMEA", "2025-01"): None, ("EMEA", "2025-03"): None}
    ytd = {(r["region"], r["trade_date"]): float(r["revenue_ytd"]) for r in measures.revenue_ytd(daily, ["region"], "trade_date").collect()}
    assert ytd[("NA", day(2))] == 25.0 and ytd[("EMEA", day(3))] == 12.0


def test_small_parts_of_the_merge_state_are_rewritten_as_one(spark, sf0001, work_dir, monkeypatch):
    trades, cal, rates = (read_table(spark, sf0001, t) for t in ("trades", "trade_calendar", "fx_rates"))
    monkeypatch.setattr(merge, "FAN_IN", 2)
    edges = [dt.datetime(2000, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1),
             dt.datetime(2026, 1, 1), dt.datetime(2100, 1, 1)]
    loaded = F.col("loaded_at")
    for number, (since, until) in enumerate(zip(edges, edges[1:])):
        merge.merge_new_rows(spark, trades.where((loaded >= F.lit(since)) & (loaded < F.lit(until))), cal, rates, work_dir,
                             f"load-{number}", None)
    parts = merge.kept_parts(spark, work_dir)
    assert len(parts) < 5 and any(p["tag"] is None for p in parts)
    assert len(os.listdir(f"{work_dir}/kept/{merge.KEPT}")) == len(parts)
    batch = kpi.daily_kpi(clean.clean_trades(trades, cal, rates)[0])
    merged = sinks.read_published(spark, work_dir, merge.TABLE)
    assert merged.count() == batch.count() and merged.exceptAll(batch).count() == 0


def test_a_first_load_without_a_calendar_date_publishes_no_row(spark, sf0001, work_dir):
    trades, cal, rates = (read_table(spark, sf0001, t) for t in ("trades", "trade_calendar", "fx_rates"))
    assert merge.merge_new_rows(spark, trades.limit(0), cal, rates, work_dir, "none", None).count() == 0
    merge.merge_new_rows(spark, trades, cal, rates, work_dir, "all", None)
    assert sinks.read_published(spark, work_dir, merge.TABLE).count() == kpi.daily_kpi(
        clean.clean_trades(trades, cal, rates)[0]).count()


def test_a_load_converts_only_new_rows_and_rows_with_gaps(spark, sf0001, work_dir, monkeypatch):
    trades, cal, rates = (read_table(spark, sf0001, t) for t in ("trades", "trade_calendar", "fx_rates"))
    since = F.lit(dt.datetime(2026, 6, 1))
    merge.merge_new_rows(spark, trades.where(F.col("loaded_at") < since), cal, rates, work_dir, "first", None)
    converted, convert = [], clean.convert_to_usd
    monkeypatch.setattr(clean, "convert_to_usd", lambda df, r: converted.append(df.count()) or convert(df, r))
    later = trades.where(F.col("loaded_at") >= since)
    merge.merge_new_rows(spark, later, cal, rates, work_dir, "second", None)
    gaps = trades.where(" or ".join(f"{c} is null" for c in clean.NUMERIC_COLUMNS)).count()
    assert 0 < sum(converted) <= later.count() + gaps < trades.count() / 2
    monkeypatch.undo()
    assert_same_rows(sinks.read_published(spark, work_dir, merge.TABLE).collect(), kpis.daily_kpi(spark, sf0001).collect(), label="merged")


def test_new_rates_count_for_all_rows_of_touched_groups(spark, sf0001, work_dir):
    trades, cal, rates = (read_table(spark, sf0001, t) for t in ("trades", "trade_calendar", "fx_rates"))
    doubled = rates.withColumn("fx_rate", F.col("fx_rate") * 2)
    # Every group is touched: each has a trade in both loads.
    many = trades.unionByName(trades.withColumn("transaction_id", F.concat(F.lit("X"), "transaction_id")))
    merge.merge_new_rows(spark, trades, cal, rates, work_dir, "first", None)
    merge.merge_new_rows(spark, many, cal, doubled, work_dir, "second", None)
    assert_same_rows(sinks.read_published(spark, work_dir, merge.TABLE).collect(),
                     kpi.daily_kpi(clean.clean_trades(many, cal, doubled)[0]).collect(), label="new rates")

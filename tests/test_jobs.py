"""Jobs that write: refresh, digest, dashboard datasets, export, merge, views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators import kpi
from settlekit.plans import catalog as CT
from settlekit.plans import refresh as RF
from settlekit.sources import sinks
from settlekit.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows


def test_refresh_kpis_reports_and_publishes(spark, sf001, duck001, work_dir):
    spark.conf.set("settlekit.kpi.root", work_dir + "/kpi")
    try:
        assert_matches_sql(RF.refresh_kpis(spark, sf001), duck001, RF.REFRESH_KPIS_SQL, "refresh_kpis")
        first = sinks.read_published(spark, work_dir + "/kpi", "daily_kpi").collect()
        RF.refresh_kpis(spark, sf001)
        second = sinks.read_published(spark, work_dir + "/kpi", "daily_kpi").collect()
        assert_same_rows(second, first, rel=0, abs_=0, label="second run")
        assert_matches_sql(sinks.read_published(spark, work_dir + "/kpi", "region_kpi"), duck001,
                           kpi.REGION_KPI_SQL, "published region_kpi")
    finally:
        spark.conf.unset("settlekit.kpi.root")


def test_refresh_fails_on_unknown_currency_and_writes_nothing(spark, sf001, work_dir):
    trades, cal, rates = (read_table(spark, sf001, n) for n in ("trades", "trade_calendar", "fx_rates"))
    no_eur = rates.where(F.col("currency") != "EUR")
    try:
        RF.refresh_kpis_to(spark, trades, cal, no_eur, work_dir + "/kpi")
        raise AssertionError("expected the currency gate to fail")
    except ValueError as exc:
        assert "EUR" in str(exc)
    assert sinks.latest_commit(spark, work_dir + "/kpi") is None


def test_digest_and_dashboard_datasets(spark, sf001, duck001, work_dir):
    spark.conf.set("settlekit.kpi.root", work_dir + "/kpi")
    try:
        assert_matches_sql(RF.daily_refresh_with_digest(spark, sf001), duck001,
                           RF.DAILY_REFRESH_WITH_DIGEST_SQL, "digest")
        assert_matches_sql(RF.dashboard_datasets_refresh(spark, sf001), duck001,
                           RF.DASHBOARD_DATASETS_REFRESH_SQL, "dashboards")
    finally:
        spark.conf.unset("settlekit.kpi.root")


def test_export_round_trip(spark, sf001, duck001):
    assert_matches_sql(RF.export_table_csv(spark, sf001), duck001, RF.EXPORT_TABLE_CSV_SQL, "export")


def test_register_views_answers_select(spark, sf001, duck001):
    assert_matches_sql(CT.register_analytics_views(spark, sf001), duck001, CT.REGISTER_ANALYTICS_VIEWS_SQL,
                       "register")
    n = spark.sql("SELECT count(*) AS n FROM vw_top_counterparties").first()["n"]
    assert n == duck001.execute("SELECT count(DISTINCT d.counterparty_id) FROM trades d "
                                "JOIN counterparties p USING (counterparty_id)").fetchone()[0]
    try:
        spark.sql("INSERT INTO daily_kpi SELECT * FROM daily_kpi")
        raise AssertionError("a registered name accepted a write")
    except Exception as exc:
        assert "AssertionError" not in type(exc).__name__


def test_incremental_merge_returns_changed_groups(spark, sf001, duck001, work_dir):
    trades, cal, rates = (read_table(spark, sf001, n) for n in ("trades", "trade_calendar", "fx_rates"))
    cutoff = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    changed = RF.incremental_kpi_merge_to(spark, trades, cal, rates, work_dir + "/inc", cutoff)
    assert_matches_sql(changed, duck001, RF.INCREMENTAL_KPI_MERGE_SQL, "incremental")
    merged = sinks.read_published(spark, work_dir + "/inc", "daily_kpi")
    assert_matches_sql(merged, duck001, kpi.DAILY_KPI_SQL, "merged table")
    again = RF.incremental_kpi_merge_to(spark, trades, cal, rates, work_dir + "/inc", cutoff)
    assert again.count() == 0

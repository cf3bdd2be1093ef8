"""Hand-computed cases and boundaries on small inputs built here.

All trades, counterparties and rates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from settlekit.operators import clean, dashboards, kpi, measures, rules, views
from settlekit.schemas import TRADES

UTC = dt.timezone.utc
LOAD = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)


def trade(tid, traded, settles, region, ccy, value, revenue, cost, minutes, status="Settled",
          sla=True, reason=None, cp="CP00000001", emp="EMP0000001", asset="Equity", hour=9, loaded=LOAD):
    d = dt.date.fromisoformat
    return (tid, d(traded), hour, d(settles) if settles else None, asset, cp, region, ccy,
            None if value is None else D(value), None if revenue is None else D(revenue),
            None if cost is None else D(cost), None if minutes is None else D(minutes),
            status, reason, sla, emp, loaded)


@pytest.fixture(scope="module")
def calendar(spark):
    bounds = spark.createDataFrame([(dt.date(2023, 12, 1), dt.date(2025, 1, 31))], "start date, end date")
    return rules.build_calendar(bounds)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(
        [("USD", 1.0), ("EUR", 1.08), ("GBP", 1.27), ("JPY", 0.0067), ("SGD", 0.74)], "currency string, fx_rate double"
    )


@pytest.fixture(scope="module")
def four_trades(spark):
    rows = [
        trade("TXN1", "2024-01-04", "2024-01-08", "EMEA", "EUR", "1000.00", "100.00", "20.00", "30.0"),
        trade("TXN2", "2024-01-04", "2024-01-08", "EMEA", "GBP", "2000.00", "40.00", "30.00", "45.5",
              status="Failed", sla=False, reason="Insufficient Funds"),
        trade("TXN3", "2024-01-08", "2024-01-10", "APAC", "JPY", "100000.00", "1000.00", "100.00", "12.0"),
        trade("TXN4", "2024-02-01", "2024-02-05", "NA", "USD", "500.00", "50.00", "15.00", "30.1", sla=False),
    ]
    return spark.createDataFrame(rows, TRADES)


def test_four_trades_daily_kpi(four_trades, calendar, rates):
    clean_df, _ = clean.clean_trades(four_trades, calendar, rates)
    got = {(r["trade_date"].isoformat(), r["region"]): r for r in kpi.daily_kpi(clean_df).collect()}
    expected = {
        ("2024-01-04", "EMEA"): (2, 3620.00, 158.80, 59.70, 99.10, 37.8, 4.00, 50.00, 50.00),
        ("2024-01-08", "APAC"): (1, 670.00, 6.70, 0.67, 6.03, 12.0, 2.00, 0.00, 100.00),
        ("2024-02-01", "NA"): (1, 500.00, 50.00, 15.00, 35.00, 30.1, 4.00, 0.00, 0.00),
    }
    assert set(got) == set(expected)
    for key, values in expected.items():
        row = got[key]
        assert tuple(row[c] for c in kpi.KPI_COLUMNS) == pytest.approx(values, abs=1e-9), key


def test_four_trades_monthly_and_measures(four_trades, calendar, rates):
    clean_df, _ = clean.clean_trades(four_trades, calendar, rates)
    jan = [r for r in kpi.monthly_kpi(clean_df).collect() if r["year_month"] == "2024-01"][0]
    assert (jan["total_revenue_usd"], jan["failure_rate_pct"], jan["sla_adherence_pct"]) == pytest.approx(
        (165.50, 33.33, 66.67))
    daily = kpi.daily_kpi(clean_df)
    mom = {r["year_month"]: r["revenue_mom"] for r in measures.revenue_mom(daily).collect()}
    assert mom["2024-01"] is None
    assert mom["2024-02"] == pytest.approx((50.0 - 165.5) / 165.5)
    ytd = {r["year_month"]: r["revenue_ytd"] for r in measures.revenue_ytd(daily).collect()}
    assert ytd["2024-02"] == pytest.approx(215.50)


def test_views_do_not_convert_currency(four_trades, calendar):
    rows = views.daily_transaction_volume(clean.dedupe_trades(four_trades), calendar).collect()
    emea = [r for r in rows if r["region"] == "EMEA"][0]
    assert emea["total_trade_value"] == D("3000.00")


def _n_trades(spark, n, failed=0, revenue="1.00", value="1.00", minutes="10.0", sla=lambda i: True,
              status=None):
    rows = []
    for i in range(n):
        st = status(i) if status else ("Failed" if i < failed else "Settled")
        rows.append(trade(f"T{i:05d}", "2024-03-05", "2024-03-07", "EMEA", "USD", value, revenue, "0.50",
                          minutes, status=st, sla=sla(i)))
    return spark.createDataFrame(rows, TRADES)


def test_one_failure_in_32_rounds_differently_in_kpi_and_view(spark, calendar, rates):
    tx = _n_trades(spark, 32, failed=1)
    clean_df, _ = clean.clean_trades(tx, calendar, rates)
    assert kpi.daily_kpi(clean_df).first()["failure_rate_pct"] == 3.12
    cps = spark.createDataFrame([("CP00000001", "Alpha", "EMEA", "Bank", "Low", dt.date(2020, 1, 1))],
                                "counterparty_id string, name string, region string, type string, "
                                "risk_rating string, onboard_date date")
    assert views.counterparty_ranking(clean.dedupe_trades(tx), cps).first()["failure_rate_pct"] == D("3.13")


def test_sgd_quarter_converts_half_to_even(spark, calendar, rates):
    tx = spark.createDataFrame([trade("TXN9", "2024-03-05", "2024-03-07", "APAC", "SGD", "0.25", "0.25",
                                      "0.25", "1.0")], TRADES)
    clean_df, _ = clean.clean_trades(tx, calendar, rates)
    assert clean_df.first()["trade_value_usd"] == 0.18


def test_view_average_is_exact(spark, calendar):
    rows = [trade(f"A{i}", "2024-03-05", "2024-03-07", "NA", "USD", "0.01", "0", "0", "1.0") for i in range(10000)]
    rows += [trade(f"B{i}", "2024-03-05", "2024-03-07", "NA", "USD", "0.00", "0", "0", "1.0") for i in range(10001)]
    tx = spark.createDataFrame(rows, TRADES)
    assert views.daily_transaction_volume(tx, calendar).first()["avg_trade_value"] == D("0.00")


def test_median_fill_interpolates(spark, calendar, rates):
    values = ["1.00", "2.00", "3.00", "10.00", None]
    tx = spark.createDataFrame([trade(f"M{i}", "2024-03-05", "2024-03-07", "NA", "USD", v, "1", "1", "1.0")
                                for i, v in enumerate(values)], TRADES)
    clean_df, stats = clean.clean_trades(tx, calendar, rates)
    assert stats.medians["trade_value"] == (1, 2.5)
    assert clean_df.where("transaction_id = 'M4'").first()["trade_value"] == 2.5


def test_all_null_column_stays_null(spark, calendar, rates):
    tx = spark.createDataFrame([trade("N1", "2024-03-05", "2024-03-07", "NA", "USD", "1", "1", "1", None)], TRADES)
    clean_df, stats = clean.clean_trades(tx, calendar, rates)
    assert stats.medians["processing_time"] == (1, None)
    assert clean_df.first()["processing_time"] is None


def test_unknown_currency_fails_before_output(spark, calendar, rates):
    tx = spark.createDataFrame([trade("X1", "2024-03-05", "2024-03-07", "NA", "XXX", "1", "1", "1", "1.0")], TRADES)
    with pytest.raises(clean.UnknownCurrencyError, match="XXX"):
        clean.clean_trades(tx, calendar, rates)


def test_dedupe_keeps_first_delivery_with_tie_break(spark):
    later = LOAD + dt.timedelta(days=3)
    rows = [
        trade("D1", "2024-03-05", "2024-03-07", "NA", "USD", "1", "5.00", "1", "1.0", loaded=later),
        trade("D1", "2024-03-05", "2024-03-07", "NA", "USD", "1", "9.00", "1", "1.0"),
        trade("D1", "2024-03-05", "2024-03-07", "NA", "USD", "1", "7.00", "1", "1.0"),
        trade("D2", "2024-03-05", "2024-03-07", "NA", "USD", "1", None, "1", "1.0"),
        trade("D2", "2024-03-05", "2024-03-07", "NA", "USD", "1", "3.00", "1", "1.0"),
        trade("D3", "2024-03-05", "2024-03-07", "NA", "USD", "1", "4.00", "1", "1.0"),
        trade("D3", "2024-03-05", "2024-03-07", "NA", "USD", "1", "4.00", "1", "1.0"),
    ]
    got = {r["transaction_id"]: r["revenue"] for r in clean.dedupe_trades(spark.createDataFrame(rows, TRADES)).collect()}
    assert got == {"D1": D("7.00"), "D2": D("3.00"), "D3": D("4.00")}


def test_pending_and_null_reason_groups(spark):
    tx = _n_trades(spark, 4, status=lambda i: ["Settled", "Failed", "Pending", "failed"][i])
    row = views.settlement_success_rate(tx).first()
    assert (row["total_trades"], row["settled_trades"], row["failed_trades"]) == (4, 1, 1)
    failed = views.failed_trades_by_region(tx).collect()
    assert [(r["failure_reason"], r["failed_trade_count"], r["pct_of_region_failures"]) for r in failed] == [
        (None, 1, D("100.00"))]
    assert clean.fill_failure_reason(tx).where("status = 'Failed'").first()["failure_reason"] == "N/A"


def test_zero_value_sum_gives_null_cost_share(spark):
    tx = _n_trades(spark, 2, value="0.00")
    assert views.operational_cost_analysis(tx).first()["cost_pct_of_trade_value"] is None


def test_business_day_settlement(spark):
    days = ["2024-01-04", "2024-01-05", "2024-01-06", "2024-12-23"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = [r[0].isoformat() for r in df.select(rules.add_business_days(F.col("d"), 2)).collect()]
    assert got == ["2024-01-08", "2024-01-09", "2024-01-10", "2024-12-25"]


def test_near_holiday_window_without_duplicates(spark, calendar):
    days = ["2024-12-23", "2024-12-24", "2024-12-25", "2024-12-26", "2024-12-27"]
    tx = spark.createDataFrame([(f"H{i}", dt.date.fromisoformat(d)) for i, d in enumerate(days)],
                               "transaction_id string, settlement_date date")
    got = rules.flag_near_holiday(tx, calendar).orderBy("settlement_date").collect()
    assert [r["near_holiday"] for r in got] == [False, True, True, True, True]


def test_new_counterparty_ages_and_top_risk(spark, calendar):
    onboard = dt.date(2024, 3, 1)
    cps = spark.createDataFrame([("CP1", "X", "NA", "Bank", "High", onboard)],
                                "counterparty_id string, name string, region string, type string, "
                                "risk_rating string, onboard_date date")
    ages = [-1, 89, 90]
    tx = spark.createDataFrame(
        [trade(f"G{a}", (onboard + dt.timedelta(days=a)).isoformat(), "2024-12-25", "NA", "USD", "1", "1", "1",
               "1.0", cp="CP1") for a in ages], TRADES)
    flags = {r["days_since_onboard"]: r["is_new_counterparty"]
             for r in rules.flag_new_counterparty(tx, cps).collect()}
    assert flags == {-1: True, 89: True, 90: False}
    risk = {r["transaction_id"]: r["failure_risk"] for r in rules.score_failure_risk(tx, cps, calendar).collect()}
    assert risk["G-1"] == pytest.approx(0.36)
    assert risk["G90"] == pytest.approx(0.21)


def test_sla_threshold_is_inclusive(spark):
    tx = _n_trades(spark, 2, minutes="30.0").unionByName(
        spark.createDataFrame([trade("S1", "2024-03-05", "2024-03-07", "NA", "USD", "1", "1", "1", "30.1")], TRADES))
    got = {r["processing_time"]: r["expected_sla_met"] for r in rules.sla_flag_audit(tx).collect()}
    assert got == {D("30.0"): True, D("30.1"): False}


def test_month_gap_gives_null_mom_and_weighted_sla(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 10), "NA", 1, 100.0, 100.0), (dt.date(2024, 3, 10), "NA", 99, 50.0, 0.0)],
        "trade_date date, region string, transaction_count bigint, total_revenue_usd double, "
        "sla_adherence_pct double")
    mom = {r["year_month"]: r["revenue_mom"] for r in measures.revenue_mom(daily).collect()}
    assert mom["2024-03"] is None
    sla = daily.agg(measures.sla_adherence().alias("s")).first()["s"]
    assert sla == pytest.approx(0.01)


def test_ranks_share_ties_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", D("10")), ("b", D("10")), ("c", D("5")), ("d", None)],
                               "counterparty_id string, total_revenue decimal(38,2)")
    from settlekit.functions.ranking import global_rank

    for per_task in (1_000_000, 1):
        got = {r["counterparty_id"]: r["rank"] for r in
               global_rank(df, "total_revenue", nulls_first=True, values_per_task=per_task).collect()}
        assert got == {"d": 1, "a": 2, "b": 2, "c": 4}, per_task


def test_digest_month_rows_have_no_region(spark, four_trades, calendar, rates):
    clean_df, _ = clean.clean_trades(four_trades, calendar, rates)
    rows = kpi.performance_digest(kpi.region_kpi(clean_df), kpi.monthly_kpi(clean_df)).collect()
    months = [r for r in rows if r["grain"] == "last_3_months"]
    assert [r["year_month"] for r in months] == ["2024-02", "2024-01"]
    assert all(r["region"] is None and r["active_counterparties"] is None for r in months)


def test_sliced_scorecard_filters_before_measures(spark, four_trades, calendar, rates):
    clean_df, _ = clean.clean_trades(four_trades, calendar, rates)
    daily = kpi.daily_kpi(clean_df)
    row = dashboards.sliced_scorecard(daily, "2024-01-01", "2024-01-31", ["EMEA"]).first()
    assert row["total_transactions"] == 2
    assert row["failure_rate"] == pytest.approx(0.5)
    empty = dashboards.sliced_scorecard(daily, "2030-01-01", None, None).first()
    assert empty["total_transactions"] is None and empty["failure_rate"] is None


def test_model_joins_rename_clashing_columns(spark, four_trades, calendar):
    from settlekit.operators import model

    cps = spark.createDataFrame([("CP00000001", "Alpha", "APAC", "Bank", "High", dt.date(2020, 1, 1))],
                                "counterparty_id string, name string, region string, type string, "
                                "risk_rating string, onboard_date date")
    emps = spark.createDataFrame([("EMP0000001", "Eve", "EMEA", "Risk", dt.date(2019, 1, 1))],
                                 "employee_id string, name string, region string, department string, "
                                 "hire_date date")
    joined = model.with_employee(model.with_counterparty(model.extract_trades(four_trades, calendar), cps), emps)
    row = joined.where("transaction_id = 'TXN4'").first()
    assert (row["region"], row["counterparty_region"], row["employee_region"]) == ("NA", "APAC", "EMEA")
    assert row["fiscal_quarter"] == 1 and "trade_hour" not in joined.columns
    dated = model.with_date_hierarchy(kpi.daily_kpi(clean.clean_trades(four_trades, calendar,
                                                                      spark.createDataFrame(
                                                                          [("USD", 1.0), ("EUR", 1.0), ("GBP", 1.0),
                                                                           ("JPY", 1.0)],
                                                                          "currency string, fx_rate double"))[0]),
                                      calendar)
    assert {(r["month"], r["day"]) for r in dated.collect()} == {(1, 4), (1, 8), (2, 1)}


def test_risk_rating_slicer_uses_counterparties(spark, four_trades):
    cps = spark.createDataFrame([("CP00000001", "Alpha", "APAC", "Bank", "High", dt.date(2020, 1, 1))],
                                "counterparty_id string, name string, region string, type string, "
                                "risk_rating string, onboard_date date")
    assert dashboards.slice_rows(four_trades, risk_ratings=["High"], counterparties=cps).count() == 4
    assert dashboards.slice_rows(four_trades, risk_ratings=["Low"], counterparties=cps).count() == 0


def test_load_csv_binds_by_position(spark, work_dir):
    from settlekit.sources.tables import load_csv

    path = work_dir + "/emp.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Employee_ID,Name,Region,Department,Hire_Date\nEMP0000001,\"Doe, Jane\",NA,Risk,2020-02-03\n")
    row = load_csv(spark, path, "employees").first()
    assert (row["employee_id"], row["name"], row["region"], row["hire_date"]) == (
        "EMP0000001", "Doe, Jane", "NA", dt.date(2020, 2, 3))


def test_dedupe_paths_agree(spark, sf0001):
    from settlekit.sources.tables import read_table

    trades = read_table(spark, sf0001, "trades")
    broadcast_path = clean.dedupe_trades(trades)
    full_path = clean.dedupe_trades(trades, max_broadcast_ids=0)
    assert broadcast_path.count() == full_path.count() == trades.select("transaction_id").distinct().count()
    assert broadcast_path.exceptAll(full_path).count() == 0

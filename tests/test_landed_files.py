"""Warehouse decisions on landed files, the run built on them, and failure prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators import clean
from settlekit.operators import kpi
from settlekit.plans import analytics as AN
from settlekit.plans import refresh as RF
from settlekit.sources import feed
from settlekit.sources.tables import read_table
from tests.compare import assert_same_rows


def decide_in_order(spark, folder: str) -> tuple[list[tuple], set[str]]:
    """Take the files one by one, as the load's rules say."""
    lines = read_table(spark, folder, "trade_landing_lines")
    data = {}
    for r in lines.select("file_name", "line_number").collect():
        data.setdefault(r[0], 0)
        data[r[0]] += r[1] > 1
    rows = {}
    for r in feed.parse_feed(lines).collect():
        rows.setdefault(r["file_name"], []).append(r)
    days, cps, emps = ({r[0] for r in read_table(spark, folder, t).select(c).collect()} for t, c in (
        ("trade_calendar", "cal_date"), ("counterparties", "counterparty_id"), ("employees", "employee_id")))
    loaded, out, accepted = {}, [], set()
    for name in sorted(data):
        own = sorted(rows.get(name, []), key=lambda r: r["line_number"])
        seen, again = set(), []
        for r in own:
            if r["transaction_id"] in seen:
                again.append(r)
            seen.add(r["transaction_id"])
        faults = {
            "bad_line": [r for r in own if r["is_bad"]],
            "repeated_id": again,
            "loaded_id": [r for r in own if r["transaction_id"] in loaded],
            "unknown_date": [r for r in own if r["trade_date"] not in days or r["settlement_date"] not in days],
            "unknown_counterparty": [r for r in own if r["counterparty_id"] not in cps],
            "unknown_employee": [r for r in own if r["employee_id"] not in emps],
        }
        reason = next((k for k, v in faults.items() if v), None)
        if reason is None:
            accepted.add(name)
            loaded |= {r["transaction_id"]: name for r in own}
            out.append((name, data[name], True, data[name], None, None, None))
        else:
            first = faults[reason][0]
            by = loaded[first["transaction_id"]] if reason == "loaded_id" else None
            out.append((name, data[name], False, 0, reason, first["line_number"], by))
    return out, accepted


def test_decisions_equal_taking_files_one_by_one(spark, sf001):
    expected, accepted = decide_in_order(spark, sf001)
    assert len({r[4] for r in expected}) >= 5 and accepted
    got = RF.load_warehouse_decisions(spark, sf001)
    assert got.columns == ["file_name", "data_lines", "accepted", "loaded_rows", "reason", "first_line", "loaded_by"]
    assert_same_rows(got.collect(), expected, got.columns)


def test_refresh_covers_accepted_files_only(spark, sf001, work_dir):
    _, accepted = decide_in_order(spark, sf001)
    spark.conf.set("settlekit.kpi.root", work_dir + "/kpi")
    try:
        got = RF.refresh_from_landed_files(spark, sf001)
        trades = feed.load_trade_files(read_table(spark, sf001, "trade_landing_lines")).where(F.col("file_name").isin(*accepted))
        cleaned, _ = clean.clean_trades(trades, read_table(spark, sf001, "trade_calendar"), read_table(spark, sf001, "fx_rates"))
        assert_same_rows(got.collect(), kpi.daily_kpi(cleaned).collect(), got.columns)
    finally:
        spark.conf.unset("settlekit.kpi.root")


def test_amounts_with_surplus_decimals_are_bad(spark):
    fields = "T1,2024-03-05,9,2024-03-07,Equity,CP1,NA,USD,{},1.00,1.00,12.5,Settled,,True,EMP1"
    lines = spark.createDataFrame([("a.csv", 2, fields.format("1.239")), ("b.csv", 2, fields.format("1.230"))],
                                  "file_name string, line_number long, line string")
    assert [r["file_name"] for r in feed.load_trade_files(lines).collect()] == ["b.csv"]


def test_failure_probabilities_rank_and_are_level(spark, sf001):
    got = AN.predict_settlement_failures(spark, sf001).toPandas()
    assert len(got) and got["failure_probability"].between(0, 1).all()
    assert (got["trade_date"] >= dt.date(2026, 4, 1)).all()
    rule = AN.score_failure_risk(spark, sf001).select("transaction_id", "failure_risk").toPandas().drop_duplicates("transaction_id")
    known = got.merge(rule, on="transaction_id")

    def chance_failed_is_above(score: str) -> float:
        ranks, failed = known[score].rank(), known["is_failed"] == 1
        n = failed.sum()
        return (ranks[failed].sum() - n * (n + 1) / 2) / (n * (len(known) - n))

    assert chance_failed_is_above("failure_probability") >= chance_failed_is_above("failure_risk") - 0.05
    past = clean.dedupe_trades(read_table(spark, sf001, "trades")).where("trade_date < '2026-04-01'")
    before = past.agg(F.avg((F.col("status") == "Failed").cast("int"))).first()[0]
    shares = sorted([before, got["is_failed"].mean()])
    assert shares[0] - 0.02 <= got["failure_probability"].mean() <= shares[1] + 0.02


def test_text_dates_become_dates(spark):
    df = spark.createDataFrame([("2024-03-05", dt.date(2024, 3, 7)), (None, None)], "trade_date string, settlement_date date")
    rows = clean.standardize_dates(df).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 3, 5), dt.date(2024, 3, 7)), (None, None)]

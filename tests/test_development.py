"""Recovered trades, corrected labels and forecast backtests. Odd values are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from settlekit.operators import labels
from settlekit.plans import analytics as AN
from settlekit.plans import refresh as RF
from settlekit.sources import sinks, warehouse
from settlekit.sources.tables import read_table
from tests.test_landed_files import decide_in_order


def test_sound_lines_of_refused_files_are_recovered_once(spark, sf001):
    dims = [read_table(spark, sf001, t) for t in ("trade_calendar", "counterparties", "employees")]
    lines = read_table(spark, sf001, "trade_landing_lines")
    rows = warehouse.checked_lines(lines, *dims)
    _, accepted = decide_in_order(spark, sf001)
    taken, expected = set(), {}
    for r in sorted(rows.collect(), key=lambda r: (r["file_name"], r["line_number"])):
        if r["file_name"] in accepted:
            taken.add(r["transaction_id"])
        elif not (r["is_bad"] or r["unknown_date"] or r["unknown_counterparty"] or r["unknown_employee"]):
            expected.setdefault(r["transaction_id"], (r["file_name"], r["line_number"], r["revenue"]))
    expected = {i: v for i, v in expected.items() if i not in taken}
    got = RF.repair_refused_files(spark, sf001)
    assert {r["transaction_id"]: (r["file_name"], r["line_number"], r["revenue"]) for r in got.collect()} == expected
    root = RF.warehouse_root(spark)
    held = sinks.read_published(spark, root, "trades")
    assert held.count() == held.select("transaction_id").distinct().count() == len(taken | set(expected))
    load = sinks.read_published(spark, root, "file_decisions")
    recovered, faulty = warehouse.recover_trades(rows, load)
    assert warehouse.add_recovered(spark, recovered, faulty, lines, root) == 0
    quarantine = sinks.read_published(spark, root, "quarantine")
    assert quarantine.count() == rows.where("is_bad or unknown_date or unknown_counterparty or unknown_employee").count() > 0
    assert quarantine.where("reason = '' or reason is null or line is null").isEmpty()


def test_labels(spark, sf0001):
    trades = read_table(spark, sf0001, "trades").limit(9)
    odd = ["Fixed  INCOME ", "FX", "fx", "Equities", "", "Dérivatives", "\tequity\n", "Fixed Income", "FixedIncome"]
    rows = [r.asDict() | {"transaction_id": str(i), "asset_class": v, "status": "Settled", "region": "na", "currency": "usd"} for i, (r, v) in enumerate(zip(trades.collect(), odd))]
    trades = spark.createDataFrame(rows, trades.schema)
    known = {**labels.KNOWN_LABELS, "currency": ["USD", "Usd", "EUR"]}
    found = {(r["transaction_id"], r["column_name"]): r["corrected_value"] for r in labels.label_corrections(trades, known).collect()}
    expected = ["Fixed Income", 0, "FX", None, None, None, "Equity", 0, None]
    assert found == {(str(i), "asset_class"): v for i, v in enumerate(expected) if v != 0} | {
        (str(i), c): v for i in range(9) for c, v in (("region", "NA"), ("currency", None))}
    corrected = labels.corrected_trades(trades, known)
    assert labels.label_corrections(corrected, known).where("corrected_value is not null").isEmpty()
    assert corrected.schema == trades.schema and corrected.drop("asset_class", "region").exceptAll(trades.drop("asset_class", "region")).isEmpty()


def test_backtest_beats_last_year_and_sees_no_later_month(spark, sf001):
    daily = AN._daily(spark, sf001)
    found = AN.backtest_kpi_forecasts(spark, sf001).toPandas()
    assert (found["lower"] <= found["forecast"]).all() and (found["forecast"] <= found["upper"]).all() and set(found["horizon"]) == set(range(1, 7))
    rated = found[(found["metric"] == "transactions") & found["naive_forecast"].notna()]
    off = {c: (rated[c] - rated["actual"]).abs().sum() for c in ("forecast", "naive_forecast")}
    assert off["naive_forecast"] <= 0.1 * rated["actual"].sum() or off["forecast"] <= off["naive_forecast"]
    early = AN.FC.backtest_kpi_forecasts(daily.where(F.col("trade_date") < "2025-10-01")).toPandas()
    both = early.merge(found, on=["metric", "origin_month", "target_month"])
    assert len(both) == len(early) > 0 and (both["forecast_x"] == both["forecast_y"]).all()

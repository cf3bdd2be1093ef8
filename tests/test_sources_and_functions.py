"""Feed parsing, warehouse file order, CSV round trip, JDBC range predicates,
exact medians and the range-split rank, each checked against a brute-force
answer. Landed lines, companies and trades here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from settlekit.functions.ranking import global_rank
from settlekit.functions.stats import exact_medians
from settlekit.operators import rules
from settlekit.schemas import FEED_LINES, TRADES
from settlekit.sources import feed, jdbc, sinks
from settlekit.sources import warehouse as W
from settlekit.sources.tables import read_table

HEADER = ("Transaction_ID,Trade_Date,Trade_Hour,Settlement_Date,Asset_Class,Counterparty,Region,Currency,"
          "Trade_Value,Revenue,Operational_Cost,Processing_Time,Status,Failure_Reason,SLA_Met,Employee_ID")


def line(tid, reason="", value="100.00", hour="9", sla="True", cp="CP1", emp="EMP1", date="2024-03-05",
         status="Settled"):
    return f"{tid},{date},{hour},2024-03-07,Equity,{cp},NA,USD,{value},1.00,0.50,12.5,{status},{reason},{sla},{emp}"


def feed_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, FEED_LINES)


def test_feed_quoting_and_bad_lines(spark):
    files = {
        "good.csv": [line("T1", reason='"Funds, late"', status="Failed"),
                     line("T2", reason='"He said ""no"", twice"', status="Failed"), line("T3")],
        "extra_field.csv": [line("T4") + ",x"],
        "trailing_comma.csv": [line("T5") + ","],
        "bad_date.csv": [line("T6", date="2024-02-30")],
        "comma_number.csv": [line("T7", value='"1,000.00"')],
        "na_number.csv": [line("T8", value="n/a")],
        "yes_flag.csv": [line("T9", sla="yes")],
        "empty_cp.csv": [line("T10", cp="")],
        "hour_24.csv": [line("T11", hour="24")],
        "long_reason.csv": [line("T12", reason="x" * 51, status="Failed")],
        "text_after_quote.csv": [line("T13", reason='"a"b', status="Failed")],
    }
    lines = feed_df(spark, files)
    loaded = feed.load_trade_files(lines).collect()
    assert sorted(r["transaction_id"] for r in loaded) == ["T1", "T2", "T3"]
    by_id = {r["transaction_id"]: r for r in loaded}
    assert by_id["T1"]["failure_reason"] == "Funds, late"
    assert by_id["T2"]["failure_reason"] == 'He said "no", twice'
    assert by_id["T3"]["failure_reason"] is None
    assert by_id["T3"]["trade_value"] == D("100.00") and by_id["T3"]["processing_time"] == D("12.5")
    rejected = {r["file_name"]: r for r in feed.rejected_trade_files(lines).collect()}
    assert set(rejected) == set(files) - {"good.csv"}
    assert all(r["first_bad_line"] == 2 for r in rejected.values())
    recon = {r["file_name"]: (r["source_rows"], r["loaded_rows"], r["status"])
             for r in feed.reconcile_counts(lines).collect()}
    assert recon["good.csv"] == (3, 3, "OK")
    assert recon["hour_24.csv"] == (1, 0, "MISMATCH")


def test_warehouse_file_order_rule(spark, work_dir):
    cal = rules.build_calendar(spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 12, 31))],
                                                     "start date, end date"))
    cps = spark.createDataFrame([("CP1", "A", "NA", "Bank", "Low", dt.date(2020, 1, 1))],
                                "counterparty_id string, name string, region string, type string, "
                                "risk_rating string, onboard_date date")
    emps = spark.createDataFrame([("EMP1", "E", "NA", "Risk", dt.date(2020, 1, 1))],
                                 "employee_id string, name string, region string, department string, hire_date date")
    files = {
        "a_01.csv": [line("X1"), line("X2")],
        "a_01_resend.csv": [line("X1"), line("X2")],
        "b_02.csv": [line("Y1"), line("X1")],          # repeats X1 from an accepted file
        "c_03.csv": [line("Z1"), line("Y1")],          # Y1 only in the rejected b_02: accepted
        "d_04.csv": [line("W1"), line("W1")],          # repeated id inside the file
        "e_05.csv": [line("V1", cp="CP9")],            # unknown counterparty
        "f_06.csv": [line("U1", hour="24")],           # bad line
    }
    load = W.load_warehouse(spark, feed_df(spark, files), cal, cps, emps, work_dir + "/wh")
    trades = sinks.read_published(spark, work_dir + "/wh", "trades")
    assert sorted(r["file_name"] for r in trades.select("file_name").distinct().collect()) == [
        "a_01.csv", "c_03.csv"]
    report = {r["table_name"]: (r["source_rows"], r["loaded_rows"], r["status"]) for r in load.report.collect()}
    assert report["trades"] == (12, 4, "MISMATCH")
    assert report["calendar"][2] == "OK"


def test_csv_round_trip_keeps_text(spark, work_dir):
    # Made-up text with delimiters, quotes, a line break, non-ASCII letters and spaces.
    texts = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', 'Zoë Ærø', 'trailing  ', '']
    rows = []
    for i, t in enumerate(texts):
        rows.append((f"TXN{i:012d}", dt.date(2024, 3, 5), 9, dt.date(2024, 3, 7), "Equity", "CP1", t, "USD",
                     D("1.50"), D("0.10"), D("0.05"), D("12.0"), "Settled", t or None, True, "EMP1",
                     dt.datetime(2024, 3, 5, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)))
    df = spark.createDataFrame(rows, TRADES)
    path = work_dir + "/csv"
    sinks.export_csv(df, path)
    back = sinks.read_csv(spark, path, TRADES)
    expected = df.withColumn("region", F.when(F.col("region") != "", F.col("region")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    header = spark.read.text(path).where(F.col("value").startswith("transaction_id")).count()
    assert header == len([p for p in spark.read.text(path).inputFiles()])


def test_jdbc_range_predicates_cover_every_row_once(spark, sf001):
    trades = read_table(spark, sf001, "trades").select("transaction_id", "trade_date")
    trades = trades.unionByName(spark.createDataFrame([("NULLDATE", None)], "transaction_id string, trade_date date"))
    total = trades.count()
    for n in (1, 3, 7):
        preds = jdbc.range_predicates("trade_date", dt.date(2024, 6, 1), dt.date(2025, 6, 1), n)
        assert len(preds) == n
        parts = [trades.where(p) for p in preds]
        assert sum(p.count() for p in parts) == total
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        assert union.exceptAll(trades).count() == 0 and trades.exceptAll(union).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_bracketed_median_matches_brute_force(spark, n):
    rnd = random.Random(n)
    values = [round(rnd.lognormvariate(3, 1), 2) if rnd.random() > 0.1 else None for _ in range(n)]
    values += [50.0] * (n // 3)  # a heavy tie near the middle
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_medians(df, ["x"], accuracy=50)["x"]
    present = [v for v in values if v is not None]
    assert got[0] == len(values) - len(present)
    assert got[1] == pytest.approx(statistics.median(present))


def test_range_split_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    vals = [rnd.choice([None] + [float(x) for x in range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    for descending in (True, False):
        for nulls_first in (True, False):
            got = {r["id"]: r["rank"] for r in
                   global_rank(df, "v", descending=descending, nulls_first=nulls_first, values_per_task=5).collect()}
            for i, v in enumerate(vals):
                def before(w):
                    if w is None or v is None:
                        return (w is None) != (v is None) and ((w is None) == nulls_first)
                    return w > v if descending else w < v
                assert got[i] == 1 + sum(before(w) for w in vals), (descending, nulls_first, i)


def test_an_export_has_no_file_of_many_rows(spark, work_dir, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    table = spark.range(95).coalesce(1)
    sinks.export_csv(table, work_dir + "/many")
    back = sinks.read_csv(spark, work_dir + "/many", table.schema)
    per_file = back.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 10 and max(r["count"] for r in per_file) == 10
    assert sorted(r["id"] for r in back.collect()) == list(range(95))

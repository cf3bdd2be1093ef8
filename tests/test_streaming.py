"""Streaming jobs over landing folders written by the test (made-up files)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from settlekit.operators import clean, kpi
from settlekit.schemas import FEED_LINES
from settlekit.sources.tables import read_table
from settlekit.streaming import daily as SD
from settlekit.streaming import ingest as SI
from tests.compare import assert_same_rows
from tests.test_sources_and_functions import HEADER, line


def _land(parts, landing):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/{i:04d}")
        for name in os.listdir(f"{landing}/{i:04d}"):
            os.utime(f"{landing}/{i:04d}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


def test_ingest_drops_repeated_ids_and_quarantines(spark, work_dir):
    files = [
        ("f1.csv", [line("A1"), line("A2"), line("A1")]),
        ("f1_resend.csv", [line("A1"), line("A2")]),
        ("f2.csv", [line("B1"), line("B2", hour="24")]),
        ("f3.csv", [line("C1"), line("A2")]),
    ]
    parts = [spark.createDataFrame([(n, i + 1, t) for i, t in enumerate([HEADER] + ls)], FEED_LINES)
             for n, ls in files]
    _land(parts, work_dir + "/landing")
    q = SI.start_trade_ingest(spark, work_dir + "/landing/*", work_dir + "/ingest")
    q.awaitTermination()
    rows = {r["transaction_id"]: (r["file_name"], r["line_number"])
            for r in SI.ingested_trades(spark, work_dir + "/ingest").collect()}
    assert rows == {"A1": ("f1.csv", 2), "A2": ("f1.csv", 3), "C1": ("f3.csv", 2)}
    from settlekit.sources import sinks
    quarantine = sinks.read_all_versions(spark, work_dir + "/ingest", SI.QUARANTINE_TABLE).collect()
    assert [(r["file_name"], r["first_bad_line"]) for r in quarantine] == [("f2.csv", 3)]
    # A restart over the same landing folder and checkpoint adds nothing.
    SI.start_trade_ingest(spark, work_dir + "/landing/*", work_dir + "/ingest").awaitTermination()
    assert SI.ingested_trades(spark, work_dir + "/ingest").count() == 3


def test_stream_daily_kpi_equals_batch(spark, sf0001, work_dir):
    trades = read_table(spark, sf0001, "trades")
    cal = read_table(spark, sf0001, "trade_calendar")
    rates = read_table(spark, sf0001, "fx_rates")
    edges = [dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)]
    ts = F.col("loaded_at")
    parts = [trades.where(ts < F.lit(edges[0])), trades.where((ts >= F.lit(edges[0])) & (ts < F.lit(edges[1]))),
             trades.where(ts >= F.lit(edges[1]))]
    _land(parts, work_dir + "/landing")
    SD.start_daily_kpi_stream(spark, work_dir + "/landing/*", cal, rates, work_dir + "/daily").awaitTermination()
    streamed = SD.current_daily_kpi(spark, work_dir + "/daily")
    batch = kpi.daily_kpi(clean.clean_trades(trades, cal, rates)[0])
    assert_same_rows(streamed.collect(), batch.collect(), rel=0, abs_=0, label="stream vs batch")


def test_a_backlog_of_small_files_takes_one_batch(spark, work_dir):
    from settlekit.sources import sinks
    _land([spark.createDataFrame([(f"f{n}.csv", 1, HEADER), (f"f{n}.csv", 2, line("A1")), (f"f{n}.csv", 3, line(f"B{n}"))], FEED_LINES)
           for n in range(5)], work_dir + "/landing")
    SI.start_trade_ingest(spark, work_dir + "/landing/*", work_dir + "/ingest").awaitTermination()
    assert len(sinks.commit_ids(spark, work_dir + "/ingest")) == 1
    rows = sorted((r["transaction_id"], r["file_name"]) for r in SI.ingested_trades(spark, work_dir + "/ingest").collect())
    assert rows == [("A1", "f0.csv"), *[(f"B{n}", f"f{n}.csv") for n in range(5)]]

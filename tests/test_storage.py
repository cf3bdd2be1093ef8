"""What jobs leave behind, what they share, and how they take landed files. All rows and lines are made up."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from settlekit.plans import analytics, catalog, kpis, refresh
from settlekit.sources import feed, sinks, staging, warehouse
from settlekit.sources.tables import read_table
from tests.conftest import TABLES

GOOD = "TXN1,2025-01-02,10,2025-01-06,FX,CP1,NA,USD,{value},1.00,1.00,5.0,Failed,{reason},True,EMP1"


@pytest.fixture()
def folder(sf0001, work_dir):
    os.mkdir(f"{work_dir}/data")
    for table in TABLES:
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{work_dir}/data/{table}.parquet")
    return f"{work_dir}/data"


@pytest.fixture()
def own_storage(spark, work_dir):
    """The jobs' shared folder, empty at first."""
    before = spark.conf.get("settlekit.work.dir")
    spark.conf.set("settlekit.work.dir", f"{work_dir}/own")
    yield f"{work_dir}/own/settlekit"
    spark.conf.set("settlekit.work.dir", before)


def test_refreshes_leave_a_set_number_of_versions_and_nothing_staged(spark, folder, own_storage):
    for _ in range(5):
        refresh.refresh_kpis(spark, folder)
    assert [d for d in os.listdir(own_storage) if os.listdir(f"{own_storage}/{d}")] == ["published"]
    for name in (*refresh.KPI_TABLES, "_commits"):
        assert len([d for d in os.listdir(f"{own_storage}/published/{name}") if not d.startswith(".")]) == refresh.VERSIONS_KEPT
    assert sinks.read_published(spark, f"{own_storage}/published", "daily_kpi").count() > 0


def test_nothing_is_left_after_the_session_was_stopped(sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = f"""
from pyspark.sql import SparkSession
from settlekit.plans import kpis
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {work!r}).getOrCreate())
assert kpis.daily_kpi(spark, {sf0001!r}).count() > 0
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", code], check=True, cwd=root, timeout=300)
    assert [files for _, _, files in os.walk(work) if files] == []


def test_views_share_one_dedupe_until_the_trades_change(spark, folder, monkeypatch):
    built = []
    dedupe = kpis.C.dedupe_trades
    monkeypatch.setattr(kpis.C, "dedupe_trades", lambda *a, **k: built.append(1) or dedupe(*a, **k))
    before = analytics.settlement_success_rate(spark, folder).agg(F.sum("settled_trades")).first()[0]
    analytics.revenue_trends(spark, folder).count()
    assert len(built) == 1
    trades = pd.read_parquet(f"{folder}/trades.parquet")
    trades[trades["status"] != "Settled"].to_parquet(f"{folder}/trades.parquet", coerce_timestamps="us")
    assert analytics.settlement_success_rate(spark, folder).agg(F.sum("settled_trades")).first()[0] == 0 < before
    assert len(built) == 2


def test_names_agree_after_a_table_was_replaced(spark, folder):
    catalog.register_analytics_views(spark, folder)
    count = lambda sql: spark.sql(sql).first()[0]
    ids, ranked = "SELECT count(DISTINCT transaction_id) FROM trades", "SELECT sum(total_trades) FROM vw_top_counterparties"
    views = [r["name"] for r in catalog.register_analytics_views(spark, folder).collect() if r["kind"] != "table"]
    first = {v: count(f"SELECT count(*) FROM {v}") for v in views}, count(ids)
    pd.read_parquet(f"{folder}/trades.parquet").head(500).to_parquet(f"{folder}/trades.parquet", coerce_timestamps="us")
    assert ({v: count(f"SELECT count(*) FROM {v}") for v in views}, count(ids)) == first
    catalog.register_analytics_views(spark, folder)
    assert count(ids) < first[1] and count(ids) >= count(ranked)


def test_a_load_that_stops_leaves_the_old_warehouse(spark, folder, own_storage, monkeypatch):
    refresh.load_warehouse(spark, folder)
    root = refresh.warehouse_root(spark)
    before = {t: sinks.read_published(spark, root, t).inputFiles() for t in warehouse.WAREHOUSE_TABLE_NAMES}
    with monkeypatch.context() as stop:
        stop.setattr(warehouse.sinks, "publish_tables", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.load_warehouse(spark, folder)
    assert {t: sinks.read_published(spark, root, t).inputFiles() for t in before} == before
    report = refresh.load_warehouse(spark, folder).collect()
    after = {t: sinks.read_published(spark, root, t) for t in before}
    assert all(not set(after[t].inputFiles()) & set(before[t]) for t in before)
    assert {r["table_name"]: r["loaded_rows"] for r in report} == {t: df.count() for t, df in after.items()}


def parsed(spark, lines):
    frame = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_number long, line string")
    return feed.parse_feed(frame).orderBy("line_number").collect()


def test_a_field_of_any_length_is_a_bad_line(spark):
    rows = parsed(spark, [GOOD.format(value="1.00", reason=f'"{part * 30_000}"') for part in ("ab", ",x", '""')] + ['"' * 99_999, "," * 60_000])
    assert all("failure_reason too long" in r["problems"] or "field count" in r["problems"] for r in rows) and all(r["is_bad"] for r in rows)


@pytest.mark.parametrize("reason, text", [
    ('"a, ""b"""', 'a, "b"'), ('5" pipe', '5" pipe'), ('""', None), ('" "', " "), ('a""b', 'a""b'), ("", None)])
def test_quotes(spark, reason, text):
    row = parsed(spark, [GOOD.format(value="1.00", reason=reason)])[0]
    assert (row["failure_reason"], row["problems"]) == (text, [])


@pytest.mark.parametrize("value, good", [("1.230000000001", False), ("1.234", False), ("1.230", True), ("-.5", True), ("7.", True), (".", False),
                                         ("", False), ("1e3", False), ("9" * 16, True), ("9" * 17, False), ("0" * 50_000 + "1", True), ("1\n", False)])
def test_amounts(spark, value, good):
    assert parsed(spark, [GOOD.format(value=value, reason="x")])[0]["is_bad"] is not good


@pytest.mark.parametrize("at_once", [40, 1_000])
def test_a_long_chain_of_files_is_settled_in_few_steps(spark, at_once, monkeypatch):
    # Each made-up file begins with the last trade of the one before, so every other one is refused.
    chain = spark.range(60).selectExpr("explode(array(id, id + 1)) as t", "id as f").selectExpr(
        "concat('T', t) as transaction_id", "format_string('f%03d', f) as file_name")
    staged = []
    stage = staging.stage
    monkeypatch.setattr(warehouse, "stage", lambda df, name: staged.append(name) or stage(df, name))
    got = {r["file_name"]: r["accepted"] for r in warehouse._settle_shared(chain, at_once).collect()}
    assert got == {f"f{i:03d}": i % 2 == 0 for i in range(60)}
    assert at_once < 1_000 or len(staged) <= 4


def test_foreign_keys_in_one_scan(spark, sf0001):
    tables = {t: read_table(spark, sf0001, t) for t in TABLES}
    found = analytics.Q.check_foreign_keys(tables["trades"], tables["trade_calendar"], tables["counterparties"], tables["employees"])
    assert found._jdf.queryExecution().sparkPlan().toString().count("trades.parquet") == 1

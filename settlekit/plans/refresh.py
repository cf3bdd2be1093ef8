"""Scheduled jobs: KPI refresh, digest, dashboard datasets, incremental merge,
file loads and exports.

Results are published as versioned table sets (``settlekit.sources.sinks``)
under a root folder: a run writes new versions and commits them together, so
a failed run changes nothing readers see. Cleaned trades are staged once per
run as a written table, which both shares them between the three rollups and
cuts the lineage a lost executor would otherwise recompute.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import clean as C
from settlekit.operators import dashboards as D
from settlekit.operators import kpi as K
from settlekit.operators import labels
from settlekit.operators import measures as M
from settlekit.operators import views as V
from settlekit.plans import merge
from settlekit.plans.kpis import first_deliveries
from settlekit.sources import feed
from settlekit.sources import sinks
from settlekit.sources.staging import removes_staged, stage
from settlekit.sources import warehouse as W
from settlekit.sources.tables import new_run_dir, read_table, shared_dir
from settlekit.schemas import TRADES
from settlekit.operators import dashboards as DS
from settlekit.operators.kpi import DAILY_KPI_SQL, MONTHLY_KPI_SQL, PERFORMANCE_DIGEST_SQL, REGION_KPI_SQL

log = logging.getLogger(__name__)

KPI_TABLES = ["daily_kpi", "monthly_kpi", "region_kpi"]
VERSIONS_KEPT = 3


@dataclass
class RefreshResult:
    run_id: str
    root: str
    row_counts: dict[str, int]
    duplicates_removed: int
    missing_numeric_cells: int
    clean: DataFrame


def refresh_kpis_to(spark: SparkSession, trades: DataFrame, cal: DataFrame, rates: DataFrame,
                    root: str) -> RefreshResult:
    """Full recompute of the three KPI tables, published as one set under ``root``.

    The currency gate and the fill medians run before anything is written; an
    unknown currency raises and leaves the published tables untouched.
    """
    run_id = sinks.new_run_id()
    dated = C.on_calendar(trades, cal)
    kept = stage(C.dedupe_trades(dated, ids_bound=trades), "kept-trades")
    clean, stats = C.clean_trades(trades, cal, rates, kept=kept)
    # The input count is independent of the staging write: run them together.
    rows_in, staged = sinks.run_concurrently([dated.count, lambda: stage(clean, "clean-trades")])
    rows_out = stats.rows_out
    tables = {
        "daily_kpi": K.daily_kpi(staged),
        "monthly_kpi": K.monthly_kpi(staged),
        "region_kpi": K.region_kpi(staged),
    }
    meta = {"duplicates_removed": rows_in - rows_out, "missing_numeric_cells": stats.missing_numeric_cells}
    sinks.publish_tables(spark, tables, root, run_id, meta, keep=VERSIONS_KEPT)
    counts = sinks.published_counts(spark, root, KPI_TABLES)
    print(f"Refresh {run_id}: {rows_in} rows in, removed {meta['duplicates_removed']} duplicate rows, "
          f"filled {meta['missing_numeric_cells']} numeric cells, {rows_out} rows out")
    for t in KPI_TABLES:
        print(f"{t}: {counts[t]} rows written")
    return RefreshResult(run_id, root, counts, meta["duplicates_removed"],
                         meta["missing_numeric_cells"], staged)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def warehouse_root(spark: SparkSession) -> str:
    """Where the warehouse lies: ``settlekit.warehouse.root`` or the shared folder."""
    return spark.conf.get("settlekit.warehouse.root", None) or f"{shared_dir(spark)}/settlekit/warehouse"


def _report(spark: SparkSession, counts: dict[str, int], key: str) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{key} string, row_count bigint")


def kpi_root(spark: SparkSession) -> str:
    """Where the jobs publish KPI tables: ``settlekit.kpi.root`` or the shared folder."""
    return spark.conf.get("settlekit.kpi.root", None) or f"{shared_dir(spark)}/settlekit/published"


@removes_staged
def refresh_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    trades, cal, rates = _tables(spark, data_dir, "trades", "trade_calendar", "fx_rates")
    result = refresh_kpis_to(spark, trades, cal, rates, kpi_root(spark))
    return _report(spark, result.row_counts, "table_name")


@removes_staged
def daily_refresh_with_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh (failures propagate), then the digest from the published tables;
    a digest failure is logged and yields an empty result."""
    trades, cal, rates = _tables(spark, data_dir, "trades", "trade_calendar", "fx_rates")
    root = kpi_root(spark)
    refresh_kpis_to(spark, trades, cal, rates, root)
    try:
        region = sinks.read_published(spark, root, "region_kpi")
        monthly = sinks.read_published(spark, root, "monthly_kpi")
        digest = K.performance_digest(region, monthly)
        rows = digest.collect()  # bounded: regions plus three months
        return spark.createDataFrame(rows, digest.schema)
    except Exception:
        log.exception("Performance digest failed; the refresh itself succeeded")
        return spark.createDataFrame([], K.DIGEST_SCHEMA)


def dashboard_datasets(daily: DataFrame, region: DataFrame, clean: DataFrame, deduped: DataFrame,
                       cal: DataFrame, counterparties: DataFrame, employees: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard dataset, unfiltered, from one KPI state."""
    ranking = V.counterparty_ranking(deduped, counterparties)
    productivity = V.employee_productivity(deduped, employees)
    return {
        "executive_scorecard": D.executive_scorecard(daily),
        "revenue_drilldown": D.revenue_drilldown(daily, cal),
        "region_mix": D.region_mix(daily),
        "revenue_by_asset_class": D.revenue_by_asset_class(clean),
        "settlement_trend": D.settlement_trend(daily),
        "region_scorecard": D.region_scorecard(region),
        "region_trend": D.region_trend(daily),
        "counterparty_risk_matrix": D.counterparty_risk_matrix(ranking),
        "department_drilldown": D.department_drilldown(productivity),
        "failure_reason_mix": D.failure_reason_mix(V.failed_trades_by_region(deduped)),
        "cost_trend": D.cost_trend(daily),
        "employee_productivity": productivity,
        "kpi_measures": M.kpi_measures(daily),
        "revenue_mom": M.revenue_mom(daily),
        "revenue_ytd": M.revenue_ytd(daily),
    }


@removes_staged
def dashboard_datasets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI refresh, then every dashboard dataset rebuilt from the published KPI
    state and the staged cleaned trades, published together as one set."""
    trades, cal, rates, cps, emps = _tables(spark, data_dir, "trades", "trade_calendar", "fx_rates",
                                            "counterparties", "employees")
    root = kpi_root(spark)
    result = refresh_kpis_to(spark, trades, cal, rates, root)
    # This run's own tables, whatever another run publishes meanwhile.
    daily, region = (spark.read.parquet(f"{root}/{t}/v={result.run_id}") for t in ("daily_kpi", "region_kpi"))
    deduped = first_deliveries(spark, data_dir)
    datasets = dashboard_datasets(daily, region, result.clean, deduped, cal, cps, emps)
    droot = f"{root}/dashboards"
    sinks.publish_tables(spark, datasets, droot, result.run_id, keep=VERSIONS_KEPT)
    counts = sinks.published_counts(spark, droot, list(datasets))
    return _report(spark, counts, "dataset")


def incremental_kpi_merge_to(spark: SparkSession, trades: DataFrame, cal: DataFrame, rates: DataFrame,
                             root: str, cutoff: dt.datetime) -> DataFrame:
    """Merge trades loaded since the last recorded cutoff into the published
    daily KPI table and return the rows that are new or changed.

    When ``root`` holds no state yet, the state before is built from trades
    loaded before ``cutoff`` (kept rows and the daily table over them). A run
    then reads only rows loaded at or after the recorded cutoff, adds their new first
    deliveries to the kept state and recomputes just the groups they touch (or
    whose filled cells moved with the medians). The new cutoff is recorded.
    """
    commit = sinks.latest_commit(spark, root, merge.TABLE)
    if commit is None:
        before = trades.where(F.col("loaded_at") < F.lit(cutoff))
        merge.merge_new_rows(spark, before, cal, rates, root, "before-cutoff", cutoff.isoformat())
        new_rows = trades.where(F.col("loaded_at") >= F.lit(cutoff))
    else:
        since = dt.datetime.fromisoformat(commit["cutoff"]) if commit.get("cutoff") else cutoff
        new_rows = trades.where(F.col("loaded_at") >= F.lit(since))
    latest = merge.latest_load(new_rows)
    return merge.merge_new_rows(spark, new_rows, cal, rates, root, sinks.new_run_id(), latest)


DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@removes_staged
def incremental_kpi_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    trades, cal, rates = _tables(spark, data_dir, "trades", "trade_calendar", "fx_rates")
    root = spark.conf.get("settlekit.merge.root", None) or new_run_dir(spark, "incremental")
    return incremental_kpi_merge_to(spark, trades, cal, rates, root, cutoff)


def load_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.load_trade_files(read_table(spark, data_dir, "trade_feed_lines"))


def rejected_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.rejected_trade_files(read_table(spark, data_dir, "trade_feed_lines"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.reconcile_counts(read_table(spark, data_dir, "trade_feed_lines"))


@removes_staged
def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, cal, cps, emps = _tables(spark, data_dir, "trade_feed_lines", "trade_calendar",
                                    "counterparties", "employees")
    return W.load_warehouse(spark, lines, cal, cps, emps, warehouse_root(spark)).report


def _landed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _tables(spark, data_dir, "trade_landing_lines", "trade_calendar", "counterparties", "employees")


def load_warehouse_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, whether the warehouse load takes it and, if not, why."""
    lines, *dims = _landed(spark, data_dir)
    return W.file_decisions(lines, W.checked_lines(lines, *dims))


def repair_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from landed files, then add the sound trades of refused ones to it
    and set their faulty lines aside; returns the trades recovered."""
    lines, *dims = _landed(spark, data_dir)
    root = warehouse_root(spark)
    load = W.load_warehouse(spark, lines, *dims, root)
    recovered, faulty = W.recover_trades(W.checked_lines(lines, *dims), load.decisions)
    recovered = stage(recovered, "recovered")
    print(f"{W.add_recovered(spark, recovered, faulty, lines, root)} trades of refused files added to the warehouse")
    return recovered


def correct_trade_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trades, one row per id, with corrected labels; returns the labels that were
    not exactly known, with their corrections."""
    trades, known = first_deliveries(spark, data_dir), labels.known_labels(read_table(spark, data_dir, "fx_rates"))
    sinks.publish_tables(spark, {"trades": labels.corrected_trades(trades, known)}, f"{shared_dir(spark)}/settlekit/corrected", keep=VERSIONS_KEPT)
    return labels.label_corrections(trades, known)


@removes_staged
def refresh_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from landed files, then rebuild the KPI tables from the
    trades it accepted; returns the daily KPI table of this run."""
    lines, cal, cps, emps = _landed(spark, data_dir)
    load = W.load_warehouse(spark, lines, cal, cps, emps, warehouse_root(spark))
    root = kpi_root(spark)
    result = refresh_kpis_to(spark, load.trades.drop("file_name", "line_number"), cal,
                             read_table(spark, data_dir, "fx_rates"), root)
    return spark.read.parquet(f"{root}/daily_kpi/v={result.run_id}")


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trades as CSV to a fresh folder and read the folder back."""
    path = new_run_dir(spark, "export") + "/trades_csv"
    sinks.export_csv(read_table(spark, data_dir, "trades"), path, mode="overwrite")
    return sinks.read_csv(spark, path, TRADES)


# Reference SQL (DuckDB) for what the jobs return.
def _count_rows(pairs: list[tuple[str, str]], key: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS {key}, (SELECT count(*) FROM ({sql}))::BIGINT AS row_count" for name, sql in pairs
    )


REFRESH_KPIS_SQL = _count_rows(
    [("daily_kpi", DAILY_KPI_SQL), ("monthly_kpi", MONTHLY_KPI_SQL), ("region_kpi", REGION_KPI_SQL)], "table_name"
)

DAILY_REFRESH_WITH_DIGEST_SQL = PERFORMANCE_DIGEST_SQL

DASHBOARD_DATASETS_REFRESH_SQL = _count_rows(
    [
        ("executive_scorecard", DS.EXECUTIVE_SCORECARD_SQL),
        ("revenue_drilldown", DS.REVENUE_DRILLDOWN_SQL),
        ("region_mix", DS.REGION_MIX_SQL),
        ("revenue_by_asset_class", DS.REVENUE_BY_ASSET_CLASS_SQL),
        ("settlement_trend", DS.SETTLEMENT_TREND_SQL),
        ("region_scorecard", DS.REGION_SCORECARD_SQL),
        ("region_trend", DS.REGION_TREND_SQL),
        ("counterparty_risk_matrix", DS.COUNTERPARTY_RISK_MATRIX_SQL),
        ("department_drilldown", DS.DEPARTMENT_DRILLDOWN_SQL),
        ("failure_reason_mix", DS.FAILURE_REASON_MIX_SQL),
        ("cost_trend", DS.COST_TREND_SQL),
        ("employee_productivity", V.EMPLOYEE_PRODUCTIVITY_SQL),
        ("kpi_measures", M.KPI_MEASURES_SQL),
        ("revenue_mom", M.REVENUE_MOM_SQL),
        ("revenue_ytd", M.REVENUE_YTD_SQL),
    ],
    "dataset",
)

EXPORT_TABLE_CSV_SQL = "SELECT * REPLACE (NULLIF(failure_reason, '') AS failure_reason) FROM trades"

# Daily KPI rows over all trades that are new or differ from the table over
# trades loaded before the default cutoff.
_BEFORE_CUTOFF = "(SELECT * FROM trades WHERE loaded_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') t "
INCREMENTAL_KPI_MERGE_SQL = (
    f"SELECT * FROM ({DAILY_KPI_SQL}) EXCEPT "
    f"SELECT * FROM ({DAILY_KPI_SQL.replace('FROM trades t ', 'FROM ' + _BEFORE_CUTOFF)})"
)

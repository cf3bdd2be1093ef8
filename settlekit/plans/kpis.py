"""Jobs that read the warehouse tables from a folder and return KPI results.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet file
per table (``trades.parquet``, ``trade_calendar.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.operators import clean as C
from settlekit.operators import kpi as K
from settlekit.sources.sinks import run_concurrently
from settlekit.sources.staging import shared, stage
from settlekit.sources.tables import read_table, table_paths


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades reduced to the first delivery of each id, deduplicated once for all queries
    over the same trades file."""
    return shared(spark, "first-deliveries", table_paths(data_dir, "trades"),
                  lambda: stage(C.dedupe_trades(read_table(spark, data_dir, "trades")), "first-deliveries"))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trades; prints rows in, duplicates removed, cells filled and rows out.

    The kept rows (calendar-dated first deliveries), their medians and counts are worked out
    once for all queries over the same files."""
    def build():
        trades, cal, rates = (read_table(spark, data_dir, t) for t in ("trades", "trade_calendar", "fx_rates"))
        kept, rows_in = run_concurrently([lambda: stage(C.kept_trades(trades, cal), "kept-trades"), C.on_calendar(trades, cal).count])
        out, stats = C.clean_trades(trades, cal, rates, kept=kept)
        stats.rows_in = rows_in
        return out, stats

    out, stats = shared(spark, "cleaned-trades", table_paths(data_dir, "trades", "trade_calendar", "fx_rates"), build)
    print(stats.summary())
    return out


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.daily_kpi(cleaned(spark, data_dir))


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.monthly_kpi(cleaned(spark, data_dir))


def region_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.region_kpi(cleaned(spark, data_dir))


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.latest_months(monthly_kpi(spark, data_dir))


def performance_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned(spark, data_dir)
    return K.performance_digest(K.region_kpi(clean), K.monthly_kpi(clean))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_deliveries(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_report(read_table(spark, data_dir, "trades"),
                             read_table(spark, data_dir, "trade_calendar"))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.impute_report(read_table(spark, data_dir, "trades"))


def unknown_currencies(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    trades, rates = read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "fx_rates")
    if strict:
        C.require_known_currencies(trades, rates)
    return C.unknown_currencies(trades, rates)

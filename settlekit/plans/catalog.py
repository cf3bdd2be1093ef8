"""Named, read-only access to warehouse tables, KPI tables and analytic views.

Names are session temporary views over DataFrames: ad-hoc ``SELECT``s plan
through Catalyst like any query. Each view is a projection, which Spark refuses as
the target of an INSERT, so nothing can be written through these names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import clean as C
from settlekit.operators import kpi as K
from settlekit.operators import views as V
from settlekit.sources.sinks import run_concurrently
from settlekit.sources.staging import shared, stage
from settlekit.sources.tables import read_table, table_paths

VIEW_NAMES = {
    "vw_daily_transaction_volume": "daily_transaction_volume",
    "vw_settlement_success_rate": "settlement_success_rate",
    "vw_failed_trades_by_region": "failed_trades_by_region",
    "vw_revenue_trends": "revenue_trends",
    "vw_top_counterparties": "counterparty_ranking",
    "vw_sla_adherence": "sla_adherence",
    "vw_operational_cost_analysis": "operational_cost_analysis",
    "vw_employee_productivity": "employee_productivity",
}


def analytics_relations(tables: dict[str, DataFrame], clean: DataFrame, deduped: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """name -> (kind, DataFrame) for the 15 exposed names. ``deduped`` holds the first
    delivery of each of the trades, ``clean`` the cleaned ones."""
    cal = tables["trade_calendar"]
    views = {
        "vw_daily_transaction_volume": V.daily_transaction_volume(deduped, cal),
        "vw_settlement_success_rate": V.settlement_success_rate(deduped),
        "vw_failed_trades_by_region": V.failed_trades_by_region(deduped),
        "vw_revenue_trends": V.revenue_trends(deduped, cal),
        "vw_top_counterparties": V.counterparty_ranking(deduped, tables["counterparties"]),
        "vw_sla_adherence": V.sla_adherence(deduped),
        "vw_operational_cost_analysis": V.operational_cost_analysis(deduped),
        "vw_employee_productivity": V.employee_productivity(deduped, tables["employees"]),
    }
    out: dict[str, tuple[str, DataFrame]] = {}
    for name in ("trades", "counterparties", "employees", "trade_calendar"):
        out[name] = ("table", tables[name])
    out["daily_kpi"] = ("kpi_table", K.daily_kpi(clean))
    out["monthly_kpi"] = ("kpi_table", K.monthly_kpi(clean))
    out["region_kpi"] = ("kpi_table", K.region_kpi(clean))
    for name, df in views.items():
        out[name] = ("view", df)
    return out


def register_views(spark: SparkSession, relations: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Register each relation as a temporary view; return (name, kind) rows."""
    for name, (_, df) in relations.items():
        df.select(*[F.col(c).alias(c) for c in df.columns]).createOrReplaceTempView(name)
    return spark.createDataFrame([(n, k) for n, (k, _) in relations.items()], "name string, kind string")


def register_analytics_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the 15 names over one state of the tables.

    That state is copied once, so that the names go on agreeing with each other when a table
    is replaced. Registering again takes up the new state.
    """
    def build() -> dict[str, tuple[str, DataFrame]]:
        tables = dict(zip(names, run_concurrently([lambda n=n: stage(read_table(spark, data_dir, n), f"state-{n}") for n in names])))
        cal = tables["trade_calendar"]
        kept, deduped = run_concurrently([lambda: stage(C.kept_trades(tables["trades"], cal), "state-kept"),
                                          lambda: stage(C.dedupe_trades(tables["trades"]), "state-first")])
        clean, _ = C.clean_trades(tables["trades"], cal, tables["fx_rates"], kept=kept)
        return analytics_relations(tables, clean, deduped)

    names = ["trades", "counterparties", "employees", "trade_calendar", "fx_rates"]
    return register_views(spark, shared(spark, "analytic-names", table_paths(data_dir, *names), build))


# Reference SQL (DuckDB): the names exposed and their kinds.
REGISTER_ANALYTICS_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{n}', '{k}')"
    for n, k in [("trades", "table"), ("counterparties", "table"), ("employees", "table"),
                 ("trade_calendar", "table"), ("daily_kpi", "kpi_table"), ("monthly_kpi", "kpi_table"),
                 ("region_kpi", "kpi_table")] + [(v, "view") for v in VIEW_NAMES]
) + ") AS t(name, kind)"

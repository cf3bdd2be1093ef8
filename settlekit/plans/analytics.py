"""Jobs over the warehouse folder: views, checks, profiles, measures,
dashboards, business rules, questions, approximations and forecasts.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame (some run a
small aggregate first to fix a default date or rank bound).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from settlekit.operators import approx as A
from settlekit.operators import clean as C
from settlekit.operators import dashboards as D
from settlekit.operators import development as DV
from settlekit.operators import forecast as FC
from settlekit.operators import kpi as K
from settlekit.operators import measures as M
from settlekit.operators import model as MD
from settlekit.operators import prediction as PR
from settlekit.operators import profile as P
from settlekit.operators import quality as Q
from settlekit.operators import questions as N
from settlekit.operators import risk as RK
from settlekit.operators import rules as R
from settlekit.operators import views as V
from settlekit.plans.kpis import cleaned, first_deliveries
from settlekit.sources.staging import stage
from settlekit.sources.tables import ensure_checkpoint_dir, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_deliveries(spark, data_dir)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.daily_kpi(cleaned(spark, data_dir))


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: _t(spark, data_dir, n) for n in Q.WAREHOUSE_TABLES}


# Analytic views ---------------------------------------------------------------

def daily_transaction_volume(spark, data_dir):
    return V.daily_transaction_volume(_deduped(spark, data_dir), _t(spark, data_dir, "trade_calendar"))


def settlement_success_rate(spark, data_dir):
    return V.settlement_success_rate(_deduped(spark, data_dir))


def failed_trades_by_region(spark, data_dir):
    return V.failed_trades_by_region(_deduped(spark, data_dir))


def revenue_trends(spark, data_dir):
    return V.revenue_trends(_deduped(spark, data_dir), _t(spark, data_dir, "trade_calendar"))


def counterparty_ranking(spark, data_dir):
    return V.counterparty_ranking(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"))


def sla_adherence(spark, data_dir):
    return V.sla_adherence(_deduped(spark, data_dir))


def operational_cost_analysis(spark, data_dir):
    return V.operational_cost_analysis(_deduped(spark, data_dir))


def employee_productivity(spark, data_dir):
    return V.employee_productivity(_deduped(spark, data_dir), _t(spark, data_dir, "employees"))


def service_matrix(spark, data_dir):
    return MD.service_matrix(_deduped(spark, data_dir), *(_t(spark, data_dir, n) for n in ("trade_calendar", "counterparties", "employees")))


# Constraint checks ------------------------------------------------------------

def check_not_null(spark, data_dir, strict: bool = False):
    out = Q.check_not_null(_warehouse(spark, data_dir))
    return Q.strict(out, "NOT NULL check", "null_count") if strict else out


def check_primary_key(spark, data_dir, strict: bool = False):
    out = Q.check_primary_key(_warehouse(spark, data_dir))
    return Q.strict(out, "primary key check") if strict else out


def check_foreign_keys(spark, data_dir, strict: bool = False):
    out = Q.check_foreign_keys(_t(spark, data_dir, "trades"), _t(spark, data_dir, "trade_calendar"),
                               _t(spark, data_dir, "counterparties"), _t(spark, data_dir, "employees"))
    return Q.strict(out, "foreign key check") if strict else out


def check_domains(spark, data_dir, strict: bool = False):
    out = Q.check_domains(_warehouse(spark, data_dir))
    return Q.strict(out, "domain check", "violations") if strict else out


def late_arrival_report(spark, data_dir):
    return Q.late_arrival_report(_deduped(spark, data_dir))


# Data profile -----------------------------------------------------------------

def processing_time_by_status(spark, data_dir):
    return P.processing_time_by_status(_deduped(spark, data_dir))


def value_time_correlation(spark, data_dir):
    return P.value_time_correlation(_deduped(spark, data_dir))


def overall_rates(spark, data_dir):
    return P.overall_rates(_deduped(spark, data_dir))


def region_share(spark, data_dir):
    return P.region_share(_deduped(spark, data_dir))


# Measures ---------------------------------------------------------------------

def kpi_measures(spark, data_dir):
    return M.kpi_measures(_daily(spark, data_dir))


def revenue_mom(spark, data_dir):
    return M.revenue_mom(_daily(spark, data_dir))


def revenue_ytd(spark, data_dir):
    return M.revenue_ytd(_daily(spark, data_dir))


def counterparty_revenue_share(spark, data_dir):
    return M.counterparty_revenue_share(counterparty_ranking(spark, data_dir))


def employee_sla_mean(spark, data_dir):
    return M.employee_sla_mean(employee_productivity(spark, data_dir))


# Dashboard datasets -----------------------------------------------------------

def executive_scorecard(spark, data_dir):
    return D.executive_scorecard(_daily(spark, data_dir))


def sliced_scorecard(spark, data_dir, start=None, end=None, regions=None):
    return D.sliced_scorecard(_daily(spark, data_dir), start, end, regions)


def revenue_drilldown(spark, data_dir):
    return D.revenue_drilldown(_daily(spark, data_dir), _t(spark, data_dir, "trade_calendar"))


def region_mix(spark, data_dir):
    return D.region_mix(_daily(spark, data_dir))


def revenue_by_asset_class(spark, data_dir):
    return D.revenue_by_asset_class(cleaned(spark, data_dir))


def settlement_trend(spark, data_dir):
    return D.settlement_trend(_daily(spark, data_dir))


def region_scorecard(spark, data_dir):
    return D.region_scorecard(K.region_kpi(cleaned(spark, data_dir)))


def region_trend(spark, data_dir):
    return D.region_trend(_daily(spark, data_dir))


def counterparty_risk_matrix(spark, data_dir):
    return D.counterparty_risk_matrix(counterparty_ranking(spark, data_dir))


def department_drilldown(spark, data_dir):
    return D.department_drilldown(employee_productivity(spark, data_dir))


def failure_reason_mix(spark, data_dir):
    return D.failure_reason_mix(failed_trades_by_region(spark, data_dir))


def cost_trend(spark, data_dir):
    return D.cost_trend(_daily(spark, data_dir))


def top_counterparties(spark, data_dir):
    return D.top_counterparties(counterparty_ranking(spark, data_dir), 15)


def most_failing_counterparties(spark, data_dir):
    return D.most_failing_counterparties(counterparty_ranking(spark, data_dir), 1)


def forecast_kpis(spark, data_dir):
    return FC.forecast_kpis(_daily(spark, data_dir))


# Business rules ---------------------------------------------------------------

def build_calendar(spark, data_dir):
    cal = _t(spark, data_dir, "trade_calendar")
    return R.build_calendar(R.calendar_bounds(cal))


def trading_days(spark, data_dir):
    return R.trading_days(_t(spark, data_dir, "trade_calendar"))


def settlement_date_audit(spark, data_dir):
    return R.settlement_date_audit(_deduped(spark, data_dir))


def flag_near_holiday(spark, data_dir):
    return R.flag_near_holiday(_deduped(spark, data_dir), _t(spark, data_dir, "trade_calendar")).select(
        "transaction_id", "settlement_date", "near_holiday")


def flag_new_counterparty(spark, data_dir):
    return R.flag_new_counterparty(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties")).select(
        "transaction_id", "counterparty_id", "days_since_onboard", "is_new_counterparty")


def score_failure_risk(spark, data_dir):
    return R.score_failure_risk(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"),
                                _t(spark, data_dir, "trade_calendar"))


def calibrate_failure_risk(spark, data_dir):
    return R.calibrate_failure_risk(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"),
                                    _t(spark, data_dir, "trade_calendar"))


def counterparty_risk_review(spark, data_dir):
    return R.counterparty_risk_review(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"),
                                      _t(spark, data_dir, "trade_calendar"))


def sla_flag_audit(spark, data_dir):
    return R.sla_flag_audit(_deduped(spark, data_dir))


def expected_revenue_gap(spark, data_dir):
    return R.expected_revenue_gap(_deduped(spark, data_dir))


def expected_cost_gap(spark, data_dir):
    return R.expected_cost_gap(_deduped(spark, data_dir))


def expected_processing_time_gap(spark, data_dir):
    return R.expected_processing_time_gap(_deduped(spark, data_dir))


def audit_region_rules(spark, data_dir):
    return R.audit_region_rules(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"),
                                _t(spark, data_dir, "employees"))


# Questions --------------------------------------------------------------------

def failure_drivers(spark, data_dir):
    # Staged, as the latest date is read before the rows are counted.
    needed = _deduped(spark, data_dir).select("trade_date", "region", "status", "failure_reason")
    return N.failure_drivers(stage(needed, "failure-drivers"))


def recent_revenue_trend(spark, data_dir):
    return N.recent_revenue_trend(_daily(spark, data_dir))


def day_over_day(spark, data_dir):
    return N.day_over_day(_daily(spark, data_dir))


def sla_drivers(spark, data_dir):
    return N.sla_drivers(stage(sla_adherence(spark, data_dir), "sla-drivers"))


def rank_regions(spark, data_dir):
    return N.rank_regions(K.region_kpi(cleaned(spark, data_dir)))


# Approximations ---------------------------------------------------------------

def approx_active_counterparties(spark, data_dir):
    return A.approx_active_counterparties(cleaned(spark, data_dir))


def approx_processing_time_quantiles(spark, data_dir):
    return A.approx_processing_time_quantiles(_deduped(spark, data_dir))


def approx_impute_medians(spark, data_dir):
    return A.approx_impute_medians(_deduped(spark, data_dir))


# Risk -------------------------------------------------------------------------

def revenue_growth_by_region(spark, data_dir):
    return M.revenue_growth_by_region(_daily(spark, data_dir))


def flag_kpi_risks(spark, data_dir):
    return RK.flag_kpi_risks(cleaned(spark, data_dir))


def counterparty_peak_exposure(spark, data_dir):
    return RK.counterparty_peak_exposure(cleaned(spark, data_dir), _t(spark, data_dir, "counterparties"))


def trade_restatements(spark, data_dir):
    return C.trade_restatements(_t(spark, data_dir, "trades"))


def predict_settlement_failures(spark, data_dir, cutoff=dt.date(2026, 4, 1)):
    ensure_checkpoint_dir(spark)
    return PR.predict_settlement_failures(_deduped(spark, data_dir), _t(spark, data_dir, "counterparties"),
                                          _t(spark, data_dir, "trade_calendar"), cutoff)


def counterparty_default_exposure(spark, data_dir):
    return RK.counterparty_default_exposure(cleaned(spark, data_dir), _t(spark, data_dir, "counterparties"))


# Development ------------------------------------------------------------------

def explain_profit_change(spark, data_dir):
    return DV.explain_profit_change(cleaned(spark, data_dir))


def onboarding_cohorts(spark, data_dir):
    return DV.onboarding_cohorts(cleaned(spark, data_dir), _t(spark, data_dir, "counterparties"))


def backtest_kpi_forecasts(spark, data_dir):
    return FC.backtest_kpi_forecasts(_daily(spark, data_dir))

"""Each job against DuckDB reference SQL that states what it returns (sf0.01)."""

from __future__ import annotations

import pytest

from settlekit.operators import (clean, dashboards, development, kpi, labels, measures, model, profile, quality, questions,
                                 risk, rules, views)
from settlekit.plans import analytics as AN
from settlekit.plans import kpis as KP
from settlekit.plans import refresh as RF
from tests.compare import assert_matches_sql

CASES = {
    "clean_trades": (KP.clean_trades, clean.CLEAN_TRADES_SQL),
    "dedupe_trades": (KP.dedupe_trades, clean.DEDUPE_TRADES_SQL),
    "cleaning_report": (KP.cleaning_report, clean.CLEANING_REPORT_SQL),
    "impute_medians": (KP.impute_medians, clean.IMPUTE_MEDIANS_SQL),
    "unknown_currencies": (KP.unknown_currencies, clean.UNKNOWN_CURRENCIES_SQL),
    "daily_kpi": (KP.daily_kpi, kpi.DAILY_KPI_SQL),
    "monthly_kpi": (KP.monthly_kpi, kpi.MONTHLY_KPI_SQL),
    "region_kpi": (KP.region_kpi, kpi.REGION_KPI_SQL),
    "latest_months": (KP.latest_months, kpi.LATEST_MONTHS_SQL),
    "performance_digest": (KP.performance_digest, kpi.PERFORMANCE_DIGEST_SQL),
    "daily_transaction_volume": (AN.daily_transaction_volume, views.DAILY_TRANSACTION_VOLUME_SQL),
    "settlement_success_rate": (AN.settlement_success_rate, views.SETTLEMENT_SUCCESS_RATE_SQL),
    "failed_trades_by_region": (AN.failed_trades_by_region, views.FAILED_TRADES_BY_REGION_SQL),
    "revenue_trends": (AN.revenue_trends, views.REVENUE_TRENDS_SQL),
    "counterparty_ranking": (AN.counterparty_ranking, views.COUNTERPARTY_RANKING_SQL),
    "sla_adherence": (AN.sla_adherence, views.SLA_ADHERENCE_SQL),
    "operational_cost_analysis": (AN.operational_cost_analysis, views.OPERATIONAL_COST_ANALYSIS_SQL),
    "employee_productivity": (AN.employee_productivity, views.EMPLOYEE_PRODUCTIVITY_SQL),
    "service_matrix": (AN.service_matrix, model.SERVICE_MATRIX_SQL),
    "check_not_null": (AN.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_primary_key": (AN.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_keys": (AN.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "check_domains": (AN.check_domains, quality.CHECK_DOMAINS_SQL),
    "late_arrival_report": (AN.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "processing_time_by_status": (AN.processing_time_by_status, profile.PROCESSING_TIME_BY_STATUS_SQL),
    "value_time_correlation": (AN.value_time_correlation, profile.VALUE_TIME_CORRELATION_SQL),
    "overall_rates": (AN.overall_rates, profile.OVERALL_RATES_SQL),
    "region_share": (AN.region_share, profile.REGION_SHARE_SQL),
    "kpi_measures": (AN.kpi_measures, measures.KPI_MEASURES_SQL),
    "revenue_mom": (AN.revenue_mom, measures.REVENUE_MOM_SQL),
    "revenue_ytd": (AN.revenue_ytd, measures.REVENUE_YTD_SQL),
    "executive_scorecard": (AN.executive_scorecard, dashboards.EXECUTIVE_SCORECARD_SQL),
    "sliced_scorecard": (AN.sliced_scorecard, dashboards.SLICED_SCORECARD_SQL),
    "revenue_drilldown": (AN.revenue_drilldown, dashboards.REVENUE_DRILLDOWN_SQL),
    "region_mix": (AN.region_mix, dashboards.REGION_MIX_SQL),
    "revenue_by_asset_class": (AN.revenue_by_asset_class, dashboards.REVENUE_BY_ASSET_CLASS_SQL),
    "settlement_trend": (AN.settlement_trend, dashboards.SETTLEMENT_TREND_SQL),
    "cost_trend": (AN.cost_trend, dashboards.COST_TREND_SQL),
    "region_trend": (AN.region_trend, dashboards.REGION_TREND_SQL),
    "region_scorecard": (AN.region_scorecard, dashboards.REGION_SCORECARD_SQL),
    "counterparty_risk_matrix": (AN.counterparty_risk_matrix, dashboards.COUNTERPARTY_RISK_MATRIX_SQL),
    "top_counterparties": (AN.top_counterparties, dashboards.TOP_COUNTERPARTIES_SQL),
    "most_failing_counterparties": (AN.most_failing_counterparties, dashboards.MOST_FAILING_COUNTERPARTIES_SQL),
    "counterparty_revenue_share": (AN.counterparty_revenue_share, dashboards.COUNTERPARTY_REVENUE_SHARE_SQL),
    "department_drilldown": (AN.department_drilldown, dashboards.DEPARTMENT_DRILLDOWN_SQL),
    "employee_sla_mean": (AN.employee_sla_mean, dashboards.EMPLOYEE_SLA_MEAN_SQL),
    "failure_reason_mix": (AN.failure_reason_mix, dashboards.FAILURE_REASON_MIX_SQL),
    "build_calendar": (AN.build_calendar, rules.BUILD_CALENDAR_SQL),
    "trading_days": (AN.trading_days, rules.TRADING_DAYS_SQL),
    "settlement_date_audit": (AN.settlement_date_audit, rules.SETTLEMENT_DATE_AUDIT_SQL),
    "flag_near_holiday": (AN.flag_near_holiday, rules.FLAG_NEAR_HOLIDAY_SQL),
    "flag_new_counterparty": (AN.flag_new_counterparty, rules.FLAG_NEW_COUNTERPARTY_SQL),
    "score_failure_risk": (AN.score_failure_risk, rules.SCORE_FAILURE_RISK_SQL),
    "calibrate_failure_risk": (AN.calibrate_failure_risk, rules.CALIBRATE_FAILURE_RISK_SQL),
    "counterparty_risk_review": (AN.counterparty_risk_review, rules.COUNTERPARTY_RISK_REVIEW_SQL),
    "sla_flag_audit": (AN.sla_flag_audit, rules.SLA_FLAG_AUDIT_SQL),
    "expected_revenue_gap": (AN.expected_revenue_gap, rules.EXPECTED_REVENUE_GAP_SQL),
    "expected_cost_gap": (AN.expected_cost_gap, rules.EXPECTED_COST_GAP_SQL),
    "expected_processing_time_gap": (AN.expected_processing_time_gap, rules.EXPECTED_PROCESSING_TIME_GAP_SQL),
    "audit_region_rules": (AN.audit_region_rules, rules.AUDIT_REGION_RULES_SQL),
    "failure_drivers": (AN.failure_drivers, questions.FAILURE_DRIVERS_SQL),
    "recent_revenue_trend": (AN.recent_revenue_trend, questions.RECENT_REVENUE_TREND_SQL),
    "day_over_day": (AN.day_over_day, questions.DAY_OVER_DAY_SQL),
    "sla_drivers": (AN.sla_drivers, questions.SLA_DRIVERS_SQL),
    "rank_regions": (AN.rank_regions, questions.RANK_REGIONS_SQL),
    "revenue_growth_by_region": (AN.revenue_growth_by_region, measures.REVENUE_GROWTH_BY_REGION_SQL),
    "flag_kpi_risks": (AN.flag_kpi_risks, risk.FLAG_KPI_RISKS_SQL),
    "counterparty_peak_exposure": (AN.counterparty_peak_exposure, risk.COUNTERPARTY_PEAK_EXPOSURE_SQL),
    "counterparty_default_exposure": (AN.counterparty_default_exposure, risk.COUNTERPARTY_DEFAULT_EXPOSURE_SQL),
    "explain_profit_change": (AN.explain_profit_change, development.EXPLAIN_PROFIT_CHANGE_SQL),
    "onboarding_cohorts": (AN.onboarding_cohorts, development.ONBOARDING_COHORTS_SQL),
    "correct_trade_labels": (RF.correct_trade_labels, labels.CORRECT_TRADE_LABELS_SQL),
    "trade_restatements": (AN.trade_restatements, clean.TRADE_RESTATEMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck001, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf001), duck001, sql, label=name, abs_=1e-6 if "profit_change" in name else 1e-9)

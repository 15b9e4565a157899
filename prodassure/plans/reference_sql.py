"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each statement reads the input tables as views named after them. The
statements live beside the code they check; this module only collects them
under the names of the jobs in ``prodassure.plans.jobs`` and
``prodassure.streaming.jobs``.
"""

from __future__ import annotations

from prodassure.operators import quality
from prodassure.operators.cleaning import (
    CLEAN_PRODUCTION_SQL,
    CONVERT_TO_BOE_SQL,
    FLAG_SHUT_IN_SQL,
    NULL_AUDIT_SQL,
    PARSE_REPORT_MONTH_SQL,
    QUARANTINE_INVALID_RETURNS_SQL,
    UNIT_FILTER_SQL,
)
from prodassure.operators.decline import (
    DECLINE_FIT_LOGLINEAR_SQL,
    DECLINE_INITIAL_ESTIMATE_SQL,
    FIT_SAMPLE_SIZES_SQL,
    FIT_SAMPLE_SQL,
)
from prodassure.operators.latest import LATEST_RETURNS_SQL
from prodassure.operators.timeaxis import CALENDAR_TIME_INDEX_SQL, TIME_INDEX_SQL
from prodassure.plans.browser import NET_REVENUE_AT_RISK_SQL
from prodassure.streaming.jobs import MONTHLY_ARRIVALS_SQL


def reference_sql() -> dict[str, str]:
    return {
        "clean_production": CLEAN_PRODUCTION_SQL,
        "parse_report_month": PARSE_REPORT_MONTH_SQL,
        "unit_filter": UNIT_FILTER_SQL,
        "quarantine_invalid_returns": QUARANTINE_INVALID_RETURNS_SQL,
        "time_index": TIME_INDEX_SQL,
        "calendar_time_index": CALENDAR_TIME_INDEX_SQL,
        "null_reading_audit": quality.NULL_READING_AUDIT_SQL,
        "unit_catalogue": quality.UNIT_CATALOGUE_SQL,
        "duplicate_unit_months": quality.DUPLICATE_UNIT_MONTHS_SQL,
        "absent_months": quality.ABSENT_MONTHS_SQL,
        "unit_name_variants": quality.UNIT_NAME_VARIANTS_SQL,
        "late_returns": quality.LATE_RETURNS_SQL,
        "revision_impact": quality.REVISION_IMPACT_SQL,
        "yearly_production": quality.YEARLY_PRODUCTION_SQL,
        "shut_in_rate_by_month": quality.SHUT_IN_RATE_BY_MONTH_SQL,
        "register_coverage": quality.REGISTER_COVERAGE_SQL,
        "shut_in_episodes": quality.SHUT_IN_EPISODES_SQL,
        "unit_row_heavy_hitters": quality.UNIT_ROW_HEAVY_HITTERS_SQL,
        "sea_temperature_correlation": quality.SEA_TEMPERATURE_CORRELATION_SQL,
        "fit_sample_sizes": FIT_SAMPLE_SIZES_SQL,
        "decline_initial_estimate": DECLINE_INITIAL_ESTIMATE_SQL,
        "decline_fit_loglinear": DECLINE_FIT_LOGLINEAR_SQL,
        "net_revenue_at_risk": NET_REVENUE_AT_RISK_SQL,
        "upsert_latest_returns": LATEST_RETURNS_SQL,
        "stream_latest_returns": LATEST_RETURNS_SQL,
        "stream_monthly_arrivals": MONTHLY_ARRIVALS_SQL,
        "flag_shut_in": FLAG_SHUT_IN_SQL,
        "null_audit": NULL_AUDIT_SQL,
        "convert_to_boe": CONVERT_TO_BOE_SQL,
        "fit_sample": FIT_SAMPLE_SQL,
    }

"""Runnable jobs: each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
tables (cleaned returns, models, fiscal tables, flag logs, summaries, exports)
write them under a fresh run folder in the shared checkpoint folder and return
the written result. Parameters default to the documented values; each job
also exists as a plain function of DataFrames in ``prodassure.operators``.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.functions.formatting import (
    compact_number,
    fixed,
    grouped,
    pounds_compact,
    signed_fixed,
    signed_grouped,
)
from prodassure.operators import quality
from prodassure.operators.cleaning import (
    CLEAN_COLUMNS,
    accepted_returns,
    clean_returns,
    filter_unit,
    parse_report_month as parse_month_op,
    quarantine_reasons,
)
from prodassure.operators.decline import (
    decline_forecast as forecast_op,
    expected_production as expected_op,
    fit_exponential,
    fit_points,
    fit_sample_sizes as sample_sizes_op,
    fitted,
    forecast_band,
    history_lengths,
    initial_estimates,
    unit_list,
)
from prodassure.operators.governance import (
    breach_run_lengths,
    flag_reason,
    run_severity,
    flag_counts as flag_counts_op,
    highest_severity_by_month,
    longest_breach_runs as longest_runs_op,
    month_status as month_status_op,
    severity_by_magnitude as magnitude_op,
    variance_breaches as breaches_op,
)
from prodassure.operators.reconcile import (
    RECON_COLUMNS,
    fiscal_impact as fiscal_op,
    monthly_price_exposure as monthly_price_op,
)
from prodassure.operators.summary import (
    abs_variance_summary as abs_summary_op,
    exposure_by_unit_type as by_type_op,
    portfolio_monthly,
    price_sensitivity as sensitivity_op,
    price_threshold_grid as grid_op,
    scenario_prices,
    top_shortfall_units as top_op,
)
from prodassure.operators.export import export_flags_json
from prodassure.operators.hyperbolic import fit_hyperbolic
from prodassure.operators.latest import LatestReturnsTable
from prodassure.operators.sizing import broadcast_if_small
from prodassure.operators.timeaxis import calendar_time_index as calendar_op
from prodassure.params import AssuranceParams, DEFAULT_PRICE_GBP, DEFAULT_THRESHOLD_PCT
from prodassure.plans.browser import browser_assurance
from prodassure.plans.browser import net_revenue_at_risk as net_revenue_op
from prodassure.plans.pipeline import (
    AssuranceTables,
    assurance_summary,
    assurance_tables,
    indexed_returns,
    loglinear_model,
    nls_model,
    run_folder,
)
from prodassure.sources import return_files as rf
from prodassure.sources.tables import (
    COMMODITY_PRICES,
    FIELD_REGISTER,
    PRICE_SCENARIOS,
    RETURN_FILES,
    SEA_TEMPERATURES,
    read_optional_table,
    read_returns,
    read_table,
)
from prodassure.sources.workspace import write_and_read


def _params(price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT) -> AssuranceParams:
    return AssuranceParams(price_per_boe=price, threshold_pct=threshold)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_returns(read_returns(spark, data_dir))


def _indexed(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, str]:
    folder = run_folder(spark, job)
    return indexed_returns(read_returns(spark, data_dir), folder), folder


def _tables(spark: SparkSession, data_dir: str, job: str, price=DEFAULT_PRICE_GBP, threshold=DEFAULT_THRESHOLD_PCT,
            carry: tuple = ()):
    folder = run_folder(spark, job)
    return assurance_tables(read_returns(spark, data_dir), folder, _params(price, threshold), carry=carry)


def _fiscal_months(t: AssuranceTables) -> DataFrame:
    """The monthly fiscal rows for a report that only adds them up: not written, and without what it does not read."""
    return fiscal_op(t.recon, t.params.price_per_boe)


# --- cleaning and time axes -------------------------------------------------


def clean_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw return cleaned; the cleaned table is written and returned."""
    out = run_folder(spark, "clean-production")
    return write_and_read(_clean(spark, data_dir), f"{out}/clean").select(*CLEAN_COLUMNS)


def parse_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting month and its day count for every return; unreadable dates stay as nulls."""
    return parse_month_op(read_returns(spark, data_dir)).select(
        "objectid", "production_month", "report_month", "days_in_month"
    )


def unit_filter(spark: SparkSession, data_dir: str, name: str = "  Minor Fields Aggregate ") -> DataFrame:
    """Cleaned returns of one unit, matched ignoring case and outer white space."""
    return filter_unit(_clean(spark, data_dir), name)


def time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based time position of every return within its unit."""
    ix, _ = _indexed(spark, data_dir, "time-index")
    return ix.select("unit_key", "t_month", "objectid", "report_month")


def calendar_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole calendar months since each unit's first dated return."""
    return calendar_op(_clean(spark, data_dir)).select("objectid", "unit_key", "report_month", "t_calendar")


def quarantine_invalid_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw returns failing validation, with all their reasons; they are written, and so are the accepted ones, unchanged."""
    raw, out = read_returns(spark, data_dir), run_folder(spark, "quarantine")
    write_and_read(accepted_returns(raw), f"{out}/accepted")
    return write_and_read(quarantine_reasons(raw), f"{out}/quarantine")


# --- data quality -------------------------------------------------------------


def null_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_reading_audit(_clean(spark, data_dir))


def unit_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_catalogue(_clean(spark, data_dir))


def duplicate_unit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_unit_months(_clean(spark, data_dir))


def absent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.absent_months(_clean(spark, data_dir))


def unit_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_name_variants(_clean(spark, data_dir))


def late_returns(spark: SparkSession, data_dir: str, lag_days: int = 90) -> DataFrame:
    return quality.late_returns(_clean(spark, data_dir), lag_days)


def shut_in_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, _ = _indexed(spark, data_dir, "shut-in-episodes")
    return quality.shut_in_episodes(ix)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revision_impact(_clean(spark, data_dir))


def yearly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.yearly_production(_clean(spark, data_dir))


def shut_in_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shut_in_rate_by_month(_clean(spark, data_dir))


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.register_coverage(_clean(spark, data_dir), read_table(spark, data_dir, FIELD_REGISTER))


def sea_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sea_temperature_correlation(
        _clean(spark, data_dir),
        read_table(spark, data_dir, FIELD_REGISTER),
        read_table(spark, data_dir, SEA_TEMPERATURES),
    )


def distinct_units_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_units_per_month(_clean(spark, data_dir))


def unit_row_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unit_row_heavy_hitters(_clean(spark, data_dir))


# --- return files -------------------------------------------------------------


def ingest_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw returns from every delivered CSV file; rejected files and bad lines are written aside."""
    files = read_table(spark, data_dir, RETURN_FILES)
    out = run_folder(spark, "ingest-return-files")
    write_and_read(rf.rejected_files(files), f"{out}/rejected_files")
    write_and_read(rf.bad_lines(files), f"{out}/bad_lines")
    return write_and_read(rf.ingest_return_files(files), f"{out}/raw_returns")


def return_file_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.schema_audit(read_table(spark, data_dir, RETURN_FILES))


# --- decline curves -------------------------------------------------------------


def fit_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, _ = _indexed(spark, data_dir, "fit-sample-sizes")
    return sample_sizes_op(ix)


def decline_initial_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, _ = _indexed(spark, data_dir, "decline-initial-estimate")
    return initial_estimates(fit_points(ix)).select("unit_key", "n_obs", "qi_0", "slope", "di_0")


def _nls(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    ix, folder = _indexed(spark, data_dir, job)
    return ix, nls_model(ix, folder)


def decline_fit_nls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares exponential decline per unit; the model table is written."""
    _, model = _nls(spark, data_dir, "decline-fit-nls")
    return model.select("unit_key", "n_obs", "qi", "di", "sse", "fit_status")


def decline_fit_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _nls(spark, data_dir, "decline-fit-covariance")
    return fitted(model).select("unit_key", "var_qi", "cov_qi_di", "var_di")


def decline_fit_loglinear(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, _ = _indexed(spark, data_dir, "decline-fit-loglinear")
    return loglinear_model(ix)


def fit_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, model = _nls(spark, data_dir, "fit-method-comparison")
    ll = loglinear_model(ix).select(F.col("unit_key"), F.col("qi").alias("qi_loglinear"), F.col("di").alias("di_loglinear"))
    nls = fitted(model).select("unit_key", F.col("qi").alias("qi_nls"), F.col("di").alias("di_nls"))
    return nls.join(ll, "unit_key").select(
        "unit_key", "qi_nls", "di_nls", "qi_loglinear", "di_loglinear",
        (F.abs(F.col("di_nls") - F.col("di_loglinear")) / F.col("di_loglinear")).alias("di_rel_diff"),
    )


def decline_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    ix, model = _nls(spark, data_dir, "decline-forecast")
    return forecast_op(model, history_lengths(ix), horizon)


def expected_production(spark: SparkSession, data_dir: str) -> DataFrame:
    ix, model = _nls(spark, data_dir, "expected-production")
    return expected_op(ix, model)


def forecast_confidence_band(spark: SparkSession, data_dir: str, horizon: int = 12, z: float = 1.96) -> DataFrame:
    ix, model = _nls(spark, data_dir, "forecast-confidence-band")
    return forecast_band(forecast_op(model, history_lengths(ix), horizon), model, z)


def backtest_forecast_error(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Refit each unit without its last ``h`` positions and score the held-out months."""
    ix, folder = _indexed(spark, data_dir, "backtest")
    n = broadcast_if_small(history_lengths(ix))
    split = ix.join(n, "unit_key").withColumn("_train", F.col("t_month") < F.col("history") - F.lit(h))
    train = split.where(F.col("_train"))
    model = fit_exponential(fit_points(train), units=unit_list(train), folder=f"{folder}/fit",
                            with_covariance=False)
    model = write_and_read(fitted(model), f"{folder}/model")
    test = split.where(~F.col("_train") & (F.col("total_boe") > 0)).select("unit_key", "t_month", "total_boe")
    forecast = F.col("qi") * F.exp(-F.col("di") * F.col("t_month").cast("double"))
    err = test.join(broadcast_if_small(model.select("unit_key", "qi", "di")), "unit_key").select(
        "unit_key",
        (F.abs(F.col("total_boe") - forecast) / F.col("total_boe") * F.lit(100.0)).alias("_ape"),
        (F.col("total_boe") - forecast).alias("_err"),
    )
    per = err.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("_tp"), F.avg("_ape").alias("mape_pct"), F.avg("_err").alias("bias_boe")
    )
    return model.select("unit_key", F.col("n_obs").alias("train_points")).join(per, "unit_key", "left").select(
        "unit_key",
        F.col("train_points").cast("long").alias("train_points"),
        F.coalesce(F.col("_tp"), F.lit(0)).cast("long").alias("test_points"),
        "mape_pct",
        "bias_boe",
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _nls(spark, data_dir, "model-report")
    return fitted(model).select(
        "unit_key",
        "qi",
        (F.col("di") * F.lit(100.0)).alias("monthly_decline_pct"),
        (F.col("di") * F.lit(12.0) * F.lit(100.0)).alias("annual_decline_pct"),
        "fit_status",
    )


def decline_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of fitted decline rates across the portfolio."""
    _, model = _nls(spark, data_dir, "decline-rate-quantiles")
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = fitted(model).agg(
        F.percentile_approx("di", probs, 10000).alias("_q"), F.count(F.lit(1)).alias("units")
    )
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))),
        "units",
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("di_quantile"), F.col("units").cast("long"))


# --- reconciliation, pricing and audit ---------------------------------------


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "reconciliation")
    return t.recon.select(*RECON_COLUMNS)


def fiscal_impact(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """Monthly fiscal table (written): exposure and running cumulative exposure per unit."""
    return _tables(spark, data_dir, "fiscal-impact", price=price).fiscal


def variance_breaches(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    t = _tables(spark, data_dir, "variance-breaches", threshold=threshold)
    return breaches_op(t.recon, threshold).select("unit_key", "t_month", "report_month", "variance_pct")


def severity_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "severity-by-magnitude")
    return breaches_op(t.recon, DEFAULT_THRESHOLD_PCT).select(
        "unit_key", "t_month", "variance_pct", magnitude_op(F.col("variance_pct")).alias("severity")
    )


def month_status(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    t = _tables(spark, data_dir, "month-status", threshold=threshold)
    return month_status_op(t.recon, threshold)


def breach_run_length(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    t = _tables(spark, data_dir, "breach-run-length", threshold=threshold)
    return breach_run_lengths(t.recon, threshold).select("unit_key", "t_month", "is_breach", "run_length")


def governance_log(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT,
                   price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """The governance flag log (written)."""
    return _tables(spark, data_dir, "governance-log", price=price, threshold=threshold).flags


def governance_report(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT, price: float = DEFAULT_PRICE_GBP
) -> DataFrame:
    """The flag log as report text; ``threshold`` in percent, ``price`` in GBP per barrel of oil equivalent."""
    return flag_texts(_tables(spark, data_dir, "governance-report", threshold=threshold, price=price).flags)


def flag_texts(flags: DataFrame) -> DataFrame:
    """The flag log as text for readers."""
    return flags.select(
        "unit_key",
        "flag_id",
        "report_month",
        grouped(F.col("actual_boe")).alias("actual_text"),
        grouped(F.col("forecast_boe")).alias("forecast_text"),
        F.concat(signed_fixed(F.col("variance_pct"), 1), F.lit("%")).alias("variance_text"),
        F.concat(F.lit("£"), grouped(F.abs(F.col("revenue_exposure_gbp")))).alias("exposure_text"),
        "severity",
        "flag_reason",
    )


def flag_counts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    t = _tables(spark, data_dir, "flag-counts", threshold=threshold)
    return flag_counts_op(unit_list(t.indexed), t.flags)


def longest_breach_runs(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    t = _tables(spark, data_dir, "longest-breach-runs", threshold=threshold)
    return longest_runs_op(breach_run_lengths(t.recon, threshold))


def flag_changes_after_revision(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2020, 1, 1, tzinfo=timezone.utc),
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Unit-months whose highest flag severity differs between the log before and after a cutoff.

    Both logs are computed from scratch (time index and fit included).
    """
    raw = read_returns(spark, data_dir)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    before_raw = raw.where(F.col("submitted_at") <= F.lit(cutoff))
    folder = run_folder(spark, "flag-changes")
    params = _params(threshold=threshold)
    before = assurance_tables(before_raw, f"{folder}/before", params).flags
    after = assurance_tables(raw, f"{folder}/after", params).flags
    b = highest_severity_by_month(before).withColumnRenamed("severity", "before_severity")
    a = highest_severity_by_month(after).withColumnRenamed("severity", "after_severity")
    j = b.join(a, ["unit_key", "report_month"], "full_outer")
    return j.where(~F.col("before_severity").eqNullSafe(F.col("after_severity"))).select(
        "unit_key", "report_month", "before_severity", "after_severity"
    )


def severity_mix_by_month(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    flags = _tables(spark, data_dir, "severity-mix", threshold=threshold).flags
    return flags.where(F.col("report_month").isNotNull()).groupBy("report_month", "severity").agg(
        F.count(F.lit(1)).cast("long").alias("flags"), F.countDistinct("unit_key").cast("long").alias("units")
    )


def governance_log_export(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD_PCT,
    price: float = DEFAULT_PRICE_GBP,
) -> DataFrame:
    """Write the flag log as JSON records in one folder per unit and return what reads back."""
    t = _tables(spark, data_dir, "governance-log-export", threshold=threshold, price=price)
    target = path or f"{run_folder(spark, 'governance-export')}/flags_json"
    return export_flags_json(t.flags, target, unit_list(t.indexed))


def monthly_price_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "monthly-price-exposure")
    return monthly_price_op(t.recon, t.model, read_table(spark, data_dir, COMMODITY_PRICES))


def viability_under_price_drop(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP,
                               drop: float = 0.10) -> DataFrame:
    """Units whose next 12 months of forecast revenue stop covering their yearly cost after a price fall."""
    ix, model = _nls(spark, data_dir, "viability")
    fc = forecast_op(model, history_lengths(ix), 12).groupBy("unit_key").agg(
        F.sum("forecast_boe").alias("forecast_12m_boe")
    )
    reg = quality.primary_registration(read_table(spark, data_dir, FIELD_REGISTER)).where(
        F.col("annual_opex_gbp").isNotNull()
    )
    j = fc.join(reg.select("unit_key", "annual_opex_gbp"), "unit_key")
    revenue = F.col("forecast_12m_boe") * F.lit(float(price))
    after = revenue * F.lit(1.0 - float(drop))
    return j.select(
        "unit_key",
        "forecast_12m_boe",
        revenue.alias("revenue_gbp"),
        after.alias("revenue_after_drop_gbp"),
        "annual_opex_gbp",
        (revenue >= F.col("annual_opex_gbp")).alias("viable_now"),
        (after >= F.col("annual_opex_gbp")).alias("viable_after_drop"),
    ).withColumn("at_risk", F.col("viable_now") & ~F.col("viable_after_drop"))


def area_operator_rollup(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP,
                         threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Net revenue at risk and flags rolled up to sea area and operator."""
    t = _tables(spark, data_dir, "area-operator-rollup", price=price, threshold=threshold)
    totals = _fiscal_months(t).groupBy("unit_key").agg(F.sum("revenue_exposure_gbp").alias("_exp"))
    counts = flag_counts_op(unit_list(t.indexed), t.flags)
    fitted_units = t.model.select("unit_key", F.col("qi").isNotNull().alias("_fitted"))
    reg = quality.primary_registration(read_table(spark, data_dir, FIELD_REGISTER)).select("unit_key", "area", "operator")
    units = counts.join(totals, "unit_key", "left").join(fitted_units, "unit_key", "left").join(reg, "unit_key", "left")
    return units.groupBy("area", "operator").agg(
        F.count(F.lit(1)).cast("long").alias("units"),
        F.count(F.when(F.col("_fitted"), F.lit(1))).cast("long").alias("fitted_units"),
        F.sum("_exp").alias("total_exposure_gbp"),
        F.sum("flag_count").cast("long").alias("flag_count"),
        F.sum("high_count").cast("long").alias("high_count"),
    )


def variance_pct_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of producing months' percentage variance across the portfolio."""
    t = _tables(spark, data_dir, "variance-percentiles")
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    vals = t.recon.where(~F.col("is_shut_in") & F.col("variance_pct").isNotNull())
    q = vals.agg(F.percentile_approx("variance_pct", probs, 100000).alias("_q"), F.count(F.lit(1)).alias("rows"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))),
        "rows",
    ).select(F.col("col.p").alias("p"), F.col("col.v").alias("pct_value"), F.col("rows").cast("long"))


# --- summaries and reports ----------------------------------------------------


def assurance_run(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP,
                  threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """The whole per-unit assurance run; model, fiscal table, flag log and summary are written."""
    folder = run_folder(spark, "assurance-run")
    t = assurance_tables(read_returns(spark, data_dir), folder, _params(price, threshold))
    return write_and_read(assurance_summary(t), f"{folder}/summary")


def fiscal_summary(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP,
                   threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """One summary per unit (written)."""
    folder = run_folder(spark, "fiscal-summary")
    t = assurance_tables(read_returns(spark, data_dir), folder, _params(price, threshold))
    return write_and_read(t.summary, f"{folder}/summary")


def abs_variance_summary(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    return abs_summary_op(_fiscal_months(_tables(spark, data_dir, "abs-variance-summary", price=price)))


def price_sensitivity(spark: SparkSession, data_dir: str, scenario_set: str = "base") -> DataFrame:
    """Net revenue at risk at each price of a scenario set; at the default sweep where there is no scenario table."""
    t = _tables(spark, data_dir, "price-sensitivity")
    prices = scenario_prices(spark, read_optional_table(spark, data_dir, PRICE_SCENARIOS), scenario_set)
    return sensitivity_op(t.recon, t.model, prices)


def sensitivity_report(spark: SparkSession, data_dir: str, scenario_set: str = "base") -> DataFrame:
    s = price_sensitivity(spark, data_dir, scenario_set)
    price = F.col("price_per_barrel_gbp")
    total = F.col("total_revenue_at_risk_gbp")
    return s.select(
        "unit_key",
        "scenario_id",
        F.when(price.isNotNull(), F.concat(F.lit("£"), fixed(price, 0), F.lit("/bbl"))).alias("price_label"),
        (total >= 0).alias("favourable"),
        F.when(total.isNotNull(), pounds_compact(total)).alias("amount_text"),
    )


def kpi_report(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP,
               threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    return headline_cards(_tables(spark, data_dir, "kpi-report", price=price, threshold=threshold))


def headline_cards(t: AssuranceTables) -> DataFrame:
    """The headline figures of every unit in a run, as text."""
    summary = t.summary
    s = summary.join(flag_counts_op(unit_list(t.indexed), t.flags), "unit_key")
    x = F.col("total_revenue_at_risk_gbp")
    v = F.col("total_variance_boe")
    return s.select(
        "unit_key",
        F.when(x.isNotNull(), pounds_compact(x)).alias("risk_text"),
        F.when(x < 0, F.lit("Under-recovery")).when(x.isNotNull(), F.lit("Over-recovery")).alias("risk_direction"),
        F.when(x < 0, F.lit("negative")).when(x.isNotNull(), F.lit("positive")).alias("risk_status"),
        F.when(v.isNotNull(), F.concat(signed_grouped(v), F.lit(" BOE"))).alias("variance_text"),
        "producing_months",
        "months_analysed",
        "months_shut_in",
        "flag_count",
        "high_count",
        F.when(F.col("high_count") > 0, F.lit("negative"))
        .when(F.col("flag_count") == 0, F.lit("positive"))
        .otherwise(F.lit("neutral"))
        .alias("flag_status"),
    )


def price_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "price-threshold-grid")
    return grid_op(t.recon, t.fiscal, t.model)


def top_shortfall_units(spark: SparkSession, data_dir: str, k: int = 20, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    t = _tables(spark, data_dir, "top-shortfall-units", price=price)
    return top_op(_fiscal_months(t), t.model, k)


def portfolio_monthly_reconciliation(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    return portfolio_monthly(_fiscal_months(_tables(spark, data_dir, "portfolio-monthly", price=price)))


def exposure_by_unit_type(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    t = _tables(spark, data_dir, "exposure-by-unit-type", price=price, carry=("reporting_unit_type",))
    return by_type_op(_fiscal_months(t))


# --- browser-style run ----------------------------------------------------------


def browser_assurance_run(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    ix, folder = _indexed(spark, data_dir, "browser-assurance-run")
    return browser_assurance(ix, write_and_read(loglinear_model(ix), f"{folder}/model"), price)


def browser_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = browser_assurance_run(spark, data_dir, DEFAULT_PRICE_GBP)
    x = F.col("total_revenue_at_risk_gbp")
    v = F.col("total_variance_boe")
    risk = F.when(x.isNull(), F.lit("£N/A")).when(
        x < 0, F.concat(F.lit("-£"), compact_number(F.abs(x)))
    ).otherwise(F.concat(F.lit("£"), compact_number(F.abs(x))))
    return b.select(
        "unit_key",
        risk.alias("risk_text"),
        F.when(x < 0, F.lit("alert")).otherwise(F.lit("positive")).alias("risk_status"),
        F.concat(compact_number(v), F.lit(" BOE")).alias("variance_text"),
        F.when(v < 0, F.lit("alert")).otherwise(F.lit("neutral")).alias("variance_status"),
        F.concat(F.coalesce(fixed(F.col("avg_abs_variance_pct"), 1), F.lit("N/A")), F.lit("%")).alias("avg_abs_text"),
        F.when(F.col("high_flag_count") > 0, F.lit("alert")).otherwise(F.lit("positive")).alias("flag_status"),
    )


def net_revenue_at_risk(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """Each unit's net revenue at risk at one price, with the log-linear decline fit."""
    ix, folder = _indexed(spark, data_dir, "net-revenue-at-risk")
    return net_revenue_op(ix, write_and_read(loglinear_model(ix), f"{folder}/model"), price)


def hyperbolic_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperbolic decline (rate, initial decline, exponent) fitted per unit."""
    ix, folder = _indexed(spark, data_dir, "hyperbolic-decline-fit")
    return fit_hyperbolic(fit_points(ix), unit_list(ix), folder=f"{folder}/hyperbolic")


def upsert_latest_returns(spark: SparkSession, data_dir: str, table_path: Optional[str] = None) -> DataFrame:
    """Merge all returns into the current-return table (one row per unit and month).

    ``table_path`` holds the table from one run to the next; by default each run starts a new one.
    """
    table = LatestReturnsTable(table_path or f"{run_folder(spark, 'latest-returns')}/table")
    version = table.table.committed_version(spark)
    table.merge(_clean(spark, data_dir), batch_id=0 if version is None else version + 1)
    return table.read(spark)



# --- individual pipeline steps ------------------------------------------------------


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name of every delivered CSV file with its normalised form, in file order."""
    return rf.header_names(read_table(spark, data_dir, RETURN_FILES))


def flag_shut_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shut-in flag of every return: oil and gas (missing as 0) both at or below 0."""
    return _clean(spark, data_dir).select(
        "objectid", "unit_key", "report_month", "oil_production", "gas_production", "is_shut_in"
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-reading markers of every return (NaN counts as missing)."""
    return _clean(spark, data_dir).select("objectid", "unit_key", "report_month", "oil_raw_null", "gas_raw_null")


def convert_to_boe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barrels of oil equivalent of every return."""
    return _clean(spark, data_dir).select(
        "objectid", "unit_key", "report_month", "days_in_month", "oil_boe", "gas_boe", "total_boe"
    )


def fit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decline-fit points: returns with positive output at their time position."""
    ix, _ = _indexed(spark, data_dir, "fit-sample")
    return ix.where(F.col("total_boe") > 0).select("unit_key", "t_month", "total_boe")


def revenue_exposure(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """Revenue exposure of every reconciled month at one price (0 when shut in)."""
    fiscal = _tables(spark, data_dir, "revenue-exposure", price=price).fiscal
    return fiscal.select("unit_key", "t_month", "variance_boe", "is_shut_in", "revenue_exposure_gbp",
                         "price_per_barrel_gbp")


def cumulative_exposure(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """Running net exposure per unit along the time axis."""
    fiscal = _tables(spark, data_dir, "cumulative-exposure", price=price).fiscal
    return fiscal.select("unit_key", "t_month", "revenue_exposure_gbp", "cumulative_exposure_gbp")


def severity_by_run(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Severity and reason of every breach from its run of consecutive breaches."""
    t = _tables(spark, data_dir, "severity-by-run", threshold=threshold)
    runs = breach_run_lengths(t.recon, threshold).where(F.col("is_breach"))
    severity = run_severity(F.col("run_length"), F.col("variance_pct"))
    return runs.select(
        "unit_key", "t_month", "run_length", severity.alias("severity"),
        flag_reason(severity, F.col("run_length"), F.col("variance_pct"), F.col("variance_boe"),
                    F.lit(float(threshold))).alias("flag_reason"),
    )

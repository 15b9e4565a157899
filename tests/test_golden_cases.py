"""Golden cases for cleaning, decline fits, severity grading, totals and rounding.

All rows here are small hand-made inputs whose expected values were worked out
from the rules the operators implement.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from prodassure.functions.formatting import round_exact, round_half_even_scaled
from prodassure.operators.cleaning import clean_returns
from prodassure.operators.decline import (
    decline_forecast,
    fit_exponential,
    fit_exponential_distributed,
    fit_loglinear,
    initial_estimates,
)
from prodassure.operators.governance import breach_run_lengths, governance_log, severity_by_magnitude
from prodassure.operators.reconcile import fiscal_impact, reconcile
from prodassure.operators.summary import abs_variance_summary, fiscal_summary, price_sensitivity, scenario_prices
from prodassure.operators.timeaxis import time_index

RAW_SCHEMA = (
    "objectid long, reporting_unit_name string, production_month string, oil_production double, "
    "gas_production double, reporting_unit_type string, submitted_at timestamp"
)
T0 = dt.datetime(2021, 1, 1)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i + 1, name, month, oil, gas, "Field", T0) for i, (name, month, oil, gas) in enumerate(rows)], RAW_SCHEMA
    )


def close(a, b, rel=1e-6):
    if b == 0:
        return abs(a) <= 1e-6
    return math.isclose(a, b, rel_tol=rel)


# --- cleaning and the time axis -------------------------------------------------------

CLEAN_CASES = [
    # name, month, oil, gas, days, shut-in, total_boe, t_month
    ("North", "2020-01-01", 100.0, 1.0, 31, False, 6182.8, 0),
    (" north ", "2020-02-15", 100.0, 1.0, 29, False, 5831.2, 1),
    ("NORTH", "2020-03-01", 0.0, 0.0, 31, True, 0.0, 2),
    ("NORTH", "2020-04-01", None, None, 30, True, 0.0, 3),
    ("NORTH", "2020-05-01", 100.0, float("nan"), 31, False, 733.0, 4),
    ("NORTH", "2020-07-01", -5.0, 0.0, 31, True, -36.65, 5),
    ("NORTH", "2020-08-01", -100.0, 0.01, 31, False, -678.502, 6),
    ("NORTH", "2020-08-01", 0.0, 2.0, 31, False, 10899.6, 7),
    ("NORTH", "garbage", 100.0, 0.0, None, False, None, 8),
]


def test_cleaning_and_time_axis(spark, scratch):
    raw = _raw(spark, [(n, m, o, g) for n, m, o, g, *_ in CLEAN_CASES])
    ix = time_index(clean_returns(raw), path=f"{scratch}/ix").orderBy("objectid").collect()
    for row, (name, month, oil, gas, days, shut, total, t) in zip(ix, CLEAN_CASES):
        assert row.unit_key == "NORTH"
        assert row.days_in_month == days
        assert row.is_shut_in is shut
        assert row.t_month == t
        if total is None:
            assert row.total_boe is None and row.report_month is None
        else:
            assert close(row.total_boe, total, 1e-12)
    nan_row = ix[4]
    assert nan_row.gas_production is None and nan_row.gas_raw_null and not nan_row.oil_raw_null


def test_unit_key_strips_unicode_space(spark):
    # Made-up names with tabs and no-break spaces around them.
    raw = _raw(spark, [("\tAlpha ", "2020-01-01", 1.0, 0.0), ("　alpha", "2020-02-01", 1.0, 0.0),
                       (None, "2020-01-01", 1.0, 0.0), ("al pha", "2020-01-01", 1.0, 0.0)])
    keys = [r.unit_key for r in clean_returns(raw).orderBy("objectid").collect()]
    assert keys == ["ALPHA", "ALPHA", "", "AL PHA"]


def test_month_parsing_is_strict(spark):
    months = ["2021-02-30", "2020/02/01", "2001-05-01T00:00:00Z", "", "TBC", "2020-02-29", "2019-12-31", None]
    raw = _raw(spark, [("A", m, 1.0, 1.0) for m in months])
    got = [(r.report_month, r.days_in_month) for r in clean_returns(raw).orderBy("objectid").collect()]
    assert got == [(None, None)] * 5 + [(dt.date(2020, 2, 1), 29), (dt.date(2019, 12, 1), 31), (None, None)]


# --- decline fits ----------------------------------------------------------------------

FIT_CASES = {
    # series: (nls qi, nls di) or None, (log-linear qi, di)
    "halving": ([800, 400, 0, 100, 50], (800.0, 0.69314718), (799.570284, 0.68869115)),
    "noisy": ([1000, 930, 0, 720, 690, 580], (1012.302478, 0.10568121), (1016.180811, 0.10696070)),
    "rising": ([100, 200, 300], (200.0, 0.0), (183.004711, 0.001)),
    "cliff": ([10000, 100, 1], (8700.138913, 1.0), (8939.330239, 4.25864659)),
    "redeveloped": ([1000, 300, 100] + [10] * 9 + [500] * 12, (312.083333, 0.0), (114.088163, 0.001)),
    "thin": ([100, 0, 90], None, (100000.0, 0.03)),
}


def _points(spark):
    rows = [(k, float(t), float(q)) for k, (series, _, _) in FIT_CASES.items() for t, q in enumerate(series) if q > 0]
    return spark.createDataFrame(rows, "unit_key string, t double, q double")


@pytest.mark.parametrize("distributed", [False, True])
def test_nonlinear_fit_cases(spark, scratch, distributed):
    pts = _points(spark)
    if distributed:
        model = fit_exponential_distributed(pts, folder=f"{scratch}/fit")
    else:
        model = fit_exponential(pts, folder=f"{scratch}/fit")
    got = {r.unit_key: r for r in model.collect()}
    for key, (_, nls, _) in FIT_CASES.items():
        row = got[key]
        if nls is None:
            assert row.fit_status == "insufficient_data" and row.qi is None and row.di is None
            continue
        assert close(row.qi, nls[0]), (key, row.qi, nls[0])
        assert close(row.di, nls[1]), (key, row.di, nls[1])
        assert row.fit_status == ("at_bound" if nls[1] == 1.0 else "ok")
    noisy = got["noisy"]
    assert close(noisy.var_qi, 404.189966) and close(noisy.cov_qi_di, 0.11059307) and close(noisy.var_di, 5.8147187e-5)


def test_large_units_take_the_distributed_fit(spark, scratch):
    pts = _points(spark)
    routed = {r.unit_key: r for r in fit_exponential(pts, folder=f"{scratch}/r", local_max_points=5).collect()}
    local = {r.unit_key: r for r in fit_exponential(pts, folder=f"{scratch}/l").collect()}
    assert set(routed) == set(local)
    for key, row in local.items():
        other = routed[key]
        assert row.fit_status == other.fit_status and row.n_obs == other.n_obs
        if row.qi is not None:
            assert close(row.qi, other.qi, 1e-9) and close(row.di, other.di, 1e-9)


def test_loglinear_fit_and_warm_start(spark):
    pts = _points(spark)
    units = spark.createDataFrame([(k,) for k in FIT_CASES], "unit_key string")
    got = {r.unit_key: r for r in fit_loglinear(pts, units).collect()}
    for key, (_, _, ll) in FIT_CASES.items():
        assert close(got[key].qi, ll[0]) and close(got[key].di, ll[1]), (key, got[key])
    assert got["thin"].fit_status == "fallback"
    est = {r.unit_key: r for r in initial_estimates(pts).collect()}
    assert close(est["noisy"].qi_0, 1000.0) and close(est["noisy"].di_0, 0.10710017)


def test_fit_scales_with_volume(spark, scratch):
    pts = _points(spark).where(F.col("unit_key") == "noisy")
    base = fit_exponential(pts, folder=f"{scratch}/a").first()
    scaled = fit_exponential(pts.withColumn("q", F.col("q") * 1000.0), folder=f"{scratch}/b").first()
    assert close(scaled.qi, base.qi * 1000.0, 1e-9) and close(scaled.di, base.di, 1e-9)


def test_forecast_horizon(spark):
    model = spark.createDataFrame([("A", 50000.0, 0.035, "ok")], "unit_key string, qi double, di double, fit_status string")
    history = spark.createDataFrame([("A", 12)], "unit_key string, history long")
    rows = decline_forecast(model, history, 3).orderBy("t_month").collect()
    assert [r.t_month for r in rows] == [12, 13, 14]
    for r, want in zip(rows, [32852.341, 31722.398, 30631.320]):
        assert abs(r.forecast_boe - want) < 1e-3
    assert decline_forecast(model, history, 0).count() == 0


# --- severity grading --------------------------------------------------------------------

SEVERITY_CASES = [
    # t, variance_pct, shut-in, run, flag_id, by run, by magnitude
    (0, 15.0, False, 0, None, None, None),
    (1, -16.0, False, 1, 1, "LOW", "LOW"),
    (2, 18.0, False, 2, 2, "MEDIUM", "LOW"),
    (3, -100.0, True, None, None, None, None),
    (4, -17.0, False, 3, 3, "HIGH", "LOW"),
    (5, 30.0, False, 4, 4, "HIGH", "HIGH"),
    (6, 2.0, False, 0, None, None, None),
    (7, 25.0, False, 1, 5, "LOW", "MEDIUM"),
    (8, 0.0, False, 0, None, None, None),
    (9, -25.01, False, 1, 6, "MEDIUM", "HIGH"),
    (10, 0.0, False, 0, None, None, None),
    (11, 20.0, False, 1, 7, "LOW", "LOW"),
]

FISCAL_SCHEMA = (
    "unit_key string, t_month long, report_month date, actual_boe double, forecast_boe double, "
    "variance_boe double, variance_pct double, is_shut_in boolean, revenue_exposure_gbp double"
)


def _fiscal(spark):
    rows = [("A", t, dt.date(2020, 1, 1) + dt.timedelta(days=31 * t), 100.0 + p, 100.0, p, p, s, 0.0 if s else p)
            for t, p, s, *_ in SEVERITY_CASES]
    # A second unit opening with a breach, and a third with no breach at all.
    rows += [("B", 0, dt.date(2020, 1, 1), 150.0, 100.0, 50.0, 50.0, False, 50.0),
             ("B", 1, dt.date(2020, 2, 1), 100.0, 100.0, 0.0, 0.0, False, 0.0),
             ("C", 0, dt.date(2020, 1, 1), 101.0, 100.0, 1.0, 1.0, False, 1.0)]
    return spark.createDataFrame(rows, FISCAL_SCHEMA)


def test_breach_runs_and_severity(spark):
    fiscal = _fiscal(spark)
    runs = {(r.unit_key, r.t_month): r for r in breach_run_lengths(fiscal, 15.0).collect()}
    flags = {(r.unit_key, r.flag_id): r for r in governance_log(fiscal, 15.0).collect()}
    for t, pct, shut, run, flag_id, by_run, by_mag in SEVERITY_CASES:
        if shut:
            assert ("A", t) not in runs
            continue
        assert runs[("A", t)].run_length == run
        if flag_id is not None:
            f = flags[("A", flag_id)]
            assert f.severity == by_run and close(f.variance_pct, pct)
    assert len([k for k in flags if k[0] == "A"]) == 7
    assert flags[("B", 1)].severity == "MEDIUM" and runs[("B", 0)].run_length == 1
    assert not [k for k in flags if k[0] == "C"]
    breaches = fiscal.where((F.col("unit_key") == "A") & ~F.col("is_shut_in") & (F.abs("variance_pct") > 15))
    got = {r.t_month: r.s for r in breaches.select("t_month", severity_by_magnitude(F.col("variance_pct")).alias("s")).collect()}
    for t, _, shut, _, flag_id, _, by_mag in SEVERITY_CASES:
        if flag_id is not None:
            assert got[t] == by_mag


def test_flag_reason_text(spark):
    flags = {r.flag_id: r for r in governance_log(_fiscal(spark), 15.0).where("unit_key = 'A'").collect()}
    assert flags[1].flag_reason == "SINGLE BREACH: Field under-produced by 16.0% vs. technical decline forecast."
    assert flags[2].flag_reason == "ELEVATED: Variance of 18.0% exceeds 15% threshold. Monitor for recurrence."
    assert flags[3].flag_reason == (
        "SYSTEMATIC: 3 consecutive months exceeding 15% variance threshold. "
        "Indicates possible metering drift or unrecorded diversion."
    )
    assert flags[1].report_month == "2020-02"


# --- exposure and totals -------------------------------------------------------------------


def test_exposure_totals_and_sweep(spark):
    indexed = spark.createDataFrame(
        [("A", 0, dt.date(2020, 1, 1), 880.0, False), ("A", 1, dt.date(2020, 2, 1), 300.0, False),
         ("A", 2, dt.date(2020, 3, 1), 0.0, True), ("A", 3, dt.date(2020, 4, 1), 103.0, False)],
        "unit_key string, t_month long, report_month date, total_boe double, is_shut_in boolean",
    )
    model = spark.createDataFrame([("A", 800.0, math.log(2.0))], "unit_key string, qi double, di double")
    recon = reconcile(indexed, model)
    fiscal = fiscal_impact(recon, 72.5).orderBy("t_month").collect()
    assert [round(r.revenue_exposure_gbp, 6) for r in fiscal] == [5800.0, -7250.0, 0.0, 217.5]
    assert [round(r.cumulative_exposure_gbp, 6) for r in fiscal] == [5800.0, -1450.0, -1450.0, -1232.5]
    fdf = fiscal_impact(recon, 72.5)
    flags = governance_log(fdf, 15.0)
    s = fiscal_summary(fdf, flags, 72.5).first()
    assert s.total_revenue_at_risk_gbp == -1232.5 and s.total_variance_boe == -17.0
    assert (s.months_analysed, s.months_shut_in, s.producing_months) == (4, 1, 3)
    assert s.avg_monthly_variance_pct == -4.0
    a = abs_variance_summary(fdf).first()
    assert round(a.avg_abs_variance_pct, 2) == 12.67
    sweep = price_sensitivity(recon, model.withColumn("fit_status", F.lit("ok")), scenario_prices(spark, None, None))
    assert [r.total_revenue_at_risk_gbp for r in sweep.orderBy("scenario_id").collect()] == [
        -935.0, -1062.5, -1232.5, -1402.5, -1615.0]


# --- rounding ------------------------------------------------------------------------------


def test_two_rounding_rules(spark):
    rows = [(2.675, 2, 2.67, 2.68), (2.665, 2, 2.67, 2.66), (0.125, 2, 0.12, 0.12), (0.35, 1, 0.3, 0.4),
            (0.45, 1, 0.5, 0.4)]
    df = spark.createDataFrame([(v, d) for v, d, *_ in rows], "v double, d int")
    for v, d, exact, scaled in rows:
        got = df.where(F.col("v") == v).select(
            round_exact(F.col("v"), d).alias("e"), round_half_even_scaled(F.col("v"), d).alias("s")).first()
        assert got.e == exact and got.s == scaled, (v, got)

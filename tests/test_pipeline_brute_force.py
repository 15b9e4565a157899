"""The fit-dependent jobs agree with a literal single-machine restatement of their rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from prodassure.plans import jobs

pd_isna = pd.isna


@pytest.fixture(scope="module")
def reference(small_dir):
    ix = brute.indexed(small_dir)
    model = brute.models(ix)
    fis = brute.fiscal(ix, model, 72.5)
    flag_rows = brute.flags(fis, 15.0)
    return ix, model, fis, flag_rows


def _close(a, b, rel=1e-8):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)


def test_model(spark, small_dir, reference):
    _, model, _, _ = reference
    got = {r.unit_key: r for r in jobs.decline_fit_nls(spark, small_dir).collect()}
    assert set(got) == set(model)
    for key, m in model.items():
        if m is None:
            assert got[key].fit_status == "insufficient_data"
        else:
            assert _close(got[key].qi, m[0], 1e-7) and _close(got[key].di, m[1], 1e-7), (key, got[key], m)


def test_fiscal_table(spark, small_dir, reference):
    _, _, fis, _ = reference
    want = {(r.unit_key, r.t_month): r for r in fis.itertuples()}
    got = jobs.fiscal_impact(spark, small_dir).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.unit_key, r.t_month)]
        for c in ("actual_boe", "forecast_boe", "variance_boe", "variance_pct", "revenue_exposure_gbp",
                  "cumulative_exposure_gbp"):
            a, b = getattr(r, c), getattr(w, c)
            assert _close(a, None if b is None or (isinstance(b, float) and math.isnan(b)) else b, 1e-6), (c, r, w)


def test_governance_log(spark, small_dir, reference):
    _, _, _, flag_rows = reference
    got = sorted((r.unit_key, r.flag_id, r.report_month, r.actual_boe, r.forecast_boe, r.variance_boe,
                  r.variance_pct, r.revenue_exposure_gbp, r.flag_reason, r.severity)
                 for r in jobs.governance_log(spark, small_dir).collect())
    want = sorted(f[:10] for f in flag_rows)
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    # Values that sit within rounding distance of a tie may differ in the last kept digit.
    assert len(mismatched) <= max(1, len(want) // 1000), mismatched[:3]


def test_summary_and_counts(spark, small_dir, reference):
    _, _, fis, flag_rows = reference
    want = brute.summary(fis, flag_rows)
    got = {r.unit_key: r for r in jobs.assurance_run(spark, small_dir).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for c in ("total_revenue_at_risk_gbp", "total_variance_boe", "avg_monthly_variance_pct"):
            assert _close(getattr(g, c), w[c], 1e-12), (key, c, getattr(g, c), w[c])
        for c in ("months_analysed", "months_shut_in", "producing_months", "months_undated"):
            assert getattr(g, c) == w[c]
        assert [(f.flag_id, f.report_month, f.severity) for f in g.governance_flags] == [
            (f[0], f[1], f[3]) for f in w["flags"]]
    counts = {r.unit_key: (r.flag_count, r.high_count) for r in jobs.flag_counts(spark, small_dir).collect()}
    for key, w in want.items():
        assert counts[key] == (len(w["flags"]), sum(1 for f in w["flags"] if f[3] == "HIGH"))


def test_longest_runs(spark, small_dir, reference):
    _, _, _, flag_rows = reference
    best = {}
    for key, fid, month, *_, run in [(f[0], f[1], f[2], f[10]) for f in flag_rows]:
        if key not in best or run > best[key]:
            best[key] = run
    got = {r.unit_key: r.longest_run for r in jobs.longest_breach_runs(spark, small_dir).collect()}
    assert got == best


def test_flag_changes_after_revision(spark, small_dir, reference):
    _, _, _, after_rows = reference
    ix = brute.indexed(small_dir, "submitted_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'")
    before_rows = brute.flags(brute.fiscal(ix, brute.models(ix), 72.5), 15.0)
    before, after = brute.highest_severity(before_rows), brute.highest_severity(after_rows)
    want = {k: (before.get(k), after.get(k)) for k in set(before) | set(after) if before.get(k) != after.get(k)}
    got = {(r.unit_key, r.report_month): (r.before_severity, r.after_severity)
           for r in jobs.flag_changes_after_revision(spark, small_dir).collect()}
    assert got == want


def test_text_formats(spark):
    from pyspark.sql import functions as F

    from prodassure.functions.formatting import compact_number, pounds_compact, signed_grouped

    values = [0.0, 0.5, 1.5, 2.5, 999.5, 1234.5, -1234.5, 999999.5, 1000000.0, -2345678.9, 62.5, -0.4]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", pounds_compact(F.col("x")).alias("p"), compact_number(F.col("x")).alias("c"),
                    signed_grouped(F.col("x")).alias("s")).collect()

    def compact(x):
        a = abs(x)
        if a >= 1e6:
            return f"{x / 1e6:.2f}M"
        if a >= 1e3:
            return f"{x / 1e3:.1f}k"
        return f"{x:.0f}"

    for r in got:
        a = abs(r.x)
        assert r.p == (f"£{a / 1e6:.2f}M" if a >= 1e6 else f"£{a:,.0f}"), r
        assert r.c == compact(r.x), r
        assert r.s == f"{r.x:+,.0f}", r


def test_grid_counts_match_the_flag_log(spark, small_dir):
    from pyspark.sql import functions as F

    from prodassure.operators.governance import governance_log
    from prodassure.plans.pipeline import assurance_tables, run_folder
    from prodassure.sources.tables import read_returns

    t = assurance_tables(read_returns(spark, small_dir), run_folder(spark, "grid-check"))
    grid = jobs.price_threshold_grid(spark, small_dir).where(F.col("price_per_barrel_gbp") == 72.5)
    for thr in (5.0, 15.0, 21.0, 30.0):
        log = governance_log(t.fiscal, thr).collect()
        want = {}
        for f in log:
            n, h = want.get(f.unit_key, (0, 0))
            want[f.unit_key] = (n + 1, h + (f.severity == "HIGH"))
        got = {r.unit_key: (r.flag_count, r.high_count) for r in grid.where(F.col("threshold_pct") == thr).collect()}
        assert {k: v for k, v in got.items() if v != (0, 0)} == want


def test_rankings_and_rollups(spark, small_dir, reference):
    ix, model, fis, flag_rows = reference
    totals = fis.groupby("unit_key").revenue_exposure_gbp.sum(min_count=1)
    fitted = {k for k, m in model.items() if m is not None}
    short = sorted(((v, k) for k, v in totals.items() if k in fitted and v < 0))[:20]
    got = [(r.rank, r.unit_key, r.total_revenue_at_risk_gbp) for r in jobs.top_shortfall_units(spark, small_dir).collect()]
    assert [(g[0], g[1]) for g in sorted(got)] == [(i + 1, k) for i, (_, k) in enumerate(short)]
    assert all(_close(g[2], v, 1e-9) for g, (v, _) in zip(sorted(got), short))

    dated = fis[fis.report_month.notna()]
    month = dated.groupby("report_month")
    port = {r.report_month: r for r in jobs.portfolio_monthly_reconciliation(spark, small_dir).collect()}
    assert len(port) == month.ngroups
    for m, g in month:
        r = port[m]
        prod = g[~g.is_shut_in]
        assert (r.units, r.rows, r.shut_in_rows) == (g.unit_key.nunique(), len(g), int(g.is_shut_in.sum()))
        assert _close(r.actual_boe, g.actual_boe.sum(min_count=1), 1e-9)
        assert _close(r.variance_boe, prod.variance_boe.sum(min_count=1), 1e-9)
        assert _close(r.exposure_gbp, g.revenue_exposure_gbp.sum(min_count=1), 1e-9)

    mix = {(r.report_month, r.severity): (r.flags, r.units) for r in jobs.severity_mix_by_month(spark, small_dir).collect()}
    want = {}
    for f in flag_rows:
        if f[2] is None:
            continue
        n, units = want.get((f[2], f[9]), (0, set()))
        want[(f[2], f[9])] = (n + 1, units | {f[0]})
    assert mix == {k: (n, len(u)) for k, (n, u) in want.items()}


def test_percentile_rules(spark, small_dir, reference):
    _, model, fis, _ = reference
    vals = sorted(fis[~fis.is_shut_in].variance_pct.dropna().tolist())
    n = len(vals)
    for r in jobs.variance_pct_percentiles(spark, small_dir).collect():
        assert r.rows == n
        target = math.ceil(r.p * n)
        ok = [vals[i - 1] for i in range(max(1, target - int(0.001 * n)), min(n, target + int(0.001 * n)) + 1)]
        assert any(math.isclose(r.pct_value, v, rel_tol=1e-6) for v in ok), (r, target)
    dis = sorted(m[1] for m in model.values() if m is not None)
    for r in jobs.decline_rate_quantiles(spark, small_dir).collect():
        target = math.ceil(r.p * len(dis))
        lo, hi = max(1, target - int(0.01 * len(dis))), min(len(dis), target + int(0.01 * len(dis)))
        assert any(math.isclose(r.di_quantile, dis[i - 1], rel_tol=1e-6) for i in range(lo, hi + 1)), r


def test_monthly_prices_and_viability(spark, small_dir, reference):
    from compare import duckdb_rows

    ix, model, fis, _ = reference
    _, rows = duckdb_rows(small_dir, "SELECT price_month, arg_max(oil_price_gbp_per_bbl, published_at) "
                                     "FROM commodity_prices GROUP BY price_month")
    price = dict(rows)
    got = {r.unit_key: r for r in jobs.monthly_price_exposure(spark, small_dir).collect()}
    for key, g in fis.groupby("unit_key"):
        if model[key] is None:
            assert key not in got
            continue
        total, priced, unpriced = None, 0, 0
        for r in g.itertuples():
            if r.report_month is None or pd_isna(r.report_month):
                continue
            p = price.get(r.report_month.strftime("%Y-%m"))
            if p is None:
                unpriced += 1
                continue
            if r.variance_boe is not None and not pd_isna(r.variance_boe):
                priced += 1
                e = 0.0 if r.is_shut_in else r.variance_boe * p
                total = e if total is None else total + e
        assert (got[key].priced_rows, got[key].unpriced_rows) == (priced, unpriced)
        assert _close(got[key].total_exposure_gbp, total, 1e-9)

    _, reg = duckdb_rows(small_dir, "SELECT upper(trim(field_name)), field_id, annual_opex_gbp FROM field_register")
    first = {}
    for k, fid, opex in reg:
        if k not in first or fid < first[k][0]:
            first[k] = (fid, opex)
    history = ix.groupby("unit_key").t_month.max() + 1
    via = {r.unit_key: r for r in jobs.viability_under_price_drop(spark, small_dir).collect()}
    for key, m in model.items():
        opex = first.get(key, (None, None))[1]
        if m is None or opex is None:
            assert key not in via
            continue
        f12 = sum(m[0] * math.exp(-m[1] * t) for t in range(int(history[key]), int(history[key]) + 12))
        r = via[key]
        assert _close(r.forecast_12m_boe, f12, 1e-9)
        assert r.viable_now == (f12 * 72.5 >= opex) and r.viable_after_drop == (f12 * 72.5 * 0.9 >= opex)


def test_backtest(spark, small_dir, reference):
    ix, _, _, _ = reference
    got = {r.unit_key: r for r in jobs.backtest_forecast_error(spark, small_dir).collect()}
    for key, g in ix.groupby("unit_key"):
        n = len(g)
        train = g[(g.t_month < n - 12) & g.total_boe.notna() & (g.total_boe > 0)]
        m = brute.fit_unit(train.t_month.to_numpy(float), train.total_boe.to_numpy(float))
        if m is None:
            assert key not in got
            continue
        test = g[(g.t_month >= n - 12) & g.total_boe.notna() & (g.total_boe > 0)]
        r = got[key]
        assert (r.train_points, r.test_points) == (len(train), len(test))
        if len(test):
            fc = m[0] * np.exp(-m[1] * test.t_month.to_numpy(float))
            act = test.total_boe.to_numpy(float)
            assert _close(r.mape_pct, float(np.mean(np.abs(act - fc) / act * 100)), 1e-6)
            assert _close(r.bias_boe, float(np.mean(act - fc)), 1e-6)


def test_report_texts(spark, small_dir, reference):
    _, _, _, flag_rows = reference
    report = {(r.unit_key, r.flag_id): r for r in jobs.governance_report(spark, small_dir).collect()}
    assert len(report) == len(flag_rows)
    for f in flag_rows:
        r = report[(f[0], f[1])]
        assert r.actual_text == f"{f[3]:,.0f}" and r.forecast_text == f"{f[4]:,.0f}"
        assert r.variance_text == f"{f[6]:+.1f}%" and r.exposure_text == f"£{abs(f[7]):,.0f}"
    summary = {r.unit_key: r for r in jobs.fiscal_summary(spark, small_dir).collect()}
    for r in jobs.kpi_report(spark, small_dir).collect():
        s = summary[r.unit_key]
        x, v = s.total_revenue_at_risk_gbp, s.total_variance_boe
        assert r.risk_text == (f"£{abs(x) / 1e6:.2f}M" if abs(x) >= 1e6 else f"£{abs(x):,.0f}")
        assert r.risk_direction == ("Under-recovery" if x < 0 else "Over-recovery")
        assert r.variance_text == f"{v:+,.0f} BOE"
        n, h = len(s.governance_flags), sum(f.severity == "HIGH" for f in s.governance_flags)
        assert (r.flag_count, r.high_count) == (n, h)
        assert r.flag_status == ("negative" if h else "positive" if n == 0 else "neutral")
    for r in jobs.sensitivity_report(spark, small_dir).collect():
        assert r.price_label.startswith("£") and r.price_label.endswith("/bbl")


def test_rollups_by_type_and_area(spark, small_dir, reference):
    ix, _, fis, flag_rows = reference
    fis = fis.assign(type_key=ix.reporting_unit_type.map(
        lambda t: "" if t is None else t.strip().upper()).to_numpy())
    by_type = {r.type_key: r for r in jobs.exposure_by_unit_type(spark, small_dir).collect()}
    for key, g in fis.groupby("type_key"):
        r = by_type[key]
        assert (r.rows, r.units, r.shut_in_rows) == (len(g), g.unit_key.nunique(), int(g.is_shut_in.sum()))
        assert _close(r.total_exposure_gbp, g.revenue_exposure_gbp.sum(min_count=1), 1e-9)
    rollup = jobs.area_operator_rollup(spark, small_dir).collect()
    assert sum(r.units for r in rollup) == fis.unit_key.nunique()
    assert sum(r.flag_count for r in rollup) == len(flag_rows)
    assert _close(sum(r.total_exposure_gbp or 0.0 for r in rollup), fis.revenue_exposure_gbp.sum(), 1e-9)


def test_browser_run(spark, small_dir, reference):
    ix, _, _, _ = reference
    got = {r.unit_key: r for r in jobs.browser_assurance_run(spark, small_dir).collect()}
    for key, g in ix.groupby("unit_key"):
        pts = g[g.total_boe.notna() & (g.total_boe > 0)]
        if len(pts) >= 3:
            y = np.log(pts.total_boe.to_numpy(float) + 1)
            t = pts.t_month.to_numpy(float)
            di = max(0.001, -np.polyfit(t, y, 1)[0])
            qi = math.exp(y.mean() + di * t.mean())
        else:
            qi, di = 100000.0, 0.03
        r = got[key]
        assert _close(r.qi, qi, 1e-7) and _close(r.di, di, 1e-7)
        fc = qi * np.exp(-di * g.t_month.to_numpy(float))
        act = g.total_boe.to_numpy(float)
        var = act - fc
        shut = g.is_shut_in.to_numpy(bool)
        dated = ~np.isnan(act)
        pct = np.where(fc > 0, var / fc * 100, 0.0)
        prod = ~shut & dated
        assert _close(r.total_variance_boe, float(var[prod].sum()) if prod.any() else None, 1e-9)
        assert r.flag_count == int((np.abs(pct[prod]) > 15).sum())
        assert r.high_flag_count == int((np.abs(pct[prod]) > 25).sum())


def test_hyperbolic_recovers_an_exact_curve(spark, scratch):
    from prodassure.operators.hyperbolic import fit_hyperbolic

    # Made-up exact curves whose parameters lie on the search grid.
    t = np.arange(60.0)
    curves = {"A": (5000.0, 10 ** -1.5, 0.62), "B": (800.0, 10 ** -2.0, 0.24)}
    rows = [(k, float(x), float(qi / (1 + b * di * x) ** (1 / b))) for k, (qi, di, b) in curves.items() for x in t]
    pts = spark.createDataFrame(rows, "unit_key string, t double, q double")
    units = spark.createDataFrame([("A",), ("B",), ("C",)], "unit_key string")
    got = {r.unit_key: r for r in fit_hyperbolic(pts, units, folder=f"{scratch}/h").collect()}
    for k, (qi, di, b) in curves.items():
        assert abs(got[k].qi - qi) / qi < 1e-3 and abs(math.log10(got[k].di) - math.log10(di)) < 1e-2
        assert abs(got[k].b - b) < 2e-2
    assert got["C"].fit_status == "insufficient_data"

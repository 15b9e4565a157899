"""A literal, single-machine restatement of the assurance rules, for checking the Spark jobs.

It runs unit by unit with plain loops on small inputs: the time index comes
from the DuckDB reference SQL, the decline fit from a fine scan plus
bisection, and every later rule is applied row by row as written.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from compare import duckdb_rows

from prodassure.operators.timeaxis import INDEXED_RETURNS_SQL


def indexed(data_dir: str, where: str | None = None) -> pd.DataFrame:
    cols, rows = duckdb_rows(data_dir, INDEXED_RETURNS_SQL, {"production_returns": where} if where else None)
    df = pd.DataFrame(rows, columns=cols)
    return df.sort_values(["unit_key", "t_month"]).reset_index(drop=True)


def _g(s, q, d):
    e = np.exp(-d * s)
    return (q * e).sum() * (s * e * e).sum() - (s * q * e).sum() * (e * e).sum()


def fit_unit(t: np.ndarray, q: np.ndarray):
    """(qi, di) by walking downhill from the warm start on a fine grid, then bisecting; None if thin."""
    if len(t) < 3:
        return None
    slope = np.polyfit(t, np.log(q + 1e-10), 1)[0]
    d0 = min(1.0, max(-slope, 0.005))
    tm = t.min()
    s = t - tm
    g0 = _g(s, q, d0)
    target = 1.0 if g0 > 0 else 0.0
    grid = np.linspace(d0, target, 20001)
    vals = np.array([_g(s, q, x) for x in grid])
    hit = np.where(vals <= 0)[0] if g0 > 0 else np.where(vals >= 0)[0]
    hit = hit[hit > 0]
    if g0 == 0:
        d = d0
    elif len(hit) == 0:
        d = target
    else:
        a, b = grid[hit[0] - 1], grid[hit[0]]
        lo, hi = min(a, b), max(a, b)
        for _ in range(100):
            mid = (lo + hi) / 2
            if (_g(s, q, mid) > 0) == (_g(s, q, lo) > 0):
                lo = mid
            else:
                hi = mid
        d = (lo + hi) / 2
    e = np.exp(-d * s)
    return float((q * e).sum() / (e * e).sum() * np.exp(d * tm)), float(d)


def models(ix: pd.DataFrame) -> dict:
    out = {}
    for key, g in ix.groupby("unit_key"):
        pts = g[g.total_boe.notna() & (g.total_boe > 0)]
        out[key] = fit_unit(pts.t_month.to_numpy(float), pts.total_boe.to_numpy(float))
    return out


def fiscal(ix: pd.DataFrame, model: dict, price: float) -> pd.DataFrame:
    rows = []
    for key, g in ix.groupby("unit_key"):
        m = model[key]
        cum = None
        for r in g.itertuples():
            actual = None if pd.isna(r.total_boe) else float(r.total_boe)
            forecast = None if m is None else m[0] * math.exp(-m[1] * r.t_month)
            var = None if actual is None or forecast is None else actual - forecast
            if actual is None or forecast is None:
                pct = None
            else:
                pct = var / forecast * 100 if forecast > 0 else 0.0
            if forecast is None or (actual is None and not r.is_shut_in):
                exposure = None
            else:
                exposure = 0.0 if r.is_shut_in else var * price
            if exposure is not None:
                cum = exposure if cum is None else cum + exposure
            rows.append((key, r.t_month, r.report_month, actual, forecast, var, pct, bool(r.is_shut_in),
                         exposure, cum, price))
    return pd.DataFrame(rows, columns=[
        "unit_key", "t_month", "report_month", "actual_boe", "forecast_boe", "variance_boe", "variance_pct",
        "is_shut_in", "revenue_exposure_gbp", "cumulative_exposure_gbp", "price_per_barrel_gbp"])


def flags(fis: pd.DataFrame, threshold: float) -> list[tuple]:
    out = []
    for key, g in fis.groupby("unit_key"):
        run, flag_id = 0, 0
        for r in g[~g.is_shut_in].itertuples():
            breach = r.variance_pct is not None and not pd.isna(r.variance_pct) and abs(r.variance_pct) > threshold
            run = run + 1 if breach else 0
            if not breach:
                continue
            flag_id += 1
            v = abs(r.variance_pct)
            if run >= 3:
                sev = "HIGH"
                reason = (f"SYSTEMATIC: {run} consecutive months exceeding {threshold:.0f}% variance threshold. "
                          "Indicates possible metering drift or unrecorded diversion.")
            elif run >= 2 or v > 25:
                sev = "MEDIUM"
                reason = f"ELEVATED: Variance of {v:.1f}% exceeds {threshold:.0f}% threshold. Monitor for recurrence."
            else:
                sev = "LOW"
                d = "under" if r.variance_boe < 0 else "over"
                reason = f"SINGLE BREACH: Field {d}-produced by {v:.1f}% vs. technical decline forecast."
            month = None if r.report_month is None or pd.isna(r.report_month) else r.report_month.strftime("%Y-%m")
            out.append((key, flag_id, month, round(r.actual_boe, 1), round(r.forecast_boe, 1),
                        round(r.variance_boe, 1), round(r.variance_pct, 2), round(r.revenue_exposure_gbp, 2),
                        reason, sev, run))
    return out


def summary(fis: pd.DataFrame, flag_rows: list[tuple]) -> dict:
    out = {}
    for key, g in fis.groupby("unit_key"):
        prod = g[~g.is_shut_in]
        exp = g.revenue_exposure_gbp.dropna()
        var = prod.variance_boe.dropna()
        pct = prod.variance_pct.dropna()
        out[key] = dict(
            total_revenue_at_risk_gbp=None if exp.empty else float(np.round(exp.sum(), 2)),
            total_variance_boe=None if var.empty else float(np.round(var.sum(), 1)),
            avg_monthly_variance_pct=None if pct.empty else float(np.round(pct.mean(), 2)),
            months_analysed=len(g), months_shut_in=int(g.is_shut_in.sum()),
            producing_months=int((~g.is_shut_in).sum()), months_undated=int(g.report_month.isna().sum()),
            flags=[(f[1], f[2], f[6], f[9]) for f in flag_rows if f[0] == key],
        )
    return out


SEVERITY_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3}


def highest_severity(flag_rows: list[tuple]) -> dict:
    out = {}
    for f in flag_rows:
        key = (f[0], f[2])
        if f[2] is None:
            continue
        if key not in out or SEVERITY_RANK[f[9]] > SEVERITY_RANK[out[key]]:
            out[key] = f[9]
    return out

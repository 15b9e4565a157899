"""Early warnings, drifting meters and peer-adjusted flags against plain restatements, unit by unit."""

from __future__ import annotations

import math
from datetime import date
from statistics import mean, median

import brute
import numpy as np
import pandas as pd
import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows
from test_reruns import month_text, returns, saved

from prodassure.plans import audits

THRESHOLD = 15.0


@pytest.fixture(scope="module")
def fiscal(small_dir):
    indexed = brute.indexed(small_dir)
    return indexed, brute.fiscal(indexed, brute.models(indexed), 1.0)


def breaches(row) -> bool:
    return not row.is_shut_in and not pd.isna(row.variance_pct) and abs(row.variance_pct) > THRESHOLD


def systematic_runs(rows) -> list[list]:
    """Lists of consecutive breaches among producing rows, three or more."""
    runs, run = [], []
    for row in rows.itertuples():
        if row.is_shut_in:
            continue
        if breaches(row):
            run.append(row)
            continue
        runs.append(run)
        run = []
    return [r for r in [*runs, run] if len(r) >= 3]


def test_early_warnings_know_only_earlier_months(spark, small_dir, fiscal):
    indexed, judged = fiscal
    expected = []
    for (key, rows), (_, later) in zip(indexed.groupby("unit_key"), judged.groupby("unit_key"), strict=True):
        for row, whole in zip(rows.itertuples(), later.itertuples(), strict=True):
            if pd.isna(row.report_month):
                continue
            points = [(p.t_month, math.log(p.total_boe + 1)) for p in rows.itertuples()
                      if not pd.isna(p.report_month) and p.report_month < row.report_month and p.total_boe > 0]
            forecast = pct = None
            if len(points) >= 3:
                t, y = map(np.array, zip(*points))
                forecast = math.exp(y.mean() - max(0.001, -np.polyfit(t - t.mean(), y, 1)[0]) * (row.t_month - t.mean()))
                pct = (row.total_boe - forecast) / forecast * 100
            warned = pct is not None and not row.is_shut_in and abs(pct) > THRESHOLD
            month = pd.Timestamp(row.report_month).date()
            expected.append((key, row.t_month, month, len(points), forecast, pct, warned, breaches(whole)))
    found = audits.early_warning_audit(spark, small_dir)
    assert_same_rows(spark_rows(found), (found.columns, expected), rel=1e-6)


def test_later_returns_change_no_warning(spark, scratch):
    # Made up for the test: a steady decline whose last two years are ten times too high.
    rows = [("Field", month_text(i), 100 * math.exp(-0.01 * i) * (10 if i >= 60 else 1)) for i in range(84)]
    whole = audits.early_warning_audit(spark, saved(returns(spark, rows), f"{scratch}/whole")).drop("in_hindsight")
    early = audits.early_warning_audit(spark, saved(returns(spark, rows[:60]), f"{scratch}/early")).drop("in_hindsight")
    known = {tuple(row) for row in whole.collect()}
    assert {tuple(row) for row in early.collect()} < known
    assert min(row[2] for row in known if row[6]) == date(1995, 1, 1)


def test_meter_drift_matches_separate_curves(spark, small_dir, fiscal):
    indexed, judged = fiscal
    expected = []
    for key, rows in judged.groupby("unit_key"):
        own = indexed[indexed.unit_key == key].set_index("t_month")
        dated = own[own.report_month.notna()]
        for run in systematic_runs(rows):
            gaps = []
            for name in ("oil_boe", "gas_boe"):
                points = dated[dated[name] > 0]
                curve = brute.fit_unit(points.index.to_numpy(float), points[name].to_numpy(float))
                likely = None if curve is None else sum(curve[0] * math.exp(-curve[1] * row.t_month) for row in run)
                gaps.append((sum(own.loc[row.t_month, name] for row in run) - likely) / likely * 100 if likely else None)
            out = [name for name, gap in zip(("oil", "gas"), gaps) if gap is not None and abs(gap) > THRESHOLD]
            months = [pd.Timestamp(row.report_month).date() for row in (run[0], run[-1])]
            expected.append((key, run[0].t_month, run[-1].t_month, *months, len(run), *gaps, "both" if len(out) == 2 else out[0] if out else "neither"))
    found = audits.meter_drift_cases(spark, small_dir)
    assert expected
    assert_same_rows(spark_rows(found), (found.columns, expected), rel=1e-5)


def test_peers_are_the_other_units_of_the_area(spark, small_dir, fiscal):
    _, judged = fiscal
    entries = duckdb_rows(small_dir, "SELECT upper(trim(field_name)), area FROM field_register ORDER BY field_id DESC")[1]
    areas = dict(entries)
    producing = judged[~judged.is_shut_in & judged.variance_pct.notna() & judged.report_month.notna()]
    monthly = {key: mean(rows.variance_pct) for key, rows in producing.groupby(["unit_key", "report_month"])}
    expected = []
    severities = {(flag[0], flag[1]): flag[9] for flag in brute.flags(judged, THRESHOLD)}
    for key, rows in judged.groupby("unit_key"):
        for number, row in enumerate(filter(breaches, rows.itertuples()), 1):
            peers = [value for (unit, month), value in monthly.items()
                     if unit != key and month == row.report_month and areas.get(key) is not None and areas.get(unit) == areas[key]]
            middle = median(peers) if peers else None
            rest = (middle, row.variance_pct - middle, abs(row.variance_pct - middle) > THRESHOLD) if peers else (None,) * 3
            expected.append((key, number, row.report_month.strftime("%Y-%m"), severities[key, number], row.variance_pct, len(peers), *rest))
    found = audits.peer_adjusted_flags(spark, small_dir)
    assert any(row[5] > 1 for row in expected)
    assert_same_rows(spark_rows(found), (found.columns, expected), rel=1e-5)


def test_median_of_others_in_every_group_size(spark, scratch):
    rows = [(f"g{size}", i, float(value)) for size in range(1, 9) for i, value in enumerate([5, 1, 5, 9, 2, 5, 7, 0][:size])]
    df = spark.createDataFrame(rows, "g string, i long, value double")
    for row in audits.medians_of_others(df, "g", scratch).collect():
        others = [value for g, i, value in rows if g == row["g"] and i != row["i"]]
        assert (row["others"], row["others_median"]) == (len(others), median(others) if others else None)

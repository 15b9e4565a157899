"""Jobs on a made-up unit whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from prodassure.operators.quality import late_returns
from prodassure.plans import jobs

# A made-up unit that halves every month from 1024 t of oil, but for a shut-in month and one bad month.
OIL = [1024.0, 512.0, 256.0, 128.0, 64.0, 0.0, 16.0, 8.0, 1.0, 2.0]


@pytest.fixture(scope="module")
def one_unit(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("unit"))
    at = dt.datetime(2021, 1, 1)
    rows = [(i, " alpha", f"2020-{i + 1:02d}-01", oil, 0.0, "Field", at) for i, oil in enumerate(OIL)]
    spark.createDataFrame(
        rows, "objectid long, reporting_unit_name string, production_month string, oil_production double, "
        "gas_production double, reporting_unit_type string, submitted_at timestamp",
    ).write.parquet(f"{folder}/production_returns.parquet")
    return folder


def test_expected_production_follows_the_decline(spark, one_unit):
    rows = sorted(jobs.expected_production(spark, one_unit).collect(), key=lambda r: r["t_month"])
    column = next(c for c in rows[0].asDict() if c.startswith("expected"))
    ratios = [b[column] / a[column] for a, b in zip(rows, rows[1:])]
    assert ratios == pytest.approx([ratios[0]] * 9) and ratios[0] == pytest.approx(0.5, abs=0.01)


def test_breaches_are_the_months_off_the_curve(spark, one_unit):
    breaches = jobs.variance_breaches(spark, one_unit).collect()
    status = {r["t_month"]: r for r in jobs.month_status(spark, one_unit).collect()}
    assert {r["t_month"] for r in breaches} >= {8} and {r["t_month"] for r in breaches}.isdisjoint({0, 1, 2})
    assert len(status) == len(OIL) and len({str(status[t][-1]) for t in (0, 5, 8)}) >= 2


def test_default_price_sweep_without_scenarios(spark, one_unit):
    rows = sorted(jobs.price_sensitivity(spark, one_unit).collect(), key=lambda r: r["scenario_id"])
    assert [r["price_per_barrel_gbp"] for r in rows] == [55.0, 62.5, 72.5, 82.5, 95.0]
    totals = [r["total_revenue_at_risk_gbp"] / r["price_per_barrel_gbp"] for r in rows]
    assert all(math.isclose(t, totals[0], rel_tol=1e-3) for t in totals)


def test_late_returns_count_copies_once(spark):
    month, late, soon = dt.date(2020, 1, 1), dt.datetime(2020, 6, 1), dt.datetime(2020, 2, 3)
    rows = [(1, "A", month, late), (1, "A", month, late), (2, "A", month, soon), (3, "A", None, late)]
    clean = spark.createDataFrame(rows, "objectid long, unit_key string, report_month date, submitted_at timestamp")
    assert [(r["objectid"], r["days_after"]) for r in late_returns(clean, 90).collect()] == [(1, 121)]

"""Properties of the pipeline: units are independent, totals agree, sweeps are linear, plans stay distributed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prodassure.functions.columns import unit_key
from prodassure.operators.summary import price_sensitivity, scenario_prices
from prodassure.plans import jobs
from prodassure.plans.pipeline import assurance_summary, assurance_tables
from prodassure.sources.tables import read_returns


@pytest.fixture(scope="module")
def tables(spark, small_dir, tmp_path_factory):
    return assurance_tables(read_returns(spark, small_dir), str(tmp_path_factory.mktemp("run")))


def test_units_are_independent(spark, small_dir, tables, tmp_path):
    raw = read_returns(spark, small_dir)
    keys = sorted(r.unit_key for r in tables.model.select("unit_key").collect())
    kept = keys[::2]
    subset = raw.where(unit_key(F.col("reporting_unit_name")).isin(kept))
    part = assurance_tables(subset, str(tmp_path))
    drop = ["analysis_date", "governance_flags"]
    whole = {r.unit_key: r for r in assurance_summary(tables).drop(*drop).collect()}
    for r in assurance_summary(part).drop(*drop).collect():
        assert r == whole[r.unit_key]


def test_last_cumulative_is_the_total(tables):
    fiscal = tables.fiscal
    last = fiscal.groupBy("unit_key").agg(F.max_by("cumulative_exposure_gbp", "t_month").alias("last"),
                                          F.sum("revenue_exposure_gbp").alias("total"))
    for r in last.collect():
        if r.total is None:
            continue
        assert math.isclose(r.last if r.last is not None else 0.0, r.total, rel_tol=1e-9, abs_tol=1e-6)


def test_sweep_is_linear_in_price(spark, tables):
    prices = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 40.0)], "scenario_id long, price_per_barrel_gbp double")
    rows = price_sensitivity(tables.recon, tables.model, prices).collect()
    by_unit = {}
    for r in rows:
        by_unit.setdefault(r.unit_key, {})[r.scenario_id] = r.total_revenue_at_risk_gbp
    for totals in by_unit.values():
        if totals[1] is None:
            continue
        # Each total is rounded to pennies, so 4x one rounded total may differ by up to 2.5p.
        assert abs(totals[3] - 4 * totals[1]) <= 0.03 and abs(totals[2] - 2 * totals[1]) <= 0.03
    assert len(rows) == 3 * tables.model.where("qi IS NOT NULL").count()
    empty = price_sensitivity(tables.recon, tables.model, prices.where(F.lit(False)))
    assert empty.count() == 0
    assert scenario_prices(spark, None, None).count() == 5


@pytest.mark.parametrize("name", ["governance_log", "fiscal_summary", "kpi_report", "price_threshold_grid"])
def test_report_plans_stay_distributed(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

"""Joins of returns with one row per unit, where one unit holds most returns; and the report's parameters."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from prodassure.operators.decline import expected_production
from prodassure.operators.timeaxis import calendar_time_index
from prodassure.plans import jobs


@pytest.fixture()
def no_automatic_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_months_count_from_the_first_dated_return(spark, no_automatic_broadcast):
    rows = [("BIG", dt.date(2000 + i // 12, i % 12 + 1, 1)) for i in range(3, 200)] + [
        ("SMALL", dt.date(2010, 5, 1)), ("SMALL", dt.date(2011, 7, 1)), ("SMALL", None)]
    found = calendar_time_index(spark.createDataFrame(rows, "unit_key string, report_month date"))
    assert "SortMergeJoin" not in _plan(found)
    got = [(r.unit_key, r.t_calendar) for r in found.collect()]
    assert sorted(t for unit, t in got if unit == "BIG") == list(range(197))
    assert sorted((t for unit, t in got if unit == "SMALL"), key=str) == [0, 14, None]


def test_expected_production_follows_each_unit_curve(spark, no_automatic_broadcast):
    indexed = spark.createDataFrame(
        [("BIG", t, None) for t in range(50)] + [("UNFITTED", 0, None)], "unit_key string, t_month long, report_month date")
    model = spark.createDataFrame([("BIG", 100.0, 0.1), ("UNFITTED", None, None)], "unit_key string, qi double, di double")
    found = expected_production(indexed, model)
    assert "SortMergeJoin" not in _plan(found)
    got = {(r.unit_key, r.t_month): r.expected_boe for r in found.collect()}
    assert got.pop(("UNFITTED", 0)) is None
    assert got == {("BIG", t): pytest.approx(100 * math.exp(-0.1 * t)) for t in range(50)}


def test_report_threshold_and_price(spark, small_dir):
    def read(**parameters):
        rows = jobs.governance_report(spark, small_dir, **parameters).collect()
        return [(float(r.variance_text.rstrip("%").replace(",", "")), r.exposure_text) for r in rows]

    usual, strict = read(), read(threshold=60.0, price=0.0)
    assert 0 < len(strict) < len(usual)
    assert all(variance <= -59.9 for variance, _ in strict) or all(abs(variance) >= 59.9 for variance, _ in strict)
    assert {exposure for _, exposure in strict} == {"£0"}

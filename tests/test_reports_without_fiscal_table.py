"""Reports that add up monthly rows, or ask for breach runs alone, give the fiscal table's figures without writing it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same_rows, spark_rows

from prodassure.operators.governance import longest_breach_runs
from prodassure.operators.summary import abs_variance_summary, portfolio_monthly
from prodassure.plans import jobs

RUNS = ("unit_key", "t_month", "is_breach", "run_length")
REPORTS = {
    "abs_variance_summary": lambda t: abs_variance_summary(t.fiscal),
    "portfolio_monthly_reconciliation": lambda t: portfolio_monthly(t.fiscal),
    "breach_run_length": lambda t: t.runs.select(*RUNS),
    "longest_breach_runs": lambda t: longest_breach_runs(t.runs),
}


RAW = (
    "objectid long, reporting_unit_name string, production_month string, oil_production double, gas_production double, "
    "reporting_unit_type string, submitted_at timestamp"
)


@pytest.fixture()
def returns_dir(spark, tmp_path_factory):
    """Made-up returns of three units, the last too short to fit, with shut-in, missing and undated ones."""
    stamp = dt.datetime(2024, 1, 1)
    rows = [
        (100 * u + i, f" unit {u}", f"{2015 + i // 12}-{i % 12 + 1:02d}-01" if i != 20 else "unknown",
         None if i == 7 else 0.0 if i % 9 == 4 else 900.0 * 0.97**i * (1 + 0.3 * (i * 5 % 7 - 3) / 3), 0.0, "Field", stamp)
        for u, months in enumerate((40, 25, 2)) for i in range(months)
    ]
    folder = str(tmp_path_factory.mktemp("returns"))
    spark.createDataFrame(rows, RAW).write.parquet(f"{folder}/production_returns.parquet")
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_that_of_the_fiscal_table(spark, returns_dir, scratch, monkeypatch, name):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, job: f"{scratch}/{job}")
    whole = jobs._tables(spark, returns_dir, "whole")
    expected = spark_rows(REPORTS[name](whole))
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, returns_dir)), expected)
    assert expected
    (alone,) = set(os.listdir(scratch)) - {"whole"}
    assert "fiscal" in os.listdir(f"{scratch}/whole") and "fiscal" not in os.listdir(f"{scratch}/{alone}")

"""Jobs whose result plain SQL can state agree with their DuckDB reference SQL.

Run on the smallest scale and on the odd-rows tables (nulls, repeated rows,
repeated keys).
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows

from prodassure.plans import jobs
from prodassure.plans.reference_sql import reference_sql
from prodassure.streaming import jobs as stream_jobs

NAMES = sorted(reference_sql())


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = spark_rows(_job(name)(spark, data_dir))
    expected = duckdb_rows(data_dir, reference_sql()[name])
    assert_same_rows(result, expected)

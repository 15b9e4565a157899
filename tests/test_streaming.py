"""Streaming jobs end where the batch jobs are, across stops, restarts and re-deliveries.

The input table is split into files in arrival order; the stream reads one
file per micro-batch, is stopped after the first part of the files, and is
restarted once the rest have arrived.
"""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from prodassure.operators.cleaning import clean_returns
from prodassure.operators.latest import LatestReturnsTable
from prodassure.plans import jobs
from prodassure.sources.tables import read_returns, read_table
from prodassure.streaming import jobs as stream_jobs
from prodassure.streaming.jobs import MONTHLY_ARRIVALS_SQL

PARTS = 4


def _deliver(spark, data_dir, table, order_col, source, parts, first_only):
    """Write the table as ``parts`` files in arrival order; only the first half when ``first_only``."""
    df = read_table(spark, data_dir, table)
    order = F.col(order_col)
    if dict(df.dtypes)[order_col].startswith("timestamp"):
        order = F.unix_micros(order)
    df = df.withColumn("_order", order)
    bounds = df.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        if first_only and i >= parts // 2:
            break
        if not first_only and i < parts // 2:
            continue
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_order") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_order") <= edges[i + 1])
        df.where(cond).drop("_order").coalesce(1).write.parquet(os.path.join(source, f"part={i:03d}"))


def _run_twice(spark, data_dir, table, order_col, scratch, run):
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    _deliver(spark, data_dir, table, order_col, source, PARTS, first_only=True)
    run(source, state)
    _deliver(spark, data_dir, table, order_col, source, PARTS, first_only=False)
    return run(source, state)


def _runner(stream, spark):
    def run(source, state):
        return stream(spark, source, state, max_files=1)

    return run


def test_latest_returns_stream_matches_batch(spark, small_dir, scratch):
    result = _run_twice(spark, small_dir, "production_returns", "objectid", scratch,
                        _runner(stream_jobs.stream_latest_returns_from, spark))
    assert_same_rows(spark_rows(result), spark_rows(jobs.upsert_latest_returns(spark, small_dir)))


def test_latest_returns_merge_is_idempotent(spark, small_dir, scratch):
    clean = clean_returns(read_returns(spark, small_dir))
    table = LatestReturnsTable(os.path.join(scratch, "table"))
    table.merge(clean.where(F.col("objectid") % 2 == 0), 0)
    table.merge(clean.where(F.col("objectid") % 2 == 1), 1)
    once = spark_rows(table.read(spark))
    assert not table.merge(clean, 1)  # an already merged batch id is skipped
    table.merge(clean, 2)  # every row again, as a re-delivery
    assert_same_rows(spark_rows(table.read(spark)), once)
    assert_same_rows(once, spark_rows(jobs.upsert_latest_returns(spark, small_dir)))


def test_monthly_arrivals_stream(spark, small_dir, scratch):
    result = _run_twice(spark, small_dir, "production_returns", "submitted_at", scratch,
                        _runner(stream_jobs.stream_monthly_arrivals_from, spark))
    assert_same_rows(spark_rows(result), duckdb_rows(small_dir, MONTHLY_ARRIVALS_SQL))


def test_return_files_stream(spark, small_dir, scratch):
    result = _run_twice(spark, small_dir, "return_files", "received_at", scratch,
                        _runner(stream_jobs.stream_return_files_ingest_from, spark))
    assert_same_rows(spark_rows(result), spark_rows(jobs.ingest_return_files(spark, small_dir)))


@pytest.mark.parametrize("kind", ["flags", "summary"])
def test_unit_refresh_stream_matches_batch(spark, small_dir, scratch, kind):
    stream = stream_jobs.stream_flag_alerts_from if kind == "flags" else stream_jobs.monthly_refresh_stream_from
    batch = jobs.governance_log(spark, small_dir) if kind == "flags" else jobs.assurance_run(spark, small_dir)
    drop = "timestamp" if kind == "flags" else "analysis_date"

    def run(src, st):
        return stream(spark, src, st, max_files=2)

    result = _run_twice(spark, small_dir, "production_returns", "submitted_at", scratch, run)
    assert_same_rows(spark_rows(result.drop(drop)), spark_rows(batch.drop(drop)))

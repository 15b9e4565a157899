"""Time positions and running totals: each row is shuffled once, and large units are still cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prodassure.functions.formatting import fixed, round_exact
from prodassure.operators.sequences import positions_by_size, running_sums
from prodassure.operators.timeaxis import time_index

ROWS = [("BIG", i * 7 % 12, i) for i in range(60)] + [("SMALL", 3 - i, i) for i in range(4)] + [(None, i, i) for i in range(3)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("whole", [2, 10, 100])
def test_large_keys_are_cut_and_keep_their_order(spark, scratch, whole):
    df = spark.createDataFrame(ROWS, "k string, month int, id long")
    found = positions_by_size(df, "k", [F.asc("month"), F.asc("id")], F.col("month"), "at", scratch, whole_key_rows=whole)
    expected = {(key, row[2]): at for key in ("BIG", "SMALL", None)
                for at, row in enumerate(sorted((r for r in ROWS if r[0] == key), key=lambda r: r[1:]))}
    assert {(r.k, r.id): r["at"] for r in found.collect()} == expected and found.columns == ["k", "month", "id", "at"]


def test_ordinary_units_are_read_without_offsets(spark, scratch):
    names = "unit_key string, month int, oil_production double, gas_production double, reporting_unit_name string, objectid long"
    clean = spark.createDataFrame([("A", i, 1.0, None, "a", i) for i in range(5)], names).withColumn(
        "report_month", F.make_date(F.lit(2000), F.col("month") + 1, F.lit(1))).drop("month")
    indexed = time_index(clean, path=scratch)
    assert "Join" not in _plan(indexed)
    assert sorted((r.objectid, r.t_month) for r in indexed.collect()) == [(i, i) for i in range(5)]


def test_running_sums_shuffle_rows_once(spark):
    rows = spark.range(2000).selectExpr("cast(id % 3 as string) k", "id div 3 as t", "1.0D as v")
    found = running_sums(rows, "k", "t", {"total": F.col("v")}, block_rows=100)
    assert "SortMergeJoin" not in _plan(found)
    assert found.where("total != t + 1").count() == 0


def test_rounding_by_scaling_equals_rounding_by_text(spark):
    values = [2.675, 0.125, 0.375, -0.004, -0.005, 1e15 / 3, 1.005, 0.0, -2.5, 99.995, float("nan"), None] + [i / 800 for i in range(4000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for decimals in (0, 1, 2):
        text = fixed(F.col("v"), decimals).cast("double").cast("string")
        assert df.where(~round_exact(F.col("v"), decimals).cast("string").eqNullSafe(text)).count() == 0


def test_given_sizes_decide_only_how_keys_are_cut(spark, scratch):
    df = spark.createDataFrame(ROWS, "k string, month int, id long")
    order = [F.asc("month"), F.asc("id")]
    counted = positions_by_size(df, "k", order, F.col("month"), "at", f"{scratch}/counted", whole_key_rows=10)
    sizes = spark.createDataFrame([("SMALL", 11), ("BIG", 1)], "k string, count long")
    given = positions_by_size(df, "k", order, F.col("month"), "at", f"{scratch}/given", whole_key_rows=10, sizes=sizes)
    assert sorted(map(str, given.collect())) == sorted(map(str, counted.collect()))
    assert given.count() == len(ROWS)

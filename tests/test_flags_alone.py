"""A run asked for its flag log alone gives the same log without writing the monthly fiscal table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from prodassure.plans.pipeline import AssuranceTables
from prodassure.params import AssuranceParams


def test_flags_alone_match_those_of_the_fiscal_table(spark, scratch):
    # Made-up outputs around a flat curve: a run of breaches across a shut-in month, a single one, and an undated return.
    outputs = [100.0, 50.0, 0.0, 50.0, 40.0, 101.0, 130.0, 99.0, None]
    rows = [(unit, t, f"2020-{t + 1:02d}-01" if q is not None else None, q, q == 0) for unit in ("A", "UNFITTED") for t, q in enumerate(outputs)]
    indexed = spark.createDataFrame(rows, "unit_key string, t_month long, month string, total_boe double, is_shut_in boolean").withColumn(
        "report_month", F.to_date("month"))
    model = spark.createDataFrame([("A", 100.0, 0.0), ("UNFITTED", None, None)], "unit_key string, qi double, di double")

    def run(name):
        return AssuranceTables(indexed, model, f"{scratch}/{name}", AssuranceParams(), F.lit("2024-01-01").cast("timestamp"))

    alone, whole = run("alone"), run("whole")
    found = sorted(map(tuple, alone.flags.collect()))
    assert whole.fiscal.count() == len(rows)
    assert found == sorted(map(tuple, whole.flags.collect()))
    assert [(row[1], row[2], row[9]) for row in found] == [
        (1, "2020-02", "MEDIUM"), (2, "2020-04", "MEDIUM"), (3, "2020-05", "HIGH"), (4, "2020-07", "MEDIUM")]
    assert os.listdir(f"{scratch}/alone") == ["flags"] and sorted(os.listdir(f"{scratch}/whole")) == ["fiscal", "flags"]

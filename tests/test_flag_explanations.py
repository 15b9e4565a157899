"""Causes of flags on hand-worked returns, made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from test_reruns import month_text, returns, saved

from prodassure.plans.explanations import flag_explanations
from prodassure.plans.jobs import governance_log


def test_each_cause_of_a_flag(spark, scratch):
    rows = [("Field", month_text(i), 1000.0) for i in range(60)]
    rows[10] = ("Field", month_text(10), None)
    rows[20] = ("Field", month_text(20), 3000.0)
    rows[30] = ("Field", month_text(30), 400.0)
    rows[40] = ("Field", month_text(40), 400.0)
    rows[50] = ("Field", month_text(50), 2000.0)
    rows += [("Field", month_text(30), 1000.0), ("Field", month_text(40), 500.0)]
    late = F.when(F.col("objectid") >= 60, F.lit(datetime(2021, 1, 1))).otherwise(F.col("submitted_at"))
    gas = F.when(F.col("objectid") == 10, 0.01).otherwise(0.0)
    made = returns(spark, rows).withColumn("submitted_at", late).withColumn("gas_production", gas)
    folder = saved(made.union(made.where("objectid = 20")), scratch)
    found = {(row["report_month"], row["superseded"], row["variance_pct"]): tuple(row)[5:] for row in flag_explanations(spark, folder).collect()}
    causes = sorted((month, *flags) for (month, _, _), flags in found.items())
    # Both copies of a return are flagged. Columns: missing reading, repeated delivery, superseded, cleared by its revision, unexplained.
    assert causes == [
        ("1990-11", True, False, False, False, False),
        ("1991-09", False, True, False, False, False),
        ("1991-09", False, True, False, False, False),
        ("1992-07", False, False, True, True, False),
        ("1993-05", False, False, False, False, True),
        ("1993-05", False, False, True, False, True),
        ("1994-03", False, False, False, False, True),
    ]
    log = {(row["unit_key"], row["flag_id"], row["report_month"], row["variance_pct"], row["severity"]) for row in governance_log(spark, folder).collect()}
    assert {tuple(row)[:5] for row in flag_explanations(spark, folder).collect()} == log

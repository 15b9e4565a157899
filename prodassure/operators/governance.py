"""Audit of variances: breaches, run lengths, severities and the flag log.

Shut-in months are removed before runs are counted, so a run of breaches
continues across a shut-in. Run lengths come from ``breach_runs``, which stays
balanced when one unit holds a large share of the rows.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodassure.functions.columns import month_text
from prodassure.functions.formatting import fixed, round_exact
from prodassure.operators.sequences import breach_runs as _runs
from prodassure.params import (
    HIGH_RUN_LENGTH,
    MAGNITUDE_HIGH_PCT,
    MAGNITUDE_MEDIUM_PCT,
    MEDIUM_RUN_LENGTH,
    MEDIUM_VARIANCE_PCT,
)

FLAG_COLUMNS = (
    "unit_key",
    "flag_id",
    "report_month",
    "actual_boe",
    "forecast_boe",
    "variance_boe",
    "variance_pct",
    "revenue_exposure_gbp",
    "flag_reason",
    "severity",
    "timestamp",
)


def is_breach(threshold: float) -> Column:
    """Strictly above the threshold in either direction; null variance is not a breach."""
    return F.coalesce(F.abs(F.col("variance_pct")) > F.lit(float(threshold)), F.lit(False))


def variance_breaches(recon: DataFrame, threshold: float) -> DataFrame:
    """Producing months whose variance exceeds the threshold."""
    return recon.where(~F.col("is_shut_in") & is_breach(threshold))


def severity_by_magnitude(pct: Column) -> Column:
    """Browser rule: HIGH above 25 %, MEDIUM above 20 %, else LOW (bounds exclusive)."""
    a = F.abs(pct)
    return (
        F.when(a > F.lit(MAGNITUDE_HIGH_PCT), F.lit("HIGH"))
        .when(a > F.lit(MAGNITUDE_MEDIUM_PCT), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def status_of_month(threshold: float) -> Column:
    """'shut_in', 'flagged' or 'normal'; null for a producing month without variance."""
    a = F.abs(F.col("variance_pct"))
    return (
        F.when(F.col("is_shut_in"), F.lit("shut_in"))
        .when(a > F.lit(float(threshold)), F.lit("flagged"))
        .when(a <= F.lit(float(threshold)), F.lit("normal"))
    )


def month_status(recon: DataFrame, threshold: float) -> DataFrame:
    """The status of every reconciled month."""
    return recon.select("unit_key", "t_month", "report_month", status_of_month(threshold).alias("status"))


def breach_run_lengths(fiscal: DataFrame, threshold: float, keys=("unit_key",)) -> DataFrame:
    """Producing rows with ``is_breach``, ``run_length`` and ``breach_seq`` (breaches so far)."""
    producing = fiscal.where(~F.col("is_shut_in")).withColumn("is_breach", is_breach(threshold))
    return _runs(producing, list(keys), "t_month", F.col("is_breach"))


def run_severity(run: Column, pct: Column) -> Column:
    return (
        F.when(run >= F.lit(HIGH_RUN_LENGTH), F.lit("HIGH"))
        .when((run >= F.lit(MEDIUM_RUN_LENGTH)) | (F.abs(pct) > F.lit(MEDIUM_VARIANCE_PCT)), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def flag_reason(severity: Column, run: Column, pct: Column, variance: Column, threshold: Column) -> Column:
    thr = fixed(threshold, 0)
    v = fixed(F.abs(pct), 1)
    direction = F.when(variance < 0, F.lit("under")).otherwise(F.lit("over"))
    return (
        F.when(
            severity == "HIGH",
            F.concat(
                F.lit("SYSTEMATIC: "), run.cast("string"), F.lit(" consecutive months exceeding "),
                thr, F.lit("% variance threshold. Indicates possible metering drift or unrecorded diversion."),
            ),
        )
        .when(
            severity == "MEDIUM",
            F.concat(F.lit("ELEVATED: Variance of "), v, F.lit("% exceeds "), thr,
                     F.lit("% threshold. Monitor for recurrence.")),
        )
        .otherwise(
            F.concat(F.lit("SINGLE BREACH: Field "), direction, F.lit("-produced by "), v,
                     F.lit("% vs. technical decline forecast."))
        )
    )


def governance_log(fiscal: DataFrame, threshold: float, as_of: Optional[Column] = None) -> DataFrame:
    """One numbered, severity-graded record per breaching month.

    ``flag_id`` counts a unit's flags from 1 in time order. Volumes are logged
    to 1 decimal and percentage and money to 2, rounding the exact binary value.
    ``timestamp`` is one run time for the whole log.
    """
    return flags_from_runs(breach_run_lengths(fiscal, threshold), threshold, as_of)


def flags_from_runs(runs: DataFrame, threshold: float, as_of: Optional[Column] = None) -> DataFrame:
    """The flag log from months carrying ``is_breach``, ``run_length`` and ``breach_seq``."""
    runs = runs.where(F.col("is_breach"))
    stamp = as_of if as_of is not None else F.current_timestamp()
    severity = run_severity(F.col("run_length"), F.col("variance_pct"))
    return runs.select(
        "unit_key",
        F.col("breach_seq").alias("flag_id"),
        month_text(F.col("report_month")).alias("report_month"),
        round_exact(F.col("actual_boe"), 1).alias("actual_boe"),
        round_exact(F.col("forecast_boe"), 1).alias("forecast_boe"),
        round_exact(F.col("variance_boe"), 1).alias("variance_boe"),
        round_exact(F.col("variance_pct"), 2).alias("variance_pct"),
        round_exact(F.col("revenue_exposure_gbp"), 2).alias("revenue_exposure_gbp"),
        flag_reason(severity, F.col("run_length"), F.col("variance_pct"), F.col("variance_boe"),
                    F.lit(float(threshold))).alias("flag_reason"),
        severity.alias("severity"),
        stamp.cast("timestamp").alias("timestamp"),
    )


def flag_counts(units: DataFrame, flags: DataFrame) -> DataFrame:
    """All flags and HIGH flags per unit; units without flags show zeros."""
    per_unit = flags.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("severity") == "HIGH", F.lit(1))).alias("_h")
    )
    return units.select("unit_key").join(per_unit, "unit_key", "left").select(
        "unit_key",
        F.coalesce("_n", F.lit(0)).cast("long").alias("flag_count"),
        F.coalesce("_h", F.lit(0)).cast("long").alias("high_count"),
    )


def longest_breach_runs(runs: DataFrame) -> DataFrame:
    """Each unit's longest run of consecutive breaches, the earliest if tied.

    Rows of one run share ``breach_seq - run_length``, so runs are grouped by
    that key (an aggregate, not a window over the unit).
    """
    b = runs.where(F.col("is_breach")).withColumn("_run", F.col("breach_seq") - F.col("run_length"))
    per_run = b.groupBy("unit_key", "_run").agg(
        F.max("run_length").alias("longest_run"),
        F.min("t_month").alias("start_t"),
        F.max("t_month").alias("end_t"),
        F.min_by("report_month", "t_month").alias("start_month"),
        F.max_by("report_month", "t_month").alias("end_month"),
    )
    best = per_run.groupBy("unit_key").agg(
        F.min(
            F.struct(
                (-F.col("longest_run")).alias("neg"),
                F.col("end_t").alias("end_t"),
                F.col("start_t").alias("start_t"),
                F.col("start_month").alias("start_month"),
                F.col("end_month").alias("end_month"),
            )
        ).alias("b")
    )
    return best.select(
        "unit_key",
        (-F.col("b.neg")).cast("long").alias("longest_run"),
        F.col("b.start_t").cast("long").alias("start_t"),
        F.col("b.end_t").cast("long").alias("end_t"),
        F.col("b.start_month").alias("start_month"),
        F.col("b.end_month").alias("end_month"),
    )


def highest_severity_by_month(flags: DataFrame) -> DataFrame:
    """Highest severity per (unit, month text) among dated flags."""
    rank = F.when(F.col("severity") == "HIGH", 3).when(F.col("severity") == "MEDIUM", 2).otherwise(1)
    return (
        flags.where(F.col("report_month").isNotNull())
        .groupBy("unit_key", "report_month")
        .agg(F.max_by("severity", rank).alias("severity"))
    )

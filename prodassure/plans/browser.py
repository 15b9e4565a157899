"""The browser-style assurance run: log-linear fit, magnitude-graded flags, absolute mean variance.

It shares cleaning, the time axis and reconciliation with the main run, and
differs in the model (``fit_loglinear``, with a fixed fallback curve for thin
units), a fixed 15 % flag threshold graded by magnitude alone, and the mean
of absolute rather than signed percentage variance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.operators.decline import DECLINE_FIT_LOGLINEAR_SQL
from prodassure.operators.reconcile import reconcile
from prodassure.operators.sizing import broadcast_if_small
from prodassure.operators.timeaxis import INDEXED_RETURNS_SQL
from prodassure.params import DEFAULT_THRESHOLD_PCT, MAGNITUDE_HIGH_PCT


def browser_assurance(indexed: DataFrame, model: DataFrame, price: float) -> DataFrame:
    """Per-unit totals, flag counts and model of the browser-style run."""
    recon = reconcile(indexed, model)
    producing = ~F.col("is_shut_in")
    exposure = F.when(F.col("is_shut_in"), F.lit(0.0)).otherwise(F.col("variance_boe") * F.lit(float(price)))
    a = F.abs(F.col("variance_pct"))
    per_unit = recon.groupBy("unit_key").agg(
        F.sum(F.when(F.col("actual_boe").isNotNull(), exposure)).alias("total_revenue_at_risk_gbp"),
        F.sum(F.when(producing, F.col("variance_boe"))).alias("total_variance_boe"),
        F.count(F.lit(1)).cast("long").alias("months_analysed"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).cast("long").alias("months_shut_in"),
        F.avg(F.when(producing, a)).alias("avg_abs_variance_pct"),
        F.count(F.when(producing & (a > F.lit(DEFAULT_THRESHOLD_PCT)), F.lit(1))).cast("long").alias("flag_count"),
        F.count(F.when(producing & (a > F.lit(MAGNITUDE_HIGH_PCT)), F.lit(1))).cast("long").alias("high_flag_count"),
    )
    m = model.select("unit_key", "fit_status", "qi", "di")
    return m.join(per_unit, "unit_key").select(
        "unit_key",
        "fit_status",
        "qi",
        "di",
        "total_revenue_at_risk_gbp",
        "total_variance_boe",
        "months_analysed",
        "months_shut_in",
        (F.col("months_analysed") - F.col("months_shut_in")).alias("producing_months"),
        "avg_abs_variance_pct",
        "flag_count",
        "high_flag_count",
    )


def net_revenue_at_risk(indexed: DataFrame, model: DataFrame, price: float) -> DataFrame:
    """Each unit's net revenue at risk: priced gap between actual and expected, shut-ins at 0.

    The sum is net: surpluses offset shortfalls, and a negative total is an under-recovery.
    """
    m = model.select("unit_key", "qi", "di")
    expected = F.col("qi") * F.exp(-F.col("di") * F.col("t_month").cast("double"))
    exposure = F.when(F.col("is_shut_in"), F.lit(0.0)).otherwise(
        (F.col("total_boe") - expected) * F.lit(float(price))
    )
    j = indexed.join(broadcast_if_small(m), "unit_key", "left")
    return j.groupBy("unit_key").agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).cast("long").alias("shut_in_months"),
        F.sum(F.when(F.col("total_boe").isNotNull(), exposure)).alias("net_revenue_at_risk_gbp"),
    )


# --- DuckDB reference SQL ----------------------------------------------------------
NET_REVENUE_AT_RISK_SQL = f"""WITH ll AS ({DECLINE_FIT_LOGLINEAR_SQL}),
ix AS ({INDEXED_RETURNS_SQL})
SELECT ix.unit_key, count(*) AS months, count(*) FILTER (WHERE is_shut_in) AS shut_in_months,
       sum(CASE WHEN is_shut_in THEN 0.0 ELSE (total_boe - ll.qi * exp(-ll.di * t_month)) * 72.5 END)
         FILTER (WHERE total_boe IS NOT NULL) AS net_revenue_at_risk_gbp
FROM ix JOIN ll USING (unit_key) GROUP BY ix.unit_key
"""

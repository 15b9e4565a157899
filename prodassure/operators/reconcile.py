"""Reconciliation of actual with expected output, and its pricing.

The model table has one row per unit; it is joined to the returns with a
size-checked broadcast, so the returns are never shuffled for it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodassure.operators.decline import curve
from prodassure.operators.governance import is_breach
from prodassure.operators.sequences import blocked_scan, running_sums
from prodassure.operators.sizing import broadcast_if_small

RECON_COLUMNS = (
    "unit_key",
    "t_month",
    "report_month",
    "actual_boe",
    "forecast_boe",
    "variance_boe",
    "variance_pct",
    "is_shut_in",
)

FISCAL_COLUMNS = RECON_COLUMNS + (
    "revenue_exposure_gbp",
    "cumulative_exposure_gbp",
    "price_per_barrel_gbp",
)


def variance_pct(actual: Column, forecast: Column) -> Column:
    """Percentage variance against the forecast; 0 when the forecast is not positive."""
    variance = actual - forecast
    return (
        F.when(actual.isNull() | forecast.isNull(), F.lit(None).cast("double"))
        .when(forecast > 0, variance / forecast * F.lit(100.0))
        .otherwise(F.lit(0.0))
    )


def reconcile(indexed: DataFrame, model: DataFrame, carry: Sequence[str] = (), time: str = "t_month") -> DataFrame:
    """One row per indexed return: actual, forecast, variance and percentage variance.

    Units without a fit have null forecast, variance and percentage; undated
    returns have null actual, variance and percentage. ``carry`` keeps extra
    input columns. ``time`` is the column that the model was fitted on.
    """
    m = broadcast_if_small(model.select("unit_key", "qi", "di"))
    j = indexed.join(m, "unit_key", "left")
    forecast = curve(F.col("qi"), F.col("di"), F.col(time).cast("double"))
    actual = F.col("total_boe")
    return j.select(
        "unit_key",
        "t_month",
        "report_month",
        actual.alias("actual_boe"),
        forecast.alias("forecast_boe"),
        (actual - forecast).alias("variance_boe"),
        variance_pct(actual, forecast).alias("variance_pct"),
        "is_shut_in",
        *carry,
    )


def exposure(price: Column) -> Column:
    """Revenue exposure of a reconciled row at ``price`` per BOE.

    Null without a forecast; else 0 when shut in, dated or not; else null for
    undated rows.
    """
    return (
        F.when(F.col("forecast_boe").isNull(), F.lit(None).cast("double"))
        .when(F.col("is_shut_in"), F.lit(0.0))
        .when(F.col("actual_boe").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("variance_boe") * price)
    )


def fiscal_impact(recon: DataFrame, price: float) -> DataFrame:
    """Price each month's variance and add the running cumulative exposure per unit.

    Revenue at risk is a signed net figure: surpluses offset shortfalls.
    """
    priced = recon.withColumn("revenue_exposure_gbp", exposure(F.lit(float(price))))
    with_cum = running_sums(
        priced, "unit_key", "t_month", {"cumulative_exposure_gbp": F.col("revenue_exposure_gbp")}
    )
    extra = [c for c in recon.columns if c not in RECON_COLUMNS]
    return with_cum.withColumn("price_per_barrel_gbp", F.lit(float(price))).select(*FISCAL_COLUMNS, *extra)


def audited_fiscal(recon: DataFrame, price: float, threshold: float) -> DataFrame:
    """The fiscal table plus each producing month's breach flag and run, in one scan.

    Adds ``is_breach`` (a producing month above the threshold), ``run_length``
    (consecutive breaches, shut-in months skipped) and ``breach_seq`` (the
    unit's breaches so far, which numbers its flags). The running exposure
    and the runs share one blocked scan over the time axis.
    """
    priced = recon.withColumn("revenue_exposure_gbp", exposure(F.lit(float(price))))
    producing = ~F.col("is_shut_in")
    breach = is_breach(threshold)
    scanned = blocked_scan(
        priced, "unit_key", "t_month", {"cumulative_exposure_gbp": F.col("revenue_exposure_gbp")},
        run=(breach, producing),
    )
    extra = [c for c in recon.columns if c not in RECON_COLUMNS]
    return scanned.withColumn("price_per_barrel_gbp", F.lit(float(price))).select(
        *FISCAL_COLUMNS, (producing & breach).alias("is_breach"), "run_length", "breach_seq", *extra
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """One oil price per month: the latest publication wins."""
    return prices.groupBy("price_month").agg(
        F.max_by("oil_price_gbp_per_bbl", "published_at").alias("oil_price_gbp_per_bbl")
    )


def monthly_price_exposure(recon: DataFrame, model: DataFrame, prices: DataFrame) -> DataFrame:
    """Each fitted unit's variance repriced at every month's published oil price."""
    monthly = broadcast_if_small(latest_prices(prices))
    j = recon.withColumn("_pm", F.date_format("report_month", "yyyy-MM")).join(
        monthly, F.col("_pm") == F.col("price_month"), "left"
    )
    price = F.col("oil_price_gbp_per_bbl")
    exp = F.when(price.isNull(), F.lit(None).cast("double")).otherwise(exposure(price))
    per_unit = j.groupBy("unit_key").agg(
        F.sum(exp).alias("total_exposure_gbp"),
        F.count(F.when(price.isNotNull() & F.col("variance_boe").isNotNull(), F.lit(1))).alias("priced_rows"),
        F.count(F.when(F.col("report_month").isNotNull() & price.isNull(), F.lit(1))).alias("unpriced_rows"),
    )
    units = model.where(F.col("qi").isNotNull()).select("unit_key")
    return units.join(per_unit, "unit_key", "left").select(
        "unit_key",
        "total_exposure_gbp",
        F.coalesce("priced_rows", F.lit(0)).cast("long").alias("priced_rows"),
        F.coalesce("unpriced_rows", F.lit(0)).cast("long").alias("unpriced_rows"),
    )

"""Assurance runs over changed inputs or another time axis; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.cleaning import clean_returns, filter_unit
from prodassure.operators.governance import run_severity
from prodassure.operators.reconcile import FISCAL_COLUMNS, exposure
from prodassure.operators.regimes import FACTOR, WINDOW, decline_regimes
from prodassure.operators.repair import repaired_returns
from prodassure.operators.summary import price_sensitivity, scenario_prices
from prodassure.params import DEFAULT_PRICE_GBP, DEFAULT_THRESHOLD_PCT, AssuranceParams
from prodassure.plans.pipeline import AssuranceTables, assurance_tables, indexed_returns, run_folder
from prodassure.sources.csv_returns import read_returns_csv
from prodassure.sources.tables import read_returns
from prodassure.sources.workspace import write_and_read


def exposure_totals(tables: AssuranceTables, total: str) -> DataFrame:
    """Every unit with its decline and the unrounded sum of its exposures as ``total``; null without a fit."""
    sums = tables.recon.groupBy("unit_key").agg(F.sum(exposure(F.lit(tables.params.price_per_boe))).alias(total))
    return tables.model.select("unit_key", "di").join(sums, "unit_key", "left")


def repaired_assurance_run(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP) -> DataFrame:
    """What repairing the returns changes: repairs made, and each unit's decline and revenue at risk before and after.

    The repaired returns are written, each with the repairs made to it.
    """
    raw, folder = read_returns(spark, data_dir), run_folder(spark, "repaired-assurance-run")
    write = lambda df, name: write_and_read(df, f"{folder}/{name}")
    repaired = write(repaired_returns(raw, write), "repaired")
    params = AssuranceParams(price_per_boe=price)
    before = exposure_totals(assurance_tables(raw, f"{folder}/before", params), "total_before_gbp")
    after = exposure_totals(assurance_tables(repaired.select(*raw.columns), f"{folder}/after", params), "total_after_gbp")
    made = repaired.groupBy("unit_key").agg(
        F.sum("copies").alias("copies_dropped"), F.count_if("date_recovered").alias("dates_recovered"),
        F.count_if("oil_rescaled").alias("readings_rescaled"))
    return made.join(before.withColumnRenamed("di", "di_before"), "unit_key").join(
        after.withColumnRenamed("di", "di_after"), "unit_key").select(
        "unit_key", "copies_dropped", "dates_recovered", "readings_rescaled", "di_before", "di_after", "total_before_gbp", "total_after_gbp")


def calendar_assurance_run(
    spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Summary of every unit with its curve fitted over calendar months, so that absent months count as time.

    Rows still follow each other by position in breach runs and flags. The
    model and the flag log are written.
    """
    folder = run_folder(spark, "calendar-assurance-run")
    params = AssuranceParams(price_per_boe=price, threshold_pct=threshold, time_axis="t_calendar")
    tables = assurance_tables(read_returns(spark, data_dir), folder, params)
    sums = tables.recon.groupBy("unit_key").agg(
        F.sum(exposure(F.lit(price))).alias("total_revenue_at_risk_gbp"),
        F.avg(F.when(~F.col("is_shut_in"), F.col("variance_pct"))).alias("avg_monthly_variance_pct"))
    flags = tables.flags.groupBy("unit_key").agg(F.count("*").alias("flag_count"), F.count_if(F.col("severity") == "HIGH").alias("high_count"))
    return tables.model.select("unit_key", "n_obs", "fit_status", "qi", "di").join(sums, "unit_key", "left").join(
        flags, "unit_key", "left").fillna(0, ["flag_count", "high_count"])


def unit_decline_regimes(spark: SparkSession, data_dir: str, factor: float = FACTOR, window: int = WINDOW) -> DataFrame:
    """Each unit's history split where production was redeveloped, with one decline curve for each part."""
    folder = run_folder(spark, "unit-decline-regimes")
    indexed = indexed_returns(read_returns(spark, data_dir), folder)
    return decline_regimes(indexed, folder, lambda df, name: write_and_read(df, f"{folder}/{name}"), factor, window)


def unit_run_from_csv(
    spark: SparkSession, path: str, name: Optional[str], price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """The whole run for one named unit straight from the CSV files at ``path``.

    Returns the unit's monthly fiscal rows, each with its flag's id and
    severity if it has one. The name matches regardless of case and outer
    white space; a null or empty one keeps every unit, an unknown one gives no
    rows. The fiscal summary, the flag log and the revenue at risk under the
    default prices are written.
    """
    folder = run_folder(spark, "unit-run-from-csv")
    rows = filter_unit(clean_returns(read_returns_csv(spark, path)), name)
    tables = assurance_tables(rows, folder, AssuranceParams(price_per_boe=price, threshold_pct=threshold), cleaned=True)
    write_and_read(tables.summary, f"{folder}/summary")
    write_and_read(price_sensitivity(tables.recon, tables.model, scenario_prices(spark, None, None)), f"{folder}/price_sweep")
    severity = run_severity(F.col("run_length"), F.col("variance_pct"))
    return tables.audited.select(
        *[c for c in FISCAL_COLUMNS if c != "price_per_barrel_gbp"], F.when(F.col("is_breach"), F.col("breach_seq")).alias("flag_id"),
        F.when(F.col("is_breach"), severity).alias("severity"))

"""Cleaning of raw monthly returns: unit key, month, shut-in, missing readings, BOE.

All of it is one narrow projection over the scan: no shuffle, and the
expressions stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.functions.columns import (
    WHITESPACE,
    days_in_month,
    nan_to_null,
    normalised_key,
    report_month,
    unit_key,
)
from prodassure.params import AssuranceParams

CLEAN_COLUMNS = (
    "objectid",
    "reporting_unit_name",
    "production_month",
    "oil_production",
    "gas_production",
    "reporting_unit_type",
    "submitted_at",
    "unit_key",
    "report_month",
    "days_in_month",
    "is_shut_in",
    "oil_raw_null",
    "gas_raw_null",
    "oil_boe",
    "gas_boe",
    "total_boe",
)


def parse_report_month(raw: DataFrame, date_col: str = "production_month") -> DataFrame:
    """Add ``report_month`` (first of the month, or null) and ``days_in_month``.

    Only an exact ``yyyy-MM-dd`` text that is a real calendar date is read;
    any other text leaves both null and the row is kept.
    """
    month = report_month(F.col(date_col))
    return raw.withColumn("report_month", month).withColumn(
        "days_in_month", days_in_month(F.col("report_month"))
    )


def flag_shut_in(df: DataFrame, params: AssuranceParams = AssuranceParams()) -> DataFrame:
    """``is_shut_in``: oil and gas, missing counted as 0, both at or below the threshold."""
    thr = F.lit(params.shut_in_threshold)
    oil = F.coalesce(F.col("oil_production"), F.lit(0.0))
    gas = F.coalesce(F.col("gas_production"), F.lit(0.0))
    return df.withColumn("is_shut_in", (oil <= thr) & (gas <= thr))


def convert_to_boe(df: DataFrame, params: AssuranceParams = AssuranceParams()) -> DataFrame:
    """Barrels of oil equivalent; gas is a daily rate, so it is scaled by the month's days."""
    oil = F.coalesce(F.col("oil_production"), F.lit(0.0))
    gas = F.coalesce(F.col("gas_production"), F.lit(0.0))
    return (
        df.withColumn("oil_boe", oil * F.lit(params.barrels_per_tonne))
        .withColumn("gas_boe", (gas * F.col("days_in_month")) * F.lit(params.boe_per_mmscf))
        .withColumn("total_boe", F.col("oil_boe") + F.col("gas_boe"))
    )


def clean_returns(
    raw: DataFrame, params: AssuranceParams = AssuranceParams(), carry: Sequence[str] = ()
) -> DataFrame:
    """Clean every raw return; one row per input row, repeated rows included.

    Columns named in ``carry`` are kept as they are.

    NaN volumes become null; ``oil_raw_null``/``gas_raw_null`` record missing
    readings; a null unit name gets the key ''. Negative volumes are kept.
    """
    df = (
        raw.withColumn("oil_raw_null", F.col("oil_production").isNull() | F.isnan("oil_production"))
        .withColumn("gas_raw_null", F.col("gas_production").isNull() | F.isnan("gas_production"))
        .withColumn("oil_production", nan_to_null(F.col("oil_production")))
        .withColumn("gas_production", nan_to_null(F.col("gas_production")))
        .withColumn("unit_key", unit_key(F.col("reporting_unit_name")))
    )
    df = parse_report_month(df)
    df = flag_shut_in(df, params)
    df = convert_to_boe(df, params)
    return df.select(*CLEAN_COLUMNS, *carry)


def filter_unit(clean: DataFrame, name: Optional[str], strict: bool = False) -> DataFrame:
    """Rows of one unit, matching ``name`` regardless of case and outer white space.

    A null or empty name keeps every row. With ``strict`` an unknown name raises.
    """
    if name is None or name == "":
        return clean
    out = clean.where(F.col("unit_key") == normalised_key(F.lit(name)))
    if strict and out.isEmpty():
        raise ValueError(f"no returns for reporting unit {name!r}")
    return out


# Validation checks of a raw return, in reporting order.
QUARANTINE_CHECKS = (
    "missing_name",
    "bad_date",
    "nan_reading",
    "negative_volume",
    "no_readings",
    "repeated_delivery",
)


def _missing(c):
    return c.isNull() | F.isnan(c)


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every raw return that fails a check, with its reasons joined by ','.

    Repeated deliveries are found with a count per objectid (an aggregate and
    a join on the key, both balanced whatever the key distribution).
    """
    copies = raw.groupBy("objectid").agg(F.count(F.lit(1)).alias("_copies"))
    df = raw.join(copies, "objectid", "left")
    key = unit_key(F.col("reporting_unit_name"))
    month = report_month(F.col("production_month"))
    oil, gas = F.col("oil_production"), F.col("gas_production")
    checks = [
        F.when(key == F.lit(""), F.lit("missing_name")),
        F.when(month.isNull(), F.lit("bad_date")),
        F.when(F.isnan(oil) | F.isnan(gas), F.lit("nan_reading")),
        F.when((oil < 0) | (gas < 0), F.lit("negative_volume")),
        F.when(_missing(oil) & _missing(gas), F.lit("no_readings")),
        F.when(F.col("_copies") > 1, F.lit("repeated_delivery")),
    ]
    reasons = F.concat_ws(",", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return (
        df.withColumn("reasons", reasons)
        .where(F.col("reasons") != F.lit(""))
        .select(*raw.columns, "reasons")
    )


def accepted_returns(raw: DataFrame) -> DataFrame:
    """The raw returns that pass every check, unchanged."""
    failing = quarantine_reasons(raw).select("objectid").distinct()
    return raw.join(failing, "objectid", "left_anti")


# --- DuckDB reference SQL ----------------------------------------------------------
# Each statement reads the input tables as views named after them.

_SQL_WHITESPACE = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def sql_unit_key(column: str) -> str:
    """DuckDB expression of the unit key of a name column ('' for null)."""
    return f"coalesce(upper(trim({column}, {_SQL_WHITESPACE})), '')"


def sql_normalised_key(column: str) -> str:
    return f"upper(trim({column}, {_SQL_WHITESPACE}))"


SQL_REPORT_MONTH = (
    "CASE WHEN regexp_full_match(production_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(date_trunc('month', try_strptime(production_month, '%Y-%m-%d')) AS DATE) END"
)

# Cleaned returns: one row per raw return.
CLEAN_PRODUCTION_SQL = f"""
WITH parsed AS (
  SELECT objectid, reporting_unit_name, production_month,
         CASE WHEN isnan(oil_production) THEN NULL ELSE oil_production END AS oil_production,
         CASE WHEN isnan(gas_production) THEN NULL ELSE gas_production END AS gas_production,
         reporting_unit_type, submitted_at,
         {sql_unit_key('reporting_unit_name')} AS unit_key,
         {SQL_REPORT_MONTH} AS report_month,
         oil_production IS NULL OR isnan(oil_production) AS oil_raw_null,
         gas_production IS NULL OR isnan(gas_production) AS gas_raw_null
  FROM production_returns
)
SELECT objectid, reporting_unit_name, production_month, oil_production, gas_production,
       reporting_unit_type, submitted_at, unit_key, report_month,
       CAST(day(last_day(report_month)) AS BIGINT) AS days_in_month,
       coalesce(oil_production, 0) <= 0 AND coalesce(gas_production, 0) <= 0 AS is_shut_in,
       oil_raw_null, gas_raw_null,
       coalesce(oil_production, 0) * 7.33e0 AS oil_boe,
       (coalesce(gas_production, 0) * day(last_day(report_month))) * 175.8e0 AS gas_boe,
       coalesce(oil_production, 0) * 7.33e0
         + (coalesce(gas_production, 0) * day(last_day(report_month))) * 175.8e0 AS total_boe
FROM parsed
"""

PARSE_REPORT_MONTH_SQL = f"""
SELECT objectid, production_month, {SQL_REPORT_MONTH} AS report_month,
       CAST(day(last_day({SQL_REPORT_MONTH})) AS BIGINT) AS days_in_month
FROM production_returns
"""

UNIT_FILTER_SQL = f"""
SELECT * FROM ({CLEAN_PRODUCTION_SQL}) c
WHERE c.unit_key = upper(trim('  Minor Fields Aggregate ', {_SQL_WHITESPACE}))
"""

QUARANTINE_INVALID_RETURNS_SQL = f"""
WITH copies AS (SELECT objectid, count(*) AS n FROM production_returns GROUP BY objectid),
checked AS (
  SELECT r.*, concat_ws(',',
    CASE WHEN {sql_unit_key('r.reporting_unit_name')} = '' THEN 'missing_name' END,
    CASE WHEN ({SQL_REPORT_MONTH}) IS NULL THEN 'bad_date' END,
    CASE WHEN isnan(r.oil_production) OR isnan(r.gas_production) THEN 'nan_reading' END,
    CASE WHEN r.oil_production < 0 OR r.gas_production < 0 THEN 'negative_volume' END,
    CASE WHEN (r.oil_production IS NULL OR isnan(r.oil_production))
          AND (r.gas_production IS NULL OR isnan(r.gas_production)) THEN 'no_readings' END,
    CASE WHEN c.n > 1 THEN 'repeated_delivery' END) AS reasons
  FROM production_returns r JOIN copies c USING (objectid)
)
SELECT objectid, reporting_unit_name, production_month, oil_production, gas_production,
       reporting_unit_type, submitted_at, reasons
FROM checked WHERE reasons <> ''
"""

FLAG_SHUT_IN_SQL = f"""SELECT objectid, unit_key, report_month, oil_production, gas_production, is_shut_in
FROM ({CLEAN_PRODUCTION_SQL}) c"""

NULL_AUDIT_SQL = f"""SELECT objectid, unit_key, report_month, oil_raw_null, gas_raw_null
FROM ({CLEAN_PRODUCTION_SQL}) c"""

CONVERT_TO_BOE_SQL = f"""SELECT objectid, unit_key, report_month, days_in_month, oil_boe, gas_boe, total_boe
FROM ({CLEAN_PRODUCTION_SQL}) c"""

"""Time axes of a unit's returns.

``t_month`` is a row position: every return of a unit takes one, shut-ins
included, and absent calendar months take none. ``t_calendar`` is the
alternative axis of whole calendar months since the unit's first dated return.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.functions.columns import unit_key
from prodassure.operators.cleaning import CLEAN_PRODUCTION_SQL
from prodassure.operators.sequences import positions_by_size
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.workspace import new_run_folder

# Order of a unit's returns on the time axis; ties are broken so that only
# identical rows (copies) can share a sort key.
TIME_ORDER_COLUMNS = ("report_month", "oil_production", "gas_production", "reporting_unit_name", "objectid")


def time_order():
    return [F.col(c).asc_nulls_last() for c in TIME_ORDER_COLUMNS]


def time_index(clean: DataFrame, path: Optional[str] = None, keep: Optional[Sequence[str]] = None) -> DataFrame:
    """Add ``t_month``, the zero-based position of each return within its unit.

    ``keep`` names the columns to return beside ``unit_key``; all by default.
    """
    folder = path or new_run_folder(clean.sparkSession, "positions")
    # Undated returns come last.
    month = F.coalesce(F.unix_date("report_month"), F.lit(2**31 - 1))
    # Names are counted first, so that keys are made for each spelling and not for each return.
    names = clean.groupBy("reporting_unit_name").count()
    sizes = names.groupBy(unit_key(F.col("reporting_unit_name")).alias("unit_key")).agg(F.sum("count").alias("count"))
    return positions_by_size(clean, "unit_key", time_order(), month, out="t_month", path=folder, keep=keep, sizes=sizes)


def calendar_time_index(clean: DataFrame) -> DataFrame:
    """Add ``t_calendar``: calendar months from the unit's earliest dated return."""
    first = clean.groupBy("unit_key").agg(F.min("report_month").alias("_first_month"))
    months = F.months_between(F.col("report_month"), F.col("_first_month")).cast("long")
    return clean.join(broadcast_if_small(first), "unit_key", "left").withColumn("t_calendar", months).drop("_first_month")


# --- DuckDB reference SQL ----------------------------------------------------------
# Cleaned returns with their time position.
INDEXED_RETURNS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY unit_key ORDER BY report_month ASC NULLS LAST,
          oil_production ASC NULLS LAST, gas_production ASC NULLS LAST,
          reporting_unit_name ASC NULLS LAST, objectid ASC NULLS LAST) - 1 AS t_month
FROM ({CLEAN_PRODUCTION_SQL}) clean
"""

TIME_INDEX_SQL = f"SELECT unit_key, t_month, objectid, report_month FROM ({INDEXED_RETURNS_SQL}) ix"

CALENDAR_TIME_INDEX_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTION_SQL})
SELECT objectid, unit_key, report_month,
       CAST(datediff('month', min(report_month) OVER (PARTITION BY unit_key), report_month) AS BIGINT)
         AS t_calendar
FROM clean
"""

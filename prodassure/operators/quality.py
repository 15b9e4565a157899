"""Data-quality and coverage reports over cleaned returns.

Every report is a grouped aggregate (partial aggregation map-side) or a join
on a key; per-unit month lists are first reduced to distinct (unit, month)
pairs, whose count per unit is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodassure.functions.columns import (
    epoch_micros_of_date,
    normalised_key,
    whole_days_between,
)
from prodassure.operators.cleaning import CLEAN_PRODUCTION_SQL, sql_normalised_key
from prodassure.operators.sequences import breach_runs
from prodassure.operators.sizing import broadcast_if_small


def null_reading_audit(clean: DataFrame) -> DataFrame:
    """Per unit: rows, missing oil, missing gas, both missing, undated and shut-in rows."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return clean.groupBy("unit_key").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        n(F.col("oil_raw_null")).alias("oil_missing"),
        n(F.col("gas_raw_null")).alias("gas_missing"),
        n(F.col("oil_raw_null") & F.col("gas_raw_null")).alias("both_missing"),
        n(F.col("report_month").isNull()).alias("undated"),
        n(F.col("is_shut_in")).alias("shut_in"),
    )


def unit_catalogue(clean: DataFrame) -> DataFrame:
    """Units found in the data, with span, row and month counts, spellings and unit types."""
    return clean.groupBy("unit_key").agg(
        F.min("report_month").alias("first_month"),
        F.max("report_month").alias("last_month"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("report_month").cast("long").alias("dated_months"),
        F.countDistinct("reporting_unit_name").cast("long").alias("spellings"),
        F.array_sort(F.collect_set(normalised_key(F.col("reporting_unit_type")))).alias("unit_types"),
    )


def duplicate_unit_months(clean: DataFrame) -> DataFrame:
    """Unit-months reported more than once: copies versus revisions with other volumes."""
    dated = clean.where(F.col("report_month").isNotNull())
    reading = F.struct(F.col("oil_production").alias("o"), F.col("gas_production").alias("g"))
    return (
        dated.groupBy("unit_key", "report_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.countDistinct("objectid").cast("long").alias("distinct_objectids"),
            F.countDistinct(reading).cast("long").alias("distinct_readings"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("submitted_at").alias("last_submitted"),
        )
        .where(F.col("rows") > 1)
    )


def absent_months(clean: DataFrame) -> DataFrame:
    """Calendar months missing strictly between a unit's first and last reported month."""
    months = clean.where(F.col("report_month").isNotNull()).select("unit_key", "report_month").distinct()
    nxt = Window.partitionBy("unit_key").orderBy("report_month")
    gaps = months.withColumn("_next", F.lead("report_month").over(nxt)).where(
        F.col("_next") > F.add_months(F.col("report_month"), 1)
    )
    missing = F.expr("sequence(add_months(report_month, 1), add_months(_next, -1), interval 1 month)")
    return gaps.select("unit_key", F.explode(missing).alias("missing_month"))


def unit_name_variants(clean: DataFrame) -> DataFrame:
    """Every raw spelling per unit with its row count and share of the unit's rows."""
    per = clean.groupBy("unit_key", "reporting_unit_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    totals = clean.groupBy("unit_key").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(totals, "unit_key").select(
        "unit_key", "reporting_unit_name", "rows", (F.col("rows") / F.col("_total")).alias("share")
    )


def late_returns(clean: DataFrame, lag_days: int) -> DataFrame:
    """Returns submitted more than ``lag_days`` whole days after the month they report ended."""
    month_end = epoch_micros_of_date(F.add_months(F.col("report_month"), 1))
    days = whole_days_between(F.col("submitted_at"), month_end)
    # Copies of a return are equal, so the few late rows can be picked before copies are merged.
    late = clean.where(F.col("report_month").isNotNull()).withColumn("days_after", days).where(
        F.col("days_after") > F.lit(lag_days)
    )
    columns = ("unit_key", "report_month", "submitted_at", "days_after")
    return late.groupBy("objectid").agg(*[F.first(c).alias(c) for c in columns])


def shut_in_episodes(indexed: DataFrame) -> DataFrame:
    """Maximal runs of consecutive shut-in positions per unit.

    Positions are dense, so a shut-in row at run length r started its episode
    at ``t_month - r + 1``; grouping on that start gives one row per episode.
    """
    runs = breach_runs(indexed, "unit_key", "t_month", F.col("is_shut_in"), run_col="_run", seq_col="_seq")
    shut = runs.where(F.col("is_shut_in")).withColumn("start_t", F.col("t_month") - F.col("_run") + 1)
    return shut.groupBy("unit_key", "start_t").agg(
        F.max("t_month").alias("end_t"),
        F.min_by("report_month", "t_month").alias("start_month"),
        F.max_by("report_month", "t_month").alias("end_month"),
    ).select(
        "unit_key",
        F.col("start_t").cast("long").alias("start_t"),
        F.col("end_t").cast("long").alias("end_t"),
        (F.col("end_t") - F.col("start_t") + 1).cast("long").alias("months"),
        "start_month",
        "end_month",
    )


def revision_impact(clean: DataFrame) -> DataFrame:
    """How much the latest submission of a unit-month changed its first reported output."""
    dated = clean.where(F.col("report_month").isNotNull())
    order = F.struct(F.col("submitted_at"), F.col("objectid"))
    g = dated.groupBy("unit_key", "report_month").agg(
        F.countDistinct("objectid").alias("_ids"),
        F.min_by("total_boe", order).alias("first_total_boe"),
        F.max_by("total_boe", order).alias("latest_total_boe"),
        F.min_by("submitted_at", order).alias("_first_at"),
        F.max_by("submitted_at", order).alias("_latest_at"),
    )
    change = F.col("latest_total_boe") - F.col("first_total_boe")
    days = F.floor(
        (F.unix_micros("_latest_at") - F.unix_micros("_first_at")) / F.lit(86_400_000_000)
    ).cast("long")
    return g.where(F.col("_ids") >= 2).select(
        "unit_key",
        "report_month",
        "first_total_boe",
        "latest_total_boe",
        change.alias("change_boe"),
        F.when(F.col("first_total_boe") != 0, change / F.col("first_total_boe") * F.lit(100.0)).alias("change_pct"),
        days.alias("days_between"),
    )


def yearly_production(clean: DataFrame) -> DataFrame:
    """Oil, gas and oil-equivalent output per unit and calendar year."""
    dated = clean.where(F.col("report_month").isNotNull())
    return dated.groupBy("unit_key", F.year("report_month").alias("year")).agg(
        F.sum("oil_production").alias("oil_tonnes"),
        F.sum("oil_boe").alias("oil_boe"),
        F.sum("gas_boe").alias("gas_boe"),
        F.sum("total_boe").alias("total_boe"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("report_month").cast("long").alias("months"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).cast("long").alias("shut_in_rows"),
    )


def shut_in_rate_by_month(clean: DataFrame) -> DataFrame:
    """Share of reporting units shut in during each calendar month."""
    per = (
        clean.where(F.col("report_month").isNotNull())
        .groupBy("report_month", "unit_key")
        .agg(F.max(F.col("is_shut_in").cast("int")).alias("_shut"))
    )
    return per.groupBy("report_month").agg(
        F.count(F.lit(1)).cast("long").alias("units"),
        F.sum("_shut").cast("long").alias("shut_in_units"),
    ).withColumn("rate", F.col("shut_in_units") / F.col("units"))


def register_entries(register: DataFrame) -> DataFrame:
    """Register rows with their unit key."""
    return register.withColumn("unit_key", normalised_key(F.col("field_name")))


def primary_registration(register: DataFrame) -> DataFrame:
    """One register entry per unit key: the one with the smallest field_id."""
    keyed = register_entries(register)
    best = keyed.groupBy("unit_key").agg(
        F.min(F.struct("field_id", "area", "operator", "annual_opex_gbp", "licensed_month")).alias("r")
    )
    return best.select(
        "unit_key",
        F.col("r.field_id").alias("field_id"),
        F.col("r.area").alias("area"),
        F.col("r.operator").alias("operator"),
        F.col("r.annual_opex_gbp").alias("annual_opex_gbp"),
        F.col("r.licensed_month").alias("licensed_month"),
    )


def register_coverage(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Reporting units against the register: unregistered, never reported, duplicated, matched."""
    returns = clean.groupBy("unit_key").agg(F.count(F.lit(1)).alias("_r"))
    entries = register_entries(register).groupBy("unit_key").agg(F.count(F.lit(1)).alias("_e"))
    j = returns.join(entries, "unit_key", "full_outer")
    r = F.coalesce(F.col("_r"), F.lit(0)).cast("long")
    e = F.coalesce(F.col("_e"), F.lit(0)).cast("long")
    status = (
        F.when(e == 0, F.lit("unregistered"))
        .when(r == 0, F.lit("never_reported"))
        .when(e > 1, F.lit("duplicate_registration"))
        .otherwise(F.lit("matched"))
    )
    return j.select("unit_key", r.alias("return_rows"), e.alias("register_entries"), status.alias("status"))


def area_temperatures(sea: DataFrame) -> DataFrame:
    """Mean sea temperature per (area, month), exact copies counted once."""
    return sea.distinct().groupBy("area", "obs_month").agg(F.avg("sea_temp_c").alias("temp_c")).where(
        F.col("temp_c").isNotNull()
    )


def sea_temperature_correlation(clean: DataFrame, register: DataFrame, sea: DataFrame) -> DataFrame:
    """Pearson correlation of a unit's producing output with its area's sea temperature."""
    reg = primary_registration(register).select("unit_key", "area")
    units = clean.select("unit_key").distinct().join(reg, "unit_key")
    # One unit may hold a large share of the returns, so they are joined where they are.
    of_unit = broadcast_if_small(reg)
    temps = area_temperatures(sea).withColumnRenamed("obs_month", "_m")
    rows = (
        clean.where(~F.col("is_shut_in") & F.col("total_boe").isNotNull())
        .select("unit_key", "total_boe", F.date_format("report_month", "yyyy-MM").alias("_m"))
        .join(of_unit, "unit_key")
        .join(broadcast_if_small(temps), ["area", "_m"])
        .select("unit_key", "total_boe", "temp_c")
    )
    stats = rows.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.corr("total_boe", "temp_c").alias("_corr"),
        F.stddev_pop("total_boe").alias("_sx"),
        F.stddev_pop("temp_c").alias("_sy"),
    )
    out = units.join(stats, "unit_key", "left")
    pairs = F.coalesce(F.col("_pairs"), F.lit(0)).cast("long")
    ok = (pairs >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return out.select("unit_key", "area", pairs.alias("pairs"), F.when(ok, F.col("_corr")).alias("correlation"))


def distinct_units_per_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting units per month (HyperLogLog++ sketch per month)."""
    return clean.where(F.col("report_month").isNotNull()).groupBy("report_month").agg(
        F.approx_count_distinct("unit_key", rsd).cast("double").alias("approx_units")
    )


def unit_row_heavy_hitters(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Units holding at least ``min_share`` of all rows, with their row counts.

    Counts are exact map-side-combined aggregates; the share filter joins the
    single-row total.
    """
    per = clean.groupBy("unit_key").agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    total = clean.agg(F.count(F.lit(1)).alias("_n"))
    return per.crossJoin(F.broadcast(total)).where(
        F.col("approx_rows") >= F.lit(min_share) * F.col("_n")
    ).select("unit_key", "approx_rows")


# --- DuckDB reference SQL ----------------------------------------------------------
_CLEAN = f"WITH clean AS ({CLEAN_PRODUCTION_SQL})"

NULL_READING_AUDIT_SQL = f"""{_CLEAN}
SELECT unit_key, count(*) AS rows,
       count(*) FILTER (WHERE oil_raw_null) AS oil_missing,
       count(*) FILTER (WHERE gas_raw_null) AS gas_missing,
       count(*) FILTER (WHERE oil_raw_null AND gas_raw_null) AS both_missing,
       count(*) FILTER (WHERE report_month IS NULL) AS undated,
       count(*) FILTER (WHERE is_shut_in) AS shut_in
FROM clean GROUP BY unit_key
"""

UNIT_CATALOGUE_SQL = f"""{_CLEAN}
SELECT unit_key, min(report_month) AS first_month, max(report_month) AS last_month,
       count(*) AS rows, count(DISTINCT report_month) AS dated_months,
       count(DISTINCT reporting_unit_name) AS spellings,
       list_sort(list_distinct(list({sql_normalised_key('reporting_unit_type')})
                 FILTER (WHERE reporting_unit_type IS NOT NULL))) AS unit_types
FROM clean GROUP BY unit_key
"""

DUPLICATE_UNIT_MONTHS_SQL = f"""{_CLEAN}
SELECT unit_key, report_month, count(*) AS rows, count(DISTINCT objectid) AS distinct_objectids,
       count(DISTINCT (coalesce(CAST(oil_production AS VARCHAR), '<null>') || '|'
                       || coalesce(CAST(gas_production AS VARCHAR), '<null>'))) AS distinct_readings,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM clean WHERE report_month IS NOT NULL
GROUP BY unit_key, report_month HAVING count(*) > 1
"""

ABSENT_MONTHS_SQL = f"""{_CLEAN},
span AS (SELECT unit_key, min(report_month) AS lo, max(report_month) AS hi
         FROM clean WHERE report_month IS NOT NULL GROUP BY unit_key),
months AS (SELECT unit_key, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT m.unit_key, m.m AS missing_month FROM months m
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.unit_key = m.unit_key AND c.report_month = m.m)
"""

UNIT_NAME_VARIANTS_SQL = f"""{_CLEAN}
SELECT unit_key, reporting_unit_name, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY unit_key) AS share
FROM clean GROUP BY unit_key, reporting_unit_name
"""

LATE_RETURNS_SQL = f"""{_CLEAN},
once AS (SELECT DISTINCT objectid, unit_key, report_month, submitted_at FROM clean WHERE report_month IS NOT NULL)
SELECT objectid, unit_key, report_month, submitted_at,
       CAST(floor((epoch_us(submitted_at) - epoch_us(CAST(report_month + INTERVAL 1 MONTH AS TIMESTAMP)))
                  / 86400000000.0) AS BIGINT) AS days_after
FROM once
WHERE floor((epoch_us(submitted_at) - epoch_us(CAST(report_month + INTERVAL 1 MONTH AS TIMESTAMP)))
            / 86400000000.0) > 90
"""

REVISION_IMPACT_SQL = f"""{_CLEAN},
g AS (
  SELECT unit_key, report_month, count(DISTINCT objectid) AS ids,
         arg_min_null(total_boe, (submitted_at, objectid)) AS first_total_boe,
         arg_max_null(total_boe, (submitted_at, objectid)) AS latest_total_boe,
         min(submitted_at) AS first_at, max(submitted_at) AS latest_at
  FROM clean WHERE report_month IS NOT NULL GROUP BY unit_key, report_month
)
SELECT unit_key, report_month, first_total_boe, latest_total_boe,
       latest_total_boe - first_total_boe AS change_boe,
       CASE WHEN first_total_boe <> 0 THEN (latest_total_boe - first_total_boe) / first_total_boe * 100 END
         AS change_pct,
       CAST(floor((epoch_us(latest_at) - epoch_us(first_at)) / 86400000000.0) AS BIGINT) AS days_between
FROM g WHERE ids >= 2
"""

YEARLY_PRODUCTION_SQL = f"""{_CLEAN}
SELECT unit_key, CAST(year(report_month) AS INTEGER) AS year, sum(oil_production) AS oil_tonnes,
       sum(oil_boe) AS oil_boe, sum(gas_boe) AS gas_boe, sum(total_boe) AS total_boe,
       count(*) AS rows, count(DISTINCT report_month) AS months,
       count(*) FILTER (WHERE is_shut_in) AS shut_in_rows
FROM clean WHERE report_month IS NOT NULL GROUP BY unit_key, year(report_month)
"""

SHUT_IN_RATE_BY_MONTH_SQL = f"""{_CLEAN}
SELECT report_month, count(DISTINCT unit_key) AS units,
       count(DISTINCT unit_key) FILTER (WHERE is_shut_in) AS shut_in_units,
       (count(DISTINCT unit_key) FILTER (WHERE is_shut_in)) / count(DISTINCT unit_key) AS rate
FROM clean WHERE report_month IS NOT NULL GROUP BY report_month
"""

REGISTER_COVERAGE_SQL = f"""{_CLEAN},
r AS (SELECT unit_key, count(*) AS n FROM clean GROUP BY unit_key),
e AS (SELECT {sql_normalised_key('field_name')} AS unit_key, count(*) AS n FROM field_register GROUP BY 1)
SELECT coalesce(r.unit_key, e.unit_key) AS unit_key, coalesce(r.n, 0) AS return_rows,
       coalesce(e.n, 0) AS register_entries,
       CASE WHEN coalesce(e.n, 0) = 0 THEN 'unregistered'
            WHEN coalesce(r.n, 0) = 0 THEN 'never_reported'
            WHEN e.n > 1 THEN 'duplicate_registration' ELSE 'matched' END AS status
FROM r FULL OUTER JOIN e ON r.unit_key = e.unit_key
"""

SHUT_IN_EPISODES_SQL = f"""{_CLEAN},
ix AS (
  SELECT *, row_number() OVER (PARTITION BY unit_key ORDER BY report_month ASC NULLS LAST,
           oil_production ASC NULLS LAST, gas_production ASC NULLS LAST,
           reporting_unit_name ASC NULLS LAST, objectid ASC NULLS LAST) - 1 AS t_month
  FROM clean
),
g AS (
  SELECT *, t_month - row_number() OVER (PARTITION BY unit_key, is_shut_in ORDER BY t_month) AS grp
  FROM ix
)
SELECT unit_key, min(t_month) AS start_t, max(t_month) AS end_t, max(t_month) - min(t_month) + 1 AS months,
       arg_min_null(report_month, t_month) AS start_month, arg_max_null(report_month, t_month) AS end_month
FROM g WHERE is_shut_in GROUP BY unit_key, grp
"""

UNIT_ROW_HEAVY_HITTERS_SQL = f"""{_CLEAN}
SELECT unit_key, count(*) AS approx_rows FROM clean GROUP BY unit_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)
"""

SEA_TEMPERATURE_CORRELATION_SQL = f"""{_CLEAN},
reg AS (SELECT {sql_normalised_key('field_name')} AS unit_key, arg_min(area, field_id) AS area
        FROM field_register GROUP BY 1),
temps AS (SELECT area, obs_month, avg(sea_temp_c) AS temp_c
          FROM (SELECT DISTINCT * FROM sea_temperatures) GROUP BY area, obs_month HAVING avg(sea_temp_c) IS NOT NULL),
pairs AS (
  SELECT c.unit_key, c.total_boe, t.temp_c FROM clean c JOIN reg USING (unit_key)
  JOIN temps t ON t.area = reg.area AND t.obs_month = strftime(c.report_month, '%Y-%m')
  WHERE NOT c.is_shut_in AND c.total_boe IS NOT NULL
),
stats AS (SELECT unit_key, count(*) AS n, corr(total_boe, temp_c) AS r,
                 stddev_pop(total_boe) AS sx, stddev_pop(temp_c) AS sy FROM pairs GROUP BY unit_key)
SELECT u.unit_key, reg.area, coalesce(s.n, 0) AS pairs,
       CASE WHEN s.n >= 3 AND s.sx > 0 AND s.sy > 0 THEN s.r END AS correlation
FROM (SELECT DISTINCT unit_key FROM clean) u JOIN reg USING (unit_key) LEFT JOIN stats s USING (unit_key)
"""

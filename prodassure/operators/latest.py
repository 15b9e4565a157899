"""The current-return table: one row per unit and month, the latest submission winning.

The table is a folder of numbered, write-once versions. A merge reads the
newest committed version, unions the new batch, keeps the latest row of every
(unit, month) key and the distinct objectids seen for it, and writes the
next version; a marker file commits it. Merging is idempotent: a batch id at
or below the committed version is skipped (a re-run after a failure), and
merging rows that are already in the table leaves it unchanged, whatever the
batch split or order, because "latest" is a total order on
(submitted_at, objectid) and copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.cleaning import CLEAN_PRODUCTION_SQL
from prodassure.streaming.tables import VersionedTable

LATEST_COLUMNS = (
    "unit_key",
    "report_month",
    "objectid",
    "submitted_at",
    "reporting_unit_name",
    "oil_production",
    "gas_production",
    "total_boe",
    "is_shut_in",
)


def latest_per_unit_month(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Latest row per (unit_key, report_month) with the count of revisions from ``ids``."""
    order = F.struct(F.col("submitted_at"), F.col("objectid"))
    latest = rows.groupBy("unit_key", "report_month").agg(
        F.max_by(F.struct(*[F.col(c) for c in LATEST_COLUMNS[2:]]), order).alias("r")
    )
    revisions = ids.groupBy("unit_key", "report_month").agg((F.count(F.lit(1)) - 1).cast("long").alias("revisions"))
    return latest.join(revisions, ["unit_key", "report_month"]).select(
        "unit_key", "report_month", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[2:]], "revisions"
    )


class LatestReturnsTable:
    """A persistent, versioned current-return table under ``path``."""

    def __init__(self, path: str):
        self.table = VersionedTable(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark, "rows")

    def merge(self, clean_batch: DataFrame, batch_id: int) -> bool:
        """Merge cleaned returns (undated ones are ignored); False when the batch was merged before."""
        spark = clean_batch.sparkSession
        current = self.table.committed_version(spark)
        if current is not None and batch_id <= current:
            return False
        batch = clean_batch.where(F.col("report_month").isNotNull()).select(*LATEST_COLUMNS)
        batch_ids = batch.select("unit_key", "report_month", "objectid")
        if current is None:
            rows, ids = batch, batch_ids
        else:
            rows = self.table.read(spark, "rows").select(*LATEST_COLUMNS).unionByName(batch)
            ids = self.table.read(spark, "ids").unionByName(batch_ids)
        attempt = self.table.begin(batch_id)
        ids = self.table.write_part(ids.distinct(), attempt, "ids")
        self.table.write_part(latest_per_unit_month(rows, ids), attempt, "rows")
        self.table.commit(spark, attempt)
        return True


# --- DuckDB reference SQL ----------------------------------------------------------
LATEST_RETURNS_SQL = f"""WITH clean AS ({CLEAN_PRODUCTION_SQL}),
dated AS (SELECT * FROM clean WHERE report_month IS NOT NULL)
SELECT unit_key, report_month,
       arg_max_null(objectid, (submitted_at, objectid)) AS objectid,
       max(submitted_at) AS submitted_at,
       arg_max_null(reporting_unit_name, (submitted_at, objectid)) AS reporting_unit_name,
       arg_max_null(oil_production, (submitted_at, objectid)) AS oil_production,
       arg_max_null(gas_production, (submitted_at, objectid)) AS gas_production,
       arg_max_null(total_boe, (submitted_at, objectid)) AS total_boe,
       arg_max_null(is_shut_in, (submitted_at, objectid)) AS is_shut_in,
       count(DISTINCT objectid) - 1 AS revisions
FROM dated GROUP BY unit_key, report_month
"""

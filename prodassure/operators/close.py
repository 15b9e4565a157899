"""The current returns of a monthly close: one row per unit and month, fed by returns and by lines of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.operators.cleaning import clean_returns
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.return_files import ingest_return_files
from prodassure.streaming.tables import VersionedTable

CURRENT_COLUMNS = (
    "unit_key", "report_month", "submitted_at", "file_id", "line_no", "objectid", "reporting_unit_name",
    "oil_production", "gas_production", "total_boe", "is_shut_in",
)


def returns_received(raw: DataFrame) -> DataFrame:
    """Cleaned, dated returns with the columns of the current returns."""
    none = F.lit(None).cast("long")
    return clean_returns(raw).where("report_month is not null").withColumns({"file_id": none, "line_no": none}).select(*CURRENT_COLUMNS)


def lines_received(files: DataFrame) -> DataFrame:
    """The same of every usable line of delivered files, submitted when its file was received."""
    lines = ingest_return_files(files).join(broadcast_if_small(files.select("file_id", "received_at")), "file_id")
    named = lines.withColumnRenamed("received_at", "submitted_at").withColumn("objectid", F.lit(None).cast("long"))
    clean = clean_returns(named, carry=("file_id", "line_no"))
    return clean.where("report_month is not null").select(*CURRENT_COLUMNS)


def current_returns(received: DataFrame) -> DataFrame:
    """The row that counts for each unit and month: the one submitted last.

    At equal times a line beats a return; then the larger file_id and line_no
    win among lines, the larger objectid among returns.
    """
    rank = F.struct("submitted_at", F.col("file_id").isNotNull(), F.coalesce("file_id", "objectid"), "line_no")
    rest = CURRENT_COLUMNS[2:]
    return received.groupBy("unit_key", "report_month").agg(F.max_by(F.struct(*rest), rank).alias("row")).select(
        "unit_key", "report_month", "row.*")


class CurrentReturns:
    """A persistent table of current returns under ``path``.

    Each merge writes the next version and commits it when complete, so that
    a merge that failed leaves the table as it was. Merging rows again changes
    nothing.
    """

    def __init__(self, path: str):
        self.table = VersionedTable(path)

    def merge(self, received: DataFrame) -> DataFrame:
        """Merge rows with CURRENT_COLUMNS and return the table after it."""
        spark = received.sparkSession
        version = self.table.committed_version(spark)
        rows = received if version is None else self.table.read(spark).unionByName(received)
        attempt = self.table.begin(0 if version is None else version + 1)
        merged = self.table.write_part(current_returns(rows), attempt)
        self.table.commit(spark, attempt)
        return merged

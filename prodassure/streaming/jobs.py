"""Streaming jobs over arriving returns and return files.

Each job reads its source with ``readStream`` (files appear in a folder, or a
table file is read once), processes every micro-batch with ``foreachBatch``
and keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off. Results that a later return can change (a refit rewrites a
unit's past flags) are replaced per unit in a versioned table rather than
appended; every write is keyed by the batch id and written once, so a re-run
batch lands once and nothing is overwritten.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.functions.columns import epoch_micros_of_date
from prodassure.operators.cleaning import CLEAN_PRODUCTION_SQL, clean_returns
from prodassure.operators.latest import LatestReturnsTable
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import AssuranceParams
from prodassure.plans.pipeline import assurance_summary, assurance_tables
from prodassure.sources import return_files as rf
from prodassure.sources.tables import PRODUCTION_RETURNS, RAW_RETURN_COLUMNS, RETURN_FILES, table_path
from prodassure.sources.workspace import new_run_folder
from prodassure.streaming.tables import BatchStore, VersionedTable


def _source(spark: SparkSession, path: str, max_files: Optional[int]) -> DataFrame:
    """Stream over the Parquet files of a folder, or over one Parquet file (a table file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and _is_file(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(p)


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: Optional[str] = None,
):
    """Run ``handle`` on every micro-batch; with ``available_now`` stop once the source is drained."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- current-return table -------------------------------------------------------


def stream_latest_returns_from(
    spark: SparkSession, source: str, state: str, max_files: Optional[int] = None
) -> DataFrame:
    """Keep the current-return table under ``state`` in step with returns arriving under ``source``."""
    table = LatestReturnsTable(f"{state}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(clean_returns(batch.select(*RAW_RETURN_COLUMNS)), batch_id)

    run_stream(_source(spark, source, max_files), handle, f"{state}/checkpoint")
    return table.read(spark)


def stream_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_folder(spark, "stream-latest-returns")
    return stream_latest_returns_from(spark, table_path(data_dir, PRODUCTION_RETURNS), state)


# --- per-unit refresh of flags and summaries -------------------------------------


class UnitRefresh:
    """Receive returns batch by batch and recompute the units that got new rows.

    Received rows are stored per batch; a unit's result depends only on its own
    rows, so each batch recomputes the touched units from their full history
    and replaces exactly those units' rows in the result table.
    """

    def __init__(self, state: str, compute: Callable[[DataFrame, str], DataFrame]):
        self.state = state.rstrip("/")
        self.compute = compute
        self.received = BatchStore(f"{self.state}/received")
        self.result = VersionedTable(f"{self.state}/result")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.result.is_done(spark, batch_id):
            return
        self.received.write(batch.select(*RAW_RETURN_COLUMNS), batch_id)
        touched = clean_returns(self.received.read(spark, batch_id)).select("unit_key").distinct()
        history = clean_returns(self.received.read_all(spark).select(*RAW_RETURN_COLUMNS))
        raw_touched = history.join(broadcast_if_small(touched), "unit_key", "left_semi").select(*RAW_RETURN_COLUMNS)
        attempt = self.result.begin(batch_id)
        fresh = self.compute(raw_touched, f"{attempt}/work")
        current = self.result.committed_version(spark)
        if current is None:
            rows = fresh
        else:
            rows = self.result.read(spark).join(touched, "unit_key", "left_anti").unionByName(fresh)
        self.result.write_part(rows, attempt)
        self.result.commit(spark, attempt)


def _refresh(spark: SparkSession, source: str, state: str, compute, max_files: Optional[int]) -> DataFrame:
    refresh = UnitRefresh(state, compute)
    run_stream(_source(spark, source, max_files), refresh.handle, f"{state}/checkpoint")
    return refresh.result.read(spark)


def stream_flag_alerts_from(
    spark: SparkSession, source: str, state: str, params: AssuranceParams = AssuranceParams(),
    max_files: Optional[int] = None,
) -> DataFrame:
    """Governance flags kept current: the touched units are refitted and their flags replaced."""
    def compute(raw: DataFrame, folder: str) -> DataFrame:
        return assurance_tables(raw, folder, params).flags

    return _refresh(spark, source, state, compute, max_files)


def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_folder(spark, "stream-flag-alerts")
    return stream_flag_alerts_from(spark, table_path(data_dir, PRODUCTION_RETURNS), state)


def monthly_refresh_stream_from(
    spark: SparkSession, source: str, state: str, params: AssuranceParams = AssuranceParams(),
    max_files: Optional[int] = None,
) -> DataFrame:
    """Per-unit assurance summaries kept current as returns and revisions arrive."""
    def compute(raw: DataFrame, folder: str) -> DataFrame:
        return assurance_summary(assurance_tables(raw, folder, params))

    return _refresh(spark, source, state, compute, max_files)


def monthly_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_folder(spark, "monthly-refresh-stream")
    return monthly_refresh_stream_from(spark, table_path(data_dir, PRODUCTION_RETURNS), state)


# --- arrivals per reporting month -------------------------------------------------


def arrivals_by_month(clean: DataFrame, lag_days: int) -> DataFrame:
    """Returns, late returns and last arrival per reporting month (a streaming-safe aggregate)."""
    deadline = epoch_micros_of_date(F.add_months(F.col("report_month"), 1)) + F.lit(lag_days * 86_400_000_000)
    late = F.unix_micros(F.col("submitted_at")) > deadline
    return clean.where(F.col("report_month").isNotNull()).groupBy("report_month").agg(
        F.count(F.lit(1)).cast("long").alias("returns"),
        F.count(F.when(late, F.lit(1))).cast("long").alias("late_returns"),
        F.max("submitted_at").alias("last_arrival"),
    )


def stream_monthly_arrivals_from(
    spark: SparkSession, source: str, state: str, lag_days: int = 90, max_files: Optional[int] = None
) -> DataFrame:
    """Running arrival counts per reporting month; the aggregation state lives in the checkpoint."""
    table = VersionedTable(f"{state}/result")
    counts = arrivals_by_month(clean_returns(_source(spark, source, max_files).select(*RAW_RETURN_COLUMNS)), lag_days)

    def handle(snapshot: DataFrame, batch_id: int) -> None:
        spark = snapshot.sparkSession
        if not table.is_done(spark, batch_id):
            attempt = table.begin(batch_id)
            table.write_part(snapshot, attempt)
            table.commit(spark, attempt)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    return table.read(spark)


def stream_monthly_arrivals(spark: SparkSession, data_dir: str, lag_days: int = 90) -> DataFrame:
    state = new_run_folder(spark, "stream-monthly-arrivals")
    return stream_monthly_arrivals_from(spark, table_path(data_dir, PRODUCTION_RETURNS), state, lag_days)


# --- return files -------------------------------------------------------------------


def stream_return_files_ingest_from(
    spark: SparkSession, source: str, state: str, max_files: Optional[int] = None
) -> DataFrame:
    """Ingest delivered CSV files continuously; rows, rejected files and bad lines per batch."""
    stores = {name: BatchStore(f"{state}/{name}") for name in ("raw_returns", "rejected_files", "bad_lines")}

    def handle(files: DataFrame, batch_id: int) -> None:
        stores["raw_returns"].write(rf.ingest_return_files(files), batch_id)
        stores["rejected_files"].write(rf.rejected_files(files), batch_id)
        stores["bad_lines"].write(rf.bad_lines(files), batch_id)

    run_stream(_source(spark, source, max_files), handle, f"{state}/checkpoint")
    return stores["raw_returns"].read_all(spark)


def stream_return_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_run_folder(spark, "stream-return-files")
    return stream_return_files_ingest_from(spark, table_path(data_dir, RETURN_FILES), state)


# --- DuckDB reference SQL ----------------------------------------------------------
MONTHLY_ARRIVALS_SQL = f"""WITH clean AS ({CLEAN_PRODUCTION_SQL})
SELECT report_month, count(*) AS returns,
       count(*) FILTER (WHERE epoch_us(submitted_at)
                        > epoch_us(CAST(report_month + INTERVAL 1 MONTH AS TIMESTAMP)) + 90 * 86400000000)
         AS late_returns,
       max(submitted_at) AS last_arrival
FROM clean WHERE report_month IS NOT NULL GROUP BY report_month
"""

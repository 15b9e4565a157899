"""The monthly close: delivered files enter the returns history, and the units they name are run anew."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.close import CurrentReturns, lines_received, returns_received
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import DEFAULT_PRICE_GBP, DEFAULT_THRESHOLD_PCT, AssuranceParams
from prodassure.plans.pipeline import assurance_tables, run_folder
from prodassure.plans.reruns import exposure_totals
from prodassure.sources import return_files as rf
from prodassure.sources.tables import RETURN_FILES, read_returns, read_table
from prodassure.sources.workspace import write_and_read


def monthly_close(
    spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP, threshold: float = DEFAULT_THRESHOLD_PCT,
    table_path: Optional[str] = None,
) -> DataFrame:
    """How the delivered files change the units they name: months, revenue at risk and flags before and after.

    ``table_path`` holds the current returns from one close to the next; by
    default the close starts from the returns alone. Unusable files and lines
    are written aside with the reason, and so are the new flags of these
    units. Closing again with the same files changes no current return.
    """
    folder = run_folder(spark, "monthly-close")
    files = read_table(spark, data_dir, RETURN_FILES)
    write_and_read(rf.rejected_files(files), f"{folder}/rejected_files")
    write_and_read(rf.bad_lines(files), f"{folder}/bad_lines")
    lines = write_and_read(lines_received(files), f"{folder}/lines")

    table = CurrentReturns(table_path or f"{folder}/current")
    named = broadcast_if_small(lines.select("unit_key").distinct())
    states = {
        "before": table.merge(returns_received(read_returns(spark, data_dir))).join(named, "unit_key", "left_semi"),
        "after": table.merge(lines).join(named, "unit_key", "left_semi"),
    }
    result, params = lines.select("unit_key").distinct(), AssuranceParams(price_per_boe=price, threshold_pct=threshold)
    for side, rows in states.items():
        run = assurance_tables(rows, f"{folder}/{side}", params, cleaned=True)
        flags = run.flags.groupBy("unit_key").agg(F.count("*").alias(f"flags_{side}"))
        totals = exposure_totals(run, f"total_{side}_gbp").drop("di")
        result = result.join(totals, "unit_key", "left").join(flags, "unit_key", "left")

    months = ["unit_key", "report_month"]
    known = states["before"].select(*months, F.lit(True).alias("known"))
    from_line = F.col("file_id").isNotNull()
    changes = states["after"].join(known, months, "left").groupBy("unit_key").agg(
        F.count_if(F.col("known").isNull()).alias("months_added"),
        F.count_if(F.col("known").isNotNull() & from_line).alias("months_replaced"))
    return result.join(changes, "unit_key").select(
        "unit_key", "months_added", "months_replaced", "total_before_gbp", "total_after_gbp",
        F.coalesce("flags_before", F.lit(0)).alias("flags_before"), F.coalesce("flags_after", F.lit(0)).alias("flags_after"))

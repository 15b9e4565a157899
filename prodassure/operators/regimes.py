"""Regimes of a unit's history: it starts anew where production jumps and stays up after a decline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodassure.operators.decline import fit_exponential
from prodassure.operators.sequences import positions_within
from prodassure.operators.sizing import broadcast_if_small

# A jump lifts output to this many times the level before it.
FACTOR = 1.5
# Levels whose median stands for the time before or after a month.
WINDOW = 6


def monthly_levels(indexed: DataFrame, folder: str) -> DataFrame:
    """Median of the positive outputs of every unit and month, as ``level``.

    The outputs are ranked by a sort over all tasks, so that a month with very
    many returns of one unit is never gathered.
    """
    outputs = indexed.where("total_boe > 0").select(F.struct("unit_key", "report_month").alias("at"), "total_boe")
    ranked = positions_within(outputs, "at", [F.asc("total_boe")], out="rank", path=f"{folder}/ranked")
    sizes = broadcast_if_small(outputs.groupBy("at").agg(F.count("*").alias("n")))
    middle = (F.col("rank") == F.floor((F.col("n") - 1) / 2)) | (F.col("rank") == F.floor(F.col("n") / 2))
    return ranked.join(sizes, "at").where(middle).groupBy("at").agg(
        ((F.min("total_boe") + F.max("total_boe")) / 2).alias("level")).select("at.*", "level")


def _median_of(levels: Column, count: int) -> Column:
    """Median of an array of ``count`` levels; null with fewer."""
    ordered = F.sort_array(levels)
    return F.when(F.size(levels) == count, (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / 2)


def regime_starts(levels: DataFrame, factor: float = FACTOR, window: int = WINDOW) -> DataFrame:
    """Months at which a unit's later regimes start: unit_key, report_month.

    A jump is a month that, like the median of the ``window`` levels from it
    on, reaches ``factor`` times the median of those before it, after that
    median had fallen below an earlier one. A jump within ``window`` - 1 levels
    after another one starts no regime. A unit has one level a month at most,
    so its windows stay small.
    """
    by_month = Window.partitionBy("unit_key").orderBy("report_month")
    around = levels.select(
        "unit_key", "report_month", "level",
        _median_of(F.collect_list("level").over(by_month.rowsBetween(-window, -1)), window).alias("before"),
        _median_of(F.collect_list("level").over(by_month.rowsBetween(0, window - 1)), window).alias("after"))
    peak = F.max("before").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    least = F.lit(factor) * F.col("before")
    jumps = around.withColumn("jump", F.coalesce(
        (F.col("level") >= least) & (F.col("after") >= least) & (F.col("before") < peak), F.lit(False)))
    lately = F.count_if("jump").over(by_month.rowsBetween(1 - window, -1))
    return jumps.withColumn("lately", lately).where("jump and lately = 0").select("unit_key", "report_month")


def decline_regimes(
    indexed: DataFrame, folder: str, write: Callable[[DataFrame, str], DataFrame], factor: float = FACTOR, window: int = WINDOW
) -> DataFrame:
    """One decline fit for each regime of each unit; units without a dated return have none.

    ``indexed`` has unit_key, t_month, report_month and total_boe. Time counts
    from the regime's first return.
    """
    dated = indexed.where("report_month is not null")
    starts = write(regime_starts(monthly_levels(dated, folder), factor, window), "starts")
    listed = broadcast_if_small(starts.groupBy("unit_key").agg(F.collect_list("report_month").alias("starts")))
    begun = F.size(F.filter("starts", lambda start: start <= F.col("report_month")))
    rows = dated.join(listed, "unit_key", "left").withColumn("regime", (1 + F.coalesce(F.when(F.col("starts").isNotNull(), begun), F.lit(0))).cast("long"))
    spans = write(rows.groupBy("unit_key", "regime").agg(
        F.min("report_month").alias("start_month"), F.max("report_month").alias("end_month"), F.min("t_month").alias("first")), "spans")
    # The fit knows one key column: the regime's number and the unit's key.
    key = F.concat_ws(" ", F.col("regime").cast("string"), "unit_key")
    firsts = spans.select(key.alias("key"), "first")
    points = rows.where("total_boe > 0").select(key.alias("key"), "t_month", F.col("total_boe").alias("q")).join(
        broadcast_if_small(firsts), "key").select(F.col("key").alias("unit_key"), (F.col("t_month") - F.col("first")).cast("double").alias("t"), "q")
    fits = fit_exponential(points, firsts.select(F.col("key").alias("unit_key")), with_covariance=False, folder=f"{folder}/fit")
    fits = write(fits.withColumnRenamed("unit_key", "key").drop("sse"), "fits")
    return spans.withColumn("key", key).join(fits, "key").select(
        "unit_key", "regime", "start_month", "end_month", "n_obs", "qi", "di", "fit_status")

"""Audits that ask whether a breach is the unit's own: early warnings, drifting meters, and what its peers did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.functions.columns import month_text
from prodassure.operators.decline import curve
from prodassure.operators.governance import is_breach, run_severity
from prodassure.operators.quality import primary_registration
from prodassure.operators.reconcile import variance_pct
from prodassure.operators.sequences import positions_within
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import DEFAULT_THRESHOLD_PCT, HIGH_RUN_LENGTH, LOGLINEAR_DECLINE_FLOOR, MIN_FIT_POINTS, AssuranceParams
from prodassure.plans.pipeline import assurance_tables, run_folder
from prodassure.plans.pricing import oil_and_gas, oil_and_gas_model
from prodassure.sources.tables import FIELD_REGISTER, read_returns, read_table
from prodassure.sources.workspace import write_and_read


def curves_before(rows: DataFrame) -> DataFrame:
    """For each unit and month of ``rows``, the log-linear curve through its points of earlier months.

    ``rows`` holds unit_key, report_month, t_month and total_boe. The
    regression needs only sums, so every month is summed first; what runs
    along a unit is one row a month, however many returns it has. Gives the
    points' number ``n_obs``, and with enough of them ``level``, ``middle``
    and ``di``: the curve is ``exp(level - di * (t - middle))``.
    """
    t, point = F.col("t_month").cast("double"), F.col("total_boe") > 0
    y = F.log(F.col("total_boe") + 1.0)
    terms = {"n": F.lit(1.0), "t": t, "y": y, "tt": t * t, "ty": t * y}
    months = rows.groupBy("unit_key", "report_month").agg(*[
        F.coalesce(F.sum(F.when(point, term)), F.lit(0.0)).alias(name) for name, term in terms.items()])
    earlier = Window.partitionBy("unit_key").orderBy("report_month").rowsBetween(Window.unboundedPreceding, -1)
    sums = months.select("unit_key", "report_month", *[F.coalesce(F.sum(name).over(earlier), F.lit(0.0)).alias(name) for name in terms])
    n = F.col("n")
    slope = F.try_divide(n * F.col("ty") - F.col("t") * F.col("y"), n * F.col("tt") - F.col("t") * F.col("t"))
    enough = lambda value: F.when(n >= MIN_FIT_POINTS, value)
    return sums.select(
        "unit_key", "report_month", n.cast("long").alias("n_obs"), enough(F.try_divide(F.col("y"), n)).alias("level"),
        enough(F.try_divide(F.col("t"), n)).alias("middle"), enough(F.greatest(F.lit(LOGLINEAR_DECLINE_FLOOR), -slope)).alias("di"))


def early_warning_audit(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Every dated return against a curve that knows only the months before it.

    A fault therefore cannot bend the curve that judges it, and later returns
    change no warning. ``in_hindsight`` tells whether the audit against the
    curve of the whole history flags the return too.
    """
    tables = assurance_tables(read_returns(spark, data_dir), run_folder(spark, "early-warning"), AssuranceParams(threshold_pct=threshold))
    dated = tables.recon.where("report_month is not null")
    curves = curves_before(tables.indexed.where("report_month is not null"))
    forecast = F.exp(F.col("level") - F.col("di") * (F.col("t_month") - F.col("middle")))
    hindsight = ~F.col("is_shut_in") & is_breach(threshold)
    judged = dated.withColumn("in_hindsight", hindsight).drop("forecast_boe", "variance_pct").join(
        curves, ["unit_key", "report_month"]).withColumn("forecast_boe", forecast)
    judged = judged.withColumn("variance_pct", variance_pct(F.col("actual_boe"), F.col("forecast_boe")))
    return judged.select(
        "unit_key", "t_month", "report_month", "n_obs", "forecast_boe", "variance_pct",
        (~F.col("is_shut_in") & is_breach(threshold)).alias("is_warning"), "in_hindsight")


def meter_drift_cases(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Every run of breaches long enough to be systematic, and which meter it points to.

    Oil and gas have a curve each. A drifting meter errs one way, so the gap
    of each is taken over the whole run, surpluses against shortfalls.
    """
    folder = run_folder(spark, "meter-drift")
    tables = assurance_tables(
        read_returns(spark, data_dir), folder, AssuranceParams(threshold_pct=threshold), carry=("oil_boe", "gas_boe"))
    model = oil_and_gas_model(oil_and_gas(tables.indexed), f"{folder}/streams")
    breaches = tables.runs.where("is_breach")
    for name in ("oil", "gas"):
        of_stream = model.where(F.col("key").startswith(f"{name} ")).select(
            F.expr("substring(key, 5)").alias("unit_key"), F.col("qi").alias(f"{name}_qi"), F.col("di").alias(f"{name}_di"))
        breaches = breaches.join(broadcast_if_small(of_stream), "unit_key", "left")
    expected = lambda name: F.sum(curve(F.col(f"{name}_qi"), F.col(f"{name}_di"), F.col("t_month").cast("double")))
    # Breaches of one run share the number of breaches before it.
    runs = breaches.groupBy("unit_key", (F.col("breach_seq") - F.col("run_length")).alias("before")).agg(
        F.min("t_month").alias("start_t"), F.max("t_month").alias("end_t"),
        F.min_by("report_month", "t_month").alias("start_month"), F.max_by("report_month", "t_month").alias("end_month"),
        F.max("run_length").alias("breaches"),
        *[F.try_divide(F.sum(f"{name}_boe") - expected(name), expected(name)).alias(f"{name}_gap") for name in ("oil", "gas")])
    gap = {name: F.col(f"{name}_gap") * 100 for name in ("oil", "gas")}
    oil, gas = (F.coalesce(F.abs(gap[name]) > threshold, F.lit(False)) for name in ("oil", "gas"))
    suspect = F.when(oil & gas, "both").when(oil, "oil").when(gas, "gas").otherwise("neither")
    return runs.where(F.col("breaches") >= HIGH_RUN_LENGTH).select(
        "unit_key", "start_t", "end_t", "start_month", "end_month", "breaches",
        gap["oil"].alias("oil_gap_pct"), gap["gas"].alias("gas_gap_pct"), suspect.alias("suspect"))


def medians_of_others(values: DataFrame, group: str, folder: str) -> DataFrame:
    """``others`` and ``others_median`` for each row: how many more rows its ``group`` has, and the median of their ``value``.

    Without the row of rank r, the ranks above it move down by one. The
    middle of what is left is thus among three neighbouring ranks of the whole
    group, which is ranked once, spread over many tasks, and never gathered.
    """
    ranked = write_and_read(positions_within(values, group, [F.col("value").asc()], out="rank", path=f"{folder}/ranks"), f"{folder}/ranked")
    sizes = ranked.groupBy(group).agg(F.count("*").alias("size"))
    low = F.floor((F.col("size") - 2) / 2)
    place = F.col("rank") - low
    middles = ranked.join(broadcast_if_small(sizes), group).where(place.between(0, 2)).groupBy(group).agg(
        F.first("size").alias("size"), *[F.max(F.when(place == i, F.col("value"))).alias(f"value_{i}") for i in range(3)])
    lower = F.when(low < F.col("rank"), F.col("value_0")).otherwise(F.col("value_1"))
    upper = F.when(low + 1 < F.col("rank"), F.col("value_1")).otherwise(F.col("value_2"))
    median = F.when(F.col("size") % 2 == 0, lower).otherwise((lower + upper) / 2)
    return ranked.join(broadcast_if_small(write_and_read(middles, f"{folder}/middles")), group).select(
        *values.columns, (F.col("size") - 1).alias("others"), F.when(F.col("size") > 1, median).alias("others_median"))


def peer_adjusted_flags(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Every flag, with the deviation that the other units of its sea area show in the same month taken out.

    Each peer counts once, with the mean variance of its producing rows of
    that month. A unit that no register entry places in an area has no peers.
    """
    folder = run_folder(spark, "peer-adjusted-flags")
    tables = assurance_tables(read_returns(spark, data_dir), folder, AssuranceParams(threshold_pct=threshold))
    areas = primary_registration(read_table(spark, data_dir, FIELD_REGISTER)).select("unit_key", "area")
    monthly = tables.runs.where("report_month is not null and variance_pct is not null").groupBy("unit_key", "report_month").agg(
        F.avg("variance_pct").alias("value"))
    # A month's text has one length, so month and area together name one group.
    grouped = monthly.join(broadcast_if_small(areas), "unit_key").where("area is not null").select(
        "unit_key", "report_month", "value", F.concat(month_text(F.col("report_month")), F.col("area")).alias("peer_group"))
    peers = medians_of_others(grouped, "peer_group", folder).select(
        "unit_key", "report_month", F.col("others").alias("peers"), F.col("others_median").alias("peer_median_pct"))
    adjusted = F.col("variance_pct") - F.col("peer_median_pct")
    return tables.runs.where("is_breach").join(peers, ["unit_key", "report_month"], "left").select(
        "unit_key", F.col("breach_seq").alias("flag_id"), month_text(F.col("report_month")).alias("report_month"),
        run_severity(F.col("run_length"), F.col("variance_pct")).alias("severity"), "variance_pct",
        F.coalesce("peers", F.lit(0)).alias("peers"), "peer_median_pct", adjusted.alias("adjusted_pct"),
        (F.abs(adjusted) > threshold).alias("stands"))

"""Per-unit and portfolio totals, price sweeps and rankings.

All totals are grouped aggregates with map-side partial aggregation. Price
sweeps factor the price out: a unit's net exposure at price p is p times its
summed producing variance, so each unit is summed once and then crossed with
the (small, size-checked) scenario list.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.functions.columns import normalised_key
from prodassure.functions.formatting import round_half_even_scaled
from prodassure.operators.sequences import BLOCK_ROWS, breach_runs
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import (
    DEFAULT_SWEEP_PRICES,
    GRID_PRICE_START,
    GRID_PRICE_STEP,
    GRID_PRICE_STOP,
    GRID_THRESHOLD_START,
    GRID_THRESHOLD_STEP,
    GRID_THRESHOLD_STOP,
)

FLAG_STRUCT = "array<struct<flag_id:bigint,report_month:string,variance_pct:double,severity:string>>"


def _producing(c: Column) -> Column:
    return F.when(~F.col("is_shut_in"), c)


def unit_totals(fiscal: DataFrame) -> DataFrame:
    """Unrounded totals and month counts per unit."""
    return fiscal.groupBy("unit_key").agg(
        F.sum("revenue_exposure_gbp").alias("total_revenue_at_risk_gbp"),
        F.sum(_producing(F.col("variance_boe"))).alias("total_variance_boe"),
        F.avg(_producing(F.col("variance_pct"))).alias("avg_monthly_variance_pct"),
        F.avg(_producing(F.abs(F.col("variance_pct")))).alias("avg_abs_variance_pct"),
        F.count(F.lit(1)).alias("months_analysed"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).alias("months_shut_in"),
        F.count(F.when(F.col("report_month").isNull(), F.lit(1))).alias("months_undated"),
    ).withColumn("producing_months", F.col("months_analysed") - F.col("months_shut_in"))


def fiscal_summary(
    fiscal: DataFrame, flags: DataFrame, price: float, as_of_date: Optional[Column] = None
) -> DataFrame:
    """One summary per unit: rounded totals, month counts and the unit's flags.

    Totals are rounded half to even on value times 10^d (2, 1 and 2 decimals).
    The flag list is ordered by ``flag_id`` and empty for a unit without flags.
    """
    totals = unit_totals(fiscal)
    flag_lists = flags.groupBy("unit_key").agg(
        F.sort_array(
            F.collect_list(F.struct("flag_id", "report_month", "variance_pct", "severity"))
        ).alias("_flags")
    )
    day = as_of_date if as_of_date is not None else F.current_date()
    return totals.join(flag_lists, "unit_key", "left").select(
        "unit_key",
        round_half_even_scaled(F.col("total_revenue_at_risk_gbp"), 2).alias("total_revenue_at_risk_gbp"),
        round_half_even_scaled(F.col("total_variance_boe"), 1).alias("total_variance_boe"),
        F.col("months_analysed").cast("long").alias("months_analysed"),
        F.col("months_shut_in").cast("long").alias("months_shut_in"),
        F.col("producing_months").cast("long").alias("producing_months"),
        F.col("months_undated").cast("long").alias("months_undated"),
        round_half_even_scaled(F.col("avg_monthly_variance_pct"), 2).alias("avg_monthly_variance_pct"),
        F.coalesce(F.col("_flags"), F.array().cast(FLAG_STRUCT)).cast(FLAG_STRUCT).alias("governance_flags"),
        F.lit(float(price)).alias("price_per_barrel_gbp"),
        day.cast("date").alias("analysis_date"),
    )


def abs_variance_summary(fiscal: DataFrame) -> DataFrame:
    """Unrounded totals with the mean absolute percentage variance."""
    t = unit_totals(fiscal)
    return t.select(
        "unit_key",
        "total_revenue_at_risk_gbp",
        "total_variance_boe",
        "avg_abs_variance_pct",
        F.col("months_analysed").cast("long").alias("months_analysed"),
        F.col("months_shut_in").cast("long").alias("months_shut_in"),
        F.col("producing_months").cast("long").alias("producing_months"),
    )


def scenario_prices(
    spark: SparkSession, scenarios: Optional[DataFrame], scenario_set: Optional[str]
) -> DataFrame:
    """(scenario_id, price_per_barrel_gbp) of one set, or the default sweep without a table."""
    if scenarios is None:
        rows = [(i + 1, p) for i, p in enumerate(DEFAULT_SWEEP_PRICES)]
        return spark.createDataFrame(rows, "scenario_id long, price_per_barrel_gbp double")
    s = scenarios
    if scenario_set is not None:
        s = s.where(F.col("scenario_set") == F.lit(scenario_set))
    return s.select("scenario_id", "price_per_barrel_gbp")


def producing_variance(recon: DataFrame, model: DataFrame) -> DataFrame:
    """Per fitted unit: summed variance over producing months (the price-free part of exposure)."""
    v = recon.groupBy("unit_key").agg(F.sum(_producing(F.col("variance_boe"))).alias("variance_sum"))
    units = model.where(F.col("qi").isNotNull()).select("unit_key")
    return units.join(v, "unit_key", "left")


def price_sensitivity(recon: DataFrame, model: DataFrame, prices: DataFrame) -> DataFrame:
    """Net revenue at risk of every fitted unit at each scenario price, rounded to pennies."""
    v = producing_variance(recon, model)
    p = broadcast_if_small(prices)
    total = F.col("variance_sum") * F.col("price_per_barrel_gbp")
    return v.crossJoin(p).select(
        "unit_key",
        F.col("scenario_id").cast("long").alias("scenario_id"),
        "price_per_barrel_gbp",
        round_half_even_scaled(total, 2).alias("total_revenue_at_risk_gbp"),
    )


def _grid_values(start: float, stop: float, step: float) -> list[float]:
    n = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(n)]


def price_threshold_grid(
    recon: DataFrame,
    fiscal: DataFrame,
    model: DataFrame,
    prices: Sequence[float] | None = None,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Revenue at risk and flag counts of every fitted unit over a price x threshold grid.

    The total does not depend on the threshold (price times summed producing
    variance) and the flag counts do not depend on the price, so each is
    computed along its own axis; the grid values are expanded per unit from
    literal arrays.
    """
    price_values = list(prices) if prices is not None else _grid_values(GRID_PRICE_START, GRID_PRICE_STOP, GRID_PRICE_STEP)
    thr_values = (
        list(thresholds) if thresholds is not None
        else _grid_values(GRID_THRESHOLD_START, GRID_THRESHOLD_STOP, GRID_THRESHOLD_STEP)
    )
    v = producing_variance(recon, model)
    counts = threshold_flag_counts(fiscal, thr_values)
    per_threshold = v.select(
        "unit_key", "variance_sum", F.explode(F.array(*[F.lit(float(x)) for x in thr_values])).alias("threshold_pct")
    ).join(counts, ["unit_key", "threshold_pct"], "left")
    out = per_threshold.select(
        "*", F.explode(F.array(*[F.lit(float(p)) for p in price_values])).alias("price_per_barrel_gbp")
    )
    return out.select(
        "unit_key",
        "price_per_barrel_gbp",
        "threshold_pct",
        (F.col("variance_sum") * F.col("price_per_barrel_gbp")).alias("total_revenue_at_risk_gbp"),
        F.coalesce("flag_count", F.lit(0)).cast("long").alias("flag_count"),
        F.coalesce("high_count", F.lit(0)).cast("long").alias("high_count"),
    )


def threshold_flag_counts(fiscal: DataFrame, thresholds: Sequence[float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Flags and HIGH flags per unit at every threshold in ``thresholds``.

    At threshold x a producing month is flagged when its absolute variance
    exceeds x, and it is HIGH when it and the two producing months before it
    all do (a run of at least 3). So with a = |variance_pct| and m3 the
    smallest a over the month and its two predecessors, the counts at x are
    the months with a > x and with m3 > x. A huge unit is cut into
    blocks of ``block_rows`` producing months; the last two months of a block
    are also read by the next one. One aggregation then counts every threshold.
    """
    none = F.lit(float("-inf"))
    producing = fiscal.where(~F.col("is_shut_in")).select(
        "unit_key", "t_month", F.coalesce(F.abs(F.col("variance_pct")), none).alias("a")
    )
    seq = breach_runs(producing, "unit_key", "t_month", F.lit(True), run_col="_run", seq_col="p").drop("_run")
    own = F.floor(F.col("p") / F.lit(block_rows))
    read_by = F.when(F.col("p") % block_rows >= block_rows - 2, F.array(own, own + 1)).otherwise(F.array(own))
    before = Window.partitionBy("unit_key", "block").orderBy("p")
    m3 = F.least(F.col("a"), *[F.coalesce(F.lag("a", back).over(before), none) for back in (1, 2)])
    months = seq.select("unit_key", "p", "a", F.explode(read_by).alias("block")).withColumn("m3", m3).where(own == F.col("block"))
    values = sorted({float(x) for x in thresholds})
    aggs = []
    for i, x in enumerate(values):
        aggs.append(F.count(F.when(F.col("a") > F.lit(x), F.lit(1))).alias(f"f{i}"))
        aggs.append(F.count(F.when(F.col("m3") > F.lit(x), F.lit(1))).alias(f"h{i}"))
    per_unit = months.groupBy("unit_key").agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(x).alias("threshold_pct"), F.col(f"f{i}").alias("flag_count"), F.col(f"h{i}").alias("high_count"))
            for i, x in enumerate(values)
        ])
    )
    return per_unit.select("unit_key", stacked.alias("c")).select(
        "unit_key",
        F.col("c.threshold_pct").alias("threshold_pct"),
        F.col("c.flag_count").cast("long").alias("flag_count"),
        F.col("c.high_count").cast("long").alias("high_count"),
    )


def top_shortfall_units(fiscal: DataFrame, model: DataFrame, k: int) -> DataFrame:
    """The ``k`` fitted units with the largest net shortfall, ranked 1..k.

    A global top-k: each partition keeps its best ``k`` and only those meet.
    """
    totals = fiscal.groupBy("unit_key").agg(F.sum("revenue_exposure_gbp").alias("total_revenue_at_risk_gbp"))
    fitted_units = model.where(F.col("qi").isNotNull()).select("unit_key")
    short = fitted_units.join(totals, "unit_key").where(F.col("total_revenue_at_risk_gbp") < 0)
    top = short.orderBy(F.col("total_revenue_at_risk_gbp").asc(), F.col("unit_key").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_revenue_at_risk_gbp").asc(), F.col("unit_key").asc()))
    return top.select(rank.cast("long").alias("rank"), "unit_key", "total_revenue_at_risk_gbp")


def portfolio_monthly(fiscal: DataFrame) -> DataFrame:
    """Portfolio-wide actual, expected, variance and exposure per calendar month."""
    dated = fiscal.where(F.col("report_month").isNotNull())
    per_unit_month = dated.groupBy("report_month", "unit_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).alias("_shut"),
        F.sum("actual_boe").alias("_actual"),
        F.sum("forecast_boe").alias("_forecast"),
        F.sum(_producing(F.col("variance_boe"))).alias("_variance"),
        F.sum("revenue_exposure_gbp").alias("_exposure"),
    )
    return per_unit_month.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_shut").cast("long").alias("shut_in_rows"),
        F.sum("_actual").alias("actual_boe"),
        F.sum("_forecast").alias("forecast_boe"),
        F.sum("_variance").alias("variance_boe"),
        F.sum("_exposure").alias("exposure_gbp"),
    )


def exposure_by_unit_type(fiscal: DataFrame) -> DataFrame:
    """Net exposure and row counts by normalised reporting unit type."""
    typed = fiscal.withColumn("type_key", F.coalesce(normalised_key(F.col("reporting_unit_type")), F.lit("")))
    per = typed.groupBy("type_key", "unit_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("is_shut_in"), F.lit(1))).alias("_shut"),
        F.sum("revenue_exposure_gbp").alias("_exp"),
    )
    return per.groupBy("type_key").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("units"),
        F.sum("_shut").cast("long").alias("shut_in_rows"),
        F.sum("_exp").alias("total_exposure_gbp"),
    )

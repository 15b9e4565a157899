"""Runs that price a unit's curve: its economic limit, and separate oil and gas prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.operators.decline import curve, fit_exponential, fitted, history_lengths
from prodassure.operators.quality import primary_registration
from prodassure.operators.sizing import broadcast_if_small
from prodassure.params import DEFAULT_PRICE_GBP
from prodassure.plans.pipeline import indexed_returns, nls_model, run_folder
from prodassure.sources.tables import COMMODITY_PRICES, FIELD_REGISTER, read_returns, read_table
from prodassure.sources.workspace import write_and_read

# Heat content of a barrel of oil equivalent, which turns gas prices per therm into prices per barrel.
THERMS_PER_BOE = 58.0


def first_month_below(qi: Column, di: Column, output: Column) -> Column:
    """Smallest whole t >= 0 at which ``qi * exp(-di * t)`` is below ``output``; null if it never is.

    The logarithm gives the month to within rounding; its neighbours settle
    which one is the first.
    """
    near = F.floor(F.try_divide(F.log(qi / output), di))
    months = F.array(*[F.greatest(near + step, F.lit(0)) for step in (-1, 0, 1, 2)])
    first = F.get(F.filter(months, lambda t: curve(qi, di, t.cast("double")) < output), F.lit(0))
    return F.when(qi < output, F.lit(0).cast("long")).when(di > 0, first)


def output_between(qi: Column, di: Column, start: Column, months: Column) -> Column:
    """Sum of the curve over ``months`` whole months from ``start``, as a geometric series; 0 without months."""
    series = F.when(di > 0, F.expm1(-di * months) / F.expm1(-di)).otherwise(months.cast("double"))
    return F.when(months > 0, curve(qi, di, start.cast("double")) * series).when(months <= 0, F.lit(0.0))


def economic_limit(spark: SparkSession, data_dir: str, price: float = DEFAULT_PRICE_GBP, drop: float = 0.10) -> DataFrame:
    """When each unit's monthly revenue stops covering a twelfth of its yearly cost, and its output until then.

    Given at ``price`` and after a fall by ``drop``. Units without a fit or
    without a registered cost above 0 are left out.
    """
    folder = run_folder(spark, "economic-limit")
    indexed = indexed_returns(read_returns(spark, data_dir), folder)
    model = fitted(nls_model(indexed, folder)).select("unit_key", "qi", "di")
    cost = F.col("annual_opex_gbp")
    costs = primary_registration(read_table(spark, data_dir, FIELD_REGISTER)).where((cost > 0) & ~F.isnan(cost)).select("unit_key", cost)
    units = model.join(costs, "unit_key").join(history_lengths(indexed), "unit_key")
    qi, di, history = F.col("qi"), F.col("di"), F.col("history")
    limits = units.select(
        "unit_key", "qi", "di", "history", first_month_below(qi, di, cost / 12 / price).alias("limit_t"),
        first_month_below(qi, di, cost / 12 / (price * (1 - drop))).alias("limit_after_drop"))
    left, left_after = F.col("limit_t") - history, F.col("limit_after_drop") - history
    return limits.select(
        "unit_key", "limit_t", left.alias("months_left"), output_between(qi, di, history, left).alias("remaining_boe"),
        left_after.alias("months_left_after_drop"), output_between(qi, di, history, left_after).alias("remaining_boe_after_drop"))


def oil_and_gas(indexed: DataFrame) -> DataFrame:
    """Two rows for each dated return, its oil and its gas, as ``stream`` and ``boe``.

    ``key`` holds the stream and the unit's key, since a fit knows one key column.
    """
    stream = lambda name: F.struct(F.lit(name).alias("stream"), F.col(f"{name}_boe").alias("boe"))
    streams = indexed.where("report_month is not null").select(
        "unit_key", "report_month", "t_month", "is_shut_in", F.explode(F.array(stream("oil"), stream("gas"))).alias("s")).select("*", "s.*").drop("s")
    return streams.withColumn("key", F.concat_ws(" ", "stream", "unit_key"))


def oil_and_gas_model(keyed: DataFrame, folder: str) -> DataFrame:
    """The curve of every stream that can be fitted, by ``key``; all in one pass, written."""
    points = keyed.where("boe > 0").select(F.col("key").alias("unit_key"), F.col("t_month").cast("double").alias("t"), F.col("boe").alias("q"))
    return write_and_read(fitted(fit_exponential(points, with_covariance=False, folder=f"{folder}/fit")).select(
        F.col("unit_key").alias("key"), "qi", "di"), f"{folder}/model")


def gas_price_exposure(spark: SparkSession, data_dir: str, therms_per_boe: float = THERMS_PER_BOE) -> DataFrame:
    """Each unit's oil gap priced at the month's oil price and its gas gap at the month's gas price.

    Oil and gas have a curve each, all fitted in one pass. Only dated months
    that are not shut in count, and a month without a price adds nothing.
    """
    folder = run_folder(spark, "gas-price-exposure")
    keyed = oil_and_gas(indexed_returns(read_returns(spark, data_dir), folder, carry=("oil_boe", "gas_boe")))
    model = oil_and_gas_model(keyed, folder)

    latest = read_table(spark, data_dir, COMMODITY_PRICES).groupBy("price_month").agg(
        F.max_by(F.struct("oil_price_gbp_per_bbl", "gas_price_p_per_therm"), "published_at").alias("p"))
    gas = F.col("p.gas_price_p_per_therm") * therms_per_boe / 100
    prices = latest.select("price_month", F.col("p.oil_price_gbp_per_bbl").alias("oil_price"), gas.alias("gas_price"))
    priced = keyed.where("not is_shut_in").withColumn("price_month", F.date_format("report_month", "yyyy-MM")).join(
        broadcast_if_small(prices), "price_month", "left").join(broadcast_if_small(model), "key", "left")
    price = F.when(F.col("stream") == "oil", F.col("oil_price")).otherwise(F.col("gas_price"))
    gap = F.col("boe") - curve(F.col("qi"), F.col("di"), F.col("t_month").cast("double"))
    of = lambda name, value: F.when(F.col("stream") == name, value)
    sums = priced.groupBy("unit_key").agg(*[
        column for name in ("oil", "gas") for column in (
            F.sum(of(name, gap * price)).alias(f"{name}_exposure_gbp"), F.count(of(name, F.when(price.isNull(), 1))).alias(f"{name}_unpriced_rows"))])
    units = model.select(F.expr("substring(key, 5)").alias("unit_key")).distinct()
    oil, gas = F.col("oil_exposure_gbp"), F.col("gas_exposure_gbp")
    total = F.when(oil.isNotNull() | gas.isNotNull(), F.coalesce(oil, F.lit(0.0)) + F.coalesce(gas, F.lit(0.0)))
    return units.join(sums, "unit_key", "left").select(
        "unit_key", "oil_exposure_gbp", "gas_exposure_gbp", total.alias("total_exposure_gbp"),
        *[F.coalesce(f"{name}_unpriced_rows", F.lit(0)).alias(f"{name}_unpriced_rows") for name in ("oil", "gas")])

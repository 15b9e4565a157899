"""Economic limits and separate gas prices on hand-worked units, all made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from test_reruns import month_text, returns, saved

from prodassure.plans.pricing import economic_limit, first_month_below, gas_price_exposure, output_between


def test_limit_and_output_match_a_walk_along_the_curve(spark):
    curves = [(1000.0, 0.1, 500.0, 3), (1000.0, 0.0, 500.0, 3), (1000.0, 0.0, 1000.5, 3), (100.0, 0.5, 100.0, 0), (64.0, math.log(2), 8.0, 1), (900.0, 0.003, 1.0, 50), (1.0, 1.0, 5.0, 0)]
    qi, di, least, start = map(F.col, ("qi", "di", "least", "start"))
    df = spark.createDataFrame(curves, "qi double, di double, least double, start long").withColumn("limit", first_month_below(qi, di, least))
    for row in df.withColumn("rest", output_between(qi, di, start, F.col("limit") - start)).collect():
        at = lambda t: row["qi"] * math.exp(-row["di"] * t)
        limit = next((t for t in range(10_000) if at(t) < row["least"]), None)
        assert row["limit"] == limit
        assert row["rest"] == (None if limit is None else pytest.approx(sum(at(t) for t in range(row["start"], limit))))


def test_economic_limit(spark, scratch):
    rows = [("Field", month_text(i), 1000 * math.exp(-0.05 * i)) for i in range(20)] + [("Costless", month_text(i), 50.0 - i) for i in range(9)]
    folder = saved(returns(spark, rows), scratch)
    register = [(2, " field", 1.0), (1, "FIELD ", 12 * 7330 * 72.5 * math.exp(-0.05 * 30.5)), (3, "Costless", float("nan"))]
    spark.createDataFrame(register, "field_id long, field_name string, annual_opex_gbp double").select(
        "*", *[F.lit("x").alias(c) for c in ("area", "operator", "licensed_month")]).write.parquet(f"{folder}/field_register.parquet")
    found = economic_limit(spark, folder).collect()
    assert [(row["unit_key"], row["limit_t"], row["months_left"], row["months_left_after_drop"]) for row in found] == [("FIELD", 31, 11, 9)]
    assert found[0]["remaining_boe"] == pytest.approx(sum(7330 * math.exp(-0.05 * t) for t in range(20, 31)), rel=1e-6)


def test_gas_has_its_own_curve_and_price(spark, scratch):
    gas = lambda i: 2.0 * math.exp(-0.02 * i) + (i == 4)
    rows = returns(spark, [("Both", month_text(i), 100 * math.exp(-0.1 * i)) for i in range(12)] + [("Oil", month_text(i), 10.0) for i in range(3)])
    month = F.months_between(F.to_date("production_month"), F.lit("1990-01-01").cast("date"))
    amounts = F.when(F.col("reporting_unit_name") == "Both", F.lit(2.0) * F.exp(-0.02 * month) + F.when(month == 4, 1.0).otherwise(0.0))
    folder = saved(rows.withColumn("gas_production", amounts), scratch)
    prices = [("1990-05", 20.0, None, datetime(1990, 6, 1)), ("1990-05", 25.0, 40.0, datetime(1990, 7, 1)), ("1990-06", 30.0, None, datetime(1990, 7, 1))]
    spark.createDataFrame(prices, "price_month string, oil_price_gbp_per_bbl double, gas_price_p_per_therm double, published_at timestamp").write.parquet(
        f"{folder}/commodity_prices.parquet")
    found = {row["unit_key"]: row for row in gas_price_exposure(spark, folder).collect()}
    both = found["BOTH"]
    assert (both["oil_unpriced_rows"], both["gas_unpriced_rows"]) == (10, 11)
    assert both["oil_exposure_gbp"] == pytest.approx(0, abs=1e-3)
    # The extra unit of gas in May lies above its curve, at 58 therms and 40 pence.
    assert 0.5 < both["gas_exposure_gbp"] / (gas(4) / 3 * 31 * 175.8 * 58 * 0.4) < 1.5
    assert both["total_exposure_gbp"] == both["oil_exposure_gbp"] + both["gas_exposure_gbp"]
    assert tuple(found["OIL"])[1:] == (None, None, None, 3, 3)

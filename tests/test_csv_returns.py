"""CSV exports of returns are read by column name, whatever the column order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from prodassure.sources.csv_returns import normalise_headers, read_returns_csv


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_reordered_and_extra_columns(spark, scratch):
    # Made-up export: reordered camelCase columns, an extra column, missing-value markers.
    _write(f"{scratch}/a", "a.csv",
           " gasProduction ,block1Name,reportingUnitName,productionMonth,Oil_Production,OBJECTID\n"
           "1.5,21/26b,North,2020-01-01,100,7\n"
           "NA,21/26b,North,2020-02-01,N/A,8\n")
    rows = read_returns_csv(spark, f"{scratch}/a").orderBy("objectid").collect()
    assert [(r.objectid, r.reporting_unit_name, r.oil_production, r.gas_production) for r in rows] == [
        (7, "North", 100.0, 1.5), (8, "North", None, None)]
    assert rows[0].reporting_unit_type is None


def test_missing_and_colliding_columns(spark, scratch):
    _write(f"{scratch}/b", "b.csv", "reportingUnitName,productionMonth,oilProduction\nA,2020-01-01,1\n")
    with pytest.raises(ValueError):
        read_returns_csv(spark, f"{scratch}/b")
    df = spark.range(1).select(F.lit(1).alias("gasProduction"), F.lit(2).alias("gas_production"))
    with pytest.raises(ValueError):
        normalise_headers(df)


def test_files_with_different_column_orders(spark, scratch):
    _write(f"{scratch}/c", "1.csv", "reportingUnitName,productionMonth,oilProduction,gasProduction\nA,2020-01-01,100,1\n")
    _write(f"{scratch}/c", "2.csv", "reportingUnitName,productionMonth,gasProduction,oilProduction\nB,2020-01-01,1,100\n")
    rows = read_returns_csv(spark, f"{scratch}/c").collect()
    assert {(r.reporting_unit_name, r.oil_production, r.gas_production) for r in rows} == {("A", 100.0, 1.0), ("B", 100.0, 1.0)}

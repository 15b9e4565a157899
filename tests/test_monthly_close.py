"""The monthly close on hand-worked returns and files, all made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from prodassure.operators.close import CURRENT_COLUMNS, CurrentReturns
from prodassure.plans.close import monthly_close

HEADER = "reportingUnitName,productionMonth,oilProduction,gasProduction"


def save_tables(spark, folder: str) -> None:
    months = [f"2020-{m:02d}-01" for m in range(1, 7)]
    made = [(i, unit, month, 100.0 - i % 6, 0.0, None, datetime(2021, 1, 1)) for i, (unit, month) in enumerate((u, m) for u in ("Alder", "Birch") for m in months)]
    made += [(100, "Alder", "2020-06-01", 60.0, 0.0, None, datetime(2021, 3, 1)), (101, "Alder", "junk", 60.0, 0.0, None, datetime(2021, 3, 1))]
    spark.createDataFrame(made, (
        "objectid long, reporting_unit_name string, production_month string, oil_production double, gas_production double, "
        "reporting_unit_type string, submitted_at timestamp")).write.parquet(f"{folder}/production_returns.parquet")
    texts = [
        (1, datetime(2021, 3, 1), f"{HEADER}\n ALDER ,2020-06-01,40,0\nalder,2020-05-01,41,0\nshort line\nalder,2020-06-01,42,0"),
        (2, datetime(2020, 12, 1), f"{HEADER}\nAlder,2020-01-01,1,0\nAlder,2020-07-01,50,0\nCedar,2020-01-01,5,0\nFir,TBC,5,0"),
        (3, datetime(2021, 9, 1), "name,month\nBirch,2020-01-01"),
    ]
    spark.createDataFrame([(i, f"f{i}.csv", at, text) for i, at, text in texts], "file_id long, file_name string, received_at timestamp, content string").write.parquet(
        f"{folder}/return_files.parquet")


def test_closing_twice_changes_nothing(spark, scratch):
    save_tables(spark, scratch)
    table = f"{scratch}/current"
    found = {row["unit_key"]: row for row in monthly_close(spark, scratch, table_path=table).collect()}
    assert set(found) == {"ALDER", "CEDAR"}
    # June (at the same time as a return, the later line) and May are replaced; January's line is older than its return; July is new.
    assert (found["ALDER"]["months_added"], found["ALDER"]["months_replaced"]) == (1, 2)
    assert tuple(found["CEDAR"])[1:] == (1, 0, None, None, 0, 0)
    assert found["ALDER"]["total_before_gbp"] != found["ALDER"]["total_after_gbp"]
    current = CurrentReturns(table).table
    rows = sorted(map(tuple, current.read(spark).select(*CURRENT_COLUMNS).collect()), key=str)
    alder = {row[1]: row[7] for row in rows if row[0] == "ALDER"}
    assert [alder[date(2020, m, 1)] for m in range(1, 8)] == [100.0, 99.0, 98.0, 97.0, 41.0, 42.0, 50.0]
    again = {row["unit_key"]: row for row in monthly_close(spark, scratch, table_path=table).collect()}
    assert sorted(map(tuple, current.read(spark).select(*CURRENT_COLUMNS).collect()), key=str) == rows
    assert again["ALDER"]["months_added"] == 0 and again["ALDER"]["total_before_gbp"] == again["ALDER"]["total_after_gbp"]

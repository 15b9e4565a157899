"""Runs over repaired returns, calendar time and regimes, with hand-worked rows and plain restatements.

All returns here are made up for the tests, corrupted texts and volumes included.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from prodassure.operators.regimes import monthly_levels, regime_starts
from prodassure.operators.repair import recovered_date, repaired_returns
from prodassure.plans import reruns
from prodassure.sources.workspace import write_and_read

RETURNS = (
    "objectid long, reporting_unit_name string, production_month string, oil_production double, gas_production double, "
    "reporting_unit_type string, submitted_at timestamp")


def returns(spark, rows):
    """Returns of (unit, month text, oil), numbered from 0."""
    made = [(i, unit, month, oil, None, None, datetime(2020, 1, 1)) for i, (unit, month, oil) in enumerate(rows)]
    return spark.createDataFrame(made, RETURNS)


def month_text(number: int) -> str:
    return f"{1990 + number // 12}-{number % 12 + 1:02d}-01"


def saved(df, folder) -> str:
    df.write.parquet(f"{folder}/production_returns.parquet")
    return folder


def test_recovered_dates(spark):
    texts = {
        "2020/02/29": date(2020, 2, 29), "2021/02/29": None, "31/12/1999": date(1999, 12, 31), "12/31/1999": None, "1/2/2020": None,
        "2020-03-01T00:30:00Z": date(2020, 3, 1), "2020-03-01T24:00:00Z": None, "2020-03-01T00:00:00": None, " 2020/01/01": None,
        "2020/01/01\n": None, "TBC": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", recovered_date(F.col("t")).alias("d"))
    assert {row["t"]: row["d"] for row in df.collect()} == texts


def test_rescaled_readings_match_moving_medians(spark, scratch):
    rng = random.Random(5)
    rows = []
    for unit, per_month in (("Umbrella", 12), ("Single", 1), ("Sparse", 0.2)):
        for number in range(80):
            for _ in range(int(per_month) or rng.random() < per_month):
                size = rng.choice([1, 1, 1, 1, 90, 100, 110, 1000]) * rng.choice([10.0, 10.5, 11.0])
                rows.append((unit, month_text(number), rng.choice([size, size, size, -1.0, 0.0, None, float("nan")])))
    rows += [("Umbrella", "junk", 5000.0), ("Even", month_text(0), 1.0), ("Even", month_text(0), 199.0), ("Even", month_text(1), 10_001.0)]
    made = repaired_returns(returns(spark, rows), lambda df, name: write_and_read(df, f"{scratch}/{name}"))
    found = {row["objectid"]: (row["oil_rescaled"], row["oil_production"]) for row in made.collect()}
    dated = [(unit, int(text[:4]) * 12 + int(text[5:7]), oil) for unit, text, oil in rows if text != "junk" and oil is not None and oil > 0]
    rescaled = 0
    for i, (unit, text, oil) in enumerate(rows):
        expected = False
        if text != "junk" and oil is not None and oil > 0:
            at = int(text[:4]) * 12 + int(text[5:7])
            expected = oil > 100 * median(o for u, m, o in dated if u == unit and abs(m - at) <= 12)
        rescaled += expected
        assert found[i][0] == expected, (unit, text, oil)
        if expected:
            assert found[i][1] == oil / 1000
    assert rescaled > 20


def test_repairs_of_one_dominant_unit(spark, scratch):
    curve = [("Minor", month_text(i), 1000 * math.exp(-0.05 * i)) for i in range(40) for _ in range(20)]
    broken = [(u, m, oil * 1000 if i == 300 else oil) for i, (u, m, oil) in enumerate(curve)]
    broken[10] = ("Minor", "1990/01/15", broken[10][2])
    rows = returns(spark, [*broken, ("Thin", "TBC", 5.0)])
    folder = saved(rows.union(rows.where("objectid in (5, 6)")), scratch)
    found = {row["unit_key"]: row.asDict() for row in reruns.repaired_assurance_run(spark, folder).collect()}
    assert [found["MINOR"][c] for c in ("copies_dropped", "dates_recovered", "readings_rescaled")] == [2, 1, 1]
    assert found["MINOR"]["di_after"] == pytest.approx(0.05 / 20, rel=0.01) and found["MINOR"]["di_before"] != found["MINOR"]["di_after"]
    assert abs(found["MINOR"]["total_after_gbp"]) < abs(found["MINOR"]["total_before_gbp"])
    assert [found["THIN"][c] for c in ("copies_dropped", "di_before", "di_after", "total_before_gbp", "total_after_gbp")] == [0, None, None, None, None]


def test_calendar_time_skips_no_absent_month(spark, scratch):
    months = [i for i in range(40) if i % 5 != 2]
    rows = [("Gaps", month_text(i), 1000 * math.exp(-0.05 * i)) for i in months for _ in range(2)]
    rows += [("Whole", month_text(i), 900 * math.exp(-0.03 * i) + i % 3) for i in range(30)] + [("Once", month_text(3), 5.0)] * 4 + [("Undated", "TBC", 1.0)]
    folder = saved(returns(spark, rows), scratch)
    found = {row["unit_key"]: row for row in reruns.calendar_assurance_run(spark, folder).collect()}
    assert found["GAPS"]["di"] == pytest.approx(0.05) and found["GAPS"]["total_revenue_at_risk_gbp"] == pytest.approx(0, abs=1e-3)
    assert (found["GAPS"]["flag_count"], found["GAPS"]["n_obs"]) == (0, 64)
    assert (found["ONCE"]["fit_status"], found["ONCE"]["n_obs"], found["ONCE"]["di"]) == ("insufficient_data", 4, None)
    assert found["UNDATED"]["total_revenue_at_risk_gbp"] is None
    from prodassure.plans.jobs import decline_fit_nls
    whole = decline_fit_nls(spark, folder).where("unit_key = 'WHOLE'").first()
    assert (found["WHOLE"]["qi"], found["WHOLE"]["di"]) == (whole["qi"], whole["di"])


def plain_starts(levels: dict[int, float]) -> list[int]:
    months = sorted(levels)
    values = [levels[m] for m in months]
    before = [median(values[i - 6 : i]) if i >= 6 else None for i in range(len(values))]
    after = [median(values[i : i + 6]) if i + 6 <= len(values) else None for i in range(len(values))]
    jumps = []
    for i, value in enumerate(values):
        enough = before[i] is not None and after[i] is not None
        fell = enough and any(b is not None and b > before[i] for b in before[:i])
        jumps.append(fell and min(value, after[i]) >= 1.5 * before[i])
    return [months[i] for i, jump in enumerate(jumps) if jump and not any(jumps[max(0, i - 5) : i])]


def test_regimes_start_at_sustained_jumps(spark, scratch):
    rng = random.Random(2)
    rows, levels = [], {}
    for unit in ("A", "B", "C"):
        outputs, output = {}, 100.0
        for number in range(120):
            output = 100.0 if rng.random() < 0.04 else output * 0.93
            if rng.random() < 0.9:
                outputs[number] = [output * rng.choice([0.9, 1, 1.1, 3]) for _ in range(rng.randint(1, 4))]
        levels[unit] = {number: median(some) for number, some in outputs.items()}
        rows += [(unit, date(1990 + n // 12, n % 12 + 1, 1), q) for n, some in outputs.items() for q in some] + [(unit, date(1990, 1, 1), 0.0)]
    indexed = spark.createDataFrame(rows, "unit_key string, report_month date, total_boe double")
    found: dict[str, list[int]] = {unit: [] for unit in levels}
    for row in regime_starts(monthly_levels(indexed, scratch)).collect():
        found[row["unit_key"]].append((row["report_month"].year - 1990) * 12 + row["report_month"].month - 1)
    assert {unit: sorted(some) for unit, some in found.items()} == {unit: plain_starts(some) for unit, some in levels.items()}
    assert any(found.values())


def test_redeveloped_unit_has_two_curves(spark, scratch):
    first = [("Field", month_text(i), 1000 * math.exp(-0.08 * i)) for i in range(30)]
    second = [("Field", month_text(30 + i), 800 * math.exp(-0.03 * i)) for i in range(25)]
    folder = saved(returns(spark, [*first, *second, ("Undated", "TBC", 1.0)]), scratch)
    found = sorted(reruns.unit_decline_regimes(spark, folder).collect(), key=lambda row: row["regime"])
    assert [(row["regime"], row["start_month"], row["end_month"], row["n_obs"]) for row in found] == [
        (1, date(1990, 1, 1), date(1992, 6, 1), 30), (2, date(1992, 7, 1), date(1994, 7, 1), 25)]
    assert [row["di"] for row in found] == pytest.approx([0.08, 0.03]) and found[1]["qi"] == pytest.approx(800 * 7.33)

"""Decline searches: a large unit's points reach every task, and small units are searched side by side."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prodassure.operators.decline import _fit_units, spread_points


def test_points_of_one_unit_reach_every_task(spark):
    points = spark.range(0, 4000, 1, 1).selectExpr("0L as uid", "cast(id as double) as s", "1.0D as q")
    sizes = [r["count"] for r in spread_points(points).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) >= 8 and max(sizes) < 1000


def test_units_fitted_side_by_side_keep_their_own_curves():
    t = np.arange(40.0)
    # Made-up exact curves; the last unit has too few points, the one before it no two times.
    units = {"A": (t, 500 * np.exp(-0.03 * t)), "B": (t[5:], 90 * np.exp(-0.4 * t[5:])), "C": (t, 10 + t),
             "D": (np.zeros(4), np.ones(4)), "E": (t[:2], t[:2] + 1)}
    frame = pd.concat([pd.DataFrame({"unit_key": key, "t": x, "q": q}) for key, (x, q) in units.items()])
    together = _fit_units(frame, 3).set_index("unit_key")
    for key in units:
        alone = _fit_units(frame[frame["unit_key"] == key], 3).set_index("unit_key")
        pd.testing.assert_frame_equal(together.loc[[key]], alone, rtol=1e-9)
    assert together.loc["A", "di"] == pytest.approx(0.03) and together.loc["B", "di"] == pytest.approx(0.4)
    assert together.loc["C", "di"] == 0 and list(together.loc[["D", "E"], "fit_status"]) == ["insufficient_data"] * 2

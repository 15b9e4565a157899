"""The decline fit stops at the first minimum downhill of its start, for small and large units alike."""

from __future__ import annotations

import numpy as np
import pytest

from prodassure.operators.decline import fit_exponential

# A made-up unit that was redeveloped in its ninth month, so that its error has several minima.
REDEVELOPED = [
    1068.3, 470.6, 224.6, 122, 78, 58.1, 48, 42.1, 197.4, 194.2, 191.5, 189.1, 186.9, 184.9, 183, 181.3, 179.7, 178.2,
    176.8, 175.5, 174.4, 173.3, 172.2, 171.3, 170.4,
]


def _error(di: float) -> float:
    q, t = np.array(REDEVELOPED), np.arange(len(REDEVELOPED))
    e = np.exp(-di * t)
    return float(((q - (q @ e) / (e @ e) * e) ** 2).sum())


@pytest.mark.parametrize("local_max_points", [1_000_000, 1])
def test_first_minimum(spark, scratch, local_max_points):
    rows = [("U", float(t), float(q)) for t, q in enumerate(REDEVELOPED)]
    points = spark.createDataFrame(rows, "unit_key string, t double, q double")
    di = fit_exponential(points, folder=f"{scratch}/fit", local_max_points=local_max_points).first()["di"]
    start = max(0.005, -np.polyfit(range(len(REDEVELOPED)), np.log(REDEVELOPED), 1)[0])
    grid = np.arange(start, 1, 1e-4)
    errors = [_error(d) for d in grid]
    first = next(d for d, e, after in zip(grid, errors, errors[1:]) if after > e)
    assert di == pytest.approx(first, abs=2e-4)

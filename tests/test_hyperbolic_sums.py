"""Summing a large unit's points for the candidates of its hyperbolic curve needs no row per point and candidate."""

from __future__ import annotations

import pytest

from prodassure.operators import hyperbolic


def test_hyperbolic_sums_match_with_and_without_a_join(spark):
    points = spark.range(3000).selectExpr("id % 2 as uid", "cast(id div 2 as double) as t", "exp(-0.001 * id) + id % 3 as q")
    state = spark.createDataFrame([(0, [(-2.0, 0.5), (-1.0, 0.05)]), (1, [(0.0, 1.0)])], "uid long, cands array<struct<l:double,b:double>>")
    columns = ["uid", "i", "l", "b", "qf", "ff"]
    one, other = (
        sorted(map(tuple, sums(points, state).select(columns).collect()))
        for sums in (hyperbolic._candidate_sums, hyperbolic._exploded_sums))
    assert len(one) == 3
    for row, expected in zip(one, other):
        assert row == pytest.approx(expected, rel=1e-9)

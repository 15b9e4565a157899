"""Flag counts over a threshold grid: runs of three months are found across block borders."""

from __future__ import annotations

import random

from prodassure.operators.summary import threshold_flag_counts


def test_counts_do_not_depend_on_blocks(spark):
    rng = random.Random(8)
    rows = [(unit, t, rng.choice([-30.0, -12.0, 3.0, 18.0, 40.0, None]), rng.random() < 0.2)
            for unit, months in (("A", 60), ("B", 2), ("C", 7)) for t in range(months)]
    thresholds, expected = (5.0, 15.0, 25.0), {}
    for unit in "ABC":
        sizes = [abs(v or 0.0) for u, _, v, shut in rows if u == unit and not shut]
        for x in thresholds:
            over = [size > x for size in sizes]
            expected[unit, x] = (sum(over), sum(all(over[i - 2 : i + 1]) for i in range(2, len(over))))
    fiscal = spark.createDataFrame(rows, "unit_key string, t_month long, variance_pct double, is_shut_in boolean")
    for block_rows in (2, 5, 1000):
        found = threshold_flag_counts(fiscal, thresholds, block_rows).collect()
        got = {(r.unit_key, r.threshold_pct): (r.flag_count, r.high_count) for r in found}
        assert got == {k: v for k, v in expected.items() if k[0] in {u for u, _ in got}}
        assert "A" in {u for u, _ in got}

"""Per-key positions, running sums and run lengths agree with a plain Python scan.

Blocks are made tiny and one key holds most rows, so keys span many blocks
and many range partitions, as a hot unit would on a large input.
"""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prodassure.operators.sequences import breach_runs, positions_within, running_sums


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.6 else f"U{rnd.randint(0, 6)}"
        value = None if rnd.random() < 0.1 else rnd.choice([-2.0, -1.0, 0.0, 1.0, 2.5])
        flag = rnd.random() < 0.55
        rows.append((key, rnd.randint(0, 40), value, flag, i))
    return rows


SCHEMA = "k string, month int, v double, f boolean, id long"


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_positions_follow_the_order(spark, scratch, partitions):
    rows = _rows(7, 400)
    df = spark.createDataFrame(rows, SCHEMA)
    out = positions_within(
        df, "k", [F.col("month").asc(), F.col("id").asc()], out="pos",
        num_partitions=partitions, path=f"{scratch}/p{partitions}",
    ).collect()
    got = {(r.k, r.id): r.pos for r in out}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[4]))
        assert [got[(key, r[4])] for r in ordered] == list(range(len(ordered)))
    if partitions == 8:
        # The hot key holds most rows; the range partitioning spreads it over several tasks.
        written = spark.read.parquet(f"{scratch}/p{partitions}/rows")
        assert written.where(F.col("k") == "HOT").select("_part").distinct().count() >= 4


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), block=st.sampled_from([1, 2, 5, 64]))
def test_running_sums_and_runs_match_a_scan(spark, seed, block):
    rows = _rows(seed, 300)
    # Dense positions per key, as the time index gives.
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0], r[4])):
        by_key.setdefault(r[0], []).append(r)
    data = [(k, t, r[2], r[3]) for k, rs in by_key.items() for t, r in enumerate(rs)]
    df = spark.createDataFrame(data, "k string, t long, v double, f boolean")
    sums = running_sums(df, "k", "t", {"cum": F.col("v")}, block_rows=block)
    runs = breach_runs(df, "k", "t", F.col("f"), block_rows=block)
    got_sum = {(r.k, r.t): r.cum for r in sums.collect()}
    got_run = {(r.k, r.t): (r.run_length, r.breach_seq) for r in runs.collect()}
    for k, rs in by_key.items():
        total, run, seq = None, 0, 0
        for t, r in enumerate(rs):
            if r[2] is not None:
                total = r[2] if total is None else total + r[2]
            run = run + 1 if r[3] else 0
            seq += 1 if r[3] else 0
            assert got_sum[(k, t)] == pytest.approx(total) if total is not None else got_sum[(k, t)] is None
            assert got_run[(k, t)] == (run, seq)

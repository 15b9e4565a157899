"""Fitting units from Arrow batches that split a unit gives the same models as one frame."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from prodassure.operators.decline import _fit_sorted_partition, _fit_units


def _points(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    parts = []
    for u in range(6):
        n = int(rng.integers(1, 40))
        t = np.sort(rng.choice(np.arange(60), size=n, replace=False)).astype(float)
        q = 5000 * np.exp(-0.04 * t) * (1 + 0.2 * rng.standard_normal(n))
        parts.append(pd.DataFrame({"unit_key": f"U{u}", "t": t, "q": np.abs(q) + 1}))
    return pd.concat(parts, ignore_index=True)


@pytest.mark.parametrize("batch", [1, 3, 7, 1000])
def test_batches_split_units(batch):
    pdf = _points(batch)
    whole = _fit_units(pdf, 3).set_index("unit_key")
    pieces = [pdf.iloc[i:i + batch] for i in range(0, len(pdf), batch)]
    streamed = pd.concat(list(_fit_sorted_partition(iter(pieces), 3))).set_index("unit_key")
    assert sorted(streamed.index) == sorted(whole.index)
    pd.testing.assert_frame_equal(streamed.loc[whole.index], whole)


def test_sums_of_candidates_match_with_and_without_a_join(spark):
    from prodassure.operators.decline import _candidate_sums, _exploded_sums

    points = spark.range(3000).selectExpr("id % 2 as uid", "cast(id div 2 as double) as s", "exp(-0.001 * id) + id % 3 as q")
    state = spark.createDataFrame([(0, [0.1, 0.01, 0.0]), (1, [0.5])], "uid long, cands array<double>")
    columns = ["uid", "i", "d", "a", "b", "c", "dd", "bb", "cc"]
    one, other = (sorted(map(tuple, sums(points, state).select(columns).collect())) for sums in (_candidate_sums, _exploded_sums))
    assert len(one) == 4
    for row, expected in zip(one, other):
        assert row == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("batch", [1, 3, 7, 1000])
def test_tables_never_split_a_unit(batch):
    import pyarrow as pa

    from prodassure.operators.unit_batches import unit_starts, whole_unit_tables

    rows = pa.RecordBatch.from_pandas(_points(batch), preserve_index=False)
    tables = list(whole_unit_tables((rows.slice(i, batch) for i in range(0, rows.num_rows, batch)), rows=10))
    assert pa.concat_tables(tables).equals(pa.Table.from_batches([rows]))
    units = [table["unit_key"][int(at)].as_py() for table in tables for at in unit_starts(table["unit_key"])]
    assert units == [f"U{u}" for u in range(6)]

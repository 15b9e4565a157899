"""Regrouping Arrow batches so that each frame holds whole units.

Per-unit numerical work (a decline fit) runs over partitions whose rows are
hash-partitioned and sorted by unit. Arrow batches have a fixed row count, so
a unit can span several batches; these helpers hold a unit's pieces until the
next unit starts, keeping memory bounded by the largest unit plus one batch.
"""

from __future__ import annotations

import sys
from typing import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Used inside Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows handed on at once, about: enough that the work per array outweighs the calls.
TABLE_ROWS = 50_000


def unit_starts(keys: pa.ChunkedArray) -> np.ndarray:
    """Where each unit starts in a column of keys grouped by unit; no key becomes a Python string."""
    keys = keys.combine_chunks()
    changes = pc.not_equal(keys.slice(1), keys.slice(0, max(0, len(keys) - 1)))
    return np.flatnonzero(np.r_[len(keys) > 0, changes.to_numpy(zero_copy_only=False).astype(bool)])


def whole_unit_tables(
    batches: Iterator[pa.RecordBatch], key: str = "unit_key", rows: int = TABLE_ROWS
) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or one larger unit, from batches sorted by ``key``; no key is split across tables."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        # A unit that goes on through a whole batch can't end before it.
        if size < rows or (len(held) > 1 and batch[key][-1] == held[0][key][0]):
            continue
        table = pa.Table.from_batches(held)
        last = int(unit_starts(table[key])[-1])
        if last:
            yield table.slice(0, last)
            held = table.slice(last).to_batches()
            size = table.num_rows - last
    if held:
        yield pa.Table.from_batches(held)


def whole_unit_frames(batches: Iterator[pd.DataFrame], key: str = "unit_key") -> Iterator[pd.DataFrame]:
    """Frames of rows sorted by ``key`` in which no key is split across frames."""
    pending: list[pd.DataFrame] = []
    for pdf in batches:
        if pdf.empty:
            continue
        last = pdf[key].iloc[-1]
        tail = pdf[key].to_numpy() == last
        complete = pdf[~tail]
        if len(complete):
            if pending and pending[-1][key].iloc[-1] != complete[key].iloc[0]:
                yield pd.concat(pending)
                pending = []
            yield pd.concat(pending + [complete]) if pending else complete
            pending = []
        if pending and pending[-1][key].iloc[-1] != last:
            yield pd.concat(pending)
            pending = []
        pending.append(pdf[tail])
    if pending:
        yield pd.concat(pending)


def per_unit_rows(
    frames: Iterator[pd.DataFrame], fit: Callable[..., tuple], columns: list[str], key: str = "unit_key"
) -> Iterator[pd.DataFrame]:
    """Apply ``fit(key, t, q)`` to every unit of every frame; one output frame per input frame."""
    for pdf in frames:
        keys = pdf[key].to_numpy()
        t = pdf["t"].to_numpy(dtype=float)
        q = pdf["q"].to_numpy(dtype=float)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        rows = [fit(keys[i], t[i:j], q[i:j]) for i, j in zip(starts, ends)]
        yield pd.DataFrame.from_records(rows, columns=columns)

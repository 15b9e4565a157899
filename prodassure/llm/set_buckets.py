"""Buckets in which all similar sets meet, by prefix filtering.

Put the elements of two sets in one order, rarest first. If the sets share
enough elements, they already share one among the first few. How few depends
on both sizes, so sets meet by element and by the size of the smaller one.
Elements that a large group of near copies has in common come last and make
no bucket, unless two sets differ in nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.llm.bag_minhash import mixed

# Elements are counted in this many counters, whatever the input's size; a shared counter only changes the order.
COUNTERS = 1 << 18
# Sizes within this factor count as one.
SIZE_STEP = 1.05


def _counter(elements: np.ndarray) -> np.ndarray:
    return (mixed(elements.astype(np.uint64)) % np.uint64(COUNTERS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        total += np.bincount(_counter(batch.column(0).flatten().to_numpy()), minlength=COUNTERS)
    (seen,) = np.nonzero(total)
    yield pa.RecordBatch.from_pydict({"counter": seen, "n": total[seen]})


def frequencies(sets: DataFrame) -> np.ndarray:
    """How often the elements of each counter occur in ``sets`` (elements). The driver receives COUNTERS sums at most."""
    sums = sets.select("elements").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[sums["counter"].to_numpy(np.int64)] = sums["n"]
    return total


def _size_step(size: float) -> int:
    return floor(log(size) / log(SIZE_STEP))


def bucket_keys(elements: np.ndarray, total: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one set, and whether it counts as the smaller set there. An empty set has none.

    Two sets of Jaccard ``similarity`` or more share a bucket in which one of them is the smaller set.
    """
    size = len(elements)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    ordered = elements[np.lexsort((elements, total[_counter(elements)]))].astype(np.uint64)
    keys, own = [], _size_step(size)
    for step in range(_size_step(ceil(similarity * size - 1e-6)), own + 1):
        smaller = max(SIZE_STEP**step, similarity * size)
        shared = ceil(similarity / (1 + similarity) * (size + smaller) - 1e-6)
        keys.append(mixed(mixed(ordered[: size - shared + 1]) + np.uint64(step)))
    smaller = np.arange(sum(map(len, keys))) >= sum(map(len, keys[:-1]))
    found, first = np.unique(np.concatenate(keys)[::-1], return_index=True)
    return found.view(np.int64), smaller[::-1][first]


def similar_sets_meet(sets: DataFrame, similarity: float) -> DataFrame:
    """``sets`` (node, class, elements) as rows of bucket, node, class and ``smaller``; only pairs with a smaller set need comparing."""
    total = frequencies(sets)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, classes, lists = batch.columns
            for start in range(0, batch.num_rows, 500):
                part = lists.slice(start, 500)
                keys = [bucket_keys(own.values.to_numpy(), total, similarity) for own in part]
                if keys:
                    buckets, smaller = (np.concatenate(side) for side in zip(*keys))
                    node, its_class = (
                        np.repeat(ids.slice(start, 500).to_numpy(), [len(own) for own, _ in keys]) for ids in (nodes, classes))
                    yield pa.RecordBatch.from_pydict({"bucket": buckets, "node": node, "class": its_class, "smaller": smaller})

    return sets.select("node", "class", "elements").mapInArrow(deal, "bucket long, node long, class long, smaller boolean")

"""Buckets of similar sets, and near-duplicate classes of a large group, against all pairs."""

from __future__ import annotations

import random

import numpy as np

from prodassure.llm import near_duplicates
from prodassure.llm.set_buckets import COUNTERS, bucket_keys


def test_similar_sets_share_a_bucket_with_the_smaller_one():
    rng, total = np.random.default_rng(5), np.random.default_rng(6).integers(0, 50, COUNTERS)
    close = 0
    for size in [1, 2, 3, 4, 5, 9, 10, 25, 96, 400] * 20:
        one = np.arange(size) * 7 - 50
        other = np.concatenate([one[rng.random(size) > rng.random() * 0.2], 10_000 + np.arange(rng.integers(0, size // 8 + 1))])
        shared = len(np.intersect1d(one, other))
        if not len(other) or shared < 0.8 * (size + len(other) - shared):
            continue
        close += 1
        (a, a_smaller), (b, b_smaller) = (bucket_keys(x.astype(np.int32), total, 0.8) for x in (one, other))
        _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
        assert (a_smaller[in_a] | b_smaller[in_b]).any(), (one, other)
    assert close > 50
    assert not len(bucket_keys(np.zeros(0, np.int32), total, 0.8)[0])


def test_a_large_group_on_both_sides_of_the_threshold(spark):
    # Invented words; each copy changes none to five of them, so that some copies are linked only through others.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    texts = []
    for copy in range(150):
        words = list(base)
        for _ in range(copy % 6):
            words[rng.randrange(100)] = f"new{rng.randrange(40)}"
        texts.append(" ".join(words))
    rows = [(i, text) for i, text in enumerate(texts)]
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {row["doc_id"]: row["class_id"] for row in found.collect()}

    sets = [{tuple(text.split()[i : i + 5]) for i in range(96)} for text in texts]
    parent = list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    assert got == {i: top(i) for i in range(len(sets))}
    assert len(set(got.values())) > 5

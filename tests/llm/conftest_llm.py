"""Made-up texts for the tests of the training-data operators."""

from __future__ import annotations

import random


def prose(seed: int, n: int, words: str = "the river runs past old mills while farmers bring grain and wool to market") -> str:
    rng = random.Random(seed)
    vocabulary = words.split()
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "ed"]) for _ in range(n))


GERMAN = "der fluss fließt durch das alte dorf und die bauern bringen wolle nach norden über brücken"

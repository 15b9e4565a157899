"""BagMinHash signatures of word shingles, and the shingle sets that verify a match.

A text is a bag of five-word shingles, each weighted by how often it occurs.
Every shingle runs one Poisson process for each doubling range of weights it
reaches: (0, 1], (1, 2], (2, 4], ... A point carries a time, a register and a
weight level, and counts when the shingle's weight reaches that level. A
register keeps its earliest time, so two texts agree in a register with
exactly the probability of their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import xxhash

from prodassure.llm.texts import Rows, WordTable, text_blocks

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 8
REGISTERS = BANDS * BAND_ROWS

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _combined(columns: list[np.ndarray]) -> np.ndarray:
    """One hash of several hashes in order."""
    total = np.zeros_like(columns[0])
    for column in columns:
        total = (total + column) * _ODD
        total ^= total >> np.uint64(29)
    return total


class Shingler:
    """Turns texts into bags of shingle hashes, hashing each distinct word once."""

    def __init__(self):
        self._hashes = Rows((), np.uint64)
        self._words = WordTable(self._learn, self._hashes.clear)

    def _learn(self, words: list[str]) -> None:
        self._hashes.extend(np.array([xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words], np.uint64))

    def bags(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, shingle hash and weight of every distinct shingle, in order of text and hash.

        A text of one to four words is one shingle; a text without words has none.
        """
        split = [text.split() for text in texts]
        lengths = np.array([len(words) for words in split], np.int64)
        numbers = self._words.numbers([word for words in split for word in words])
        hashes = self._hashes.values[numbers]
        starts = np.cumsum(lengths) - lengths
        long = np.repeat(lengths >= SHINGLE_WORDS, lengths)
        owner = np.repeat(np.arange(len(texts)), lengths)
        at = np.arange(len(hashes))
        whole = at[long & (at + SHINGLE_WORDS <= (starts + lengths)[owner])]
        shingles = [_combined([hashes[whole + i] for i in range(SHINGLE_WORDS)])] if len(whole) else []
        owners = [owner[whole]]
        for size in range(1, SHINGLE_WORDS):
            (short,) = np.nonzero(lengths == size)
            if len(short):
                shingles.append(_combined([hashes[starts[short] + i] for i in range(size)]))
                owners.append(short)
        owner = np.concatenate(owners)
        hashes = np.concatenate([np.zeros(0, np.uint64), *shingles])
        order = np.argsort(hashes)
        order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 65536 else np.int64), kind="stable")]
        owner, hashes = owner[order], hashes[order]
        first = np.ones(len(owner), bool)
        first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        (begin,) = np.nonzero(first)
        return owner[begin], hashes[begin], np.diff(np.append(begin, len(owner)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """REGISTERS earliest times of each of ``n`` bags; infinite throughout for an empty bag."""
    times = np.full((n, REGISTERS), np.inf)
    flat = times.reshape(-1)
    # One process for each range (low, high] of weights that a shingle reaches into.
    parts, low, high = [], 0, 1
    reaches = np.arange(len(owner))
    while len(reaches):
        parts.append((reaches, np.full(len(reaches), low), np.full(len(reaches), high)))
        low, high = high, 2 * high
        reaches = reaches[weights[reaches] > low]
    if not parts or not len(owner):
        return times
    item, low, high = (np.concatenate(columns) for columns in zip(*parts))
    state = mixed(hashes[item] + high.astype(np.uint64) * _ODD)
    doc, weight, width = owner[item], weights[item], high - low
    rate = width * float(REGISTERS)
    clock, step = np.zeros(len(item)), 0
    while len(item):
        burst = int(np.clip(50_000 // len(item), 1, 64))
        number = np.arange(step + 1, step + burst + 1, dtype=np.uint64)
        draw = mixed(state[:, None] + number * _ODD)
        wait = -np.log(((draw >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32) / rate[:, None]
        wait[:, 0] += clock
        when = np.cumsum(wait, axis=1)
        register = (draw & np.uint64(REGISTERS - 1)).astype(np.int64)
        level = low[:, None] + 1 + ((draw >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.int64) % width[:, None]
        counts = level <= weight[:, None]
        np.minimum.at(flat, (doc[:, None] * REGISTERS + register)[counts], when[counts])
        clock, step = when[:, -1], step + burst
        going = clock < times.max(1)[doc]
        state, doc, weight, width, rate, low, clock = (
            x[going] for x in (state, doc, weight, width, rate, low, clock))
        item = item[going]
    return times


def band_keys(times: np.ndarray) -> np.ndarray:
    """One hash for each band of registers of each signature."""
    bits = times.view(np.uint64).reshape(len(times), BANDS, BAND_ROWS)
    number = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2])
    return mixed(_combined([number, *(bits[:, :, i] for i in range(BAND_ROWS))])).view(np.int64)


def start_banding():
    """Band keys of texts; none for a text without words."""
    shingler = Shingler()

    def bands(texts: list[str | None]) -> list[list]:
        texts, keys = [text or "" for text in texts], []
        for block in text_blocks(texts):
            n = block.stop - block.start
            owner, hashes, weights = shingler.bags(texts[block])
            times = signatures(owner, hashes, weights, n)
            keys += [own if full else [] for own, full in zip(band_keys(times), np.isfinite(times[:, 0]))]
        return [keys]

    return bands


def start_shingling():
    """Shingle sets of texts: a shingle's repeats are elements of their own, so set overlap is bag overlap."""
    shingler = Shingler()

    def elements(texts: list[str | None]) -> list[list]:
        texts, sets = [text or "" for text in texts], []
        for block in text_blocks(texts):
            owner, hashes, weights = shingler.bags(texts[block])
            repeat = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
            marked = mixed(np.repeat(hashes, weights) + repeat.astype(np.uint64) * _ODD)
            ends = np.cumsum(np.bincount(owner, weights, block.stop - block.start)).astype(np.int64)
            sets += np.split((marked >> np.uint64(32)).astype(np.uint32).view(np.int32), ends[:-1])
        return [sets]

    return elements

"""Stretches of words that repeat with a fixed period, found through Lyndon words.

Every maximal run has a root that is the longest Lyndon word from its start,
under the order of the words or under the reverse order. Grouping suffixes by
their longest Lyndon prefix, the first phase of Baier's suffix sorter, gives
those lengths for all positions directly. Each root is then extended to both
sides as far as the period holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from prodassure.llm.texts import WordTable, add_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A run counts from this many words and this many periods on.
MIN_WORDS = 6
MIN_PERIODS = 4
# Every window of this many words within such a run occurs at least twice in it.
WINDOW = 5

Run = tuple[int, int, int]  # start, length, period


def lyndon_lengths(symbols: Sequence[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position.

    Positions are grouped by the Lyndon word known to start there, at first
    their own symbol, and groups are taken from the highest down. All words
    above a group's own are complete by then, so its words end where the next
    remaining position begins. Each of its members is appended to the word
    of the nearest remaining position before it, which moves to a group
    just above its old one; more appended copies mean a higher group.
    """
    n = len(symbols)
    lengths = np.empty(n, np.int64)
    before, after = list(range(-1, n)), list(range(1, n + 2))
    members: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for i, symbol in enumerate(symbols):
        members[symbol].append(i)
    group = list(symbols)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    at = len(members) - 1
    while at >= 0:
        copies: dict[int, int] = {}
        for i in members[at]:
            if group[i] != at:
                continue
            left, right = before[i], after[i]
            lengths[i] = right - i
            before[right] = left
            if left >= 0:
                after[left] = right
                copies[left] = copies.get(left, 0) + 1
        members[at] = []
        made: dict[tuple[int, int], int] = {}
        for i, count in sorted(copies.items(), key=lambda item: -item[1]):
            old = group[i]
            new = made.get((old, count))
            if new is None:
                new = made[old, count] = len(members)
                members.append([])
                above = higher[old]
                lower.append(old)
                higher.append(above)
                higher[old] = lower[above] = new
            group[i] = new
            members[new].append(i)
        at = lower[at]
    return lengths


def common_length(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    n, done, step = min(len(one), len(other)), 0, 16
    while done < n:
        differs = one[done : min(done + step, n)] != other[done : min(done + step, n)]
        first = int(differs.argmax())
        if differs[first]:
            return done + first
        done, step = done + step, 4 * step
    return n


def runs_within(numbers: np.ndarray) -> set[Run]:
    """All maximal runs of at least MIN_WORDS words and MIN_PERIODS periods."""
    _, ranks = np.unique(numbers, return_inverse=True)
    found: set[Run] = set()
    for order in (ranks, ranks.max() - ranks):
        lengths = lyndon_lengths(order.tolist())
        # The root of a run occurs in it at least three times on end.
        place = np.arange(len(order))
        next_ = place + lengths
        ahead = np.minimum(next_ + lengths, len(order) - 1)
        roots = (next_ + lengths < len(order)) & (lengths[np.minimum(next_, len(order) - 1)] == lengths) & (lengths[ahead] == lengths)
        ends: dict[int, int] = {}
        for start, period in zip(place[roots].tolist(), lengths[roots].tolist()):
            if start + period <= ends.get(period, 0):
                continue
            end = start + period + common_length(order[start + period :], order[start:])
            begin = start - common_length(order[:start][::-1], order[: start + period][::-1])
            ends[period] = end
            if end - begin >= max(MIN_WORDS, MIN_PERIODS * period):
                found.add((begin, end - begin, period))
    return found


def repetitive_parts(numbers: np.ndarray, owner: np.ndarray) -> Iterator[slice]:
    """Stretches that can hold a run: all of their words lie in windows that the stretch repeats.

    ``owner`` numbers the texts, so that no stretch spans two of them. The
    search narrows the stretches until none changes, since a window may lose
    its other occurrence with the words around it.
    """
    rng = np.random.default_rng(0)
    factors = rng.integers(1, 2**63, WINDOW + 1, dtype=np.uint64) | np.uint64(1)
    where, part = np.arange(len(numbers)), owner
    while len(where) >= MIN_WORDS:
        # Equal windows have equal sums; chance collisions only keep more words than needed.
        sums = part[: len(part) - WINDOW + 1].astype(np.uint64) * factors[WINDOW]
        for k in range(WINDOW):
            mixed = (numbers[where].astype(np.uint64) + np.uint64(1)) * factors[k]
            sums += (mixed ^ (mixed >> np.uint64(29)))[k : len(where) - WINDOW + 1 + k]
        inside = np.flatnonzero(part[WINDOW - 1 :] == part[: len(part) - WINDOW + 1])
        order = inside[np.argsort(sums[inside], kind="stable")]
        same = sums[order[1:]] == sums[order[:-1]]
        twice = np.zeros(len(order), bool)
        twice[1:] |= same
        twice[:-1] |= same
        edges = np.zeros(len(where) + 1, np.int64)
        np.add.at(edges, order[twice], 1)
        np.add.at(edges, order[twice] + WINDOW, -1)
        kept = np.cumsum(edges[:-1]) > 0
        if kept.all():
            break
        where, part = where[kept], part[kept]
        if len(where):
            new = np.r_[True, (np.diff(where) > 1) | (np.diff(part) != 0)]
            part = np.cumsum(new)
    if len(where) >= MIN_WORDS:
        starts = np.flatnonzero(np.r_[True, np.diff(part) != 0])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(where)]):
            if end - start >= MIN_WORDS:
                yield slice(int(where[start]), int(where[end - 1]) + 1)


def text_runs(texts: Sequence[str], table: WordTable) -> tuple[list[list[Run]], list[str]]:
    """Each text's runs in order of start and period, and the text with all but the first period of each run dropped."""
    words = [WORD.findall(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    firsts = np.cumsum(sizes) - sizes
    numbers = table.numbers([word for some in words for word in some])
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[Run]] = [[] for _ in texts]
    for part in repetitive_parts(numbers, owner):
        text = int(owner[part.start])
        shift = part.start - int(firsts[text])
        runs[text] += [(start + shift, length, period) for start, length, period in runs_within(numbers[part])]
    for text, found in enumerate(runs):
        if found:
            found.sort(key=lambda run: (run[0], run[2]))
            kept = np.ones(len(words[text]), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            words[text] = [words[text][i] for i in np.flatnonzero(kept)]
    return runs, [" ".join(some) for some in words]


def _start() -> Callable[[list], list]:
    table = WordTable(lambda words: None, lambda: None)

    def find(texts: list[str | None]) -> list[list]:
        runs, collapsed = text_runs([text or "" for text in texts], table)
        return [[[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs], collapsed]

    return find


def find_runs(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Runs of every row's text, with the columns ``keep`` as ``add_columns`` carries them.

    Adds ``runs``, an array of start, length and period in words, and
    ``collapsed``, the text's words joined by single spaces without those that
    a run repeats after its first period. A null text counts as empty:
    no runs, and an empty collapsed text. Repeated rows give repeated results.
    """
    return add_columns(docs, keep, "runs array<struct<start: long, length: long, period: long>>, collapsed string", _start)

"""Helpers shared by the operators that work through whole texts in Arrow batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prodassure.sources.tables import read_table

# Characters of text handled at once by a task, which bounds its working arrays.
BLOCK_CHARS = 2_000_000
# Distinct words a task remembers before it starts its word table afresh.
WORDS_KEPT = 300_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def size_blocks(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Consecutive slices of items of about ``most`` in total size; a larger item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_blocks(texts: Sequence[str], max_chars: int = BLOCK_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``max_chars`` characters; a longer text stands alone."""
    return size_blocks([len(text) for text in texts], max_chars)


def carried(columns: Sequence[str]) -> list[Column]:
    """The columns that ``add_columns`` carried, under their own names again."""
    return [F.col(f"carried_{i}").alias(name) for i, name in enumerate(columns)]


def add_columns(
    docs: DataFrame, keep: Sequence[str], added: str, start_task: Callable[[], Callable[[list], list]]
) -> DataFrame:
    """Columns ``keep`` of every row, and the columns ``added`` (a DDL schema) computed from ``text``.

    ``start_task`` runs once in a task and returns a function from a list of
    texts (None where null) to one list of values per added column. It gets
    texts of about BLOCK_CHARS in all, so that old and new texts of a whole
    Arrow batch never stand side by side as Python strings. Kept
    columns pass through Arrow untouched, as carried_0, carried_1, ..., so
    that no name of the input can clash with an added one.
    """
    text_at = list(keep).index("text") if "text" in keep else len(keep)
    columns = [F.col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(keep)]
    rows = docs.select(*columns, *([F.col("text").alias("whole_text")] if text_at == len(keep) else []))
    new = StructType.fromDDL(added)
    schema = StructType([*rows.schema.fields[: len(keep)], *new.fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start_task()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_pylist()
            for block in size_blocks(sizes, BLOCK_CHARS):
                rows = batch.slice(block.start, block.stop - block.start)
                values = compute(rows.column(text_at).to_pylist())
                made = [pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(values, new.fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], *made], schema.names)

    return rows.mapInArrow(work, schema)


class WordTable:
    """Numbers distinct words and hands each new one to ``learn`` once.

    Texts repeat their words, so whatever is computed per word is computed for
    distinct words only. The table restarts when it holds ``limit`` words,
    which bounds its memory; ``restart`` then drops what ``learn`` stored.
    """

    def __init__(self, learn: Callable[[list[str]], None], restart: Callable[[], None], limit: int = WORDS_KEPT):
        self._learn, self._restart, self._limit = learn, restart, limit
        self._numbers: defaultdict[str, int] = defaultdict(count().__next__)

    def numbers(self, words: Sequence[str]) -> np.ndarray:
        if len(self._numbers) >= self._limit:
            self._numbers = defaultdict(count().__next__)
            self._restart()
        known = len(self._numbers)
        numbers = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if len(self._numbers) > known:
            self._learn(list(islice(self._numbers, known, None)))
        return numbers


class Rows:
    """An array that grows by appended rows, doubling its store as needed."""

    def __init__(self, width: tuple[int, ...], dtype):
        self._store, self.size = np.empty((1024, *width), dtype), 0

    def extend(self, rows: np.ndarray) -> None:
        need = self.size + len(rows)
        if need > len(self._store):
            store = np.empty((max(need, 2 * len(self._store)), *self._store.shape[1:]), self._store.dtype)
            store[: self.size] = self._store[: self.size]
            self._store = store
        self._store[self.size : need] = rows
        self.size = need

    def clear(self) -> None:
        self.size = 0

    @property
    def values(self) -> np.ndarray:
        return self._store[: self.size]


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The pieces ``which`` of ``flat`` one after another; piece i has ``lengths[i]`` items from ``starts[i]``."""
    sizes = lengths[which]
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts[which] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]

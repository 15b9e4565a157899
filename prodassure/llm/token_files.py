"""Token-id files compressed by a Re-Pair grammar, with random access.

Documents are written in ascending doc_id order as a table of blocks. Within
a block, frequent pairs of ids are replaced by new symbols again and again;
the block stores the rules, the expansion length of every rule and the
remaining symbols, so any range of ids can be read without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.llm.texts import Rows, WordTable, gathered, read_documents, text_blocks
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.workspace import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Ids of a block, about: a block ends with the document that reaches it.
BLOCK_IDS = 1 << 20
# Symbols are stored in two bytes: token ids, then rules.
SYMBOLS = 1 << 16
# A pair is replaced while it occurs this often in a block, and rounds end once they save little.
MIN_USES = 24
MIN_SAVING = 0.03
_COUNTERS = 1 << 18
_BLOCK = (
    "shard int, ids_before long, n_ids long, doc_ids array<long>, doc_ends array<long>, "
    "first_rule int, rules binary, rule_lengths binary, symbols binary"
)
# Characters that Python splits at but the tokenizer keeps.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


@dataclass(frozen=True)
class Grammar:
    """``symbols`` from ``first_rule`` on stand for the pairs in ``rules``; ``lengths`` has each rule's expanded size."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, n_tokens: int, min_uses: int = MIN_USES) -> Grammar:
    """Re-Pair in rounds: each counts all adjacent pairs and replaces every frequent one.

    Where chosen pairs overlap, the leftmost is replaced and its neighbour waits for a later round.
    """
    symbols, rules = ids.astype(np.int64), []
    first = n_tokens
    while len(symbols) > 1 and first + len(rules) < SYMBOLS:
        pairs = symbols[:-1] * SYMBOLS + symbols[1:]
        slots = (pairs * 0x9E3779B1 >> 15) & (_COUNTERS - 1)
        (maybe,) = np.nonzero((np.bincount(slots, minlength=_COUNTERS) >= min_uses)[slots])
        kinds, kind, uses = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
        room = SYMBOLS - first - len(rules)
        chosen = np.argsort(-uses, kind="stable")[: min(room, int((uses >= min_uses).sum()))]
        if not len(chosen):
            break
        rule = np.full(len(kinds), -1)
        rule[chosen] = first + len(rules) + np.arange(len(chosen))
        picked = rule[kind] >= 0
        at, new = maybe[picked], rule[kind][picked]
        # Of pairs that follow each other directly, every second one is replaced.
        opens = np.ones(len(at), bool)
        opens[1:] = at[1:] != at[:-1] + 1
        run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run) % 2 == 0
        at, new = at[free], new[free]
        before = len(symbols)
        symbols[at] = new
        symbols = np.delete(symbols, at + 1)
        rules += np.stack([kinds[chosen] // SYMBOLS, kinds[chosen] % SYMBOLS], 1).tolist()
        if before - len(symbols) < MIN_SAVING * before:
            break
    pairs = np.array(rules, np.uint16).reshape(-1, 2)
    lengths = np.ones(first + len(pairs), np.int64)
    for i, (left, right) in enumerate(rules):
        lengths[first + i] = lengths[left] + lengths[right]
    return Grammar(first, pairs, lengths[first:].astype(np.uint32), symbols.astype(np.uint16))


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block, expanding only the symbols that cover them."""
    first = grammar.first_rule
    lengths = np.append(np.ones(first, np.int64), grammar.lengths)
    ends = np.cumsum(lengths[grammar.symbols])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    if start >= stop:
        return np.zeros(0, np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    used = grammar.symbols[low:high].astype(np.int64)
    # Rules are expanded in place of their symbols, level by level, each rule once.
    flat = np.arange(first + len(grammar.rules))
    while (flat >= first).any():
        deep = flat >= first
        wide = np.ones(len(flat), np.int64) + deep
        at = np.cumsum(wide) - wide
        grown = np.empty(wide.sum(), np.int64)
        grown[at] = flat
        grown[at[deep]], grown[at[deep] + 1] = grammar.rules[flat[deep] - first].T
        flat = grown
    ids = gathered(flat, np.cumsum(lengths) - lengths, lengths, used)
    offset = int(ends[low] - lengths[used[0]])
    return ids[start - offset : stop - offset].astype(np.uint32)


class WordTokens:
    """Ids of texts from a tokenizer that never joins across white space, asked once for each distinct word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self.size = self._tokenizer.get_vocab_size()
        self._ids, self._starts, self._lengths = Rows((), np.uint16), Rows((), np.int64), Rows((), np.int64)
        self._words = WordTable(self._learn, self._restart)

    def _restart(self) -> None:
        for rows in (self._ids, self._starts, self._lengths):
            rows.clear()

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), 20_000):
            ids = [found.ids for found in self._tokenizer.encode_batch_fast(words[start : start + 20_000], add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self._starts.extend(self._ids.size + np.cumsum(lengths) - lengths)
            self._lengths.extend(lengths)
            self._ids.extend(np.array([i for own in ids for i in own], np.uint16))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, each text followed by the end id, and where each text ends."""
        words = [_SPACE.split(text) if _NOT_SPACE.search(text) else text.split() for text in texts]
        numbers = self._words.numbers([word for own in words for word in own if word])
        lengths = self._lengths.values[numbers]
        ids = gathered(self._ids.values, self._starts.values, self._lengths.values, numbers)
        counts = np.array([sum(map(bool, own)) for own in words])
        sizes = np.append(0, np.cumsum(lengths))[np.cumsum(counts)]
        return np.insert(ids, sizes, END_ID), sizes + np.arange(1, len(texts) + 1)


def _write_blocks(definition: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, shard, before = WordTokens(definition), TaskContext.get().partitionId(), 0
        held_ids, held_ends, held, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            made = compress(ids, tokens.size)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([held_ids], pa.list_(pa.int64())), pa.array([held_ends], pa.list_(pa.int64())),
                pa.array([made.first_rule], pa.int32()), *(
                    pa.array([x.astype(x.dtype.newbyteorder("<")).tobytes()], pa.binary())
                    for x in (made.rules, made.lengths, made.symbols)),
            ], ["shard", "ids_before", "n_ids", "doc_ids", "doc_ends", "first_rule", "rules", "rule_lengths", "symbols"])

        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for part in text_blocks(texts):
                ids, ends = tokens.encode(texts[part])
                held_ids += doc_ids[part]
                held_ends += (ends + size).tolist()
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    before, held_ids, held_ends, held, size = before + size, [], [], [], 0
        if held:
            yield block()

    return work


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to a new table at ``path``, in ascending doc_id order.

    Null ids come first, and equal ids are ordered by a hash of their text; a
    null text counts as empty. Every document ends with END_ID. Shards follow
    each other by number and a shard's blocks by ``ids_before``.
    ``tokenizer_path`` defaults to the word tokenizer in the folder
    TOKENIZER_DIR; tasks receive its content.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    dealt.mapInArrow(_write_blocks(definition), _BLOCK).write.mode("errorifexists").parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            start, doc_ids, ends, first, rules, lengths, symbols = (column[i].as_py() for column in batch.columns)
            ids = expand(Grammar(first, np.frombuffer(rules, "<u2").reshape(-1, 2), np.frombuffer(lengths, "<u4"),
                                 np.frombuffer(symbols, "<u2"))).astype("<u4")
            bounds = [0, *ends]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([start + s for s in bounds[:-1]], pa.int64()),
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([zlib.crc32(ids[s:e]) for s, e in zip(bounds, ends)], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: start among all ids, number of ids, and their checksum."""
    blocks = spark.read.parquet(path)
    # One row for each shard, which is one for each task that wrote.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()
    starts = np.cumsum([0, *(row["n"] for row in sizes)]).tolist()
    shards = spark.createDataFrame([(row["shard"], start) for row, start in zip(sizes, starts)], "shard int, shard_start long")
    placed = blocks.join(broadcast_if_small(shards), "shard").select(
        (F.col("shard_start") + F.col("ids_before")).alias("start"), "doc_ids", "doc_ends", "first_rule", "rules",
        "rule_lengths", "symbols")
    return placed.mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, size and checksum of every document's ids, read back from the files written for them."""
    path = new_run_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path)
    return read_token_files(spark, path)

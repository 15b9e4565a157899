"""Exact nearest neighbours by inner product: tiled matrix products and merged top lists.

Vectors are packed into blocks of rows. Every block of queries meets every
shard of candidates in one tile, whose matrix product keeps only the best few
candidates of each query; a query's lists are then merged as a tree, first
within each task and then by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.sources.tables import read_table

K = 5
# Rows of a packed query block and of a candidate shard: a tile is one product of the two.
QUERY_ROWS = 1024
SHARD_ROWS = 8192
# Candidate shards that share one copy of the queries, which bounds what a join holds for a key.
SHARDS_PER_GROUP = 4
# Whole numbers that a double holds exactly; products beyond it use integer arithmetic.
EXACT = 2.0**53
# Marks a query's own row, which is no candidate; every real score is larger.
_OWN = np.iinfo(np.int64).min


def scaled(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, x as double; null unless all components are finite."""
    wide = vector.cast("array<double>")
    unusable = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def _pack(rows_per_block: int):
    """One row per block of vectors: their ids, and their components as one matrix of doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                part = batch.slice(start, rows_per_block)
                vectors = part.column(1)
                lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((part.num_rows, lengths.max()))
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
                ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pydict(
                    {"ids": [ids.tobytes()], "matrix": [matrix.astype("<f8").tobytes()]})

    return pack


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Whole-number inner products; components missing from the shorter side count as 0."""
    width = min(queries.shape[1], shard.shape[1])
    queries, shard = queries[:, :width], shard[:, :width]
    if np.abs(queries).max(initial=0) * np.abs(shard).max(initial=0) * width < EXACT:
        return (queries @ shard.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (queries, shard)]
    return np.clip(whole[0] @ whole[1].T, _OWN + 1, -(_OWN + 1)).astype(np.int64)


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of every row; among equal scores the first columns win."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        above, equal = scores > least, scores == least
        room = k - above.sum(1, keepdims=True)
        if (equal.sum(1, keepdims=True) > room).any():
            equal &= np.cumsum(equal, axis=1, dtype=np.int32) <= room
        return np.nonzero(above | equal)
    return np.nonzero(np.ones_like(scores, bool))


def _search(k: int):
    """Best candidates of each query over its tiles; tiles of one query block that follow each other are merged."""

    def lists(ids: np.ndarray, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        row, vec, score = (np.concatenate(part) for part in zip(*held))
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.RecordBatch.from_pydict({"query_id": ids[row[top]], "vec_id": vec[top], "score": score[top]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, held = b"", np.zeros(0, np.int64), []
        for batch in batches:
            for tile in range(batch.num_rows):
                query_ids, query_matrix, vec_ids, shard = (batch.column(c)[tile].as_py() for c in range(4))
                if query_ids != current:
                    if held:
                        yield lists(ids, held)
                    current, ids, held = query_ids, np.frombuffer(query_ids, "<i8"), []
                candidates = np.frombuffer(vec_ids, "<i8")
                scores = _products(np.frombuffer(query_matrix, "<f8").reshape(len(ids), -1),
                                   np.frombuffer(shard, "<f8").reshape(len(candidates), -1))
                scores[ids[:, None] == candidates] = _OWN
                row, column = best(scores, k)
                found = scores[row, column]
                real = found > _OWN
                held.append((row[real], candidates[column[real]], found[real]))
        if held:
            yield lists(ids, held)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query, out of all of ``vectors``.

    Both tables have vec_id and v, an array of whole numbers held as doubles.
    Rows with a null id or vector take no part, and a query is never its own
    candidate. Of queries with one id the smallest vector counts; a repeated
    candidate row counts as often as it is there. Ties go to the smaller id.
    Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull()
    vectors = vectors.where(usable).select("vec_id", "v")
    queries = queries.where(usable).groupBy("vec_id").agg(F.min("v").alias("v"))
    groups = max(spark.sparkContext.defaultParallelism, vectors.count() // (SHARDS_PER_GROUP * SHARD_ROWS))
    packed = "ids binary, matrix binary"
    shards = vectors.sortWithinPartitions("vec_id").mapInArrow(_pack(SHARD_ROWS), packed).select(
        F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("part"), F.col("ids").alias("vec_ids"), F.col("matrix").alias("shard"))
    blocks = queries.coalesce(max(1, queries.count() // QUERY_ROWS)).mapInArrow(_pack(QUERY_ROWS), packed).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"), "ids", "matrix")
    tiles = blocks.join(shards.hint("merge"), "part").select("ids", "matrix", "vec_ids", "shard")
    lists = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = K, query_every: int = 50) -> DataFrame:
    """The ``k`` nearest embeddings of every ``query_every``-th vector id, components scaled to whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("v"))
    return nearest(vectors, vectors.where(F.col("vec_id") % query_every == 0), k)

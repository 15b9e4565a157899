"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.sources.workspace import write_and_read


def _least(links: DataFrame, path: str) -> DataFrame:
    """Smallest neighbour of every node ``a``, or the node itself."""
    return write_and_read(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), path)


def components(links: DataFrame, folder: str) -> DataFrame:
    """The component (its smallest node) of every linked node, as columns node, component.

    ``links`` has two columns of numbers. Alternates two steps until nothing
    changes: nodes hang their larger neighbours, then their smaller ones,
    under the smallest neighbour. Tables of each step go to new folders below
    ``folder``, so that a lost executor costs one step; no step gathers a
    node's neighbours.
    """
    a, b = links.columns
    forest = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    forest, before, step = write_and_read(forest, f"{folder}/links"), None, 0
    while True:
        both = forest.union(forest.select("b", "a"))
        least = _least(both, f"{folder}/large-least-{step}")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        kept = larger.where("a != b").distinct()
        large = write_and_read(kept, f"{folder}/large-{step}")
        least = _least(large, f"{folder}/small-least-{step}")
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = smaller.union(least.select("a", "least")).where("a != b").distinct()
        forest = write_and_read(hung, f"{folder}/small-{step}")
        now = tuple(forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return forest.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = now, step + 1

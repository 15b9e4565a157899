"""The conversation prefix trie against brute force; all chat turns are made up for the tests."""

from __future__ import annotations

import random

from conftest_trie import plain_nodes
from pyspark.sql import functions as F

from prodassure.llm.prefix_trie import conversation_trie, numbered_turns, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def nodes(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=lambda row: row[:2])


def test_nodes_match_brute_force(spark):
    rng = random.Random(3)
    conversations = {i: tuple((rng.choice(("user", "assistant")), rng.choice(("hi", "né", ""))) for _ in range(rng.randint(1, 4))) for i in range(0, 9000, 60)}
    conversations |= {i: (("user", "again"), ("assistant", "ok")) for i in range(1, 9000, 40)}
    rows = [(i, turn, role, text, "own column") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    assert nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == plain_nodes(conversations)


def test_nulls_repeated_turns_and_empty_tables(spark, scratch):
    rows = [(1, 0, "user", None, ""), (1, None, None, "first", ""), (2, 7, "", "first", ""), (2, 9, "user", "", ""), (None, 0, "user", "lost", ""),
            (3, 0, "user", "twice", ""), (3, 0, "user", "twice", "")]
    conversations = {1: (("", "first"), ("user", "")), 2: (("", "first"), ("user", "")), 3: (("user", "twice"),) * 2}
    assert nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == plain_nodes(conversations)
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA), f"{scratch}/a")
    silent = spark.range(4, 6).select(F.col("id"), *[F.lit(None).cast("long") for _ in range(4)])
    assert nodes(prefix_nodes(turns.union(silent), f"{scratch}/b")) == plain_nodes(conversations | {4: (), 5: ()})

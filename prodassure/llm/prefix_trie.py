"""The prefix trie of conversations: what they share from their first turn on.

Identical conversations collapse first into one weighted sequence with the list
of those that end there. Only one conversation of each sequence is then
followed turn by turn. A node is known by its depth and two sums of hashes
over its turns and their places, so that prefixes of any length take no
more than a running sum, and no conversation is gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodassure.operators.sequences import positions_within, running_sums
from prodassure.sources.workspace import new_run_folder, write_and_read

NODE = ["depth", "node_a", "node_b"]
# Conversation ids that are joined into one piece of an end list lie in a span of 2**SPAN_BITS.
SPAN_BITS = 12
# A node above more than this part of all branches is broadcast to them; there are fewer than its inverse.
HOT_PART = 1e-4


def numbered_turns(conversations: DataFrame, folder: str) -> DataFrame:
    """Turns with their place: conv_id, position (from 0), key_a, key_b and n_bytes.

    ``conversations`` has conv_id, turn, role and text. Turns are ordered by
    ``turn``, null first, and equal ones by their content's hash. The keys are
    two hashes of role and text, n_bytes is the text's length in UTF-8. A
    null role or text counts as empty, and rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("key_a"), F.xxhash64(text, F.lit(1), role).alias("key_b"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    order = [F.asc_nulls_first("turn"), F.asc("key_a"), F.asc("key_b")]
    return positions_within(turns, "conv_id", order, out="position", path=f"{folder}/turns", keep=["key_a", "key_b", "n_bytes"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence from the sorted pieces of its end list."""
    def rows(done: list) -> pa.RecordBatch:
        columns = zip(*[(first, n, digest.hexdigest()) for first, n, digest in done])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n_ends", "ends_sha256"])

    last, first, total, digest = None, None, 0, None
    for batch in batches:
        done = []
        for sequence, smallest, n, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if sequence != last:
                if last is not None:
                    done.append((first, total, digest))
                last, first, total, digest = sequence, smallest, 0, hashlib.sha256()
            else:
                digest.update(b",")
            total += n
            digest.update(ids.encode())
        if done:
            yield rows(done)
    if last is not None:
        yield rows([(first, total, digest)])


def sequences(turns: DataFrame) -> DataFrame:
    """Distinct whole conversations: conv_id (the smallest), n_ends and ends_sha256 (of all their ids, comma-joined).

    The ids of one sequence are joined in pieces of bounded size; only these
    meet in one task, which reads them one after another.
    """
    whole = turns.groupBy("conv_id").agg(F.count("place_a").alias("depth"), F.sum("place_a").alias("a"), F.sum("place_b").alias("b"))
    name = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(0)).cast("string") for c in ("depth", "a", "b")])
    pieces = whole.groupBy(name.alias("sequence"), F.shiftright("conv_id", SPAN_BITS).alias("span")).agg(
        F.min("conv_id").alias("smallest"), F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "span").select(
        "sequence", "smallest", "n", "ids").mapInArrow(_digests, "conv_id long, n_ends long, ends_sha256 string")


def _parents(branches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns conv_id, parent: the smallest conversation of the node that each branch leaves.

    Nodes with very many branches are few and are broadcast, so that no task joins all branches of one.
    """
    at_node = branches.groupBy(*NODE).agg(F.count("*").alias("n"))
    hot = at_node.where(F.col("n") > HOT_PART * branches.count()).select(*NODE)
    found = nodes.select(*NODE, F.col("conv_id").alias("parent"))
    first = branches.join(F.broadcast(found.join(F.broadcast(hot), NODE)), NODE, "left")
    rest = first.where("parent is null").drop("parent").join(found, NODE)
    return first.where("parent is not null").select("conv_id", "parent").union(rest.select("conv_id", "parent"))


def prefix_nodes(turns: DataFrame, folder: str) -> DataFrame:
    """All nodes of the trie of ``turns``, which has the columns of ``numbered_turns``.

    Positions count from 0 without gaps; a conversation without turns is one
    row with a null position. One row for each distinct prefix, the empty one
    included: conv_id (its smallest conversation), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (over its subtree, bytes of the last text for every
    conversation but one) and ends_sha256 (of the ids that end there). Without
    conversations there are no nodes.
    """
    place = lambda salt: F.when(F.col("position").isNotNull(), F.xxhash64(F.lit(salt), "position", "key_a", "key_b").cast("decimal(20,0)"))
    placed = write_and_read(turns.select(
        "conv_id", "position", "n_bytes", place(1).alias("place_a"), place(2).alias("place_b")), f"{folder}/placed")
    ends = write_and_read(sequences(placed), f"{folder}/sequences")

    # One conversation of each sequence, as one row for each of its prefixes from the empty one on.
    followed = placed.where("position is not null").join(ends.select("conv_id"), "conv_id")
    summed = running_sums(followed, "conv_id", "position", {"node_a": F.col("place_a"), "node_b": F.col("place_b")})
    wide = "decimal(38,0)"
    steps = summed.select(
        "conv_id", (F.col("position") + 1).alias("depth"), F.col("node_a").cast(wide), F.col("node_b").cast(wide), "n_bytes")
    none = F.lit(0)
    starts = ends.select("conv_id", none.cast("long"), none.cast(wide), none.cast(wide), none.cast("long"))
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("length"))
    weighted = ends.join(lengths, "conv_id", "left").fillna(0, ["length"])
    paths = write_and_read(steps.union(starts).join(weighted, "conv_id"), f"{folder}/paths")

    nodes = write_and_read(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_convs")), f"{folder}/nodes")
    # A sequence that is a proper prefix of another one is no leaf.
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = paths.where("depth = length").join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # Each node counts once, on the path of its smallest conversation; that path owns all nodes below it too.
    owned = nodes.select("conv_id", "depth", "n_convs", F.lit(1).alias("own"))
    values = paths.join(owned, ["conv_id", "depth"], "left").join(leaves, "conv_id", "left").withColumn(
        "up", F.col("length") - F.col("depth"))
    below = write_and_read(running_sums(values, "conv_id", "up", {
        "saved": F.coalesce((F.col("n_convs") - 1) * F.col("n_bytes"), F.lit(0)), "owned": F.coalesce("own", F.lit(0))}), f"{folder}/below")
    opens = (F.col("up") > 0) & (F.col("owned") - F.coalesce("own", F.lit(0)) == F.col("up"))
    totals = below.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_ends").alias("n_convs"), F.count(F.when(opens, 1)).alias("n_children"),
        F.count("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.max(F.when(F.col("up") == 0, F.col("ends_sha256"))).alias("ends"))

    branches = below.where(opens & F.col("own").isNull()).select(*NODE, "conv_id")
    parents = _parents(branches, nodes).join(branches.select("conv_id", (F.col("depth") + 1).alias("depth")), "conv_id")
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id"))
    return totals.join(parents, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of ``conversations`` (conv_id, turn, role, text); see ``numbered_turns`` and ``prefix_nodes``."""
    folder = new_run_folder(conversations.sparkSession, "prefix-trie")
    return prefix_nodes(numbered_turns(conversations, folder), folder)

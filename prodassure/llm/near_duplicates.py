"""Near-duplicate documents: BagMinHash signatures, banding and exact verification.

Texts that share a band of their signatures meet in a bucket. First, the text
of a bucket that meets most others is compared with every member. Texts that
may have further links then meet again by their rarest shingles. There a few
pivots are compared with members of other classes, never all members with each
other. Each pivot leaves its bucket once compared, and rounds go on until every
bucket holds a single class, so no link between two of its texts is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.llm.bag_minhash import start_banding, start_shingling
from prodassure.llm.components import components
from prodassure.llm.set_buckets import similar_sets_meet
from prodassure.llm.texts import add_columns, carried, read_documents
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.workspace import new_run_folder, write_and_read

SIMILARITY = 0.8
# Pivots of a bucket in the second round, and four times as many in each later one.
LATER_PIVOTS = 64


def text_id() -> Column:
    """A 64-bit hash standing for a text; exact copies share it. A null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


class _Verifier:
    """Exact bag similarity of pairs of texts, from the shingle sets of the texts in any bucket."""

    def __init__(self, docs: DataFrame, needed: DataFrame, folder: str):
        # One row stands for all exact copies of a text.
        wanted = broadcast_if_small(needed.select("node", F.col("row_key").alias("wanted_key")))
        rows = docs.select(text_id().alias("node"), _row_key().alias("row_key"), "text").join(wanted, "node").where(
            "row_key = wanted_key")
        sets = add_columns(rows, ["node"], "elements array<int>", start_shingling)
        self.sets = write_and_read(sets.select(*carried(["node"]), "elements").dropDuplicates(["node"]), f"{folder}/sets")

    def links(self, pairs: DataFrame, similarity: float) -> DataFrame:
        one = self.sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
        other = self.sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
        shared, both = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
        fits = F.least(F.size("of_a"), F.size("of_b")) >= similarity * F.greatest(F.size("of_a"), F.size("of_b"))
        return pairs.join(one, "a").join(other, "b").where(fits).where(
            shared >= similarity * (both - shared)).select("a", "b")


def _row_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), text_id())


def _pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Every member of another class beside each pivot of its bucket, each pair once."""
    beside = members.join(pivots, "bucket").where("class != pivot_class")
    return beside.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _classed(members: DataFrame, merged: DataFrame) -> DataFrame:
    """Members (bucket, node, smaller) with the class that their links have given them so far."""
    return members.select("bucket", "node", "smaller").join(broadcast_if_small(merged), "node", "left").select(
        "bucket", "node", "smaller", F.coalesce("component", "node").alias("class"))


def _mixed(classed: DataFrame, path: str) -> DataFrame:
    """Members of the buckets where texts of two classes are still to be compared."""
    classed = write_and_read(classed, path)
    mixed = classed.groupBy("bucket").agg(
        F.min("class").alias("least"), F.max("class").alias("most"), F.max("smaller").alias("open")).where("open and least != most")
    return classed.join(mixed.select("bucket"), "bucket")


def similar_texts(docs: DataFrame, signed: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame:
    """Links between different texts, enough to connect all texts joined by chains of similar ones.

    ``signed`` has a row for each document: row_key, node (its text's id) and
    the band keys of its text. Returns node, component for every linked text.
    """
    texts = signed.groupBy("node").agg(F.min("row_key").alias("row_key"), F.any_value("bands").alias("bands"))
    texts = write_and_read(texts, f"{folder}/texts")
    spread = texts.select("node", "row_key", F.explode("bands").alias("bucket"))
    shared = write_and_read(spread.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/buckets")
    members = write_and_read(spread.join(shared, "bucket"), f"{folder}/members-0")
    central = members.groupBy("node").agg(F.sum("n").alias("met"))
    pivots = write_and_read(
        members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("pivot"))
        .withColumn("pivot_class", F.col("pivot")), f"{folder}/pivots-0")
    verifier = _Verifier(docs, members.select("node", "row_key").distinct(), folder)
    members, links, merged, turn = members.select("bucket", "node", F.lit(True).alias("smaller"), F.col("node").alias("class")), None, None, 0
    while True:
        found = write_and_read(verifier.links(_pairs(members, pivots), similarity), f"{folder}/links-{turn}")
        if merged is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            merged = components(links, f"{folder}/components-{turn}")
        turn += 1
        compared = pivots.select("bucket", F.col("pivot").alias("node"))
        left = _mixed(_classed(members.join(compared, ["bucket", "node"], "left_anti"), merged), f"{folder}/left-{turn}")
        if turn == 1:
            # Few texts are left. They meet anew by their rarest shingles, which near copies of one text don't share.
            sets = verifier.sets.join(broadcast_if_small(left.select("node", "class").distinct()), "node")
            sets = write_and_read(sets, f"{folder}/sets-left")
            left = _mixed(similar_sets_meet(sets, similarity), f"{folder}/met")
        members = write_and_read(left, f"{folder}/members-{turn}")
        if members.isEmpty():
            return merged
        # One member speaks for each class, then 4, 16, ...; the smallest classes come first.
        speakers = 4 ** (turn - 1)
        by_size = Window.partitionBy("bucket").orderBy("n", "pivot")
        pivots = write_and_read(
            members.groupBy("bucket", "class", F.pmod(F.xxhash64("node"), F.lit(speakers)))
            .agg(F.min(F.when(F.col("smaller"), F.col("node"))).alias("pivot"), F.count("*").alias("n"))
            .where("pivot is not null").withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= LATER_PIVOTS * speakers)
            .select("bucket", "pivot", F.col("class").alias("pivot_class")), f"{folder}/pivots-{turn}")


def classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text): row_key, node, class_id and ``kept``.

    Two documents share a class when a chain of texts joins them in which
    each two neighbours have a bag similarity of ``similarity`` or more over
    five-word shingles. class_id is the smallest doc_id of the class (a text
    hash where the id is null). Exact copies always share a class; a null
    text counts as empty. Texts without words resemble only their copies.
    ``kept`` marks the row that represents its class, and exact repeats of it.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(_row_key().alias("row_key"), text_id().alias("node"), "doc_id", "text")
    signed = add_columns(rows, ["row_key", "node", "doc_id"], "bands array<long>", start_banding)
    signed = write_and_read(signed.select(*carried(["row_key", "node", "doc_id"]), "bands"), f"{folder}/signed")
    merged = similar_texts(docs, signed, folder, similarity)
    texts = docs.sparkSession.read.parquet(f"{folder}/texts").select("node", "row_key").join(merged, "node", "left").select(
        "node", "row_key", F.coalesce("component", "node").alias("component"))
    least = write_and_read(texts.groupBy("component").agg(F.min(F.struct("row_key", "node")).alias("first")), f"{folder}/least")
    named = texts.join(least, "component").select(
        "node", F.col("first.row_key").alias("class_id"), (F.col("node") == F.col("first.node")).alias("speaks"))
    named = write_and_read(named, f"{folder}/classes")
    return signed.select("doc_id", "row_key", "node").join(named, "node").select(
        "doc_id", "row_key", "node", "class_id", (F.col("speaks") & (F.col("row_key") == F.col("class_id"))).alias("kept"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether the document represents it."""
    found = classes(read_documents(spark, data_dir))
    return found.select("doc_id", "class_id", F.col("kept").alias("representative"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest doc_id.

    Where that row is repeated, with the same doc_id (or none) and text, one of the repeats stays.
    """
    key = ["near_duplicate_key", "near_duplicate_node"]
    found = classes(docs).groupBy(F.col("row_key").alias(key[0]), F.col("node").alias(key[1])).agg(
        F.first("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1")
    found = write_and_read(found, f"{new_run_folder(docs.sparkSession, 'near-duplicates')}/repeated")
    at = docs.withColumns({key[0]: _row_key(), key[1]: text_id()})
    once = at.join(broadcast_if_small(found.select(*key)), key, "left_anti")
    repeated = found.where("kept").select(*key)
    if not repeated.isEmpty():
        once = once.unionByName(at.join(broadcast_if_small(repeated), key, "left_semi").dropDuplicates(key))
    return once.select(*[F.col(f"`{c}`") for c in docs.columns])

"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of GRAM characters has a rolling hash; of every WINDOW consecutive
hashes the smallest is kept with its position, the rightmost one among equals.
Two texts that share GRAM + WINDOW - 1 characters in a row therefore share a
fingerprint entry, whatever language or spacing they are written in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.llm.texts import read_documents

GRAM = 16
WINDOW = 32
# Low bits of an entry: its position counted down, so that the smaller entry is the one further right.
PLACES = 2**31
# Windows of a text worked on at once, which bounds the memory of very long texts.
SEGMENT = 2**16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _grams(text: Column, start: Column) -> Column:
    """One entry for each gram of a text whose first character has position ``start``.

    The hash rolls: four characters are hashed at every position, and a gram
    of 16 is put together from its four quarters, which it shares with the
    grams around it.
    """
    later = lambda all_, i, step: [F.get(all_, i + step * n) for n in (1, 2, 3)]
    quarters = _let(F.split(text, ""), lambda all_: F.transform(all_, lambda x, i: F.xxhash64(x, *later(all_, i, 1))))

    def entry(x: Column, i: Column, rest: list[Column]) -> Column:
        for one in rest:
            x = F.shiftleft(x, 7).bitwiseXOR(one)
        return F.shiftleft(F.shiftrightunsigned(x, 32), 31).bitwiseOR((F.lit(PLACES - 1) - start - i).cast("bigint"))

    every = _let(quarters, lambda all_: F.transform(all_, lambda x, i: entry(x, i, later(all_, i, GRAM // 4))))
    return F.slice(every, F.lit(1), F.length(text) - (GRAM - 1))


def _least(grams: Column) -> Column:
    """The smallest entry of each window; of all grams where they fill no window."""
    found = grams
    for steps in ((1, 2, 3), (4, 8, 12), (16,)):  # least of 4, of 16, of 32 = WINDOW
        found = _let(found, lambda all_: F.transform(all_, lambda x, i: F.least(x, *[F.get(all_, i + step) for step in steps])))
    return _let(found, lambda all_: F.slice(all_, F.lit(1), F.greatest(F.size(all_) - (WINDOW - 1), F.lit(1))))


def entries(text: Column, start: Column | None = None) -> Column:
    """The winnowed entries of a text in order of position, each a hash and a position in one number.

    With ``start``, those of the windows from that position on. A text
    shorter than a gram is one gram; an empty text has no entries.
    """
    first = F.lit(0) if start is None else start
    last = F.greatest(F.length(text) - (GRAM + WINDOW - 1), first)

    def segment(at: Column) -> Column:
        piece = F.substring(text, at + 1, F.lit(SEGMENT + GRAM + WINDOW - 2))
        whole = F.when(F.length(piece) < GRAM, F.rpad(piece, GRAM, "\0")).otherwise(piece)
        return _let(whole, lambda characters: _least(_grams(characters, at)))

    parts = F.transform(F.sequence(first, last, F.lit(SEGMENT)), segment)
    return F.when(F.length(text) > 0, F.array_distinct(F.flatten(parts))).otherwise(F.array().cast("array<bigint>"))


def entries_after_edit(before: Column, text: Column, same: Column) -> Column:
    """The entries of ``text``, whose first ``same`` characters are those of a text with the entries ``before``.

    Entries that only windows within these characters can have chosen are
    taken over; the others are found anew.
    """
    last = same - GRAM  # the last gram that is the same
    kept = F.filter(before, lambda entry: _position(entry) <= last - (WINDOW - 1))
    return F.array_distinct(F.concat(kept, entries(text, F.greatest(last - (2 * WINDOW - 3), F.lit(0)))))


def _position(entry: Column) -> Column:
    return PLACES - 1 - entry % PLACES


def printed(fingerprint: Column) -> Column:
    """Entries as text: hash and position, ``hash@position`` joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.hex(F.shiftright(x, 31)), F.lit("@"), _position(x).cast("string"))), ",")


def likeness(one: Column, other: Column) -> Column:
    """Share of hashes that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    sets = F.array(*[F.array_distinct(F.transform(x, lambda e: F.shiftright(e, 31))) for x in (one, other)])
    return _let(sets, lambda both: _let(F.size(F.array_intersect(both[0], both[1])), lambda shared: F.when(
        F.size(both[0]) + F.size(both[1]) == 0, 1.0).otherwise(shared / (F.size(both[0]) + F.size(both[1]) - shared))))


def with_next(rows: DataFrame, key: str, tie: Column, carried: list[str], prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each row with the columns ``carried`` of the next row by ascending ``key``, as next_<column>.

    The last row is followed by the first; null keys come first and ``tie``
    orders equal keys. Rows are dealt into blocks of neighbouring keys; the
    first row of a block also joins the block before it, so that no order over
    all rows is needed. Only the first key of each block reaches the driver.
    ``prepare`` adds columns after the rows are dealt.
    """
    blocks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(key).where(F.col(key).isNotNull()).repartitionByRange(blocks, key).groupBy(F.spark_partition_id()).agg(
        F.min(key).alias("first")).collect()
    starts = sorted(row["first"] for row in found)[1:]
    table = F.array(*map(F.lit, starts)).cast("array<bigint>")
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(starts).bit_length()))]).cast("array<int>")
    # Binary search for the number of block starts at or below the key.
    block = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= F.coalesce(F.col(key), F.lit(-(2**63))), at + step).otherwise(at))
    before = F.pmod(F.col("block") - 1, F.lit(len(starts) + 1))
    # In block 0 the smallest row may have a null key or the least one.
    least = rows.agg(F.min(key), F.max(F.col(key).isNull())).first()
    head = F.col(key).isNull() if least[1] else F.col(key) == F.lit(least[0])
    opens = F.when(F.col("block") == 0, head).otherwise(F.col(key) == F.get(table, F.col("block") - 1))
    place = lambda at, guest: F.struct(at.alias("block"), F.lit(guest).alias("guest"))
    dealt = rows.withColumn("block", block).withColumn("place", F.explode(F.when(
        opens, F.array(place(F.col("block"), False), place(before, True))).otherwise(F.array(place(F.col("block"), False)))))
    dealt = prepare(dealt.drop("block").select("*", "place.*").drop("place").repartition("block"))
    order = Window.partitionBy("block").orderBy("guest", F.asc_nulls_first(key), tie)
    return dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried]).where("not guest").drop("block", "guest")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and of the same text with its last quarter taken from the next document.

    A null text counts as empty and has an empty fingerprint. Next is meant
    by ascending doc_id, and the last document is followed by the first.
    """
    docs = read_documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", F.xxhash64("text"), ["text", "entries"],
                      lambda rows: rows.withColumn("entries", entries(F.col("text"))))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = pairs.select("doc_id", "entries", "next_entries", n.cast("long").alias("n_chars"), (n - quarter).alias("same"), F.concat(
        F.substring(F.col("text"), F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter)).alias("edited"))
    both = edited.select("*", F.sha2("edited", 256).alias("edited_sha256"), entries_after_edit(
        F.col("entries"), F.col("edited"), F.col("same")).alias("edited_entries"))
    return both.select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("entries")).alias("fingerprint"),
        printed(F.col("edited_entries")).alias("edited_fingerprint"),
        likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        likeness(F.col("entries"), F.col("next_entries")).alias("near_next"))

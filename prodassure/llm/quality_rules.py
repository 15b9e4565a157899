"""Quality rules for texts: plain counts, and a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into BUCKETS. Their shares in trusted texts
and in the whole corpus are two multinomial distributions; the logarithm of
their ratio, averaged over a text's n-grams, says how much the text reads like
the trusted ones. Every text is judged by the same fixed threshold. Everything
is DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.llm.texts import read_documents
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.tables import read_table

# White space between words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# A text fails with fewer words than this, or with a larger share of words in repeated windows.
MIN_WORDS = 10
MAX_REPEATED_PCT = 20
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Buckets for the hashes of n-grams; a power of 2.
BUCKETS = 2**16
# Occurrences added to a bucket's actual and expected count, which keeps the ratio of rare n-grams near 0.
SMOOTHING = 5
# Trusted texts that the model is fitted on, about; with more of them, a sample by hash of their ids.
TRUSTED_TEXTS = 1_000_000
# Mean log-likelihood ratio of an n-gram that a text must reach.
THRESHOLD = -0.1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text without nulls, each as a hash."""
    def inner(parts: Column) -> Column:
        # White space at either end of the text leaves an empty part there.
        first, last = (F.get(parts, at) == "" for at in (F.lit(0), F.size(parts) - 1))
        return F.slice(parts, first.cast("int") + 1, F.greatest(F.size(parts) - first.cast("int") - last.cast("int"), F.lit(0)))

    return F.transform(let(F.split(text, r"[\x20\x09-\x0D]+"), inner), lambda word: F.xxhash64(word))


def pairs(hashes: Column) -> Column:
    """Each word's hash combined with that of the next word; the last word has none after it."""
    return F.transform(hashes, lambda word, i: F.shiftright(word, 7).bitwiseXOR(F.coalesce(F.get(hashes, i + 1), F.lit(0))))


def repeated_words(hashes: Column, paired: Column) -> Column:
    """Number of words that lie in a window of five words found at least twice; takes the words and their pairs."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("i"))))

        def repeated(all_: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(all_, j)["window"] == x["window"], F.lit(False))
            return F.filter(all_, lambda x, j: same(x, j - 1) | same(x, j + 1))

        starts = F.sort_array(F.transform(let(placed, repeated), lambda x: x["i"]))
        # A window covers the words up to the next repeated window's start, or all of its own.
        return let(starts, lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0), lambda total, n: total + n))

    starts = F.slice(paired, F.lit(1), F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0)))
    windows = F.transform(starts, lambda two, i: F.xxhash64(two, F.get(paired, i + 2), F.get(hashes, i + 4)))
    return let(windows, lambda all_: F.when(F.size(F.array_distinct(all_)) == F.size(all_), 0).otherwise(covered(all_)))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda all_: F.size(all_) - F.size(F.array_distinct(all_)))


def bucket(hash_: Column) -> Column:
    return hash_.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of every bucket, trusted over all texts of ``docs``.

    ``trusted`` has the doc_id of texts known to be good. All texts count for
    the corpus's shares. The driver receives one sum per bucket. Without any
    trusted text all ratios are 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    share = min(1.0, TRUSTED_TEXTS / max(1, ids.count()))
    if share < 1:
        ids = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < int(share * 2**32))
    texts = docs.select("doc_id", "text").where("text is not null").join(
        broadcast_if_small(ids.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = let(words(F.col("text")), lambda hashes: F.concat(hashes, pairs(hashes)))
    counted = texts.select("trusted", grams.alias("grams")).select("trusted", F.explode("grams").alias("gram")).groupBy(bucket(F.col("gram")).alias("bucket")).agg(
        F.count("trusted").alias("good"), F.count("*").alias("all")).collect()
    trusted_grams, grams = sum(row["good"] for row in counted), sum(row["all"] for row in counted)
    ratios = [0.0] * BUCKETS
    for row in counted if trusted_grams else ():
        expected = row["all"] * trusted_grams / grams
        ratios[row["bucket"]] = math.log((row["good"] + SMOOTHING) / (expected + SMOOTHING))
    return ratios


def likelihood_ratio(hashes: Column, paired: Column, ratios: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of words and their pairs; null without any."""
    table = F.split(F.lit(",".join(f"{ratio:.6f}" for ratio in ratios)), ",").cast("array<double>")
    total = F.aggregate(F.concat(hashes, paired), F.lit(0.0), lambda sum_, gram: sum_ + F.get(table, bucket(gram)))
    return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes)))


def occurrences(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs in a text."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def judged(text: Column, ratios: Sequence[float], threshold: float = THRESHOLD) -> Column:
    """What the rules say of a text: a struct of its counts, base_failed, kept and its score.

    The score is the mean log-likelihood ratio. A null text counts as empty,
    which has no score and fails for want of words.
    """
    whole = F.coalesce(text, F.lit(""))
    found = let(words(whole), lambda hashes: let(pairs(hashes), lambda paired: F.struct(
        F.size(hashes).cast("long").alias("n_words"),
        (F.length(whole) - occurrences(whole, SPACES)).alias("word_chars"),
        occurrences(whole, SYMBOLS).alias("n_symbols"),
        repeated_lines(whole).cast("long").alias("n_dup_lines"),
        repeated_words(hashes, paired).cast("long").alias("n_repeat_words"),
        likelihood_ratio(hashes, paired, ratios).alias("score"))))

    def verdict(counts: Column) -> Column:
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PCT * counts["n_words"])
        return F.struct(
            *[counts[name].alias(name) for name in COUNTS], failed.alias("base_failed"),
            (~failed & (counts["score"] >= threshold)).alias("kept"), counts["score"].alias("score"))

    return let(found, verdict)


def trusted_texts(labels: DataFrame) -> DataFrame:
    """Ids of texts labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules; repeated rows share their fate, and all columns stay as they are."""
    return docs.where(judged(docs["text"], gram_ratios(docs, trusted_texts(labels)))["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, the trusted texts being those labelled as good."""
    docs = read_documents(spark, data_dir)
    ratios = gram_ratios(docs, trusted_texts(read_table(spark, data_dir, "labels")))
    return docs.select("doc_id", judged(docs["text"], ratios).alias("found")).select("doc_id", "found.*")

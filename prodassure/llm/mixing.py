"""Mixing a corpus to target weights by iterative proportional fitting.

A stated share of all tokens is kept. What each (source, language, topic) cell
gives to it is raked until each dimension's totals match its target shares; a
document is then sampled with the calibrated probability of its cell.
Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodassure.llm.texts import carried, read_documents
from prodassure.operators.sizing import broadcast_if_small
from prodassure.sources.workspace import new_run_folder, write_and_read

DIMENSIONS = ("source", "lang", "topic")
# Words that give a text its topic; the first topic with any of them wins.
TOPICS: Mapping[str, tuple[str, ...]] = {
    "legal": ("license", "copyright", "warranty"),
    "technical": ("token", "password", "http", "function"),
    "contact": ("@", "tel:", "phone"),
}
OTHER_TOPIC = "general"
# A dimension's target shares are its shares in the corpus to this power, scaled to sum to 1:
# below 1, small sources and languages gain weight.
FLATTENING: Mapping[str, float] = {"source": 0.7, "lang": 0.8, "topic": 0.9}
# Share of the corpus's tokens that the mix keeps.
KEPT_SHARE = 0.5
# Sweeps over all dimensions between two looks at the error, and the relative error that ends the raking.
SWEEPS = 3
TOLERANCE = 1e-4
NONE = "(none)"


def topic(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPICS) -> Column:
    lower, chosen = F.lower(text), F.lit(OTHER_TOPIC)
    for name, words in reversed(topics.items()):
        any_word = F.lit(False)
        for word in words:
            any_word = any_word | lower.contains(word)
        chosen = F.when(any_word, name).otherwise(chosen)
    return chosen


def tokens(text: Column) -> Column:
    """Words of a text, and one more for its end, so that every document has weight."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1


def _cell(docs: DataFrame) -> dict[str, Column]:
    """A document's cell; a missing source or language is a value of its own."""
    return {
        "cell_source": F.coalesce(docs["source"].cast("string"), F.lit(NONE)),
        "cell_lang": F.coalesce(docs["lang"].cast("string"), F.lit(NONE)),
        "cell_topic": F.coalesce(topic(docs["text"]), F.lit(OTHER_TOPIC)),
    }


def flattened_targets(cells: DataFrame, powers: Mapping[str, float] = FLATTENING) -> dict[str, DataFrame]:
    """Target share of every value of each dimension: columns cell_<dimension>, share."""
    targets = {}
    for dimension, power in powers.items():
        totals = cells.groupBy(f"cell_{dimension}").agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
        targets[dimension] = totals.crossJoin(F.broadcast(totals.agg(F.sum("raised").alias("all")))).select(
            f"cell_{dimension}", (F.col("raised") / F.col("all")).alias("share"))
    return targets


def _reachable(values: DataFrame, name: str, budget: float) -> DataFrame:
    """Columns ``name``, wanted: each value's share of the budget, or all its tokens where it has fewer.

    What such values lack is shared out among the others, again by their shares.
    """
    factor = 0.0
    while True:
        asked = F.col("share") * F.lit(factor)
        given, free = values.agg(F.sum(F.least("tokens", asked)), F.sum(F.when(asked < F.col("tokens"), F.col("share")))).first()
        if not free or budget - given <= 1e-9 * budget:
            return values.select(name, F.least("tokens", asked).alias("wanted"))
        factor += (budget - given) / free


def _scaled(cells: DataFrame, name: str, wanted: Column) -> DataFrame:
    """``cells`` with ``chance`` scaled by one factor for each value of ``name``, towards the tokens ``wanted`` of it.

    Cells at 1 or more give all their tokens and no longer count as scalable.
    """
    group, chance = Window.partitionBy(name), F.col("chance")
    given = F.sum(F.col("tokens") * F.least(chance, F.lit(1.0))).over(group)
    free = F.sum(F.when(chance < 1, F.col("tokens") * chance)).over(group)
    sums = cells.withColumns({"given": given, "free": free})
    factor = F.when(F.col("given") > wanted, wanted / F.col("given")).when(F.col("free") > 0, 1 + (wanted - F.col("given")) / F.col("free"))
    return sums.withColumn("chance", chance * F.coalesce(factor, F.lit(1.0))).drop("given", "free")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], folder: str, share: float = KEPT_SHARE) -> DataFrame:
    """The cells with ``chance``: the part of their tokens to keep, so that each dimension meets its targets.

    ``share`` of all tokens stay. Cells that would have to give more than they
    hold are kept whole and the others make up for them; in the same way, a
    value with fewer tokens than its target is kept whole, and the rest of its
    target goes to the other values. Sweeps go on until the largest relative
    error is within TOLERANCE or no longer falls, which happens when empty
    cells make the targets unreachable. Cells of a value without a target are
    left out.
    """
    names = [f"cell_{dimension}" for dimension in targets]
    for dimension, target in targets.items():
        aimed = target.where("share > 0").withColumnRenamed("share", f"share_{dimension}")
        cells = cells.join(broadcast_if_small(aimed), f"cell_{dimension}")
    cells = write_and_read(cells, f"{folder}/cells")
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    raked = cells.withColumn("chance", F.lit(1.0))
    for name, dimension in zip(names, targets):
        values = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"), F.max(f"share_{dimension}").alias("share"))
        wanted = _reachable(values, name, budget).withColumnRenamed("wanted", f"wanted_{dimension}")
        raked = raked.join(broadcast_if_small(wanted), name)
    raked, last, turn = write_and_read(raked, f"{folder}/wanted"), None, 0
    while True:
        for _ in range(SWEEPS):
            for name, dimension in zip(names, targets):
                raked = _scaled(raked, name, F.col(f"wanted_{dimension}"))
        turn += 1
        raked = write_and_read(raked, f"{folder}/raked-{turn}")
        error = 0.0
        for name, dimension in zip(names, targets):
            kept = F.sum(F.col("tokens") * F.least("chance", F.lit(1.0)))
            off = raked.groupBy(name).agg(kept.alias("is"), F.max(f"wanted_{dimension}").alias("should"))
            error = max(error, off.agg(F.max(F.abs(F.col("is") / F.col("should") - 1))).first()[0] or 0.0)
        if error <= TOLERANCE or last is not None and error > 0.99 * last:
            return raked.withColumn("chance", F.least("chance", F.lit(1.0)))
        last = error


def sampled(
    docs: DataFrame, seed: int = 0, targets: Mapping[str, DataFrame] | None = None, share: float = KEPT_SHARE
) -> DataFrame:
    """Every row of ``docs`` with its sampling probability and decision.

    Adds cell_source, cell_lang, cell_topic, mix_tokens, mix_probability and
    mix_kept. The probability is the part of its cell's tokens to keep when
    ``share`` of all tokens stay; expected token shares equal the targets
    wherever the corpus holds enough tokens for them. The decision depends
    only on the row's id and text, so repeated rows share it.
    """
    docs = docs.select("*", *[c.alias(name) for name, c in _cell(docs).items()], tokens(docs["text"]).alias("mix_tokens"))
    names = [f"cell_{dimension}" for dimension in DIMENSIONS]
    folder = new_run_folder(docs.sparkSession, "mixing")
    cells = write_and_read(docs.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), f"{folder}/counted")
    chances = rake(cells, targets or flattened_targets(cells), folder, share).select(*names, F.col("chance").alias("mix_probability"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    return docs.join(broadcast_if_small(chances), names, "left").fillna(0.0, ["mix_probability"]).withColumn(
        "mix_kept", draw < F.col("mix_probability"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision of every document under flattened source, language and topic shares."""
    return sampled(read_documents(spark, data_dir)).select(
        "doc_id", "source", "lang", F.col("cell_topic").alias("topic"), F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"))


def keep_sampled(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents sampled for the mix, with the columns of ``docs``, whatever their names.

    Null and empty texts have one token each and can be sampled; repeated rows share their fate.
    """
    whole = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select("doc_id", "text", "source", "lang", *whole)
    return sampled(rows, seed).where("mix_kept").select(*carried(docs.columns))

"""Language identification by mixture inference.

Each language has a character-trigram model counted over all labelled
documents. A document is a mixture of languages: expectation-maximisation
finds the share of each language from the likelihoods of its words, and the
set of languages is the one with the best penalised likelihood.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.llm.texts import Rows, WordTable, add_columns, carried, read_documents, text_blocks

# Trigrams are hashed into this many counters per language, which bounds the model's size.
BUCKETS = 1 << 16
SMOOTHING = 0.5
EM_ROUNDS = 10
# Log-likelihood each further language of a document must gain, per log of its words.
LANGUAGE_PENALTY = 1.0
UNDETERMINED = "und"
# Share of its main language below which a filtered document counts as having none.
MIN_SCORE = 0.5

_NOT_LETTERS = re.compile(r"[^\w\n]+|[\d_]+")
# Fractions, superscripts, Roman and circled numbers, by code point: the pattern takes them for word characters, but they are no letters.
_OTHER_NUMBERS = np.array([c.isalnum() and not c.isalpha() for c in map(chr, range(0x20000))])


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket and word position of every letter; word edges count as a character."""
    letters = _NOT_LETTERS.sub("", "\n".join(words).lower())
    codes = np.frombuffer(f"\n{letters}\n".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes[~_OTHER_NUMBERS[np.minimum(codes, len(_OTHER_NUMBERS) - 1)]].astype(np.uint64)
    before, here, after = codes[:-2], codes[1:-1], codes[2:]
    hashed = (before * np.uint64(0x9E3779B1) + here * np.uint64(0x85EBCA77) + after * np.uint64(0xC2B2AE3D)) >> np.uint64(7)
    edge = here == 10
    return (hashed % BUCKETS).astype(np.int64)[~edge], np.cumsum(edge)[~edge]


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every trigram bucket (rows) in every language (columns)."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def _count_trigrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    words: list[str] = []
    uses: dict[str, np.ndarray] = {}

    def flush() -> None:
        if words:
            grams, owner = trigrams(words)
            for lang, used in uses.items():
                weight = np.zeros(len(words))
                weight[: len(used)] = used
                totals[lang] = totals.get(lang, 0) + np.bincount(grams, weight[owner], BUCKETS)
        words.clear()
        uses.clear()

    table = WordTable(words.extend, flush)
    for frame in frames:
        for lang, own in frame.groupby("lang", sort=False):
            texts = own["text"].tolist()
            for block in text_blocks(texts):
                used = np.bincount(table.numbers(" ".join(texts[block]).split()))
                held = uses.get(lang, np.zeros(0))
                size = max(len(used), len(held))
                uses[lang] = np.pad(used, (0, size - len(used))) + np.pad(held, (0, size - len(held)))
    flush()
    for lang, total in totals.items():
        (seen,) = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen].astype(np.int64)})


def train(labelled: DataFrame) -> LanguageModel:
    """Count trigrams over every row of ``labelled`` (text, lang) with a label and a text.

    The driver receives at most BUCKETS sums for each language.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sums = (
        rows.mapInPandas(_count_trigrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(sums["lang"].unique()))
    counts = np.zeros((BUCKETS, len(languages)))
    counts[sums["bucket"].to_numpy(np.int64), np.searchsorted(languages, sums["lang"]).astype(np.int64)] = sums["n"]
    counts += SMOOTHING
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, doc: np.ndarray, starts: np.ndarray, allowed: np.ndarray):
    """Language shares of each document, and its log-likelihood under them."""
    words = np.diff(np.append(starts, len(doc)))[:, None]
    shares = (allowed / allowed.sum(1, keepdims=True)).astype(np.float32)
    for _ in range(EM_ROUNDS):
        joint = shares[doc] * likelihood
        joint /= joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint, starts) / words
    fit = np.log((shares[doc] * likelihood).sum(1) + 1e-30)
    return shares, np.add.reduceat(fit.astype(np.float64), starts)


def infer(log_likelihood: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Language shares of documents whose words' rows begin at ``starts``.

    Every single language is tried, then the sets left when the smallest
    share is dropped again and again, from all languages down to two.
    """
    n_docs, n_langs = len(starts), log_likelihood.shape[1]
    ends = np.append(starts[1:], len(log_likelihood))
    penalty = LANGUAGE_PENALTY * np.log(ends - starts + 1.0)
    alone = np.add.reduceat(log_likelihood.astype(np.float64), starts)
    best = alone.max(1) - penalty
    chosen = np.zeros((n_docs, n_langs))
    chosen[np.arange(n_docs), alone.argmax(1)] = 1
    peak = log_likelihood.max(1, keepdims=True)
    ceiling = np.add.reduceat(peak[:, 0].astype(np.float64), starts)
    likelihood = np.exp(np.maximum(log_likelihood - peak, -60))
    open_docs, allowed = np.arange(n_docs), np.ones((n_docs, n_langs), bool)
    for size in range(n_langs, 1, -1):
        # No set of two or more can beat what is chosen once even the ceiling doesn't.
        going = ceiling[open_docs] - 2 * penalty[open_docs] > best[open_docs]
        open_docs, allowed = open_docs[going], allowed[going]
        if not len(open_docs):
            break
        lengths = (ends - starts)[open_docs]
        own_starts = np.cumsum(lengths) - lengths
        doc = np.repeat(np.arange(len(open_docs)), lengths)
        rows = np.arange(len(doc)) + (starts[open_docs] - own_starts)[doc]
        shares, fit = _mixture(likelihood[rows], doc, own_starts, allowed)
        fit += ceiling[open_docs]
        better = fit - size * penalty[open_docs] > best[open_docs]
        best[open_docs[better]] = (fit - size * penalty[open_docs])[better]
        chosen[open_docs[better]] = shares[better]
        if size == n_langs:
            ceiling[open_docs] = fit + 1e-3 * np.abs(fit)
        allowed[np.arange(len(allowed)), np.where(allowed, shares, 2).argmin(1)] = False
    return chosen


def _predictor(model: LanguageModel):
    n_langs = len(model.languages)

    def start_task():
        scores, letters = Rows((n_langs,), np.float32), Rows((), np.int64)

        def learn(words: list[str]) -> None:
            grams, owner = trigrams(words)
            letters.extend(np.bincount(owner, minlength=len(words)))
            scores.extend(np.stack(
                [np.bincount(owner, model.log_probability[grams, k], len(words)) for k in range(n_langs)], 1))

        def restart() -> None:
            scores.clear()
            letters.clear()

        table = WordTable(learn, restart)

        def predict(texts: list[str | None]) -> list[list]:
            texts = [text or "" for text in texts]
            label, score, mix = [UNDETERMINED] * len(texts), [0.0] * len(texts), [{}] * len(texts)
            for block in text_blocks(texts) if n_langs else ():
                split = [text.split() for text in texts[block]]
                doc = np.repeat(np.arange(len(split)), [len(words) for words in split])
                numbers = table.numbers([word for words in split for word in words])
                lettered = letters.values[numbers] > 0
                doc, numbers = doc[lettered], numbers[lettered]
                if not len(doc):
                    continue
                found, starts = np.unique(doc, return_index=True)
                shares = infer(scores.values[numbers], starts)
                for i, own in zip((found + block.start).tolist(), shares.tolist()):
                    score[i] = min(1.0, max(own))
                    label[i] = model.languages[own.index(max(own))]
                    mix[i] = {model.languages[k]: share for k, share in enumerate(own) if share > 0.005}
            return [label, score, mix]

        return predict

    return start_task


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str]) -> DataFrame:
    """Every row of ``docs`` (columns ``keep``, as ``texts.carried`` names them) with its predicted language.

    Adds lang_pred, score (the share of that language, 0 to 1) and
    lang_shares (every language found with its share). A text that is null or
    has no letter gets ``und`` with score 0, as does every text when the
    model has seen no labelled document. Equal texts get equal results.
    """
    added = "lang_pred string, score double, lang_shares map<string, double>"
    return add_columns(docs, keep, added, _predictor(model))


def held_out() -> F.Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that aren't held out."""
    docs = read_documents(spark, data_dir)
    found = identify(docs, train(docs.where(~held_out())), ["doc_id"])
    return found.select(*carried(["doc_id"]), "lang_pred", "score", "lang_shares").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_shares")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text has one main language; its columns stay as they are."""
    found = identify(docs, train(docs.where(~held_out())), docs.columns)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select(*carried(docs.columns))

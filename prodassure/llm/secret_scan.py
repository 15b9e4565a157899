"""Secret scan: fixed patterns, and Markov models of random strings against ordinary identifiers.

Two first-order character models are trained from labelled strings. A long
token is a secret when the log-likelihood ratio says that it was drawn at
random rather than written as a name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodassure.llm.texts import add_columns, carried, read_documents

# Kinds in the order that breaks ties between spans with one start.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
# A token is judged from this length on, if it has a digit and a letter.
_CANDIDATE = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# The log-likelihood ratio that a token must reach, for each of its characters.
MARGIN = 0.25
CHARS = 128
SMOOTHING = 1.0
REPLACEMENT = "[secret]"

Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order of start and kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _pairs(tokens: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each character pair of ASCII tokens, and the token it stands in; a line end starts a token."""
    codes = np.frombuffer("\n".join(["", *tokens]).encode("ascii"), np.uint8).astype(np.int64)
    inside = codes[1:] != 10
    return (codes[:-1] * CHARS + codes[1:])[inside], np.cumsum(codes[:-1] == 10)[inside] - 1


def labelled_tokens(text: str) -> tuple[list[str], list[str]]:
    """Tokens of a text labelled by the fixed patterns: those within a match, and the ordinary rest."""
    spans, tokens = pattern_spans(text), _TOKEN.findall(text)
    if not spans:
        return [], tokens
    found = [token for start, _, end in spans for token in _TOKEN.findall(text[start:end])]
    secret = {token for token in found if any(c.isdigit() for c in token)}
    return [t for t in tokens if t in secret], [t for t in tokens if t not in secret]


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, CHARS * CHARS), np.int64)
    for frame in frames:
        for text in frame["text"]:
            for label, tokens in enumerate(reversed(labelled_tokens(text))):
                if tokens:
                    counts[label] += np.bincount(_pairs(tokens)[0], minlength=CHARS * CHARS)
    label, pair = np.nonzero(counts)
    yield pd.DataFrame({"label": label, "pair": pair, "n": counts[label, pair]})


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, random over ordinary, from all texts of ``docs``.

    The driver receives at most 2 x 16,384 sums, whatever the input's size.
    Without any labelled token all ratios are 0.
    """
    texts = docs.select("text").where(F.col("text").isNotNull())
    sums = texts.mapInPandas(_count_pairs, "label long, pair long, n long").groupBy("label", "pair").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, CHARS * CHARS))
    counts[sums["label"].to_numpy(np.int64), sums["pair"].to_numpy(np.int64)] = sums["n"]
    allowed = np.array([_TOKEN.fullmatch(chr(c) * 8) is not None for c in range(CHARS)])
    smooth = counts.reshape(2, CHARS, CHARS) + SMOOTHING * allowed
    ratio = np.log(smooth[1] / smooth[1].sum(1, keepdims=True) + 1e-12) - np.log(smooth[0] / smooth[0].sum(1, keepdims=True) + 1e-12)
    return ratio.reshape(-1)


def scan(text: str, ratio: np.ndarray) -> list[Span]:
    """All spans: those of the fixed patterns, and random tokens that touch none of them."""
    spans = pattern_spans(text)
    tokens = [m for m in _CANDIDATE.finditer(text) if not any(s < m.end() and m.start() < e for s, _, e in spans)]
    if tokens:
        pairs, owner = _pairs(m[0] for m in tokens)
        scores = np.bincount(owner, ratio[pairs], len(tokens))
        spans += [(m.start(), 3, m.end()) for m, score in zip(tokens, scores) if score > MARGIN * len(m[0])]
    return sorted(spans)


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: Iterable[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _report(texts: list[str | None], ratio: np.ndarray) -> list[list]:
    rows = []
    for text in texts:
        spans = scan(text or "", ratio)
        base = [span for span in spans if span[1] < 3]
        kinds = [kind for _, kind, _ in spans]
        rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(joined(base).encode()).hexdigest(),
                     joined(spans), kinds.count(3)))
    return list(map(list, zip(*rows))) or [[]] * 6


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern spans, and all spans.

    A null text counts as empty, which has no spans. Spans are
    kind:start:end in code points, end exclusive.
    """
    docs = read_documents(spark, data_dir)
    added = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
    found = add_columns(docs, ["doc_id"], added, partial(partial, _report, ratio=train(docs)))
    return found.select(*carried(["doc_id"]), "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in their text replaced, and n_chars counted anew where that changed it.

    All rows stay, and so do all other columns; a null text stays null.
    """
    ratio = train(docs)

    def clean(texts: list[str | None]) -> list[list]:
        return [[text and redact(text, scan(text, ratio)) for text in texts]]

    others = [c for c in docs.columns if c != "text"]
    made = add_columns(docs, docs.columns, "redacted string", lambda: clean)
    own = dict(zip(docs.columns, carried(docs.columns)))
    source = F.col(f"carried_{docs.columns.index('text')}")
    own["text"] = F.col("redacted").alias("text")
    if "n_chars" in others:
        at, kind = F.col(f"carried_{docs.columns.index('n_chars')}"), docs.schema["n_chars"].dataType
        own["n_chars"] = F.when(source == F.col("redacted"), at).otherwise(
            F.coalesce(F.length("redacted").cast(kind), at)).alias("n_chars")
    return made.select(*own.values())

"""Quality rules against a plain restatement; all texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from conftest_llm import prose
from pyspark.sql import functions as F

from prodassure.llm.quality_rules import BUCKETS, COUNTS, document_quality, gram_ratios, judged, keep_good


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_rules(spark):
    texts = [
        "", " \n\t", "one", " a b  c d\r\ne ", "x y z u v w x y z u v", "a a a a a a a a", "#1 <b> 100% | & é|", "line\nline\n\n \nline \nline",
        prose(1, 400), prose(2, 30) + "\n" + prose(3, 12) + "\n" + prose(2, 30), "a b c d e f a b c d e g a b c d e"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", judged(F.col("text"), [0.0] * BUCKETS).alias("f")).collect()
    for row in found:
        counts = plain_counts(row["text"])
        assert tuple(row["f"][name] for name in COUNTS) == counts, row["text"]
        assert row["f"]["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_texts_unlike_the_trusted_ones_go(spark):
    def junk(seed):
        return " | ".join(prose(seed, 60).split())

    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 60)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    kept = {row["doc_id"] for row in keep_good(docs, labels).collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_odd_documents(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 0), (None, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int")
    kept = keep_good(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert {0, 1, 2, 3, 10}.isdisjoint(row["doc_id"] for row in kept.collect())
    assert keep_good(no_documents, labels).count() == 0
    assert gram_ratios(odd_documents, labels.where("false")) == [0.0] * BUCKETS


def test_document_quality(spark, small_dir):
    found = document_quality(spark, small_dir)
    assert found.columns == ["doc_id", *COUNTS, "base_failed", "kept", "score"]
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    good = found.join(labels.where("quality = 1"), "doc_id").where("not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good == pytest.approx(1, abs=0.02)

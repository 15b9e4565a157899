"""Operators over whole tables against brute force; all texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from conftest_llm import prose
from pyspark.sql import functions as F

from prodassure.llm import mixing, near_duplicates, top_k
from prodassure.llm.bag_minhash import Shingler, signatures
from prodassure.llm.components import components

def _similarity(a: str, b: str) -> float:
    bags = [Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in (a, b)]
    return (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()


def test_signatures_estimate_bag_similarity():
    shingler, errors = Shingler(), []
    for seed in range(30):
        words = prose(seed, 80).split()
        a, b = " ".join(words * 3), " ".join(words * 2 + prose(seed + 100, 30).split())
        times = signatures(*shingler.bags([a, b]), 2)
        errors.append((times[0] == times[1]).mean() - _similarity(a, b))
    assert abs(np.mean(errors)) < 0.02


def test_chains_of_near_copies_share_a_class(spark):
    words = [f"{w}{i}" for i, w in enumerate(prose(4, 200).split())]
    chain = [" ".join(words)]
    for step in range(1, 6):
        own = chain[-1].split()
        own[step * 30 : step * 30 + 8] = [f"s{step}x{j}" for j in range(8)]
        chain.append(" ".join(own))
    assert _similarity(chain[0], chain[1]) >= 0.8 > _similarity(chain[0], chain[5])
    texts = [*chain, chain[0], prose(50, 100), prose(51, 100), None, "", "two words", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert found == {**dict.fromkeys(range(7), 0), 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, 12: 11}


def test_one_document_of_each_class_stays(odd_documents, no_documents):
    kept = near_duplicates.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {0, 2, 3, 4, 6, 7, 8, 10} <= {r["doc_id"] for r in kept.collect()}
    assert {1, 5, 9}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert near_duplicates.keep_one_of_each(no_documents).count() == 0


def test_repeated_rows_and_ids_leave_one_row(spark):
    base = [f"w{i}" for i in range(100)]
    near = " ".join([*base[:-1], "other"])
    rows = [(5, " ".join(base)), (5, near), (5, near), (None, "no id"), (None, "no id"), (None, None), (7, "")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3
    assert sorted(r["text"] or "" for r in kept)[:2] == ["", "no id"]


def test_components_of_a_path_and_a_star(spark, scratch):
    links = [(i, i + 1) for i in range(20, 40)] + [(5, i) for i in range(6, 12)] + [(3, 3)]
    found = components(spark.createDataFrame(links, "a long, b long"), scratch).collect()
    assert {r["node"]: r["component"] for r in found if r["node"] != r["component"]} == {
        **dict.fromkeys(range(21, 41), 20), **dict.fromkeys(range(6, 12), 5)}


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 7), ["en", "en", "en", "de"][i % 4], f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {
        "lang": spark.createDataFrame([("en", 0.5), ("de", 0.5)], "cell_lang string, share double"),
        "source": spark.createDataFrame([("s0", 0.2), ("s1", 0.3), ("s2", 0.5)], "cell_source string, share double"),
        "topic": spark.createDataFrame([(mixing.OTHER_TOPIC, 1.0)], "cell_topic string, share double"),
    }
    made = mixing.sampled(docs, targets=targets).cache()
    weight = F.sum(F.col("mix_probability") * F.col("mix_tokens"))
    whole = made.agg(weight).first()[0]
    for dimension, target in targets.items():
        name = f"cell_{dimension}"
        got = {r[0]: r[1] / whole for r in made.groupBy(name).agg(weight).collect()}
        assert got == pytest.approx({r[0]: r[1] for r in target.collect()}, rel=1e-3)
    assert made.where("mix_kept").count() == pytest.approx(made.agg(F.sum("mix_probability")).first()[0], rel=0.2)


def test_rare_rows_hardly_change_the_mix(spark):
    rows = [(i, prose(i, 20 + i % 7), ["en", "en", "en", "de"][i % 4], f"s{i % 3}") for i in range(600)]
    rare = [(600, prose(600, 200), "en", "new"), (601, "", None, None), (602, "tel: 1", "de", "s1")]
    schema = "doc_id long, text string, lang string, source string"
    before, after = [{r["doc_id"] for r in mixing.keep_sampled(spark.createDataFrame(own, schema)).collect()} for own in (rows, rows + rare)]
    assert len(before) == pytest.approx(300, rel=0.15)
    assert len(before ^ after) < 20


def test_mixing_odd_documents(odd_documents, no_documents):
    assert mixing.sampled(odd_documents).count() == odd_documents.count()
    assert mixing.keep_sampled(odd_documents).columns == odd_documents.columns
    assert mixing.keep_sampled(no_documents).count() == 0
    clashing = odd_documents.withColumnsRenamed({"score": "mix_tokens", "node": "cell_topic"})
    kept = mixing.keep_sampled(clashing)
    assert kept.columns == clashing.columns
    assert {row["cell_topic"] for row in kept.collect()} <= {"kept", None}


def test_top_k_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 6)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (None, [1.0] * 6), (950, [1.0, float("nan")] * 3), (1000, [1e200] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>").select("vec_id", top_k.scaled(F.col("e")).alias("v"))
    usable = table.where("vec_id < 1000")
    found = top_k.nearest(usable, usable.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for query in range(0, 300, 50):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_k.nearest(table, table.where("vec_id = 1000")).count() == 5
    assert top_k.nearest(usable.where("vec_id < 3"), usable.where("vec_id = 0")).count() == 2
    assert top_k.nearest(usable.where("vec_id < 0"), usable.where("vec_id < 0")).count() == 0

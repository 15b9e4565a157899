"""The corpus pipeline over odd documents, all made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from conftest_llm import GERMAN, prose


def test_pipeline_runs_on_odd_and_on_no_documents(spark, odd_documents, no_documents, scratch):
    labelled = spark.createDataFrame(
        [(1000 + i, prose(i, 60, GERMAN) if i % 2 else prose(i, 60), "de" if i % 2 else "en", "web") for i in range(40)],
        "doc_id long, text string, lang string, source string")
    key = F.lit("the river runs past old mills, token = \"0123456789abcdef0123\" and bring grain to market while farmers")
    secret = labelled.limit(1).withColumn("doc_id", F.lit(5000).cast("long")).withColumn("text", key).withColumn("lang", F.lit("en"))
    columns = ["doc_id", "text", "lang", "source"]
    docs = odd_documents.select(columns).union(labelled).union(secret).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.run(spark, scratch).collect()
    ids = [row["doc_id"] for row in kept]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3}.isdisjoint(ids) and len(ids) >= 10

    stages = dict(corpus_pipeline.STAGES)
    cleaned = stages["secret replacement"](spark, docs, scratch)
    assert cleaned.columns == docs.columns
    assert "0123456789abcdef0123" not in cleaned.where("doc_id = 5000").first()["text"]
    no_documents.select(*columns, "n_chars").write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0

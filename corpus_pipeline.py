"""From raw documents to a tokenised training mix.

Each stage takes (spark, docs, data_dir) and returns what the next one works
on: documents without one main language go, one document of each
near-duplicate class stays, secrets are replaced, the rest is sampled to the
target mix, and its texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prodassure.llm.language import keep_identified
from prodassure.llm.mixing import keep_sampled
from prodassure.llm.near_duplicates import keep_one_of_each
from prodassure.llm.pieces import encode_pieces
from prodassure.llm.secret_scan import redact_documents
from prodassure.llm.texts import read_documents
from prodassure.sources.workspace import new_run_folder, write_and_read


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return redact_documents(docs)


def sample_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_sampled(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode_pieces(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret replacement", replace_secrets),
    ("sampling to target weights", sample_mix),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's table is written and read again."""
    docs, folder = read_documents(spark, data_dir), new_run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs

"""A small documents table for the training-data operators; all of its texts are made up for the tests."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from conftest_llm import GERMAN, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, repeated and very long texts, and columns whose names operators use themselves."""
    long = prose(5, 30_000)
    texts = [None, "", "   ", "!!! 123", prose(1, 80), prose(1, 80), prose(2, 90), prose(3, 60, GERMAN), long, long + " end", "x" * 5_000]
    rows = [(i, t, "de" if i == 7 else "en", None if i % 3 == 0 else "web", None if t is None else len(t), 0.5, "kept") for i, t in enumerate(texts)]
    rows += [(None, prose(2, 90), None, None, None, None, None), rows[6], rows[6]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

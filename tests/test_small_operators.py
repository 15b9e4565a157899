"""Unit filter modes, the quarantine split, and write-once tables ignoring unfinished attempts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from prodassure.operators.cleaning import accepted_returns, clean_returns, filter_unit, quarantine_reasons
from prodassure.sources.tables import read_returns
from prodassure.streaming.tables import BatchStore, VersionedTable


def test_unit_filter_modes(spark, small_dir):
    clean = clean_returns(read_returns(spark, small_dir))
    total = clean.count()
    assert filter_unit(clean, None).count() == total and filter_unit(clean, "").count() == total
    assert filter_unit(clean, "no such unit").count() == 0
    with pytest.raises(ValueError):
        filter_unit(clean, "no such unit", strict=True)


def test_quarantine_split_keeps_every_row(spark, odd_dir):
    raw = read_returns(spark, odd_dir)
    bad = quarantine_reasons(raw)
    good = accepted_returns(raw)
    assert bad.count() + good.count() == raw.count()
    assert good.join(bad.select("objectid").distinct(), "objectid", "left_semi").count() == 0
    assert good.exceptAll(raw).count() == 0


def test_unfinished_attempts_are_ignored(spark, scratch):
    table = VersionedTable(os.path.join(scratch, "t"))
    df = spark.range(3).withColumn("v", F.col("id") * 2)
    unfinished = table.begin(0)
    table.write_part(df, unfinished)
    assert table.committed_version(spark) is None
    attempt = table.begin(0)
    table.write_part(df.where("id > 0"), attempt)
    table.commit(spark, attempt)
    assert table.committed_version(spark) == 0 and table.read(spark).count() == 2

    store = BatchStore(os.path.join(scratch, "s"))
    first = store.write(df, 5)
    again = store.write(df.where("id = 0"), 5)
    assert first == again and store.read_all(spark).count() == 3

"""CSV return-file ingestion agrees with a line-by-line parse by Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from prodassure.sources import return_files as rf

REQUIRED = ["reporting_unit_name", "production_month", "oil_production", "gas_production"]
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _normalise(name: str) -> str:
    return re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower().strip()


def _volume(text: str):
    t = text.strip()
    return float(t) if _DECIMAL.fullmatch(t) else None


def python_ingest(files):
    """(file_id, line_no, name, month, oil, gas, type) rows, parsed line by line."""
    out, audit = [], {}
    for file_id, content in files:
        text = content[1:] if content.startswith("﻿") else content
        lines = [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]
        header = [_normalise(h) for h in next(csv.reader([lines[0]]))]
        usable = all(c in header for c in REQUIRED) and len(set(header)) == len(header)
        data = bad = 0
        for line_no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            data += 1
            fields = next(csv.reader([line]))
            if len(fields) != len(header):
                bad += 1
                continue
            if usable:
                row = dict(zip(header, fields))
                out.append((file_id, line_no, row["reporting_unit_name"], row["production_month"],
                            _volume(row["oil_production"]), _volume(row["gas_production"]),
                            row.get("reporting_unit_type")))
        audit[file_id] = (header, data, bad, usable)
    return out, audit


def _file_line(row):
    return row[0], row[1]


def _files_from_table(data_dir):
    t = pq.read_table(os.path.join(data_dir, "return_files.parquet")).to_pylist()
    return [(r["file_id"], r["content"]) for r in t]


# A made-up delivery: byte-order mark, padded camelCase header with an extra id
# column and no unit type, a quoted name with a comma and a doubled quote, CRLF
# line ends, missing-value markers, a short line, a blank line.
MADE_UP = (
    "﻿ OBJECTID, gasProduction ,reportingUnitName,productionMonth,oilProduction\r\n"
    '1,1.5,"Alpha, Phase 2",2020-01-01,100\r\n'
    '2,NA,"Beta ""B"" Field",2020-01-01,N/A\r\n'
    "3,-,Gamma,2020-01-01,null\r\n"
    "\r\n"
    "4,2.0,Delta\r\n"
    "5,NaN,Epsilon,2020-02-01,1e3\n"
)
COLLIDING = "reportingUnitName,reporting_unit_name,productionMonth,oilProduction,gasProduction\nA,B,2020-01-01,1,2\n"
MISSING_GAS = "reportingUnitName,productionMonth,oilProduction\nA,2020-01-01,1\n"


def test_made_up_files(spark):
    files = [(1, MADE_UP), (2, COLLIDING), (3, MISSING_GAS)]
    df = spark.createDataFrame(
        [(i, f"f{i}.csv", dt.datetime(2020, 3, 1), c) for i, c in files],
        "file_id long, file_name string, received_at timestamp, content string",
    )
    rows = sorted(tuple(r) for r in rf.ingest_return_files(df).collect())
    assert rows == [
        (1, 2, "Alpha, Phase 2", "2020-01-01", 100.0, 1.5, None),
        (1, 3, 'Beta "B" Field', "2020-01-01", None, None, None),
        (1, 4, "Gamma", "2020-01-01", None, None, None),
        (1, 7, "Epsilon", "2020-02-01", 1000.0, None, None),
    ]
    assert rows == sorted(python_ingest(files)[0])
    rejected = {r.file_id: r.reason for r in rf.rejected_files(df).collect()}
    assert set(rejected) == {2, 3}
    assert [(r.file_id, r.line_no) for r in rf.bad_lines(df).collect()] == [(1, 6)]
    audit = {r.file_id: r for r in rf.schema_audit(df).collect()}
    assert audit[1].header_columns == ["objectid", "gas_production", "reporting_unit_name", "production_month",
                                       "oil_production"]
    assert audit[1].extra_columns == ["objectid"] and audit[1].usable
    assert (audit[1].data_lines, audit[1].bad_lines) == (5, 1)
    assert audit[2].has_collision and not audit[2].usable
    assert audit[3].missing_required == ["gas_production"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_delivered_files_match_python_parse(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = _files_from_table(data_dir)
    df = spark.read.parquet(os.path.join(data_dir, "return_files.parquet"))
    want, audit = python_ingest(files)
    got = [tuple(r) for r in rf.ingest_return_files(df).collect()]
    assert sorted(got, key=_file_line) == sorted(want, key=_file_line)
    for r in rf.schema_audit(df).collect():
        header, data, bad, usable = audit[r.file_id]
        assert (r.header_columns, r.data_lines, r.bad_lines, r.usable) == (header, data, bad, usable)


def test_very_long_quoted_fields(spark):
    name, quotes = "N, " * 50_000, '""' * 10_000
    content = f'reportingUnitName,productionMonth,oilProduction,gasProduction\n"{name}",2020-01-01,1,2\n"{quotes}",2020-01-01,3,4'
    files = spark.createDataFrame([(1, "long.csv", content)], "file_id long, file_name string, content string")
    rows = {r.line_no: r for r in rf.ingest_return_files(files).collect()}
    assert rows[2].reporting_unit_name == name and rows[2].oil_production == 1.0
    assert rows[3].reporting_unit_name == '"' * 10_000 and rows[3].gas_production == 4.0

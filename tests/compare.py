"""Row-set comparison of a Spark result with a DuckDB result, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_rows(data_dir: str, sql: str, where: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``data_dir``; ``where`` optionally filters a table's rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = [
        "production_returns", "return_files", "field_register", "price_scenarios",
        "commodity_prices", "sea_temperatures",
    ]
    for name in names:
        cond = (where or {}).get(name, "TRUE")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet') WHERE {cond}")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(spark_result, duck_result, rel=1e-9):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for a, b in zip(s, d):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"

"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, base_dir: str, columns=None):
    """Assert the Spark DataFrame holds exactly the rows (a multiset) the SQL returns."""
    con = duck(base_dir)
    rel = con.sql(sql)
    duck_cols = rel.columns
    columns = columns or spark_df.columns
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    assert [c.lower() for c in duck_cols] == [c.lower() for c in columns], (duck_cols, columns)
    expected = rows_of(rel.fetchall())
    got = rows_of([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"{g} != {e}"

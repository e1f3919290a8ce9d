"""Run check SQL in DuckDB over the raw Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

RAW_TABLES = ("raw_lineitem", "raw_orders", "raw_customer", "raw_supplier", "raw_part",
              "raw_partsupp", "raw_nation", "raw_region", "raw_customer_log", "raw_supplier_log", "events")


def data_dir(name: str) -> str:
    """A data folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, folder: str, sql: str, *, ordered: bool = False, rel: float = 0.0):
    """Assert that the Spark result equals the DuckDB result, as bags (or lists when ordered)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = [tuple(_norm(v) for v in r) for r in s_rows]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    bad = []
    for a, b in zip(s_rows, d_rows):
        if a != b and not _close(a, b, rel):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(s_rows)


def _close(a, b, rel):
    if rel == 0.0 or len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
                return False
        elif x != y:
            return False
    return True

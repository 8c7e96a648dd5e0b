"""Helpers that compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("plays", "play_context", "schedules", "rosters", "teams")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df: DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for ca, cb, name in zip(ra, rb, cols):
            if isinstance(ca, float) and isinstance(cb, float):
                assert abs(ca - cb) <= tol * max(1.0, abs(cb)), f"{name}: {ca} != {cb} in {ra} vs {rb}"
            else:
                assert ca == cb, f"{name}: {ca!r} != {cb!r} in {ra} vs {rb}"

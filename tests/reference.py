"""Run a reference SQL statement in DuckDB over a table folder and compare it with a Spark result."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["match_files", "scorecard_requests", "people"]
JSON_COLUMNS = {"wickets", "info", "innings"}


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, Decimal):
        return f"{value:.6f}"
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.items()))
    return value


def normalised(columns, rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(r, columns)) for r in rows)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def differences(spark_df, folder: str, sql: str, limit: int = 5):
    """``None`` when equal as multisets (columns in order), else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalised(s_cols, s_rows), normalised(d_cols, d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"{sum((a - b).values())} rows only in Spark, e.g. {only_s}; {sum((b - a).values())} only in SQL, e.g. {only_d}"

"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["device_messages", "event_archive", "user_metadata", "user_updates"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Rows with timestamps as epoch microseconds (far-future years stay exact)."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        cols.append(F.unix_micros(c).alias(name) if dtype.startswith("timestamp") else c)
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    names = [d[0] for d in rel.description]
    types = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    exprs = []
    for (col, ctype, *_rest) in types:
        q = '"' + col.replace('"', '""') + '"'
        exprs.append(f"epoch_us({q}) AS {q}" if ctype.startswith("TIMESTAMP") else q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = sql_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark={len(s_rows)} sql={len(d_rows)}; "
        f"only in spark: {only_s}; only in sql: {only_d}"
    )

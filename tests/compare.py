"""Helpers to compare a Spark result with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("gl_journal_export", "gl_journal_delta", "sl_aggregates_export", "sl_transactions", "bank_feed_a",
          "bank_feed_b", "bank_accounts", "bank_balances", "gl_accounts", "profit_centres")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, ignore: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    cols = [c for c in df.columns if c not in ignore]
    return cols, Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, cols: list[str]) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return names, Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> str:
    """Empty string when equal, else a short description of the difference."""
    cols, left = spark_rows(spark_df, ignore)
    names, right = duck_rows(con, sql, cols)
    missing = [c for c in spark_df.columns if c not in names and c not in ignore]
    if missing:
        return f"columns missing from SQL: {missing}"
    if left == right:
        return ""
    only_l, only_r = left - right, right - left
    return (f"rows spark={sum(left.values())} sql={sum(right.values())}; "
            f"spark-only {sum(only_l.values())} e.g. {list(only_l)[:2]}; sql-only {sum(only_r.values())} e.g. {list(only_r)[:2]}")

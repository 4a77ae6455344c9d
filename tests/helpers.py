"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from tests.conftest import TABLES


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, float):
        return ("f", round(value, 6)) if math.isfinite(value) else ("f", str(value))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", decimal.Decimal(value).normalize())
    if hasattr(value, "asDict"):
        return ("s", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("s", tuple(_norm(v) for v in value.values()))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("o", value)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_df, sql: str, data_dir: str):
    got = normalize(spark_df.collect())
    want = normalize(duck_rows(sql, data_dir))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    if got != want:
        have = set(got)
        missing = [r for r in want if r not in have]
        raise AssertionError(f"first differences: {missing[:5]}")

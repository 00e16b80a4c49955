"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import os

import duckdb
import pytest
from pyspark.sql import DataFrame

TABLES = ("customers", "ticket_orders", "ticket_barcodes", "upload_lines", "last_ticket_orders", "last_ticket_barcodes",
          "venue_barcodes")


def tables_in(data_root: str, name: str) -> str:
    """The data folder `name` under the test data root; the test is skipped when it is absent."""
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root}")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, float):
        return int(value) if value.is_integer() else round(value, 9)
    return value


def rows_of(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(data_dir: str, sql: str) -> collections.Counter:
    con = duck(data_dir)
    try:
        return collections.Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df: DataFrame, data_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(data_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")

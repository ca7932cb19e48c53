"""Compare a Spark result with DuckDB running a SQL statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from seatledger.schema import STORED_TABLES


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(path, name)}.parquet')")
    return con


def norm(value):
    """A comparable form: UTC-naive times, exact decimals, lists for arrays, tuples for structs."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple((k, norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return [norm(v) for v in value]
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"

"""Comparing a Spark result with a DuckDB reference result as unordered rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["ping_messages", "gps_archive", "alert_messages", "alert_history", "vehicle_latest", "vehicle_roster", "board_writes",
          "playback_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same_rows(spark_rows, duck_rows):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"

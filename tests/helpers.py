"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.pings import MESSAGE_SCHEMA, PING_COLUMNS

PING_SCHEMA = ("msg_offset long, arrival_time timestamp, vehicle_id string, gps_time timestamp_ntz, lat double, "
               "lng double, speed double, line string, station string, time_replaced boolean, number_replaced boolean")


def pings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed pings from ``(seq, vehicle, 'YYYY-mm-dd HH:MM:SS', speed, line)`` tuples at one place."""
    data = []
    for seq, vehicle, t, speed, line in rows:
        gps = dt.datetime.fromisoformat(t)
        data.append((seq, gps - dt.timedelta(hours=8) + dt.timedelta(seconds=seq), vehicle, gps, 37.65, 116.8,
                     float(speed), line, "S", False, False))
    return spark.createDataFrame(data, PING_SCHEMA).select(*PING_COLUMNS)


def messages(spark: SparkSession, payloads: list[bytes], start: dt.datetime | None = None) -> DataFrame:
    """Ping topic rows for raw payloads, one second apart."""
    start = start or dt.datetime(2026, 9, 7, 0, 0, 0)
    rows = [(i, 0, start + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def ping_json(**fields) -> bytes:
    return json.dumps(fields).encode("utf-8")

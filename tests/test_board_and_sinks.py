"""Board defaults and expiry, key/value delivery, versioned tables.

The key/value writes and stored positions here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fleetpulse.operators import board as bo
from fleetpulse.operators import positions as po
from fleetpulse.sinks.kv import publish_kv
from fleetpulse.sinks.tables import committed_versions, read_latest, write_next_version

WRITES = "write_id long, written_at timestamp, kv_key string, kv_value string, ttl_s int"


def test_board_defaults_when_nothing_is_live(spark):
    rows = [(1, dt.datetime(2026, 9, 7, 0, 0), "bus:indicators:online_count", "7", 120),
            (2, dt.datetime(2026, 9, 7, 0, 10), "bus:latest_time", "2026-09-07 08:10:00.0", None)]
    w = spark.createDataFrame(rows, WRITES)
    board = bo.dashboard_indicators(w).first()
    assert (board["online_count"], board["top5_lines"], board["avg_speed"], board["traffic_status"],
            board["moving"], board["parking"], board["offline"]) == (0, [], 0.0, "通畅", 0, 0, 90)
    live = bo.current_indicators(w, F.lit("2026-09-07 00:01:00").cast("timestamp")).collect()
    assert [r["kv_key"] for r in live] == ["bus:indicators:online_count"]
    clock = bo.dashboard_clock(w).first()
    assert clock["latest_time"] == dt.datetime(2026, 9, 7, 8, 10)


def test_newer_write_restarts_the_lifetime(spark):
    rows = [(1, dt.datetime(2026, 9, 7, 0, 0), "bus:indicators:online_count", "7", 120),
            (2, dt.datetime(2026, 9, 7, 0, 1), "bus:indicators:online_count", "abc", 120)]
    w = spark.createDataFrame(rows, WRITES)
    at = F.lit("2026-09-07 00:02:30").cast("timestamp")
    assert [r["kv_value"] for r in bo.current_indicators(w, at).collect()] == ["abc"]
    assert bo.dashboard_indicators(w, at).first()["online_count"] == 0


class FileClient:
    """A stand-in key/value store that appends each write to a file."""

    def __init__(self, path):
        self.f = open(path, "a", encoding="utf-8")

    def set(self, key, value, ttl_seconds):
        self.f.write(json.dumps([key, value, ttl_seconds]) + "\n")

    def close(self):
        self.f.close()


def test_position_entries_reach_the_store(spark, scratch_dir):
    stored = spark.createDataFrame(
        [("101", 37.6, 116.8, 30.0, "1路", "moving", dt.datetime(2026, 9, 7, 8), dt.datetime(2026, 9, 7))],
        "vehicle_id string, lat double, lng double, speed double, line string, status string, "
        "gps_time timestamp_ntz, updated_at timestamp")
    rows = bo.position_kv(stored)
    target = os.path.join(scratch_dir, "kv.jsonl")
    publish_kv(rows, lambda: FileClient(target))
    written = [json.loads(x) for x in open(target, encoding="utf-8")]
    assert written[0][0] == "bus:latest:101" and written[0][2] is None
    assert json.loads(written[0][1]) == {"chehao": "101", "lat": 37.6, "lng": 116.8, "speed": 30.0,
                                         "line": "1路", "status": "moving"}
    fc = po.feature_collection(po.stored_features(stored)).first()
    assert fc["count"] == 1 and fc["features"][0]["properties"]["color"] == "green"


def test_versions_are_written_beside_each_other(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_next_version(spark.range(3), path)
    write_next_version(spark.range(5), path)
    assert committed_versions(spark, path) == [0, 1]
    assert read_latest(spark, path).count() == 5

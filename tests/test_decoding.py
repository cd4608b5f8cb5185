"""Decoding of ping, alert and board payloads, including malformed input.

Every payload here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.sources.alerts import ALERT_MESSAGE_SCHEMA, decode_alert_messages
from fleetpulse.sources.board import decode_board_payloads
from fleetpulse.sources.pings import classify_ping_messages
from fleetpulse.sources.playback import valid_requests
from tests.helpers import messages, ping_json

BASE = dict(chehao="101", gpsTime="2022-05-07 07:30:00", lat=37.65, lng=116.8, speed=30.0, line="1路", station="汽车站")


def _classify(spark, payloads):
    rows = classify_ping_messages(messages(spark, payloads)).orderBy("msg_offset").collect()
    return rows


def test_ping_variations(spark):
    payloads = [
        ping_json(**BASE),
        ping_json(**{k: v for k, v in BASE.items() if k != "station"}),
        ping_json(**{**BASE, "chehao": 101, "speed": "12.5"}),
        ping_json(**{**BASE, "speed": None}),
        ping_json(**{**BASE, "speed": "x", "lat": "NaN"}),
        ping_json(**{**BASE, "gpsTime": "junk"}),
        ping_json(**{**BASE, "gpsTime": "2022-05-07T07:30:00"}),
        ping_json(**{**BASE, "gpsTime": "2022-05-07 07:30:00.0"}),
        ping_json(**{**BASE, "line": None}),
        ping_json(**{**BASE, "chehao": "  102 "}),
        ping_json(**{**BASE, "heading": 90, "driver": "007"}),
        b'{"chehao": "101", "gpsTime": "2022-05-07 07:30:00", "lat": 1e400, "lng": 116.8, "speed": 3, "line": "1"}',
    ]
    r = _classify(spark, payloads)
    assert all(x["reason"] is None for x in r)
    assert r[0]["vehicle_id"] == "101" and r[0]["station"] == "汽车站" and r[0]["gps_time"] == dt.datetime(2022, 5, 7, 7, 30)
    assert r[1]["station"] == "未知"
    assert r[2]["vehicle_id"] == "101" and r[2]["speed"] == 12.5 and not r[2]["number_replaced"]
    assert r[3]["speed"] == 0.0 and r[3]["number_replaced"]
    assert r[4]["speed"] == 0.0 and r[4]["lat"] == 0.0 and r[4]["number_replaced"]
    # A bad time becomes the arrival time in local time (UTC+8), whole seconds.
    assert r[5]["time_replaced"] and r[5]["gps_time"] == dt.datetime(2026, 9, 7, 8, 0, 5)
    assert r[6]["time_replaced"]
    assert not r[7]["time_replaced"] and r[7]["gps_time"] == dt.datetime(2022, 5, 7, 7, 30)
    assert r[8]["line"] == "未知"
    assert r[9]["vehicle_id"] == "102"
    assert r[10]["speed"] == 30.0
    assert r[11]["lat"] == 0.0 and r[11]["number_replaced"]


def test_ping_rejects(spark):
    payloads = [
        b'{"chehao":\xff\xfe "8888"}',
        b'{"chehao": "10',
        b'[1, 2]',
        ping_json(**{k: v for k, v in BASE.items() if k != "lng"}),
        ping_json(**{**BASE, "chehao": None}),
        ping_json(**{**BASE, "chehao": "   "}),
        ping_json(**{**BASE, "line": None, "speed": None}),
    ]
    reasons = [x["reason"] for x in _classify(spark, payloads)]
    assert reasons == ["bad_utf8", "bad_json", "bad_json", "missing_key", "missing_vehicle", "missing_vehicle", None]


def test_alert_messages(spark):
    rows = [
        (1, 0, dt.datetime(2026, 9, 7), b'{"time":"2022-05-07 07:30:50.0","type":"\xe8\xb6\x85\xe9\x80\x9f","plate":"105","speed":61,"line":"3\xe8\xb7\xaf","lng":116.8,"lat":37.6}'),
        (2, 0, dt.datetime(2026, 9, 7), b'{"time":"2022-05-07 07:30:51","type":"x","plate":"105","speed":"7.5","line":null,"lng":"bad","lat":1}'),
        (3, 0, dt.datetime(2026, 9, 7), b'{"time":"2022-05-07 07:30:51","type":"x","plate":"105","speed":1,"line":"1"}'),
        (4, 0, dt.datetime(2026, 9, 7), b'{"time":"07:30:51.0","type":"x","plate":"105","speed":1,"line":"1","lng":1,"lat":1}'),
        (5, 0, dt.datetime(2026, 9, 7), b'{"time":"2022-05-07 07:30'),
    ]
    df = spark.createDataFrame(rows, ALERT_MESSAGE_SCHEMA)
    out = decode_alert_messages(df).orderBy("msg_offset").collect()
    assert [r["msg_offset"] for r in out] == [1, 2]
    assert out[0]["alert_type"] == "超速" and out[0]["alert_time"] == dt.datetime(2022, 5, 7, 7, 30, 50)
    assert out[1]["speed"] == 7.5 and out[1]["line"] == "null" and out[1]["lng"] == 0.0


def test_board_payloads(spark):
    rows = [
        (1, dt.datetime(2026, 9, 7), "bus:indicators:online_count", "6", 120),
        (2, dt.datetime(2026, 9, 7), "bus:indicators:online_count", "", 120),
        (3, dt.datetime(2026, 9, 7), "bus:indicators:avg_speed", "35.2", 120),
        (4, dt.datetime(2026, 9, 7), "bus:indicators:avg_speed", "abc|", 120),
        (5, dt.datetime(2026, 9, 7), "bus:indicators:avg_speed", "|缓行", 120),
        (6, dt.datetime(2026, 9, 7), "bus:indicators:avg_speed", "NaN|通畅", 120),
        (7, dt.datetime(2026, 9, 7), "bus:indicators:avg_speed", "24.5|拥堵|x", 120),
        (8, dt.datetime(2026, 9, 7), "bus:indicators:status_dist", '{"moving":7,"parking":2,"offline":-3}', 120),
        (9, dt.datetime(2026, 9, 7), "bus:indicators:status_dist", '{"moving":7,"parking":2', 120),
        (10, dt.datetime(2026, 9, 7), "bus:indicators:top5_lines", '[{"line":"7路","count":11},{"line":"2路","count":3}]', 120),
        (11, dt.datetime(2026, 9, 7), "bus:indicators:top5_lines", '[]', 120),
        (12, dt.datetime(2026, 9, 7), "bus:latest_time", "2026-09-09 11:11:12.0", None),
        (13, dt.datetime(2026, 9, 7), "bus:latest_time", "soon", None),
    ]
    df = spark.createDataFrame(rows, "write_id long, written_at timestamp, kv_key string, kv_value string, ttl_s int")
    out = {r["write_id"]: r for r in decode_board_payloads(df).collect()}
    assert out[1]["parsed"] and out[1]["online_count"] == 6
    assert not out[2]["parsed"] and out[2]["online_count"] is None
    assert out[3]["avg_speed"] == 35.2 and out[3]["traffic_status"] == "通畅"
    assert [out[i]["parsed"] for i in (4, 5, 6)] == [False, False, False]
    assert out[7]["traffic_status"] == "拥堵"
    assert (out[8]["moving"], out[8]["parking"], out[8]["offline"]) == (7, 2, -3)
    assert not out[9]["parsed"]
    assert [(e["line"], e["count"]) for e in out[10]["top5_lines"]] == [("7路", 11), ("2路", 3)]
    assert out[11]["parsed"] and out[11]["top5_lines"] == []
    assert out[12]["latest_time"] == dt.datetime(2026, 9, 9, 11, 11, 12)
    assert not out[13]["parsed"]


def test_playback_request_validation(spark):
    rows = [(1, "2026-09-07", "07:30"), (2, "2026-09-07", "7:5"), (3, "2026-09-07", " 07:30:45 "),
            (4, "2026-09-07", "24:00"), (5, "2026-09-07", ""), (6, "2026-09-07", None), (7, "2026-9-7", "07:30"),
            (8, "2026-02-30", "07:30"), (9, "2026-09-07", "ab:cd")]
    df = spark.createDataFrame(rows, "request_id long, service_date string, clock_text string") \
        .withColumn("requested_at", F.current_timestamp())
    got = {r["request_id"]: r["at"] for r in valid_requests(df).collect()}
    assert got == {1: dt.datetime(2026, 9, 7, 7, 30), 2: dt.datetime(2026, 9, 7, 7, 5),
                   3: dt.datetime(2026, 9, 7, 7, 30)}

"""Window indicators, alerts and positions on fifteen hand-made pings with edge cases.

All pings are at one place on one day, fleet size 90; row 15 arrives after
row 13 although its GPS time is earlier.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import MonitorConfig
from fleetpulse.operators import alerts as al
from fleetpulse.operators import history as hi
from fleetpulse.operators import positions as po
from fleetpulse.operators import windows as wi
from tests.helpers import pings

EDGE = [
    (1, "101", "2022-05-07 07:30:00", 30, "1路"),
    (2, "102", "2022-05-07 07:30:05", 0, "1路"),
    (3, "103", "2022-05-07 07:30:10", 60, "2路"),
    (4, "104", "2022-05-07 07:30:30", 20, "未知"),
    (5, "101", "2022-05-07 07:30:40", 0, "1路"),
    (6, "105", "2022-05-07 07:30:50", 61, "3路"),
    (7, "102", "2022-05-07 07:30:59", 4, "2路"),
    (8, "101", "2022-05-07 07:31:00", 25, "1路"),
    (9, "106", "2022-05-07 07:31:20", -1, "4路"),
    (10, "107", "2022-05-07 07:31:30", 0, "5路"),
    (11, "108", "2022-05-07 07:31:40", 0, "6路"),
    (12, "103", "2022-05-07 07:32:10", 0, "2路"),
    (13, "105", "2022-05-07 07:33:30", 19.5, "3路"),
    (14, "104", "2022-05-07 07:35:05", 36, "未知"),
    (15, "105", "2022-05-07 07:33:10", 0, "3路"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return pings(spark, EDGE)


def test_window_metrics(edge):
    rows = {r["window_start"].strftime("%H:%M"): r for r in wi.window_metrics(edge).collect()}
    expected = {
        "07:30": (5, 35.0, "缓行", 4, 1, 85),
        "07:31": (4, 25.0, "缓行", 1, 3, 86),
        "07:32": (1, None, None, 0, 1, 89),
        "07:33": (1, 19.5, "拥堵", 1, 0, 89),
        "07:35": (1, 36.0, "通畅", 1, 0, 89),
    }
    assert set(rows) == set(expected)
    for k, (online, avg, label, moving, parking, offline) in expected.items():
        r = rows[k]
        assert (r["online_count"], r["avg_speed"], r["traffic_status"], r["moving"], r["parking"], r["offline"]) \
            == (online, avg, label, moving, parking, offline), k


def test_separate_window_operators_agree(edge):
    fused = {r["window_start"]: r for r in wi.window_metrics(edge).collect()}
    for r in wi.online_count_by_window(edge).collect():
        assert fused[r["window_start"]]["online_count"] == r["online_count"]
    for r in wi.average_speed_by_window(edge).collect():
        assert fused[r["window_start"]]["avg_speed"] == pytest.approx(r["avg_speed"])
    assert wi.average_speed_by_window(edge).count() == 4
    shares = wi.status_shares(wi.status_distribution_by_window(edge)).collect()
    assert {(r["status"], r["vehicles"], r["total"]) for r in shares if r["window_start"].minute == 30} \
        == {("moving", 4, 90), ("parking", 1, 90), ("offline", 85, 90)}
    moving_30 = [r["percent"] for r in shares if r["window_start"].minute == 30 and r["status"] == "moving"]
    assert moving_30 == [4.4]


def test_top_lines(edge):
    top = wi.top_lines_by_window(edge).collect()
    by_window = {}
    for r in top:
        by_window.setdefault(r["window_start"].strftime("%H:%M"), []).append((r["rank"], r["line"], r["vehicle_count"]))
    full = [(1, "1路", 2), (2, "2路", 2), (3, "3路", 1), (4, "4路", 1), (5, "5路", 1)]
    for start in ("07:26", "07:28", "07:30"):
        assert sorted(by_window[start]) == full
    assert sorted(by_window["07:32"]) == [(1, "2路", 1), (2, "3路", 1)]
    assert "07:34" not in by_window


def test_alerts_and_latest_positions(edge):
    alerts = {r["msg_offset"]: r["alert_type"] for r in al.speed_alerts(edge).collect()}
    assert alerts == {6: "超速", 7: "低速", 13: "低速"}
    latest = {r["vehicle_id"]: r for r in po.latest_pings(edge).collect()}
    assert latest["105"]["speed"] == 19.5
    assert latest["101"]["speed"] == 25.0 and latest["106"]["speed"] == -1.0


def test_legacy_window_around_instant(spark, edge):
    cfg = MonitorConfig()
    row = hi.indicators_at(spark, edge, "2022-05-07 07:31:00", cfg).first()
    assert row["online_count"] == 6
    assert row["avg_speed"] == 27.5 and row["traffic_status"] == "缓行"
    # 106 is at -1 km/h: neither moving nor parking under the legacy rules.
    assert row["moving"] + row["parking"] == 5
    assert [e["line"] for e in row["top5_lines"]][:1] == ["1"]


def test_snapshot_series_rows(spark, edge):
    s = hi.snapshot_series(spark, edge.withColumnRenamed("msg_offset", "seq"), "2022-05-07 07:30:00",
                           "2022-05-07 07:35:00")
    got = {}
    for r in s.collect():
        got.setdefault(r["at"].strftime("%H:%M"), set()).add((r["plate"], r["gps_time"].strftime("%H:%M:%S")))
    t = {seq: (v, ts[11:]) for seq, v, ts, _, _ in EDGE}
    expected = {"07:30": {1, 2, 3, 4}, "07:31": {4, 6, 7, 8, 9, 10}, "07:32": {10, 11, 12}, "07:33": {15},
                "07:34": {13}, "07:35": {14}}
    for minute, seqs in expected.items():
        assert got[minute] == {t[s] for s in seqs}, minute


def test_empty_instant_gets_defaults(spark, edge):
    row = hi.indicators_at(spark, edge, "2022-05-07 12:00:00").first()
    assert (row["online_count"], row["top5_lines"], row["avg_speed"], row["traffic_status"], row["moving"],
            row["parking"], row["offline"]) == (0, [], 0.0, "通畅", 0, 0, 90)


def test_results_do_not_depend_on_partitioning(edge):
    a = sorted(wi.window_metrics(edge).collect())
    b = sorted(wi.window_metrics(edge.repartition(7, F.col("vehicle_id"))).collect())
    assert a == b

"""Reading archived CSV exports (GB18030, header, columns by name) and cleaning them."""

from __future__ import annotations

import os

from fleetpulse.sources.archive import gps_archive_rejects, normalize_gps_archive, normalize_gps_archive_lenient, read_archive_csv

# Three made-up archive lines: a clean one, one with unknown labels, one with junk numbers.
CSV = """CHEHAO,GPSSHIJIAN_,WEIDU,JINGDU,SUDU,XIANLU,ZHANDIANMINGCHENG,JIASHIYUAN
101,2022-05-07 07:30:00,22590000,70080000,30,1.0,汽车站,007
102.0,2022-05-07 07:30:05,22590000,70080000,0,未知,,008
103,2022-05-07 07:30:10,bad,70080000,bad,,学校,009
"""


def test_gb18030_csv_round(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive.csv")
    with open(path, "w", encoding="gb18030") as f:
        f.write(CSV)
    raw = read_archive_csv(spark, path)
    strict = normalize_gps_archive(raw).orderBy("vehicle_id").collect()
    assert [(r["vehicle_id"], r["lat"], r["lng"], r["speed"], r["line"], r["station"]) for r in strict] == [
        ("101", 37.65, 116.8, 30.0, "1路", "汽车站"), ("102", 37.65, 116.8, 0.0, "未知", "未知")]
    assert [r["reason"] for r in gps_archive_rejects(raw).collect()] == ["bad_coordinate"]
    lenient = {r["vehicle_id"]: r for r in normalize_gps_archive_lenient(raw).collect()}
    assert lenient["103"]["lat"] == 0.0 and lenient["103"]["coords_zeroed"] and lenient["103"]["speed_zeroed"]
    assert lenient["103"]["station"] == "学校"

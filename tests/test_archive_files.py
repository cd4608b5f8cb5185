"""Loading archive CSV files as they arrive in a folder."""

from __future__ import annotations

import os
import shutil

from fleetpulse.streaming.archive_files import load_archive_files, loaded_pings, rejected_lines

# Made-up archive lines: a repeated one, a station with a comma, a quote and a line break, and one without a speed.
FIRST = """CHEHAO,GPSSHIJIAN_,WEIDU,JINGDU,SUDU,XIANLU,ZHANDIANMINGCHENG,JIASHIYUAN
101,2022-05-07 07:30:00,22590000,70080000,30,1.0,汽车站,007
101,2022-05-07 07:30:00,22590000,70080000,30,1.0,汽车站,007
102,2022-05-08 07:30:05,22590000,70080000,0,2,"东门, ""老""
站",008
103,2022-05-08 07:30:10,22590000,70080000,bad,2,学校,009
"""
# Other columns in another order, one of them unknown, and no station.
SECOND = """SUDU,NOTE,XIANLU,JINGDU,WEIDU,GPSSHIJIAN_,CHEHAO
12.5,"a,b",3,70080000,22590000,2022-05-07 09:00:00,104
"""


def deliver(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="gb18030") as f:
        f.write(text)


def found(df) -> list[tuple]:
    return sorted((r.vehicle_id, str(r.service_date), r.lat, r.speed, r.line, r.station) for r in df.collect())


def test_only_new_files_are_loaded(spark, scratch_dir):
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/archive"
    os.mkdir(folder)
    deliver(folder, "第 1+% day[a].csv", FIRST)
    first = [("101", "2022-05-07", 37.65, 30.0, "1路", "汽车站")] * 2 + [("102", "2022-05-08", 37.65, 0.0, "2路", '东门, "老"\n站')]
    assert found(load_archive_files(spark, folder, root)) == first

    deliver(folder, "第 1+% day[a].csv", FIRST + "109,2022-05-07 07:30:00,22590000,70080000,30,1,x,1\n")  # a known name
    deliver(folder, "b.csv", SECOND)
    deliver(folder, "empty.csv", "")
    os.utime(f"{folder}/b.csv", (0, 0))  # an old file that arrives late
    both = first + [("104", "2022-05-07", 37.65, 12.5, "3路", "未知")]
    assert found(load_archive_files(spark, folder, root)) == both
    assert found(load_archive_files(spark, folder, root)) == both
    assert [(r.reason, r.chehao, r.sudu) for r in rejected_lines(spark, root).collect()] == [("bad_speed", "103", "bad")]


def test_a_load_stopped_before_its_commit_is_repeated(spark, scratch_dir):
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/archive"
    os.mkdir(folder)
    deliver(folder, "a.csv", FIRST)
    before = found(load_archive_files(spark, folder, root))
    # The state that a stop between the write and the commit leaves behind.
    shutil.copytree(root, f"{scratch_dir}/stopped", ignore=lambda path, names: names if path.endswith("commits") else [])
    assert found(load_archive_files(spark, folder, f"{scratch_dir}/stopped")) == before


def test_partitions_are_pruned(spark, scratch_dir):
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/archive"
    os.mkdir(folder)
    assert load_archive_files(spark, folder, root).collect() == []
    deliver(folder, "a.csv", FIRST)
    load_archive_files(spark, folder, root)
    day = loaded_pings(spark, root).where("service_date = DATE'2022-05-08'")
    filters = day._jdf.queryExecution().toString().split("PartitionFilters: [")[1].split("]")[0]
    assert "accepted" in filters and "service_date" in filters
    assert found(day) == [("102", "2022-05-08", 37.65, 0.0, "2路", '东门, "老"\n站')]

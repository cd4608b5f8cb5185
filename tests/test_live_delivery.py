"""The alert path and the dashboard store: nothing is lost or repeated when a run is stopped and started again."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from fleetpulse.operators import alerts as al
from fleetpulse.operators import history as hi
from fleetpulse.operators.filters import service_day
from fleetpulse.plans import batch, streams
from fleetpulse.plans.tables import archive_pings, pings
from fleetpulse.streaming import jobs
from tests.compare import rows_of_spark

HISTORY = ["plate", "speed", "alert_type", "alert_time", "lng", "lat", "line"]


def test_alerts_reach_the_history_once(spark, tiny_dir, scratch_dir):
    source = f"{tiny_dir}/ping_messages.parquet"
    want = rows_of_spark(al.speed_alerts(pings(spark, tiny_dir)), HISTORY)
    jobs.start_alert_publisher(spark, source, scratch_dir).awaitTermination()  # stopped before the history was loaded
    assert rows_of_spark(jobs.run_alert_path(spark, source, scratch_dir), HISTORY) == want
    assert rows_of_spark(jobs.run_alert_path(spark, source, scratch_dir), HISTORY) == want


class FileStore:
    """A stand-in store: every write is a line of a file of its own."""

    def __init__(self, folder: str):
        self.file = open(os.path.join(folder, os.urandom(8).hex()), "a", encoding="utf-8")

    def set(self, key, value, ttl_seconds):
        self.file.write(json.dumps([key, value, ttl_seconds]) + "\n")

    def replace_list(self, key, values):
        self.file.write(json.dumps([key, values, None]) + "\n")

    def close(self):
        self.file.close()


def test_board_entries_are_delivered(spark, tiny_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    entries = streams.live_board_store(spark, tiny_dir, f"{scratch_dir}/root", lambda: FileStore(folder)).collect()
    written = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            written |= {key: (value, ttl) for key, value, ttl in map(json.loads, f)}
    single = {r.kv_key: (r.kv_value, r.ttl_s) for r in entries if r.position == 0}
    alerts = [r.kv_value for r in sorted((r for r in entries if r.position), key=lambda r: r.position)]
    assert written == single | {"bus:alerts:list": (alerts, None)}
    assert len(alerts) == 50 and {"bus:latest_time", "bus:indicators:top5_lines", "bus:indicators:avg_speed"} <= set(single)
    again = streams.live_board_store(spark, tiny_dir, f"{scratch_dir}/root")  # resumes: nothing new
    assert sorted(again.collect()) == sorted(entries)


def test_a_day_is_answered_from_its_partition(spark, tiny_dir, scratch_dir):
    archive = f"{scratch_dir}/archive"
    stored = batch.archive_daily_partitions(spark, tiny_dir, target=archive)
    date = str(stored.agg(F.min("service_date")).first()[0])
    got = batch.service_day_playback(spark, tiny_dir, archive=archive, target=f"{scratch_dir}/days")
    one_day = archive_pings(spark, tiny_dir).where(F.to_date("gps_time") == date)
    want = hi.indicator_series(spark, one_day, f"{date} 00:00:00", f"{date} 23:59:00").where("online_count > 0")
    columns = ["at", *hi.INDICATOR_COLUMNS]
    assert rows_of_spark(got, columns) == rows_of_spark(want, columns)
    busy = got.orderBy(F.desc(F.size("alerts")), "at").first()
    alerts = hi.alerts_at(one_day, F.lit(busy["at"]).cast("timestamp_ntz")).orderBy("position").collect()
    assert [tuple(a) for a in busy["alerts"]] == [tuple(a)[1:] for a in alerts] != []
    maps = spark.read.parquet(f"{scratch_dir}/days/maps").groupBy("at").agg(F.count("*").alias("online_count"))
    assert rows_of_spark(maps, ["at", "online_count"]) == rows_of_spark(got, ["at", "online_count"])
    files = service_day(spark.read.parquet(archive), date).select(F.input_file_name()).distinct().collect()
    assert files and all(f"service_date={date}/" in f[0] for f in files)
    plan = service_day(spark.read.parquet(archive), date)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*service_date", plan)

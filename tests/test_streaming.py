"""Streams over several micro-batches equal the batch jobs, survive a restart and replays."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import alerts as al
from fleetpulse.operators import positions as po
from fleetpulse.operators import summaries as su
from fleetpulse.operators import windows as wi
from fleetpulse.sources.pings import decode_ping_messages
from fleetpulse.streaming import jobs
from tests.compare import rows_of_spark

PARTS = 4


@pytest.fixture(scope="module")
def split_source(spark, small_dir, tmp_path_factory):
    """The sf0.01 ping topic cut into files by msg_offset range, so a stream sees several batches."""
    folder = str(tmp_path_factory.mktemp("topic"))
    m = spark.read.parquet(os.path.join(small_dir, "ping_messages.parquet"))
    hi = m.agg(F.max("msg_offset")).first()[0] + 1
    for i in range(PARTS):
        part = m.filter((F.col("msg_offset") * PARTS >= i * hi) & (F.col("msg_offset") * PARTS < (i + 1) * hi))
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    # One flat folder of files, in offset order by name.
    flat = str(tmp_path_factory.mktemp("flat"))
    for i in range(PARTS):
        for name in sorted(os.listdir(f"{folder}/part{i}")):
            if name.endswith(".parquet"):
                os.link(f"{folder}/part{i}/{name}", f"{flat}/{i:03d}-{name}")
    return flat, m


def _same(a, b):
    cols = a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b.select(*cols), cols)


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "r")
    messages = spark.read.parquet(os.path.join(small_dir, "ping_messages.parquet"))
    batch = messages
    fn = jobs.monitor_batch(root, jobs.DEFAULT_CONFIG)
    fn(batch, 0)
    first = {p: spark.read.parquet(f"{root}/tables/{p}").select("msg_offset").count()
             for p in ("alerts", "quarantine")}
    fn(batch, 0)  # the same micro-batch again, as after a failure
    again = {p: spark.read.parquet(f"{root}/tables/{p}").select("msg_offset").count()
             for p in ("alerts", "quarantine")}
    assert first == again
    pings = decode_ping_messages(messages)
    assert again["alerts"] == al.speed_alerts(pings).count()
    _same(po.latest_positions(pings), jobs.read_positions(spark, root))
    _same(su.data_clock(pings), jobs.read_clock(spark, root))


def test_ingest_stream_splits_every_message_once(spark, split_source, tmp_path):
    flat, messages = split_source
    root = str(tmp_path / "i")
    pings = jobs.run_ping_ingest(spark, flat, root, options={"maxFilesPerTrigger": "1"})
    rejects = spark.read.parquet(f"{root}/tables/quarantine").select("msg_offset")
    offsets = pings.select("msg_offset").union(rejects)
    assert offsets.count() == messages.count() == offsets.distinct().count()
    _same(decode_ping_messages(messages), pings)


def test_alert_loader_appends_each_message_once_across_restarts(spark, small_dir, tmp_path):
    from fleetpulse.sources.alerts import decode_alert_messages

    messages = spark.read.parquet(os.path.join(small_dir, "alert_messages.parquet"))
    src = str(tmp_path / "alerts")
    for i in range(3):
        messages.filter(F.col("msg_offset") % 3 == i).coalesce(1).write.parquet(f"{src}/p{i}")
    flat = str(tmp_path / "flat_alerts")
    os.makedirs(flat)
    for i in range(3):
        for n in os.listdir(f"{src}/p{i}"):
            if n.endswith(".parquet"):
                os.link(f"{src}/p{i}/{n}", f"{flat}/{i}-{n}")
    root = str(tmp_path / "loader")
    opts = {"maxFilesPerTrigger": "1"}
    first = jobs.run_alert_history_loader(spark, flat, root, options=opts)
    n = first.count()
    again = jobs.run_alert_history_loader(spark, flat, root, options=opts)  # resumes: nothing new
    assert again.count() == n
    expected = decode_alert_messages(messages)
    _same(expected, again)


def test_indicator_views_hold_the_newest_windows(spark, small_dir, tmp_path):
    import json

    messages = spark.read.parquet(os.path.join(small_dir, "ping_messages.parquet"))
    pings = decode_ping_messages(messages)
    views = {r["indicator"]: r for r in jobs.run_indicator_views(
        spark, os.path.join(small_dir, "ping_messages.parquet"), str(tmp_path / "v")).collect()}
    metrics = wi.window_metrics(pings).orderBy(F.desc("window_start")).first()
    assert views["online_count"]["window_start"] == metrics["window_start"]
    assert views["online_count"]["value"] == str(metrics["online_count"])
    assert json.loads(views["status_dist"]["value"]) == {
        "moving": metrics["moving"], "parking": metrics["parking"], "offline": metrics["offline"]}
    moving = wi.window_metrics(pings).filter(F.col("avg_speed").isNotNull()).orderBy(F.desc("window_start")).first()
    avg, label = views["avg_speed"]["value"].split("|")
    assert float(avg) == moving["avg_speed"] and label == moving["traffic_status"]
    top = wi.top_lines_by_window(pings)
    newest = top.agg(F.max("window_start")).first()[0]
    expected = [{"line": r["line"], "count": r["vehicle_count"]}
                for r in top.filter(F.col("window_start") == newest).orderBy("rank").collect()]
    assert json.loads(views["top5_lines"]["value"]) == expected


def test_streams_without_a_valid_ping_return_no_rows(spark, scratch_dir):
    from fleetpulse.plans import streams
    from fleetpulse.sources.pings import MESSAGE_SCHEMA

    # Made up for the test: a topic whose only message is cut short.
    spark.createDataFrame([(1, 0, None, None, bytearray(b'{"chehao":'))], MESSAGE_SCHEMA) \
        .write.parquet(f"{scratch_dir}/ping_messages.parquet")
    for job in (streams.stream_online_count, streams.stream_top_lines, streams.ping_ingest_stream, streams.stream_speed_alerts,
                streams.stream_indicator_views, streams.monitor_stream_job):
        assert job(spark, scratch_dir).count() == 0

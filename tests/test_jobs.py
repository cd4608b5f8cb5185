"""Jobs over the sf0.01 tables, checked against brute force, round trips and error bounds."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.functions.geo import reproject_wgs84_to_bd09
from fleetpulse.plans import batch as B
from fleetpulse.sources.pings import decode_ping_messages


def test_playback_snapshots_match_brute_force(spark, small_dir):
    got = B.playback_snapshots(spark, small_dir).toPandas()
    req = B._requests(spark, small_dir).toPandas()
    arch = B.normalize_gps_archive(spark, small_dir).toPandas()
    expected = []
    for _, r in req.iterrows():
        at = pd.Timestamp(r["at"])
        c = arch[(arch.gps_time >= at - pd.Timedelta(seconds=30)) & (arch.gps_time <= at + pd.Timedelta(seconds=30))].copy()
        if c.empty:
            continue
        c["d"] = (c.gps_time - at).abs()
        c = c.sort_values(["vehicle_id", "d", "gps_time", "speed", "lat", "lng"]).groupby("vehicle_id").head(1)
        for _, p in c.iterrows():
            expected.append((r["request_id"], p["vehicle_id"], p["gps_time"], p["speed"]))
    have = sorted((r.request_id, r.plate, pd.Timestamp(r.gps_time), r.speed) for r in got.itertuples())
    assert have == sorted((a, b, pd.Timestamp(c), d) for a, b, c, d in expected)
    assert len(have) > 0


def test_approx_counts_within_stated_error(spark, small_dir):
    exact = B.online_count_by_window(spark, small_dir)
    est = B.approx_online_count_by_window(spark, small_dir)
    j = exact.join(est, ["window_start", "window_end"]).toPandas()
    assert len(j) == exact.count()
    err = (j.online_estimate - j.online_count).abs()
    assert (err <= (0.05 * j.online_count).clip(lower=1)).mean() >= 0.99
    assert (err <= 0.15 * j.online_count + 1).all()
    lines = B.line_vehicle_counts(spark, small_dir).join(
        B.approx_line_vehicle_counts(spark, small_dir), ["window_start", "window_end", "line"]).toPandas()
    assert len(lines) == B.line_vehicle_counts(spark, small_dir).count()
    e2 = (lines.vehicle_estimate - lines.vehicle_count).abs()
    assert (e2 <= 0.15 * lines.vehicle_count + 1).all()


def test_replay_messages_decode_back_to_export(spark, small_dir, scratch_dir):
    published = B.archive_replay_publish(spark, small_dir, target=f"{scratch_dir}/replay")
    msgs = published.select(F.col("seq").alias("msg_offset"), F.lit(0).alias("src_partition"),
                            F.current_timestamp().alias("arrival_time"), F.lit(None).cast("string").alias("msg_key"),
                            F.encode("value", "UTF-8").alias("payload"))
    decoded = decode_ping_messages(msgs)
    assert decoded.count() == published.count()
    assert decoded.filter(F.col("time_replaced") | F.col("number_replaced")).count() == 0
    export = spark.read.parquet(f"{scratch_dir}/replay/export")
    back = decoded.select(F.col("msg_offset").alias("seq"), "vehicle_id", "gps_time", "lat", "lng", "speed", "line",
                          "station")
    assert back.exceptAll(export).count() == 0 and export.exceptAll(back).count() == 0


def test_archive_partitions_rerun_replaces_only_its_dates(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/by_date"
    first = B.archive_daily_partitions(spark, small_dir, target=target)
    n = first.count()
    assert n == B.normalize_gps_archive(spark, small_dir).count()
    again = B.archive_daily_partitions(spark, small_dir, target=target)
    assert again.count() == n


def test_alert_merge_is_idempotent(spark, small_dir, scratch_dir):
    from fleetpulse.operators import alerts as al
    from fleetpulse.sources.alerts import HISTORY_COLUMNS, decode_alert_messages

    decoded = decode_alert_messages(spark.read.parquet(os.path.join(small_dir, "alert_messages.parquet")),
                                    keep_arrival=True)
    history = spark.read.parquet(os.path.join(small_dir, "alert_history.parquet"))
    fresh = al.alert_history_merge(decoded, history)
    grown = history.select(*HISTORY_COLUMNS).unionByName(fresh.select(*HISTORY_COLUMNS))
    assert al.alert_history_merge(decoded, grown).count() == 0
    dedup = al.alert_history_dedup(history)
    assert al.alert_history_dedup(dedup).count() == dedup.count()


def test_latest_positions_reproject_only_the_chosen_ping(spark, small_dir):
    pings = decode_ping_messages(spark.read.parquet(os.path.join(small_dir, "ping_messages.parquet")))
    latest = B.latest_positions(spark, small_dir)
    per_ping = reproject_wgs84_to_bd09(pings).select("vehicle_id", "gps_time", F.col("bd_lat").alias("lat"),
                                                     F.col("bd_lng").alias("lng"))
    assert latest.join(per_ping, ["vehicle_id", "gps_time", "lat", "lng"], "left_anti").count() == 0

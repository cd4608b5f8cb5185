"""Daily summaries and feed-quality reports over typed pings and raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, UNKNOWN, MonitorConfig
from fleetpulse.functions.rounding import mean_of
from fleetpulse.functions.times import instant_to_local


def vehicle_daily_summary(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per vehicle and service day: pings, first/last report, movement, top speed, alerts, routes."""
    s = F.col("speed")
    return pings.groupBy("vehicle_id", F.to_date("gps_time").alias("service_date")).agg(
        F.count("*").alias("ping_count"),
        F.min("gps_time").alias("first_gps_time"),
        F.max("gps_time").alias("last_gps_time"),
        F.count_if(s > 0).alias("moving_pings"),
        F.max(s).alias("max_speed"),
        F.count_if(s > cfg.high_speed).alias("over_speed_pings"),
        F.count_if((s > 0) & (s < cfg.low_speed)).alias("low_speed_pings"),
        F.count_distinct(F.when(F.col("line") != UNKNOWN, F.col("line"))).alias("line_count"),
    )


def line_daily_summary(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per line and service day: vehicles, pings, average moving speed, speed alerts."""
    s = F.col("speed")
    return pings.groupBy("line", F.to_date("gps_time").alias("service_date")).agg(
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.count("*").alias("ping_count"),
        mean_of(F.sum(F.when(s > 0, s)), F.count_if(s > 0)).alias("avg_moving_speed"),
        F.count_if(s > cfg.high_speed).alias("over_speed_pings"),
        F.count_if((s > 0) & (s < cfg.low_speed)).alias("low_speed_pings"),
    )


def line_switch_vehicles(pings: DataFrame) -> DataFrame:
    """Vehicles that reported on two or more known lines in one service day."""
    distinct = pings.filter(F.col("line") != UNKNOWN) \
        .select("vehicle_id", F.to_date("gps_time").alias("service_date"), "line").distinct()
    return distinct.groupBy("vehicle_id", "service_date").agg(F.sort_array(F.collect_list("line")).alias("lines")) \
        .select("vehicle_id", "service_date", F.size("lines").cast("long").alias("line_count"), "lines") \
        .filter(F.col("line_count") >= 2)


def feed_latency_profile(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, late_after_s: float = 120.0) -> DataFrame:
    """Per GPS date and hour: how late pings reached the broker (seconds, may be negative)."""
    arrival_local = instant_to_local(F.col("arrival_time"), cfg.local_zone)
    lag = F.timestamp_diff("MICROSECOND", F.col("gps_time"), arrival_local) / 1e6
    timed = pings.filter(~F.col("time_replaced")).withColumn("lag_s", lag)
    return timed.groupBy(F.to_date("gps_time").alias("service_date"), F.hour("gps_time").alias("hour")).agg(
        F.count("*").alias("ping_count"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late_count"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("mean_lag_s"),
    )


def resent_ping_report(messages: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payloads delivered two or more times, with copies, first offset and arrival span.

    A first pass groups only a 64-bit hash and the length of each raw
    payload, so the shuffle carries a few bytes per message and nothing is
    parsed; only messages whose hash repeats are then decoded (for their
    vehicle) and grouped by their exact bytes.
    """
    from fleetpulse.sources.pings import classify_ping_messages

    keyed = messages.select("msg_offset", "arrival_time", "payload",
                            F.xxhash64("payload").alias("_h"), F.length("payload").alias("_len"))
    repeated = keyed.groupBy("_h", "_len").agg(F.count("*").alias("_c")).filter(F.col("_c") >= 2).select("_h", "_len")
    candidates = keyed.join(repeated, ["_h", "_len"], "left_semi")
    decoded = classify_ping_messages(candidates.select("msg_offset", "arrival_time", "payload"), cfg)
    return decoded.groupBy("payload").agg(
        F.count("*").alias("copies"),
        F.min_by("msg_offset", F.struct("arrival_time", "msg_offset")).alias("first_offset"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
        F.first(F.when(F.col("reason").isNull(), F.col("vehicle_id")), ignorenulls=True).alias("vehicle_id"),
    ).filter(F.col("copies") >= 2)


def data_clock(pings: DataFrame) -> DataFrame:
    """The GPS time of the ping that arrived last (ties: greatest offset); no row without pings."""
    return pings.agg(
        F.max_by("gps_time", F.struct("arrival_time", "msg_offset")).alias("latest_gps_time"),
        F.count("*").alias("_n"),
    ).filter(F.col("_n") > 0).select("latest_gps_time")


def vehicle_offline_gaps(pings: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Stretches of a service day in which a vehicle sent no ping for at least ``min_gap_seconds``.

    Consecutive pings of one vehicle and day are paired with ``lag``; the
    window is partitioned by vehicle *and* day, so even the busiest vehicle
    contributes one bounded partition per day.
    """
    day = pings.select("vehicle_id", F.to_date("gps_time").alias("service_date"), "gps_time").distinct()
    w = Window.partitionBy("vehicle_id", "service_date").orderBy("gps_time")
    paired = day.withColumn("gap_start", F.lag("gps_time").over(w))
    gap = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gps_time"))
    return paired.filter(F.col("gap_start").isNotNull() & (gap >= min_gap_seconds)).select(
        "vehicle_id", "service_date", "gap_start", F.col("gps_time").alias("gap_end"), gap.cast("long").alias("gap_s"))


def feed_archive_reconciliation(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Per vehicle and day, how many pings both sources hold and how many only one of them.

    A ping is told by its vehicle and GPS time. Feed pings whose time was replaced have none and are left out.
    """
    def of(source: str, pings: DataFrame) -> DataFrame:
        return pings.select("vehicle_id", "gps_time", *[F.lit(name == source).alias(name) for name in ("in_feed", "in_archive")])

    known = of("in_feed", feed.filter(~F.col("time_replaced"))).union(of("in_archive", archive)) \
        .groupBy("vehicle_id", "gps_time").agg(F.max("in_feed").alias("in_feed"), F.max("in_archive").alias("in_archive"))
    return known.groupBy("vehicle_id", F.to_date("gps_time").alias("service_date")).agg(
        F.count_if(F.col("in_feed") & F.col("in_archive")).alias("in_both"),
        F.count_if(~F.col("in_archive")).alias("feed_only"), F.count_if(~F.col("in_feed")).alias("archive_only"))

"""Speed alerts: raising them from pings and keeping the alert history clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, LOW_SPEED, OVER_SPEED, MonitorConfig
from fleetpulse.functions.geo import reproject_wgs84_to_bd09
from fleetpulse.sources.alerts import HISTORY_COLUMNS

IDENTITY = ["plate", "alert_time", "alert_type", "speed"]
FEED_COLUMNS = ["plate", "speed", "alert_type", "alert_time", "lng", "lat", "line"]


def alert_type(speed, cfg: MonitorConfig = DEFAULT_CONFIG):
    """Over-speed above ``high``, low speed strictly between 0 and ``low``, else null."""
    return (F.when(speed > cfg.high_speed, F.lit(OVER_SPEED))
            .when((speed > 0) & (speed < cfg.low_speed), F.lit(LOW_SPEED)))


def speed_alerts(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, keep_arrival: bool = False) -> DataFrame:
    """One alert per qualifying ping with its BD-09 position; no de-duplication."""
    typed = pings.withColumn("alert_type", alert_type(F.col("speed"), cfg)).filter(F.col("alert_type").isNotNull())
    bd = reproject_wgs84_to_bd09(typed, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select(
        "msg_offset", F.col("gps_time").alias("alert_time"), "alert_type",
        F.col("vehicle_id").alias("plate"), "speed", "line",
        F.col("bd_lng").alias("lng"), F.col("bd_lat").alias("lat"), *["arrival_time"] * keep_arrival,
    )


def alert_history_dedup(history: DataFrame) -> DataFrame:
    """One row per group of equal alerts, keeping the smallest ``alert_id``."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.min("alert_id").alias("alert_id")) \
        .select("alert_id", *HISTORY_COLUMNS)


def alerts_by_line_hour(deduped: DataFrame) -> DataFrame:
    """Alert and distinct-vehicle counts per date, hour, line and alert type."""
    return deduped.groupBy(
        F.to_date("alert_time").alias("service_date"), F.hour("alert_time").alias("hour"), "line", "alert_type",
    ).agg(F.count("*").alias("alert_count"), F.count_distinct("plate").alias("vehicle_count"))


def recent_alerts(history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` rows with the greatest ``alert_id`` (insert order), newest first."""
    top = history.orderBy(F.desc("alert_id")).limit(n)
    w = Window.orderBy(F.desc("alert_id"))
    return top.withColumn("position", F.row_number().over(w).cast("int")) \
        .select("position", "alert_id", *FEED_COLUMNS)


def update_alert_feed(feed: DataFrame, new_alerts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest of the new alerts, then the newest feed rows to fill up to ``n``.

    ``feed`` has ``position`` (1 = newest); ``new_alerts`` has ``arrival_time``
    and ``msg_offset``, newest being the latest arrival then greatest offset.
    """
    fresh = new_alerts.orderBy(F.desc("arrival_time"), F.desc("msg_offset")).limit(n).select(
        F.lit(0).alias("_src"), F.col("arrival_time").alias("_t"), F.col("msg_offset").alias("_o"),
        F.lit(0).alias("_p"), *FEED_COLUMNS)
    kept = feed.orderBy("position").limit(n).select(
        F.lit(1).alias("_src"), F.lit(None).cast("timestamp").alias("_t"), F.lit(None).cast("long").alias("_o"),
        F.col("position").alias("_p"), *FEED_COLUMNS)
    both = fresh.unionByName(kept).orderBy("_src", F.desc("_t"), F.desc("_o"), "_p").limit(n)
    w = Window.orderBy("_src", F.desc("_t"), F.desc("_o"), "_p")
    return both.withColumn("position", F.row_number().over(w).cast("int")).select("position", *FEED_COLUMNS)


def alert_history_merge(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Decoded alerts whose identity is not yet stored, one per identity.

    Among redelivered messages with one identity the earliest arrival (then
    smallest offset) wins.
    """
    first = decoded.groupBy(*IDENTITY).agg(
        F.min_by(F.struct("msg_offset", "lng", "lat", "line"), F.struct("arrival_time", "msg_offset")).alias("m"))
    stored = history.select(*IDENTITY).distinct()
    fresh = first.join(stored, IDENTITY, "left_anti")
    return fresh.select(F.col("m.msg_offset").alias("msg_offset"), "plate", "speed", "alert_type", "alert_time",
                        F.col("m.lng").alias("lng"), F.col("m.lat").alias("lat"), F.col("m.line").alias("line"))


def backfill_alerts(archive_pings: DataFrame, history: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                    first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Alerts recomputed from archive pings that the history does not hold yet."""
    p = archive_pings
    if first_date:
        p = p.filter(F.col("gps_time") >= F.lit(first_date).cast("date").cast("timestamp_ntz"))
    if last_date:
        p = p.filter(F.col("gps_time") < F.date_add(F.lit(last_date).cast("date"), 1).cast("timestamp_ntz"))
    # Both bounds are half-open on whole days, the shape that prunes date partitions.
    typed = p.select(
        F.col("vehicle_id").alias("plate"), F.col("gps_time").alias("alert_time"),
        alert_type(F.col("speed"), cfg).alias("alert_type"), "speed", "lat", "lng", "line",
    ).filter(F.col("alert_type").isNotNull())
    first = typed.groupBy(*IDENTITY).agg(F.min_by(F.struct("lat", "lng", "line"), F.struct("lat", "lng", "line")).alias("m"))
    stored = history.select(*IDENTITY).distinct()
    fresh = first.join(stored, IDENTITY, "left_anti").select(*IDENTITY, "m.lat", "m.lng", "m.line")
    bd = reproject_wgs84_to_bd09(fresh, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select("plate", "speed", "alert_type", "alert_time", F.col("bd_lng").alias("lng"),
                     F.col("bd_lat").alias("lat"), "line")

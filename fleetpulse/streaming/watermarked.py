"""Window indicators with Spark's own streaming state and a lateness bound.

This is the bounded-state form of the live metrics: a watermark on event
time lets Spark close windows and evict their state, and two chained
aggregations (by window and vehicle, then by window) run in append mode, so
each window is emitted once when it closes and written by the exactly-once
file sink. Pings later than ``lateness`` behind the greatest event time seen
are dropped, and the newest windows stay open until later data arrives; use
the exact views in :mod:`fleetpulse.streaming.views` when no ping may be
dropped.

``time_domain="event"`` windows by GPS time (local wall clock converted to
an instant); ``"arrival"`` windows by broker arrival time, where nothing is
late except across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.functions.labels import traffic_status
from fleetpulse.functions.rounding import mean_of
from fleetpulse.functions.times import instant_to_local, local_to_instant


def with_time_domain(pings: DataFrame, mode: str = "event", lateness: str = "2 minutes",
                     cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds a watermarked ``event_time`` instant: GPS time (``event``) or arrival time (``arrival``)."""
    if mode == "event":
        t = local_to_instant(F.col("gps_time"), cfg.local_zone)
    elif mode == "arrival":
        t = F.col("arrival_time")
    else:
        raise ValueError(f"unknown time domain {mode!r}")
    return pings.withColumn("event_time", t).withWatermark("event_time", lateness)


def watermarked_window_metrics(pings: DataFrame, mode: str = "event", lateness: str = "2 minutes",
                               cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming window metrics in append mode; window bounds in the domain's own clock."""
    timed = with_time_domain(pings, mode, lateness, cfg)
    moving = F.col("speed") > 0
    per_vehicle = timed.groupBy(F.window("event_time", f"{cfg.window_seconds} seconds").alias("window"),
                                "vehicle_id").agg(
        F.max_by("speed", F.struct("event_time", "msg_offset")).alias("last_speed"),
        F.sum(F.when(moving, F.col("speed"))).alias("s"),
        F.count_if(moving).alias("n"),
    )
    per_window = per_vehicle.groupBy("window").agg(
        F.count("*").alias("online_count"),
        F.count_if(F.col("last_speed") > 0).alias("moving"),
        F.sum("s").alias("_sum"), F.sum("n").alias("_n"),
    )
    avg = mean_of(F.col("_sum"), F.col("_n"))
    if mode == "event":
        start = instant_to_local(F.col("window.start"), cfg.local_zone)
        end = instant_to_local(F.col("window.end"), cfg.local_zone)
    else:
        start, end = F.col("window.start"), F.col("window.end")
    return per_window.select(
        start.alias("window_start"), end.alias("window_end"), "online_count", "moving",
        (F.col("online_count") - F.col("moving")).alias("parking"),
        (F.lit(cfg.fleet_size) - F.col("online_count")).alias("offline"),
        avg.alias("avg_speed"), traffic_status(avg, cfg).alias("traffic_status"),
    )


def start_watermarked_metrics(spark: SparkSession, pings: DataFrame, root: str, mode: str = "event",
                              lateness: str = "2 minutes", cfg: MonitorConfig = DEFAULT_CONFIG,
                              available_now: bool = True) -> StreamingQuery:
    """Writes closed windows to ``root/tables/watermarked_metrics`` with the Parquet file sink."""
    out = watermarked_window_metrics(pings, mode, lateness, cfg)
    writer = out.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{root}/checkpoint") \
        .option("path", f"{root}/tables/watermarked_metrics")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

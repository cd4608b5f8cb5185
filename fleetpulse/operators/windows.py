"""Windowed fleet indicators over typed pings.

Tumbling windows are ``window_seconds`` of GPS time, half-open, starting on
the epoch grid. "Last" ping means the greatest ``(gps_time, msg_offset)``;
archive pings, which have no offset, break ties by the greatest speed.

The fused :func:`window_metrics` aggregates twice: first by window and
vehicle (a small partial per vehicle-minute, so one chatty vehicle never
becomes a hot key), then by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import (
    DEFAULT_CONFIG, MOVING, OFFLINE, PARKING, UNKNOWN, MonitorConfig,
)
from fleetpulse.functions.labels import motion_status, traffic_status
from fleetpulse.functions.rounding import mean_of
from fleetpulse.functions.times import floor_to_step


def _order_key(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, time_col: str = "gps_time",
                size_seconds: int | None = None) -> DataFrame:
    size = size_seconds or cfg.window_seconds
    start = floor_to_step(F.col(time_col), size)
    return pings.withColumns({
        "window_start": start,
        "window_end": F.timestamp_add("SECOND", F.lit(size), start),
    })


def vehicle_window_partials(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                            time_col: str = "gps_time",
                            order: tuple[str, ...] = ("gps_time", "msg_offset")) -> DataFrame:
    """One row per window and vehicle: last ping, and exact sum (speed units) and count of moving speeds."""
    w = with_window(pings, cfg, time_col)
    moving = F.col("speed") > 0
    return w.groupBy("window_start", "window_end", "vehicle_id").agg(
        F.max_by(F.struct(F.col(time_col).alias("t"), F.col("speed").alias("s")), _order_key(order)).alias("last"),
        F.sum(F.when(moving, F.col("speed"))).alias("moving_speed_sum"),
        F.count_if(moving).alias("moving_pings"),
    )


def combine_window_partials(partials: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-window online, moving, parking, offline and average moving speed."""
    agg = partials.groupBy("window_start", "window_end").agg(
        F.count("*").alias("online_count"),
        F.count_if(F.col("last.s") > 0).alias("moving"),
        F.sum("moving_speed_sum").alias("_sum"),
        F.sum("moving_pings").alias("_n"),
    )
    avg = mean_of(F.col("_sum"), F.col("_n"))
    return agg.select(
        "window_start", "window_end", "online_count", "moving",
        (F.col("online_count") - F.col("moving")).alias("parking"),
        (F.lit(cfg.fleet_size) - F.col("online_count")).alias("offline"),
        avg.alias("avg_speed"),
        traffic_status(avg, cfg).alias("traffic_status"),
        F.col("_n").alias("moving_pings"),
    )


WINDOW_METRIC_COLUMNS = [
    "window_start", "window_end", "online_count", "moving", "parking", "offline", "avg_speed", "traffic_status",
]


def window_metrics(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, time_col: str = "gps_time",
                   order: tuple[str, ...] = ("gps_time", "msg_offset")) -> DataFrame:
    """Online, moving, parked, offline and average moving speed per window, in one pass."""
    return combine_window_partials(vehicle_window_partials(pings, cfg, time_col, order), cfg) \
        .select(*WINDOW_METRIC_COLUMNS)


def online_count_by_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct vehicles per tumbling window; empty windows give no row."""
    return with_window(pings, cfg).groupBy("window_start", "window_end") \
        .agg(F.count_distinct("vehicle_id").alias("online_count"))


def average_speed_by_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean speed of moving pings per window, labelled; windows without movement give no row."""
    moving = with_window(pings.filter(F.col("speed") > 0), cfg)
    agg = moving.groupBy("window_start", "window_end").agg(
        mean_of(F.sum(F.col("speed")), F.count("*")).alias("avg_speed"),
        F.count("*").alias("moving_pings"))
    return agg.select("window_start", "window_end", "avg_speed",
                      traffic_status(F.col("avg_speed"), cfg).alias("traffic_status"), "moving_pings")


def last_status_per_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The status shown by each vehicle's last ping in each window."""
    p = vehicle_window_partials(pings, cfg)
    return p.select(
        "window_start", "window_end", "vehicle_id",
        F.col("last.t").alias("last_gps_time"), F.col("last.s").alias("last_speed"),
        motion_status(F.col("last.s")).alias("status"),
    )


def status_distribution_by_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Moving, parked and offline vehicles per window against the fleet size (not clamped)."""
    return window_metrics(pings, cfg).select("window_start", "window_end", "moving", "parking", "offline")


def status_shares(distribution: DataFrame) -> DataFrame:
    """One row per window and status with the total and the share in percent (one decimal)."""
    from fleetpulse.functions.rounding import round_tenths_exact

    total = F.col("moving") + F.col("parking") + F.col("offline")
    long = distribution.select(
        "window_start", total.alias("total"),
        F.explode(F.array(
            F.struct(F.lit(MOVING).alias("status"), F.col("moving").alias("vehicles")),
            F.struct(F.lit(PARKING).alias("status"), F.col("parking").alias("vehicles")),
            F.struct(F.lit(OFFLINE).alias("status"), F.col("offline").alias("vehicles")),
        )).alias("s"),
    )
    pct = F.when(F.col("total") > 0,
                 round_tenths_exact(F.col("s.vehicles") / F.col("total") * 100.0, ties="up")) \
        .otherwise(F.lit(0.0))
    return long.select("window_start", F.col("s.status").alias("status"),
                       F.col("s.vehicles").alias("vehicles"), "total", pct.alias("percent"))


def _sliding_slices(pings: DataFrame, cfg: MonitorConfig, time_col: str) -> tuple[DataFrame, int]:
    from math import gcd

    g = gcd(cfg.slide_size_seconds, cfg.slide_step_seconds)
    return pings.withColumn("_slice", floor_to_step(F.col(time_col), g)), g


def _slices_to_windows(df: DataFrame, cfg: MonitorConfig) -> DataFrame:
    w = F.window("_slice", f"{cfg.slide_size_seconds} seconds", f"{cfg.slide_step_seconds} seconds")
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w", "_slice")


def line_sightings(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, time_col: str = "gps_time") -> DataFrame:
    """The distinct (slice, line, vehicle) triples of ``pings``; a slice is the gcd of window size and step."""
    sliced, _ = _sliding_slices(pings, cfg, time_col)
    return sliced.select("_slice", "line", "vehicle_id").dropDuplicates()


def count_sightings(sightings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct vehicles per sliding window and line; only the triples are expanded into their windows, never raw pings."""
    return _slices_to_windows(sightings, cfg).groupBy("window_start", "window_end", "line") \
        .agg(F.count_distinct("vehicle_id").alias("vehicle_count"))


def line_vehicle_counts(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                        time_col: str = "gps_time") -> DataFrame:
    """Distinct vehicles per line in sliding windows (a ping lies in size/step windows)."""
    return count_sightings(line_sightings(pings, cfg, time_col), cfg)


def rank_top_lines(counts: DataFrame, k: int) -> DataFrame:
    """Top ``k`` lines per window by count descending, then line text ascending."""
    w = Window.partitionBy("window_start").orderBy(F.desc("vehicle_count"), F.asc("line"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "line", "vehicle_count")


def top_lines_by_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, k: int | None = None) -> DataFrame:
    """The ``k`` lines with the most distinct vehicles per sliding window, unknown line excluded."""
    known = pings.filter(F.col("line") != UNKNOWN)
    return rank_top_lines(line_vehicle_counts(known, cfg), k or cfg.top_k)


def approx_online_count_by_window(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                                  lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per tumbling window (mergeable sketches)."""
    return with_window(pings, cfg).groupBy("window_start", "window_end").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", lg_config_k)).alias("online_estimate"))


def approx_line_vehicle_counts(pings: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                               lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per line and sliding window.

    One sketch is built per (slice, line) and the sketches of a window's
    slices are unioned, so no exact vehicle set is ever held.
    """
    sliced, _ = _sliding_slices(pings, cfg, "gps_time")
    sketches = sliced.groupBy("_slice", "line").agg(F.hll_sketch_agg("vehicle_id", lg_config_k).alias("sk"))
    return _slices_to_windows(sketches, cfg).groupBy("window_start", "window_end", "line").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("vehicle_estimate"))


def congestion_minutes_by_day(avg_speed_windows: DataFrame) -> DataFrame:
    """Per calendar date of the window, the number of windows with each congestion label."""
    return avg_speed_windows.groupBy(F.to_date("window_start").alias("service_date"), "traffic_status") \
        .agg(F.count("*").alias("window_count"))

"""Row filters and projections shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, UNKNOWN, MonitorConfig


def time_range(pings: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Pings with ``start <= gps_time <= end`` (local times); an absent bound is not applied."""
    out = pings
    if start is not None:
        out = out.filter(F.col("gps_time") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.filter(F.col("gps_time") <= F.lit(end).cast("timestamp_ntz"))
    return out


def service_day(stored: DataFrame, date: str) -> DataFrame:
    """Pings of one day of a table that is partitioned by ``service_date``; no other partition is read."""
    return stored.filter(F.col("service_date") == F.lit(date).cast("date"))


def around_instant(pings: DataFrame, at: Column, tolerance_seconds: int = 30) -> DataFrame:
    """Pings within ``tolerance_seconds`` of instant ``at``, both ends included."""
    lo = F.timestamp_add("SECOND", F.lit(-tolerance_seconds), at)
    hi = F.timestamp_add("SECOND", F.lit(tolerance_seconds), at)
    return pings.filter((F.col("gps_time") >= lo) & (F.col("gps_time") <= hi))


def moving_pings(pings: DataFrame) -> DataFrame:
    """Pings with speed > 0."""
    return pings.filter(F.col("speed") > 0)


def known_line_pings(pings: DataFrame) -> DataFrame:
    """Pings on a known line (neither null nor the unknown label)."""
    return pings.filter(F.col("line").isNotNull() & (F.col("line") != UNKNOWN))


def decode_coordinates(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, lat: str = "lat",
                       lng: str = "lng") -> DataFrame:
    """Fixed-point coordinates (degrees times 600,000) as degrees."""
    return raw.withColumns({lat: F.col(lat) / cfg.coordinate_scale, lng: F.col(lng) / cfg.coordinate_scale})


def time_ordered(pings: DataFrame) -> DataFrame:
    """Pings sorted by GPS time (range-partitioned sort), ties by vehicle."""
    return pings.orderBy("gps_time", "vehicle_id")

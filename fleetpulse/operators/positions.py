"""Vehicle map positions: per-ping projection, latest per vehicle, merges and GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.geo import reproject_wgs84_to_bd09
from fleetpulse.functions.labels import marker_color, motion_status, status_color

LATEST_COLUMNS = ["vehicle_id", "gps_time", "lat", "lng", "speed", "line", "status"]
STORED_COLUMNS = ["vehicle_id", "lat", "lng", "speed", "line", "status", "gps_time", "updated_at"]


def vehicle_positions(pings: DataFrame) -> DataFrame:
    """Every ping as a BD-09 map position with motion status and marker colour."""
    bd = reproject_wgs84_to_bd09(pings, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select(
        "msg_offset", "vehicle_id", "gps_time", F.col("bd_lng").alias("lng"), F.col("bd_lat").alias("lat"),
        "speed", "line", motion_status(F.col("speed")).alias("status"), marker_color(F.col("speed")).alias("color"),
    )


def latest_pings(pings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each vehicle's ping with the greatest (gps_time, msg_offset); partial aggregation per task."""
    fields = ["gps_time", "lat", "lng", "speed", "line", *extra]
    last = pings.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*fields), F.struct("gps_time", "msg_offset")).alias("p"))
    return last.select("vehicle_id", *[F.col(f"p.{f}").alias(f) for f in fields])


def latest_positions(pings: DataFrame) -> DataFrame:
    """The last known BD-09 position of every vehicle ever seen; nothing expires.

    The latest ping is chosen first and only that row is reprojected.
    """
    last = latest_pings(pings)
    bd = reproject_wgs84_to_bd09(last, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select("vehicle_id", "gps_time", F.col("bd_lat").alias("lat"), F.col("bd_lng").alias("lng"),
                     "speed", "line", motion_status(F.col("speed")).alias("status"))


def position_updates(pings: DataFrame) -> DataFrame:
    """Latest positions with ``updated_at`` set to the arrival time of the chosen ping."""
    last = latest_pings(pings, extra=("arrival_time",))
    bd = reproject_wgs84_to_bd09(last, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select("vehicle_id", F.col("bd_lat").alias("lat"), F.col("bd_lng").alias("lng"), "speed", "line",
                     motion_status(F.col("speed")).alias("status"), "gps_time",
                     F.col("arrival_time").alias("updated_at"))


def upsert_positions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Reporting vehicles take their update; all other stored rows are kept unchanged."""
    kept = current.select(*STORED_COLUMNS).join(updates.select("vehicle_id"), "vehicle_id", "left_anti")
    return updates.select(*STORED_COLUMNS).unionByName(kept)


def stale_positions(stored: DataFrame, as_of: Column, max_age_seconds: int = 1800) -> DataFrame:
    """Stored positions older than ``max_age_seconds`` before ``as_of`` (local time)."""
    age = F.timestamp_diff("SECOND", F.col("gps_time"), as_of)
    limit = F.timestamp_add("SECOND", F.lit(-max_age_seconds), as_of)
    return stored.filter(F.col("gps_time") < limit).select(
        "vehicle_id", "gps_time", age.cast("long").alias("age_s"), "line", "status")


def geojson_feature(plate: Column, lng: Column, lat: Column, speed: Column, line: Column, color: Column) -> Column:
    """A GeoJSON point feature struct at ``[lng, lat]``."""
    return F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(lng, lat).alias("coordinates")).alias("geometry"),
        F.struct(plate.alias("plate"), speed.alias("speed"), line.alias("line"), color.alias("color"))
        .alias("properties"),
    )


def stored_features(stored: DataFrame) -> DataFrame:
    """Stored positions (already BD-09) as features keyed by plate."""
    return stored.select(
        F.col("vehicle_id").alias("plate"), "line",
        geojson_feature(F.col("vehicle_id"), F.col("lng"), F.col("lat"), F.col("speed"), F.col("line"),
                        status_color(F.col("status"))).alias("feature"),
    )


def _ordered_features(plate: str = "plate", feature: str = "feature") -> Column:
    pairs = F.sort_array(F.collect_list(F.struct(F.col(plate).alias("k"), F.col(feature).alias("f"))))
    return F.transform(pairs, lambda e: e["f"])


def feature_collection(features: DataFrame) -> DataFrame:
    """All features as one collection ordered by plate, with a count."""
    return features.agg(
        F.lit("FeatureCollection").alias("type"), F.count("*").alias("count"), _ordered_features().alias("features"))


def feature_collections_by(features: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """One ordered feature collection per value of ``key``."""
    return features.groupBy(key).agg(F.count("*").alias(count_name), _ordered_features().alias("features"))

"""The dashboard's key/value entries, from the tables that the monitor keeps.

``position`` is 0 for single values and counts from 1 in the list of alerts. The
newest indicators and the clock live for a while after each write; vehicle
positions and the list stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.operators.board import position_kv
from fleetpulse.sinks.topics import encode_alert_messages
from fleetpulse.streaming import jobs

ENTRY_SCHEMA = "kv_key string, position int, kv_value string, ttl_s int"


def _entries(rows: DataFrame, key: Column, value: Column, ttl: int | None, position: Column | int = 0) -> DataFrame:
    at = position if isinstance(position, Column) else F.lit(position)
    return rows.select(key.alias("kv_key"), at.cast("int").alias("position"), value.alias("kv_value"), F.lit(ttl).cast("int").alias("ttl_s"))


def indicator_entries(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The newest value of every indicator."""
    views = jobs.read_indicator_views(spark, root, cfg=cfg)
    return _entries(views, F.concat(F.lit("bus:indicators:"), "indicator"), F.col("value"), cfg.indicator_ttl_seconds)


def fleet_entries(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT_CONFIG, vehicles: DataFrame | None = None) -> DataFrame:
    """The clock, the newest alerts and the positions of all vehicles, or of those in ``vehicles``."""
    found = spark.createDataFrame([], ENTRY_SCHEMA)
    clock, feed, positions = jobs.read_clock(spark, root), jobs.read_alert_feed(spark, root), jobs.read_positions(spark, root)
    if clock is not None:
        text = F.concat(F.date_format("latest_gps_time", "yyyy-MM-dd HH:mm:ss"), F.lit(".0"))
        found = found.union(_entries(clock, F.lit("bus:latest_time"), text, cfg.indicator_ttl_seconds))
    if feed is not None:
        found = found.union(_entries(encode_alert_messages(feed), F.lit("bus:alerts:list"), F.col("value"), None, F.col("position")))
    if positions is not None:
        if vehicles is not None:
            positions = positions.join(vehicles.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
        found = found.union(_entries(position_kv(positions), F.col("kv_key"), F.col("kv_value"), None))
    return found


def board_entries(spark: SparkSession, root: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Everything that the store holds."""
    return indicator_entries(spark, root, cfg).union(fleet_entries(spark, root, cfg))

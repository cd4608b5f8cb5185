"""The dashboard's key/value view: current values, defaults and payload texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import (
    DEFAULT_CONFIG, FREE_FLOW, KEY_AVG_SPEED, KEY_CLOCK, KEY_ONLINE, KEY_POSITION_PREFIX, KEY_STATUS,
    KEY_TOP_LINES, MonitorConfig,
)
from fleetpulse.sources.board import TOP_LINES_TYPE, board_fields
from fleetpulse.functions.times import parse_cut_time


def _newest(writes: DataFrame) -> DataFrame:
    return writes.groupBy("kv_key").agg(
        F.max_by(F.struct("kv_value", "written_at", "ttl_s", "write_id"), F.struct("written_at", "write_id")).alias("w"))


def _as_of(writes: DataFrame, as_of: Column | None) -> Column:
    return as_of if as_of is not None else writes.agg(F.max("written_at")).scalar()


def current_indicators(writes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The live value of each key at ``as_of`` (default: the greatest write time).

    The newest write at or before ``as_of`` wins; it is live when it has no
    time to live or ``as_of`` is before its expiry.
    """
    t = _as_of(writes, as_of)
    newest = _newest(writes.filter(F.col("written_at") <= t))
    expires = F.when(F.col("w.ttl_s").isNotNull(),
                     F.timestamp_add("SECOND", F.col("w.ttl_s"), F.col("w.written_at")))
    return newest.select(
        "kv_key", F.col("w.kv_value").alias("kv_value"), F.col("w.written_at").alias("written_at"),
        expires.alias("expires_at"),
    ).filter(F.col("expires_at").isNull() | (t < F.col("expires_at")))


def dashboard_indicators(writes: DataFrame, as_of: Column | None = None,
                         cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: the indicator board at ``as_of``, with defaults for missing or unreadable values."""
    live = current_indicators(writes, as_of)
    f = board_fields(F.col("kv_key"), F.col("kv_value"))
    decoded = live.select("kv_key", *[c.alias(n) for n, c in f.items()]).filter(F.col("parsed"))

    def pick(key: str, field: str) -> Column:
        return F.max_by(F.col(field), F.when(F.col("kv_key") == key, F.lit(1)))

    row = decoded.agg(
        pick(KEY_ONLINE, "online_count").alias("online_count"),
        pick(KEY_TOP_LINES, "top5_lines").alias("top5_lines"),
        pick(KEY_AVG_SPEED, "avg_speed").alias("avg_speed"),
        pick(KEY_AVG_SPEED, "traffic_status").alias("traffic_status"),
        pick(KEY_STATUS, "moving").alias("moving"),
        pick(KEY_STATUS, "parking").alias("parking"),
        pick(KEY_STATUS, "offline").alias("offline"),
        F.max(F.when(F.col("kv_key") == KEY_AVG_SPEED, 1)).alias("_has_speed"),
        F.max(F.when(F.col("kv_key") == KEY_STATUS, 1)).alias("_has_status"),
    )
    has_speed = F.col("_has_speed").isNotNull()
    has_status = F.col("_has_status").isNotNull()
    return row.select(
        F.coalesce("online_count", F.lit(0).cast("long")).alias("online_count"),
        F.coalesce("top5_lines", F.array().cast(TOP_LINES_TYPE)).alias("top5_lines"),
        F.when(has_speed, F.col("avg_speed")).otherwise(F.lit(0.0)).alias("avg_speed"),
        F.when(has_speed, F.col("traffic_status")).otherwise(F.lit(FREE_FLOW)).alias("traffic_status"),
        F.when(has_status, F.col("moving")).otherwise(F.lit(0).cast("long")).alias("moving"),
        F.when(has_status, F.col("parking")).otherwise(F.lit(0).cast("long")).alias("parking"),
        F.when(has_status, F.col("offline")).otherwise(F.lit(cfg.fleet_size).cast("long")).alias("offline"),
    )


def dashboard_clock(writes: DataFrame) -> DataFrame:
    """One row: the newest clock text and its parsed local time (the value never expires)."""
    newest = writes.filter(F.col("kv_key") == KEY_CLOCK).agg(
        F.max_by("kv_value", F.struct("written_at", "write_id")).alias("latest_time_text"))
    return newest.select("latest_time_text", parse_cut_time(F.col("latest_time_text")).alias("latest_time"))


def speed_payload(avg_speed: Column, label: Column) -> Column:
    """``<avg>|<label>`` with the unrounded average in shortest round-trip form."""
    return F.concat(avg_speed.cast("string"), F.lit("|"), label)


def encode_indicator_payloads(metrics: DataFrame, top_lines: DataFrame) -> DataFrame:
    """Window results rendered as the dashboard key/value payload texts."""
    per_window = metrics.select(
        "window_start",
        F.explode(F.array(
            F.struct(F.lit(KEY_ONLINE).alias("kv_key"), F.col("online_count").cast("string").alias("kv_value")),
            F.struct(F.lit(KEY_STATUS).alias("kv_key"),
                     F.to_json(F.struct("moving", "parking", "offline")).alias("kv_value")),
            F.struct(F.lit(KEY_AVG_SPEED).alias("kv_key"),
                     speed_payload(F.col("avg_speed"), F.col("traffic_status")).alias("kv_value")),
        )).alias("kv"),
    ).select("window_start", "kv.kv_key", "kv.kv_value").filter(F.col("kv_value").isNotNull())
    tops = top_lines.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct("rank", "line", "vehicle_count"))).alias("r"))
    top_rows = tops.select(
        "window_start", F.lit(KEY_TOP_LINES).alias("kv_key"),
        F.to_json(F.transform("r", lambda e: F.struct(e["line"].alias("line"), e["vehicle_count"].alias("count"))))
        .alias("kv_value"))
    return per_window.unionByName(top_rows)


def position_kv(stored: DataFrame) -> DataFrame:
    """Stored positions as ``bus:latest:<id>`` entries that never expire."""
    value = F.to_json(F.struct(F.col("vehicle_id").alias("chehao"), "lat", "lng", "speed", "line", "status"))
    return stored.select(F.concat(F.lit(KEY_POSITION_PREFIX), F.col("vehicle_id")).alias("kv_key"),
                         value.alias("kv_value"), F.lit(None).cast("int").alias("ttl_s"))

"""Archived ping CSV lines -> typed pings, strict and lenient, with a quarantine.

All archive columns are text. Coordinates are fixed-point (degrees times
600,000). Values are trimmed before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.functions.labels import route_label, station_label
from fleetpulse.functions.numbers import decimal_value, finite, integer_text
from fleetpulse.functions.times import parse_archive_time
from fleetpulse.sources.staging import parse_once

RAW_COLUMNS = [
    "chehao", "gpsshijian_", "weidu", "jingdu", "sudu", "xianlu", "zhandianmingcheng", "jiashiyuan",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
PING_COLUMNS = ["vehicle_id", "gps_time", "lat", "lng", "speed", "line", "station"]

BAD_VEHICLE = "bad_vehicle"
BAD_TIME = "bad_time"
BAD_COORDINATE = "bad_coordinate"
BAD_SPEED = "bad_speed"


def read_archive_csv(spark: SparkSession, path: str | list[str], encoding: str = "GB18030",
                     header: list[str] | None = None) -> DataFrame:
    """Reads archive CSV files with the same header, every column as text, selected by name.

    Column names are matched case-insensitively; a missing optional column
    (station, driver) becomes null. Quoted texts may hold commas, line breaks and
    doubled quotes. GB18030 needs ``spark.sql.legacy.javaCharsets=true`` on the session.
    With the names of the ``header`` given, Spark needn't look for them first.
    """
    reader = spark.read.option("header", True).option("encoding", encoding).option("multiLine", True).option("escape", '"')
    if header:
        reader = reader.schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))]))
    raw = reader.csv(path)
    by_lower = {name.lower().strip("\ufeff "): c for name, c in zip(header or raw.columns, raw.columns)}
    cols = []
    for name in RAW_COLUMNS:
        if name in by_lower:
            cols.append(F.col(f"`{by_lower[name]}`").cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return raw.select(*cols)


def classify_archive(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds parsed columns and ``reason`` (null when the line parses) to raw lines."""
    # Stage 1 parses each text field once; stage 2 checks and derives.
    staged = parse_once(raw.select(*RAW_COLUMNS), RAW_COLUMNS, {
        "_vehicle": decimal_value(F.col("chehao")),
        "_gps": parse_archive_time(F.col("gpsshijian_")),
        "_lat": decimal_value(F.col("weidu")),
        "_lng": decimal_value(F.col("jingdu")),
        "_speed": decimal_value(F.col("sudu")),
    }).select(*RAW_COLUMNS, "_gps", *[finite(F.col(c)).alias(c) for c in ("_vehicle", "_lat", "_lng", "_speed")])
    vehicle = F.col("_vehicle")
    gps = F.col("_gps")
    lat, lng, speed = F.col("_lat"), F.col("_lng"), F.col("_speed")
    reason = (
        F.when(vehicle.isNull(), F.lit(BAD_VEHICLE))
        .when(gps.isNull(), F.lit(BAD_TIME))
        .when(lat.isNull() | lng.isNull(), F.lit(BAD_COORDINATE))
        .when(speed.isNull(), F.lit(BAD_SPEED))
    )
    return staged.select(
        *RAW_COLUMNS,
        reason.alias("reason"),
        integer_text(F.col("chehao")).alias("vehicle_id"),
        gps.alias("gps_time"),
        (lat / cfg.coordinate_scale).alias("lat"),
        (lng / cfg.coordinate_scale).alias("lng"),
        speed.alias("speed"),
        route_label(F.col("xianlu")).alias("line"),
        station_label(F.col("zhandianmingcheng")).alias("station"),
    )


def normalize_gps_archive(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed pings for every line whose vehicle, time, coordinates and speed parse."""
    return classify_archive(raw, cfg).filter(F.col("reason").isNull()).select(*PING_COLUMNS)


def gps_archive_rejects(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines that :func:`normalize_gps_archive` rejects, raw text and first failing field."""
    return classify_archive(raw, cfg).filter(F.col("reason").isNotNull()).select("reason", *RAW_COLUMNS)


def normalize_gps_archive_lenient(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Preview cleaning: bad coordinates become 0,0 and a bad speed 0, with flags.

    Lines whose vehicle or time does not parse are left out.
    """
    c = classify_archive(raw, cfg).filter(F.col("vehicle_id").isNotNull() & F.col("gps_time").isNotNull())
    coords_bad = F.col("lat").isNull() | F.col("lng").isNull()
    return c.select(
        "vehicle_id", "gps_time",
        F.when(coords_bad, F.lit(0.0)).otherwise(F.col("lat")).alias("lat"),
        F.when(coords_bad, F.lit(0.0)).otherwise(F.col("lng")).alias("lng"),
        F.coalesce(F.col("speed"), F.lit(0.0)).alias("speed"),
        "line", "station",
        coords_bad.alias("coords_zeroed"),
        F.col("speed").isNull().alias("speed_zeroed"),
    )

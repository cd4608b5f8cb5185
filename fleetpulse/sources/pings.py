"""Ping topic messages -> typed pings, plus a quarantine of undecodable messages.

A message is accepted when its payload is valid UTF-8 holding one JSON object
with the keys ``chehao``, ``gpsTime``, ``lat``, ``lng``, ``speed`` and
``line`` and a non-blank vehicle number. Accepted messages never fail the
job: bad numbers become 0.0 and bad times the arrival time in local time, and
each replacement is flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import DEFAULT_CONFIG, UNKNOWN, MonitorConfig
from fleetpulse.functions.numbers import decimal_value, finite
from fleetpulse.functions.times import instant_to_local, parse_ping_time, truncate_seconds
from fleetpulse.sources.staging import object_keys, parse_once

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Every payload field is read as text so that numbers, quoted numbers and junk
# can be told apart after parsing.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("chehao", "gpsTime", "lat", "lng", "speed", "line", "station")
])
REQUIRED_KEYS = ("chehao", "gpsTime", "lat", "lng", "speed", "line")

PING_COLUMNS = [
    "msg_offset", "arrival_time", "vehicle_id", "gps_time", "lat", "lng", "speed", "line",
    "station", "time_replaced", "number_replaced",
]
REJECT_COLUMNS = ["msg_offset", "arrival_time", "reason", "payload"]

BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
MISSING_VEHICLE = "missing_vehicle"


def strip_blank(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def classify_ping_messages(messages: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parses every message once; ``reason`` is null for accepted messages.

    The result carries both the decoded ping columns and the raw payload, so
    one scan feeds :func:`decode_ping_messages` and :func:`ping_message_rejects`.
    """
    text = F.col("payload").cast("string")
    parsed = parse_once(messages, ["msg_offset", "arrival_time", "payload"], {
        "_utf8": F.is_valid_utf8(text),
        "_keys": object_keys(text),
        "_j": F.from_json(text, PAYLOAD_SCHEMA),
    })
    # Stage 1: every text field is parsed exactly once into its own column.
    staged = parse_once(parsed, ["msg_offset", "arrival_time", "payload", "_utf8", "_keys"], {
        "_vehicle": strip_blank(F.col("_j.chehao")),
        "_gps": parse_ping_time(F.col("_j.gpsTime")),
        **{f"_{k}": decimal_value(F.col(f"_j.{k}")) for k in ("lat", "lng", "speed")},
        "_line": F.col("_j.line"),
        "_station": F.col("_j.station"),
    })
    # Stage 2: reasons, replacements and flags from the parsed columns.
    keys = F.col("_keys")
    vehicle = F.col("_vehicle")
    has_all = F.lit(True)
    for key in REQUIRED_KEYS:
        has_all = has_all & F.array_contains(keys, key)
    reason = (
        F.when(~F.col("_utf8"), F.lit(BAD_UTF8))
        .when(keys.isNull(), F.lit(BAD_JSON))
        .when(~has_all, F.lit(MISSING_KEY))
        .when(vehicle.isNull() | (vehicle == ""), F.lit(MISSING_VEHICLE))
    )
    numbers = staged.select(
        "*", *[finite(F.col(f"_{k}")).alias(f"_{k}_ok") for k in ("lat", "lng", "speed")])
    arrival_local = truncate_seconds(instant_to_local(F.col("arrival_time"), cfg.local_zone))
    return numbers.select(
        "msg_offset", "arrival_time", "payload",
        reason.alias("reason"),
        vehicle.alias("vehicle_id"),
        F.coalesce(F.col("_gps"), arrival_local).alias("gps_time"),
        F.coalesce(F.col("_lat_ok"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("_lng_ok"), F.lit(0.0)).alias("lng"),
        F.coalesce(F.col("_speed_ok"), F.lit(0.0)).alias("speed"),
        F.coalesce(F.col("_line"), F.lit(UNKNOWN)).alias("line"),
        F.coalesce(F.col("_station"), F.lit(UNKNOWN)).alias("station"),
        F.col("_gps").isNull().alias("time_replaced"),
        (F.col("_lat_ok").isNull() | F.col("_lng_ok").isNull() | F.col("_speed_ok").isNull()).alias("number_replaced"),
    )


def decode_ping_messages(messages: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed pings, one per accepted message; resent payloads stay separate rows."""
    return pings_from_classified(classify_ping_messages(messages, cfg))


def ping_message_rejects(messages: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Messages that cannot be decoded, each with the first reason that applies."""
    return rejects_from_classified(classify_ping_messages(messages, cfg))


def pings_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*PING_COLUMNS)


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_ping_stream(spark: SparkSession, source: str, options: dict[str, str] | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Ping messages as a streaming DataFrame with the message schema.

    ``fmt="kafka"`` subscribes to a topic (``source`` is the topic name and
    ``options`` carries ``kafka.bootstrap.servers`` and friends) starting from
    the latest offset unless told otherwise; the Kafka columns are renamed to
    the message schema. Any other format reads files from the folder
    ``source`` with the explicit message schema.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "latest")
        raw = spark.readStream.format("kafka").option("subscribe", source).options(**options).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("src_partition"),
            F.col("timestamp").alias("arrival_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").alias("payload"),
        )
    return read_file_stream(spark, source, MESSAGE_SCHEMA, fmt, options)


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """A file stream of ``source``: a folder, or a single file read through its folder's glob filter."""
    options = dict(options or {})
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        options.setdefault("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return spark.readStream.format(fmt).schema(schema).options(**options).load(source)

"""Alert topic messages -> alert history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.numbers import finite_number
from fleetpulse.functions.times import parse_cut_time
from fleetpulse.sources.staging import object_keys, parse_once

ALERT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])
ALERT_PAYLOAD_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in ("time", "type", "plate", "speed", "line", "lng", "lat")
])
ALERT_KEYS = ("time", "type", "plate", "speed", "line", "lng", "lat")
ALERT_COLUMNS = ["msg_offset", "plate", "speed", "alert_type", "alert_time", "lng", "lat", "line"]
HISTORY_COLUMNS = ["plate", "speed", "alert_type", "alert_time", "lng", "lat", "line"]


def decode_alert_messages(messages: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One history row per well-formed alert message; malformed ones are skipped.

    A message is well formed when it is UTF-8 JSON with all seven keys and a
    time that, cut at the first '.', reads as local ``yyyy-MM-dd HH:mm:ss``.
    JSON null text fields become the text ``null``; numbers that do not read
    become 0.0.
    """
    text = F.col("payload").cast("string")
    parsed = parse_once(messages, ["msg_offset", "arrival_time"], {
        "_utf8": F.is_valid_utf8(text),
        "_keys": object_keys(text),
        "_j": F.from_json(text, ALERT_PAYLOAD_SCHEMA),
    })
    has_all = F.col("_keys").isNotNull()
    for key in ALERT_KEYS:
        has_all = has_all & F.array_contains(F.col("_keys"), key)
    parsed = parse_once(parsed, ["msg_offset", "arrival_time", "_utf8", "_keys", "_j"],
                        {"_time": parse_cut_time(F.col("_j.time"))})
    alert_time = F.col("_time")

    def text_field(name: str):
        return F.coalesce(F.col(f"_j.{name}"), F.lit("null"))

    def number_field(name: str):
        return F.coalesce(finite_number(F.col(f"_j.{name}")), F.lit(0.0))

    cols = [
        "msg_offset",
        text_field("plate").alias("plate"),
        number_field("speed").alias("speed"),
        text_field("type").alias("alert_type"),
        alert_time.alias("alert_time"),
        number_field("lng").alias("lng"),
        number_field("lat").alias("lat"),
        text_field("line").alias("line"),
    ]
    if keep_arrival:
        cols.insert(1, "arrival_time")
    return parsed.filter(F.col("_utf8") & has_all & alert_time.isNotNull()).select(*cols)

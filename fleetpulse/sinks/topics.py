"""Encoding pings and alerts as topic messages and publishing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_ping_messages(pings: DataFrame) -> DataFrame:
    """Adds ``value``: the seven-field ping JSON (local time text, numbers, text)."""
    value = F.to_json(F.struct(
        F.col("vehicle_id").alias("chehao"),
        F.date_format("gps_time", "yyyy-MM-dd HH:mm:ss").alias("gpsTime"),
        "lat", "lng", "speed", "line", "station",
    ))
    return pings.withColumn("value", value)


def encode_alert_messages(alerts: DataFrame) -> DataFrame:
    """Adds ``value``: alert JSON with the time as local ``yyyy-MM-dd HH:mm:ss.0``."""
    value = F.to_json(F.struct(
        F.concat(F.date_format("alert_time", "yyyy-MM-dd HH:mm:ss"), F.lit(".0")).alias("time"),
        F.col("alert_type").alias("type"), "plate", "speed", "line", "lng", "lat",
    ))
    return alerts.withColumn("value", value)


def publish_messages(messages: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Writes ``key, value`` messages to a Kafka topic, or to a Parquet folder.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) the
    rows go to Kafka; otherwise ``target`` is a folder and the rows are
    written as one ordered Parquet data set, replacing an earlier attempt.
    """
    if kafka_options:
        # Messages of one key and day are written by one task in ``seq`` order, so each
        # vehicle's pings of a day reach its topic partition in order, and no task holds
        # more than one vehicle-day, however busy the vehicle.
        ordered = messages
        if "seq" in messages.columns and "gps_time" in messages.columns:
            ordered = messages.repartition("key", F.to_date("gps_time")).sortWithinPartitions("seq")
        ordered.select(F.col("key").cast("string"), F.col("value").cast("string")) \
            .write.format("kafka").options(**kafka_options).save()
        return
    messages.write.mode("overwrite").parquet(target)

"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.sources.archive import normalize_gps_archive
from fleetpulse.sources.pings import classify_ping_messages, decode_ping_messages


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def pings(spark: SparkSession, base: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed pings decoded from the ping topic table."""
    return decode_ping_messages(table(spark, base, "ping_messages"), cfg)


def classified_messages(spark: SparkSession, base: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    return classify_ping_messages(table(spark, base, "ping_messages"), cfg)


def archive_pings(spark: SparkSession, base: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed pings from the archived CSV lines (strict cleaning)."""
    return normalize_gps_archive(table(spark, base, "gps_archive"), cfg)

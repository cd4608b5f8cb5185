"""Classification and label cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.config import (
    CONGESTED, DEFAULT_CONFIG, FREE_FLOW, GREEN, MOVING, PARKING, RED, ROUTE_SUFFIX, SLOW,
    UNKNOWN, MonitorConfig,
)
from fleetpulse.functions.numbers import integer_text


def traffic_status(avg_speed: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> Column:
    """Free-flowing above 35, slow from 25 to 35 inclusive, congested below; null stays null."""
    return (
        F.when(avg_speed > cfg.free_flow_above, F.lit(FREE_FLOW))
        .when(avg_speed >= cfg.slow_from, F.lit(SLOW))
        .when(avg_speed < cfg.slow_from, F.lit(CONGESTED))
    )


def motion_status(speed: Column) -> Column:
    """``moving`` when speed > 0, else ``parking`` (zero, negative and null speeds)."""
    return F.when(speed > 0, F.lit(MOVING)).otherwise(F.lit(PARKING))


def marker_color(speed: Column) -> Column:
    """Map marker colour: green when moving, red otherwise."""
    return F.when(speed > 0, F.lit(GREEN)).otherwise(F.lit(RED))


def status_color(status: Column) -> Column:
    """Marker colour for a stored status text."""
    return F.when(status == F.lit(MOVING), F.lit(GREEN)).otherwise(F.lit(RED))


def route_label(route_text: Column) -> Column:
    """An archive route number (``7.0``) as ``7路``; text that is no number is unknown."""
    return F.coalesce(F.concat(integer_text(route_text), F.lit(ROUTE_SUFFIX)), F.lit(UNKNOWN))


def station_label(station: Column) -> Column:
    """Null, blank or unknown station becomes the unknown label; else trimmed text."""
    trimmed = F.trim(station)
    return F.when(trimmed.isNull() | (trimmed == "") | (trimmed == UNKNOWN), F.lit(UNKNOWN)).otherwise(trimmed)


def strip_route_suffix(line: Column) -> Column:
    """Route label without its trailing suffix (``7路`` -> ``7``); other text unchanged."""
    return F.regexp_replace(line, ROUTE_SUFFIX + "$", "")

"""WGS-84 -> GCJ-02 -> BD-09 reprojection as column expressions.

The GCJ-02 offset is applied everywhere, with no bounds check for points
outside China, and BD-09 adds a polar offset on top of GCJ-02. Longitude
comes first in every pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Krasovsky 1940 ellipsoid: semi-major axis in metres and first eccentricity squared.
SEMI_MAJOR_AXIS = 6378245.0
ECCENTRICITY_SQ = 0.00669342162296594323
# BD-09 polar offset: angular factor and the final shifts in degrees.
BD_FACTOR = 3000.0 * math.pi / 180.0
BD_LNG_SHIFT = 0.0065
BD_LAT_SHIFT = 0.006

_PI = math.pi


def _sin(x: Column) -> Column:
    return F.sin(x)


def _shared_wave(x: Column) -> Column:
    return (20.0 * _sin(6.0 * _PI * x) + 20.0 * _sin(2.0 * _PI * x)) * 2.0 / 3.0


def _north_offset(x: Column, y: Column) -> Column:
    return (
        -100.0 + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * F.sqrt(F.abs(x))
        + _shared_wave(x)
        + (20.0 * _sin(_PI * y) + 40.0 * _sin(_PI * y / 3.0)) * 2.0 / 3.0
        + (160.0 * _sin(_PI * y / 12.0) + 320.0 * _sin(_PI * y / 30.0)) * 2.0 / 3.0
    )


def _east_offset(x: Column, y: Column) -> Column:
    return (
        300.0 + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * F.sqrt(F.abs(x))
        + _shared_wave(x)
        + (20.0 * _sin(_PI * x) + 40.0 * _sin(_PI * x / 3.0)) * 2.0 / 3.0
        + (150.0 * _sin(_PI * x / 12.0) + 300.0 * _sin(_PI * x / 30.0)) * 2.0 / 3.0
    )


def wgs84_to_gcj02(lng: Column, lat: Column) -> tuple[Column, Column]:
    """GCJ-02 (lng, lat) for WGS-84 degrees."""
    x = lng - 105.0
    y = lat - 35.0
    r = lat / 180.0 * _PI
    m = 1.0 - ECCENTRICITY_SQ * F.pow(F.sin(r), 2)
    east = _east_offset(x, y)
    north = _north_offset(x, y)
    gcj_lng = lng + 180.0 * east / (SEMI_MAJOR_AXIS / F.sqrt(m) * F.cos(r) * _PI)
    gcj_lat = lat + 180.0 * north / (SEMI_MAJOR_AXIS * (1.0 - ECCENTRICITY_SQ) / F.pow(m, 1.5) * _PI)
    return gcj_lng, gcj_lat


def gcj02_to_bd09(lng: Column, lat: Column) -> tuple[Column, Column]:
    """BD-09 (lng, lat) for GCJ-02 degrees."""
    z = F.sqrt(lng * lng + lat * lat) + 0.00002 * F.sin(BD_FACTOR * lat)
    t = F.atan2(lat, lng) + 0.000003 * F.cos(BD_FACTOR * lng)
    return z * F.cos(t) + BD_LNG_SHIFT, z * F.sin(t) + BD_LAT_SHIFT


def reproject_wgs84_to_gcj02(df: DataFrame, lng: str = "lng", lat: str = "lat",
                             out_lng: str = "gcj_lng", out_lat: str = "gcj_lat") -> DataFrame:
    """Adds GCJ-02 columns for the WGS-84 columns ``lng``/``lat``."""
    g_lng, g_lat = wgs84_to_gcj02(F.col(lng), F.col(lat))
    return df.withColumns({out_lng: g_lng, out_lat: g_lat})


def reproject_gcj02_to_bd09(df: DataFrame, lng: str = "gcj_lng", lat: str = "gcj_lat",
                            out_lng: str = "bd_lng", out_lat: str = "bd_lat") -> DataFrame:
    """Adds BD-09 columns for the GCJ-02 columns ``lng``/``lat``."""
    b_lng, b_lat = gcj02_to_bd09(F.col(lng), F.col(lat))
    return df.withColumns({out_lng: b_lng, out_lat: b_lat})


def reproject_wgs84_to_bd09(df: DataFrame, lng: str = "lng", lat: str = "lat",
                            out_lng: str = "bd_lng", out_lat: str = "bd_lat") -> DataFrame:
    """Adds BD-09 columns for WGS-84 columns, through GCJ-02.

    The GCJ-02 step is materialised in its own projection so that each
    intermediate value is computed once per row.
    """
    tmp_lng, tmp_lat = "__gcj_lng", "__gcj_lat"
    staged = reproject_wgs84_to_gcj02(df, lng, lat, tmp_lng, tmp_lat)
    return reproject_gcj02_to_bd09(staged, tmp_lng, tmp_lat, out_lng, out_lat).drop(tmp_lng, tmp_lat)

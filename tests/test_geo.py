"""Reprojection against published coordinate vectors (WGS-84, GCJ-02, BD-09)."""

from __future__ import annotations

import pytest

from fleetpulse.functions.geo import reproject_gcj02_to_bd09, reproject_wgs84_to_bd09, reproject_wgs84_to_gcj02

VECTORS = [
    ((116.8, 37.65), (116.805783, 37.650721), (116.812347, 37.656457)),
    ((116.404, 39.915), (116.410244, 39.916404), (116.416627, 39.922700)),
    ((105.0, 35.0), (105.003286, 34.999099), (105.009667, 35.005404)),
    ((0.0, 0.0), (0.015498, 0.002728), (0.022001, 0.008729)),
]


def test_vectors(spark):
    df = spark.createDataFrame([v[0] for v in VECTORS], "lng double, lat double")
    gcj = reproject_wgs84_to_gcj02(df).collect()
    bd = reproject_wgs84_to_bd09(df).collect()
    for (_, g, b), rg, rb in zip(VECTORS, gcj, bd):
        assert (round(rg["gcj_lng"], 6), round(rg["gcj_lat"], 6)) == pytest.approx(g, abs=1e-6)
        assert (round(rb["bd_lng"], 6), round(rb["bd_lat"], 6)) == pytest.approx(b, abs=1e-6)


def test_composition_equals_two_steps(spark):
    df = spark.createDataFrame([v[0] for v in VECTORS], "lng double, lat double")
    two = reproject_gcj02_to_bd09(reproject_wgs84_to_gcj02(df)).collect()
    one = reproject_wgs84_to_bd09(df).collect()
    for a, b in zip(two, one):
        assert a["bd_lng"] == b["bd_lng"] and a["bd_lat"] == b["bd_lat"]

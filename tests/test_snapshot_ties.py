"""Of reports that differ only in their route, the snapshot shows the first by the text without its suffix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.operators.history import snapshot_at


def test_routes_decide_last(spark):
    noon = dt.datetime(2026, 9, 7, 12)
    rows = [("1", noon, 37.6, 116.8, 20.0, line, "S") for line in ("71路", "7路")]
    pings = spark.createDataFrame(rows, "vehicle_id string, gps_time timestamp_ntz, lat double, lng double, speed double, line string, station string")
    assert [r.line for r in snapshot_at(pings, F.lit(noon).cast("timestamp_ntz")).collect()] == ["7"]

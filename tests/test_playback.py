"""Playback answers are made once per instant, however many requests ask for it."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetpulse.operators import history as hi
from fleetpulse.plans import batch as B
from tests.helpers import pings


@pytest.mark.parametrize("job", [B.playback_feature_collections, B.legacy_playback_query])
def test_fleet_maps_are_not_shuffled_per_request(spark, tiny_dir, job):
    plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(at" in plan
    assert "hashpartitioning(request_id" not in plan


def test_requests_for_one_minute_share_its_answer(spark):
    seen = pings(spark, [(0, "b", "2026-09-07 08:00:10", 70, "7路"), (1, "a", "2026-09-07 07:59:50", 0, "7路"),
                         (2, "a", "2026-09-07 08:00:05", 30, "7路")])
    busy, quiet = dt.datetime(2026, 9, 7, 8, 0), dt.datetime(2026, 9, 7, 9, 0)
    requests = spark.createDataFrame([(1, busy), (2, busy), (3, quiet)], "request_id long, at timestamp_ntz")
    maps = {r["request_id"]: r for r in hi.playback_feature_collections(seen, requests).collect()}
    assert [(i, maps[i]["count"], [f["properties"]["plate"] for f in maps[i]["features"]]) for i in sorted(maps)] == [
        (1, 2, ["a", "b"]), (2, 2, ["a", "b"]), (3, 0, [])]
    answers = {r["request_id"]: r for r in hi.playback_answers(hi.candidates_for_requests(seen, requests), requests).collect()}
    assert {i: a["features"] for i, a in answers.items()} == {i: m["features"] for i, m in maps.items()}
    assert [(answers[i]["online_count"], len(answers[i]["alerts"])) for i in (1, 2, 3)] == [(2, len(answers[1]["alerts"]))] * 2 + [(0, 0)]
    assert answers[1]["alerts"]

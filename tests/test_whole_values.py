"""Values are read whole: nothing may follow a JSON value, and long numbers keep their digits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.numbers import integer_text
from fleetpulse.plans import batch
from fleetpulse.sources.board import decode_board_payloads
from fleetpulse.sources.pings import classify_ping_messages
from fleetpulse.streaming.jobs import _alerts_with_arrival
from fleetpulse.config import DEFAULT_CONFIG
from tests.helpers import messages, ping_json


def test_trailing_text_is_no_json_object(spark):
    good = ping_json(chehao="7", gpsTime="2026-09-07 08:00:00", lat=1, lng=2, speed=70, line="1路", station="S")
    got = classify_ping_messages(messages(spark, [good, good + b" \n", good + b" x", good + good, good + b"," + good])).orderBy("msg_offset")
    assert [r.reason for r in got.collect()] == [None, None, "bad_json", "bad_json", "bad_json"]


def test_board_lines_are_text(spark):
    # Made-up board values.
    values = ['[{"line":"7","count":1}]', '[{"line":7,"count":1}]', '[{"line":"7","count":1}] x', "[]"]
    df = spark.createDataFrame([(i, "bus:indicators:top5_lines", v) for i, v in enumerate(values)], "write_id long, kv_key string, kv_value string")
    assert [r.parsed for r in decode_board_payloads(df).orderBy("write_id").collect()] == [True, False, False, True]


def test_long_numbers(spark):
    texts = ["7.0", "-0.5", " 12345678901234567 ", "1e30", "12345678901234567890.9", "K7", "1e400", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(integer_text(F.col("t"))).collect()
    assert [r[0] for r in got] == ["7", "0", "12345678901234567", "1" + "0" * 30, "12345678901234567890", None, None, None]


@pytest.mark.parametrize("job", [batch.alert_history_merge, batch.backfill_alerts_from_archive])
def test_inserting_again_adds_nothing(spark, tiny_dir, scratch_dir, job):
    first = job(spark, tiny_dir, target=f"{scratch_dir}/t").count()
    assert first > 0
    assert job(spark, tiny_dir, target=f"{scratch_dir}/t").count() == first


def test_seconds_of_a_clock_text_are_ignored(spark, tiny_dir):
    at = lambda clock: sorted(batch.snapshot_at_instant(spark, tiny_dir, "2026-09-07", clock).collect(), key=str)
    assert at("07:30:45") == at("07:30")


def test_alerts_of_equal_offsets_stay_apart(spark):
    good = ping_json(chehao="7", gpsTime="2026-09-07 08:00:00", lat=1, lng=2, speed=70, line="1路", station="S")
    pings = classify_ping_messages(messages(spark, [good] * 3).withColumn("msg_offset", F.lit(5).cast("long")))
    assert _alerts_with_arrival(pings, DEFAULT_CONFIG).count() == 3

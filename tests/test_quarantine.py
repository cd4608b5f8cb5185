"""Decoding jobs store what they reject beside what they accept."""

from __future__ import annotations

from fleetpulse.plans import batch
from tests.compare import rows_of_spark


def test_rejects_are_stored_with_their_reason(spark, small_dir, scratch_dir):
    for job, rejects in ((batch.decode_ping_messages, batch.ping_message_rejects), (batch.normalize_gps_archive, batch.gps_archive_rejects)):
        path = f"{scratch_dir}/{job.__name__}"
        accepted = job(spark, small_dir, target=path)
        want = rejects(spark, small_dir)
        stored = spark.read.parquet(path)
        assert rows_of_spark(stored.where("accepted = 'false'"), want.columns) == rows_of_spark(want, want.columns) != []
        assert stored.where("accepted = 'true'").count() == accepted.count()

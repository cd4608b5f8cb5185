"""What a micro-batch keeps in memory while its products are written."""

from __future__ import annotations

import pytest

from fleetpulse.streaming import jobs
from tests.helpers import messages, ping_json


@pytest.mark.parametrize("product", [jobs.ingest_batch, lambda root: jobs.monitor_batch(root, jobs.DEFAULT_CONFIG)])
def test_payloads_of_accepted_pings_are_not_held(spark, tmp_path, monkeypatch, product):
    # Made up for the test: pings with a long field that nothing reads, and one message that is cut short.
    good = [ping_json(chehao=str(i), gpsTime="2026-09-07 08:00:00", lat=37.6, lng=116.8, speed=70, line="7", note=f"{i}" * 9000)
            for i in range(100)]
    source, held, write = messages(spark, [*good, b'{"chehao":']), [], jobs.write_batch
    before = {r.id() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    def spy(df, path, batch_id):
        write(df, path, batch_id)
        held.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.id() not in before))

    monkeypatch.setattr(jobs, "write_batch", spy)
    product(str(tmp_path))(source, 0)
    assert 0 < held[0] < 200_000
    assert [bytes(r["payload"]) for r in spark.read.parquet(f"{tmp_path}/tables/quarantine").collect()] == [b'{"chehao":']

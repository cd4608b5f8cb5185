"""The command line lists the jobs and runs one."""

from __future__ import annotations

from fleetpulse.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("window_metrics", "snapshot_series", "monitor_stream_job", "decode_alert_messages"):
        assert name in out
    assert all(fn.__doc__ for fn in jobs().values())


def test_runs_a_job(spark, tiny_dir, capsys):
    assert main(["online_count_by_window", tiny_dir, "--rows", "3"]) == 0
    assert "online_count" in capsys.readouterr().out


def test_parameters_get_their_declared_types():
    from fleetpulse.__main__ import typed_params
    from fleetpulse.plans import batch

    assert typed_params(batch.vehicle_offline_gaps, ["min_gap_seconds=900"]) == {"min_gap_seconds": 900}
    assert typed_params(batch.snapshot_at_instant, ["clock=07:30"]) == {"clock": "07:30"}

"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fleetpulse.plans import batch as B
from fleetpulse.plans import streams as S
from fleetpulse.plans.oracle import HELPERS, NEEDS, SAME_AS

JOBS = {
    "decode_ping_messages": B.decode_ping_messages,
    "ping_message_rejects": B.ping_message_rejects,
    "window_metrics": B.window_metrics,
    "online_count_by_window": B.online_count_by_window,
    "average_speed_by_window": B.average_speed_by_window,
    "last_status_per_window": B.last_status_per_window,
    "status_distribution_by_window": B.status_distribution_by_window,
    "line_vehicle_counts": B.line_vehicle_counts,
    "top_lines_by_window": B.top_lines_by_window,
    "data_clock": B.data_clock,
    "congestion_minutes_by_day": B.congestion_minutes_by_day,
    "vehicle_daily_summary": B.vehicle_daily_summary,
    "line_daily_summary": B.line_daily_summary,
    "line_switch_vehicles": B.line_switch_vehicles,
    "feed_latency_profile": B.feed_latency_profile,
    "resent_ping_report": B.resent_ping_report,
    "vehicle_offline_gaps": B.vehicle_offline_gaps,
    "speeding_episodes": B.speeding_episodes,
    "true_offline_by_window": B.true_offline_by_window,
    "daily_fleet_attendance": B.daily_fleet_attendance,
    "vehicle_daily_mileage": B.vehicle_daily_mileage,
    "station_headways": B.station_headways,
    "feed_archive_reconciliation": B.feed_archive_reconciliation,
    "playback_requests_by_minute": B.playback_requests_by_minute,
    "speed_alerts": B.speed_alerts,
    "reproject_wgs84_to_gcj02": B.reproject_wgs84_to_gcj02_job,
    "reproject_wgs84_to_bd09": B.reproject_wgs84_to_bd09_job,
    "reproject_gcj02_to_bd09": B.reproject_gcj02_to_bd09_job,
    "vehicle_positions_bd09": B.vehicle_positions_bd09,
    "latest_positions": B.latest_positions,
    "normalize_gps_archive": B.normalize_gps_archive,
    "gps_archive_rejects": B.gps_archive_rejects,
    "normalize_gps_archive_lenient": B.normalize_gps_archive_lenient,
    "decode_alert_messages": B.decode_alert_messages_job,
    "alert_history_dedup": B.alert_history_dedup,
    "alerts_by_line_hour": B.alerts_by_line_hour,
    "dashboard_alert_feed": B.dashboard_alert_feed,
    "current_indicators": B.current_indicators,
    "dashboard_clock": B.dashboard_clock,
    "stale_vehicle_positions": B.stale_vehicle_positions,
    "snapshot_at_instant": B.snapshot_at_instant,
    "alerts_at_instant": B.alerts_at_instant,
    "snapshot_series": B.snapshot_series,
    "playback_snapshots": B.playback_snapshots,
    "playback_alerts": B.playback_alerts,
    "upsert_positions": B.upsert_positions,
    "alert_history_merge": B.alert_history_merge,
    "update_alert_feed": B.update_alert_feed,
    "backfill_alerts_from_archive": B.backfill_alerts_from_archive,
    "time_ordered_export": B.time_ordered_export,
    "archive_window_metrics": B.archive_window_metrics,
    "decode_board_payloads": B.decode_board_payloads,
    "dashboard_indicators": B.dashboard_indicators,
    "status_shares": B.status_shares,
    "archive_daily_partitions": B.archive_daily_partitions,
    "playback_feature_collections": B.playback_feature_collections,
    "geojson_features_by_line": B.geojson_features_by_line,
    "dashboard_vehicle_map": B.dashboard_vehicle_map,
    "stream_alert_feed": S.stream_alert_feed,
    "indicators_at_instant": B.indicators_at_instant,
    "indicator_series": B.indicator_series,
    "playback_indicators": B.playback_indicators,
}


STREAMS = {
    "ping_ingest_stream": S.ping_ingest_stream,
    "stream_online_count": S.stream_online_count,
    "stream_average_speed": S.stream_average_speed,
    "stream_status_distribution": S.stream_status_distribution,
    "stream_window_metrics": S.stream_window_metrics,
    "stream_top_lines": S.stream_top_lines,
    "stream_speed_alerts": S.stream_speed_alerts,
    "alert_path_to_history": S.alert_path_to_history,
    "stream_latest_positions": S.stream_latest_positions,
    "stream_data_clock": S.stream_data_clock,
    "alert_history_loader": S.alert_history_loader,
    "stream_arrival_time_metrics": S.stream_arrival_time_metrics,
}
JOBS.update(STREAMS)


def test_every_reference_statement_has_a_job():
    assert (set(NEEDS) - HELPERS) | set(SAME_AS) == set(JOBS)

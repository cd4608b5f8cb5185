"""Reference SQL for DuckDB, one statement per query, over the input tables as views.

Each file in ``sql/`` states what one query returns in plain SQL; shared
steps (classifying ping messages, cleaning archive lines, reprojection) are
their own files and are prepended as common table expressions. The tests
run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Which shared steps each reference statement reads, in dependency order.
_PINGS = [("classified", "classified_pings"),
          ("pings", None)]
_BD09 = _PINGS + [("bd09", "bd09")]
_ARCHIVE = [("archive_classified", "classified_archive")]
_ARCHIVE_PINGS = _ARCHIVE + [
    ("archive_pings", "SELECT vehicle_id, gps_time, lat, lng, speed, line, station FROM archive_classified "
                      "WHERE reason IS NULL"),
    ("archive_bd09", "bd09:archive_pings"),
]
# Instants: 12:00 on the archive's first day; every minute of its span; the stored requests.
_FIRST_NOON = ("instants", "SELECT CAST(CAST(min(gps_time) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR AS \"at\" "
                              "FROM archive_pings")
_SPAN = ("instants", "SELECT unnest(generate_series(date_trunc('minute', min(gps_time)), "
                     "date_trunc('minute', max(gps_time)), INTERVAL 1 MINUTE)) AS \"at\" FROM archive_pings")
_REQUESTS = [("playback_instants", "playback_instants"),
             ("instants", "SELECT DISTINCT \"at\" FROM playback_instants")]

# The vehicles that the roster has in service on each day with pings.
_ROSTER = _PINGS + [("in_service", "SELECT DISTINCT day, vehicle_id FROM (SELECT DISTINCT CAST(gps_time AS DATE) AS day FROM pings) "
                                   "JOIN vehicle_roster ON in_service_from <= day AND (in_service_to IS NULL OR in_service_to >= day) "
                                   "WHERE vehicle_id IS NOT NULL")]

_ALERTS = [("decoded_alerts", "decoded_alerts")]
_BOARD = [("decoded_board", "decoded_board")]

NEEDS: dict[str, list[tuple[str, str | None]]] = {
    "decode_ping_messages": _PINGS,
    "ping_message_rejects": _PINGS,
    "window_metrics": _PINGS,
    "online_count_by_window": _PINGS,
    "average_speed_by_window": _PINGS,
    "last_status_per_window": _PINGS,
    "status_distribution_by_window": _PINGS,
    "line_vehicle_counts": _PINGS,
    "top_lines_by_window": _PINGS,
    "data_clock": _PINGS,
    "congestion_minutes_by_day": _PINGS,
    "vehicle_daily_summary": _PINGS,
    "line_daily_summary": _PINGS,
    "line_switch_vehicles": _PINGS,
    "feed_latency_profile": _PINGS,
    "resent_ping_report": _PINGS,
    "vehicle_offline_gaps": _PINGS,
    "speeding_episodes": _PINGS,
    "true_offline_by_window": _ROSTER,
    "daily_fleet_attendance": _ROSTER,
    "vehicle_daily_mileage": _ARCHIVE_PINGS,
    "station_headways": _ARCHIVE_PINGS,
    "feed_archive_reconciliation": _PINGS + _ARCHIVE_PINGS,
    "playback_requests_by_minute": [("playback_instants", "playback_instants")],
    "speed_alerts": _BD09,
    "reproject_wgs84_to_gcj02": _BD09,
    "reproject_wgs84_to_bd09": _BD09,
    "reproject_gcj02_to_bd09": _BD09,
    "vehicle_positions_bd09": _BD09,
    "latest_positions": _BD09,
    "normalize_gps_archive": _ARCHIVE,
    "gps_archive_rejects": _ARCHIVE,
    "normalize_gps_archive_lenient": _ARCHIVE,
    "decode_alert_messages": [],
    "alert_history_dedup": [],
    "alerts_by_line_hour": [],
    "dashboard_alert_feed": [],
    "current_indicators": [],
    "dashboard_clock": [],
    "stale_vehicle_positions": [],
    "snapshot_at_instant": _ARCHIVE_PINGS + [_FIRST_NOON, ("snapshot_rows", "snapshot_rows")],
    "alerts_at_instant": _ARCHIVE_PINGS + [_FIRST_NOON, ("alert_rows", "alert_rows")],
    "snapshot_series": _ARCHIVE_PINGS + [_SPAN, ("snapshot_rows", "snapshot_rows")],
    "playback_snapshots": _ARCHIVE_PINGS + _REQUESTS + [("snapshot_rows", "snapshot_rows")],
    "playback_alerts": _ARCHIVE_PINGS + _REQUESTS + [("alert_rows", "alert_rows")],
    "upsert_positions": _BD09,
    "alert_history_merge": _ALERTS,
    "update_alert_feed": _ALERTS,
    "backfill_alerts_from_archive": _ARCHIVE_PINGS,
    "time_ordered_export": _ARCHIVE_PINGS,
    "archive_window_metrics": _ARCHIVE_PINGS,
    "decode_board_payloads": _BOARD,
    "dashboard_indicators": _BOARD,
    "status_shares": _PINGS,
    "archive_daily_partitions": _ARCHIVE_PINGS,
    "playback_feature_collections": _ARCHIVE_PINGS + _REQUESTS + [("snapshot_rows", "snapshot_rows")],
    "geojson_features_by_line": [],
    "dashboard_vehicle_map": [],
    "arrival_time_metrics": _PINGS,
    "stream_alert_feed": _BD09,
    "indicators_at_instant": _ARCHIVE_PINGS + [_FIRST_NOON, ("legacy_indicator_rows", "legacy_indicator_rows")],
    "indicator_series": _ARCHIVE_PINGS + [_SPAN, ("legacy_indicator_rows", "legacy_indicator_rows")],
    "playback_indicators": _ARCHIVE_PINGS + _REQUESTS + [("legacy_indicator_rows", "legacy_indicator_rows")],
}

# Streams and batch jobs with the same final result share one statement.
SAME_AS = {
    "ping_ingest_stream": "decode_ping_messages",
    "stream_online_count": "online_count_by_window",
    "stream_average_speed": "average_speed_by_window",
    "stream_status_distribution": "status_distribution_by_window",
    "stream_window_metrics": "window_metrics",
    "stream_top_lines": "top_lines_by_window",
    "stream_speed_alerts": "speed_alerts",
    "alert_path_to_history": "speed_alerts",
    "stream_latest_positions": "latest_positions",
    "stream_data_clock": "data_clock",
    "alert_history_loader": "decode_alert_messages",
    "stream_arrival_time_metrics": "arrival_time_metrics",
}

_ACCEPTED = ("SELECT msg_offset, arrival_time, vehicle_id, gps_time, lat, lng, speed, line, station, "
             "time_replaced, number_replaced FROM classified WHERE reason IS NULL")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    name = SAME_AS.get(name, name)
    ctes = []
    for alias, file in NEEDS[name]:
        if file is None:
            body = _ACCEPTED
        elif file.upper().startswith("SELECT "):
            body = file
        elif ":" in file:
            # A shared step over another input: ``file:source`` reads ``source`` instead of ``pings``.
            base, source = file.split(":", 1)
            body = _read(base).replace("FROM pings)", f"FROM {source})")
        else:
            body = _read(file)
        ctes.append(f"{alias} AS (\n{body}\n)")
    body = "\n".join(line for line in _read(name).splitlines() if not line.lstrip().startswith("--")).strip()
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def reference_sql() -> dict[str, str]:
    """Statements keyed by query name (helper statements that are not queries are left out)."""
    names = [n for n in NEEDS if n not in HELPERS] + list(SAME_AS)
    return {name: statement(name) for name in names}


# Statements that only exist to be shared under another name.
HELPERS = {"arrival_time_metrics"}

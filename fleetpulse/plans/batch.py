"""Batch jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame. Jobs that maintain a table write it under the session's work root
(``spark.checkpoint.dir``) and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.functions.geo import reproject_gcj02_to_bd09, reproject_wgs84_to_bd09, reproject_wgs84_to_gcj02
from fleetpulse.operators import alerts as al
from fleetpulse.operators import board as bo
from fleetpulse.operators import history as hi
from fleetpulse.operators import positions as po
from fleetpulse.operators import summaries as su
from fleetpulse.operators import trips as tr
from fleetpulse.operators import windows as wi
from fleetpulse.operators.filters import service_day, time_range
from fleetpulse.operators.ordering import sequence_by_time
from fleetpulse.plans.tables import archive_pings, classified_messages, pings, table
from fleetpulse.sinks.tables import fresh_dir, path_exists, work_root, write_date_partitions, write_next_version
from fleetpulse.sources import archive as ar
from fleetpulse.sources.alerts import decode_alert_messages
from fleetpulse.sources import board as bd
from fleetpulse.sources.pings import PING_COLUMNS, REJECT_COLUMNS, rejects_from_classified
from fleetpulse.sources.playback import request_instant, valid_requests

CFG = DEFAULT_CONFIG


# --- ping topic: decoding and quarantine -------------------------------------------------

def _stored_by_outcome(classified: DataFrame, pings: list[str], raw: list[str], path: str) -> DataFrame:
    """Writes accepted and rejected rows of one scan to ``path/accepted=true`` and ``=false``; returns the accepted pings.

    Only rejected rows keep their raw columns.
    """
    accepted = F.col("reason").isNull()
    kept = [F.when(~accepted, F.col(c)).alias(c) for c in raw if c not in pings]
    classified.select(*pings, *kept, accepted.alias("accepted")).write.mode("overwrite").partitionBy("accepted").parquet(path)
    schema = classified.select(*pings, F.lit(True).alias("accepted")).schema
    return classified.sparkSession.read.schema(schema).parquet(path).where("accepted").select(*pings)


def decode_ping_messages(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG, target: str | None = None) -> DataFrame:
    """Every accepted ping message as a typed ping, replacements flagged; rejects are stored beside them with a reason."""
    return _stored_by_outcome(classified_messages(spark, data_dir, cfg), PING_COLUMNS, REJECT_COLUMNS,
                              target or fresh_dir(spark, "decoded_pings"))


def ping_message_rejects(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG,
                         target: str | None = None) -> DataFrame:
    """Undecodable ping messages with a reason, written to a quarantine table."""
    rejects = rejects_from_classified(classified_messages(spark, data_dir, cfg))
    return write_next_version(rejects, target or fresh_dir(spark, "ping_quarantine"))


# --- windowed indicators --------------------------------------------------------------------

def online_count_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Distinct vehicles reporting in each one-minute GPS-time window."""
    return wi.online_count_by_window(pings(spark, data_dir, cfg), cfg)


def average_speed_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Mean speed of moving pings per one-minute window, with its congestion label."""
    return wi.average_speed_by_window(pings(spark, data_dir, cfg), cfg)


def last_status_per_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Each vehicle's status in each one-minute window, from its last ping there."""
    return wi.last_status_per_window(pings(spark, data_dir, cfg), cfg)


def status_distribution_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Moving, parked and offline vehicles per one-minute window against the fleet size."""
    return wi.status_distribution_by_window(pings(spark, data_dir, cfg), cfg)


def status_shares(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Each window's status counts as a total and percentages, as the dashboard ring shows them."""
    return wi.status_shares(wi.status_distribution_by_window(pings(spark, data_dir, cfg), cfg))


def window_metrics(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Online, moving, parked, offline and average speed with label per one-minute window, in one pass."""
    return wi.window_metrics(pings(spark, data_dir, cfg), cfg)


def line_vehicle_counts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Distinct vehicles per route in six-minute windows sliding every two minutes."""
    return wi.line_vehicle_counts(pings(spark, data_dir, cfg), cfg)


def top_lines_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """The five routes with the most vehicles in each sliding window, unknown route excluded."""
    return wi.top_lines_by_window(pings(spark, data_dir, cfg), cfg)


def approx_online_count_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """HyperLogLog estimate of vehicles online per window, for fleets too large to count exactly."""
    return wi.approx_online_count_by_window(pings(spark, data_dir, cfg), cfg)


def approx_line_vehicle_counts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """HyperLogLog estimate of vehicles per route and sliding window, from mergeable sketches."""
    return wi.approx_line_vehicle_counts(pings(spark, data_dir, cfg), cfg)


def congestion_minutes_by_day(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Per service day, how many one-minute windows were free-flowing, slow or congested."""
    return wi.congestion_minutes_by_day(wi.average_speed_by_window(pings(spark, data_dir, cfg), cfg))


def data_clock(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """The GPS time of the ping that arrived last (a late ping sets the clock back)."""
    return su.data_clock(pings(spark, data_dir, cfg))


def encode_indicator_payloads(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Window results rendered as the key/value texts the live dashboard reads."""
    p = pings(spark, data_dir, cfg)
    return bo.encode_indicator_payloads(wi.window_metrics(p, cfg), wi.top_lines_by_window(p, cfg))


# --- positions, reprojection and alerts from the ping topic ----------------------------------

def reproject_wgs84_to_gcj02_job(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every ping's WGS-84 position shifted to GCJ-02."""
    return reproject_wgs84_to_gcj02(pings(spark, data_dir, cfg)).select("msg_offset", "gcj_lng", "gcj_lat")


def reproject_gcj02_to_bd09_job(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """GCJ-02 positions of every ping with the BD-09 polar offset applied."""
    gcj = reproject_wgs84_to_gcj02(pings(spark, data_dir, cfg))
    return reproject_gcj02_to_bd09(gcj).select("msg_offset", "bd_lng", "bd_lat")


def reproject_wgs84_to_bd09_job(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every ping's position in the BD-09 coordinates the map and alerts use."""
    return reproject_wgs84_to_bd09(pings(spark, data_dir, cfg)).select("msg_offset", "bd_lng", "bd_lat")


def speed_alerts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """One over-speed or low-speed alert per qualifying ping, with its BD-09 position."""
    return al.speed_alerts(pings(spark, data_dir, cfg), cfg)


def vehicle_positions_bd09(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every ping as a BD-09 map position with motion status and marker colour."""
    return po.vehicle_positions(pings(spark, data_dir, cfg))


def latest_positions(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """The last known map position of every vehicle ever seen."""
    return po.latest_positions(pings(spark, data_dir, cfg))


def upsert_positions(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG,
                     target: str | None = None) -> DataFrame:
    """Stored positions merged with the latest pings, written as a new table version."""
    merged = po.upsert_positions(table(spark, data_dir, "vehicle_latest"),
                                 po.position_updates(pings(spark, data_dir, cfg)))
    return write_next_version(merged, target or fresh_dir(spark, "vehicle_latest"))


# --- summaries and feed quality --------------------------------------------------------------

def vehicle_daily_summary(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Per vehicle and day: pings, first and last report, movement, top speed, alerts, routes."""
    return su.vehicle_daily_summary(pings(spark, data_dir, cfg), cfg)


def line_daily_summary(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Per route and day: vehicles, pings, average moving speed and speed alerts."""
    return su.line_daily_summary(pings(spark, data_dir, cfg), cfg)


def line_switch_vehicles(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Vehicles that reported on two or more known routes in one service day."""
    return su.line_switch_vehicles(pings(spark, data_dir, cfg))


def feed_latency_profile(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """How late pings reach the broker, per GPS date and hour."""
    return su.feed_latency_profile(pings(spark, data_dir, cfg), cfg)


def vehicle_offline_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 600,
                         cfg: MonitorConfig = CFG) -> DataFrame:
    """Per vehicle and day, the gaps of at least ten minutes between consecutive pings."""
    return su.vehicle_offline_gaps(pings(spark, data_dir, cfg), min_gap_seconds)


def resent_ping_report(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Payloads delivered more than once, with copies, first offset and arrival span."""
    return su.resent_ping_report(table(spark, data_dir, "ping_messages"), cfg)


# --- archive ---------------------------------------------------------------------------------

def normalize_gps_archive(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG, target: str | None = None) -> DataFrame:
    """Archive lines as typed pings; lines that do not parse are stored beside them with a reason."""
    return _stored_by_outcome(ar.classify_archive(table(spark, data_dir, "gps_archive"), cfg), ar.PING_COLUMNS, ["reason", *ar.RAW_COLUMNS],
                              target or fresh_dir(spark, "normalized_archive"))


def gps_archive_rejects(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Archive lines that do not parse, raw text kept, with the first failing field."""
    return ar.gps_archive_rejects(table(spark, data_dir, "gps_archive"), cfg)


def normalize_gps_archive_lenient(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Preview cleaning of the archive: bad coordinates or speed become zero, flagged."""
    return ar.normalize_gps_archive_lenient(table(spark, data_dir, "gps_archive"), cfg)


def archive_daily_partitions(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG,
                             target: str | None = None) -> DataFrame:
    """The normalized archive stored partitioned by service date (rerun replaces its dates)."""
    dated = archive_pings(spark, data_dir, cfg).withColumn("service_date", F.to_date("gps_time"))
    stored = write_date_partitions(dated, target or fresh_dir(spark, "archive_by_date"))
    return stored.select(*ar.PING_COLUMNS, "service_date")


def service_day_playback(spark: SparkSession, data_dir: str, service_date: str | None = None, cfg: MonitorConfig = CFG,
                         archive: str | None = None, target: str | None = None) -> DataFrame:
    """Every minute of one stored service day answered at once, so that playback requests become lookups.

    ``archive`` is the daily table that ``archive_daily_partitions`` keeps; it is built from ``data_dir`` if it isn't given.
    Of it, only the wanted date is read. The answers go to ``target/answers`` and the fleet maps to ``target/maps``, by date.
    """
    if archive is None:
        archive = fresh_dir(spark, "archive_by_date")
        archive_daily_partitions(spark, data_dir, cfg, archive)
    stored = spark.read.parquet(archive)
    date = service_date or str(stored.agg(F.min("service_date")).first()[0] or "1970-01-01")
    answers, maps = hi.day_answers(spark, service_day(stored, date), date, cfg)
    path = target or fresh_dir(spark, "service_day_playback")
    day = F.lit(date).cast("date").alias("service_date")
    write_date_partitions(maps.select("*", day), f"{path}/maps")
    kept = write_date_partitions(answers.select("*", day), f"{path}/answers")
    return kept.where(F.col("service_date") == F.lit(date).cast("date")).drop("service_date")


def time_ordered_export(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                        cfg: MonitorConfig = CFG, target: str | None = None) -> DataFrame:
    """Archive pings between two local instants in GPS-time order, numbered, written once."""
    p = time_range(archive_pings(spark, data_dir, cfg), start, end)
    numbered = sequence_by_time(p, "gps_time", ["vehicle_id", "lat", "lng", "speed", "line", "station"])
    out = numbered.select("seq", *ar.PING_COLUMNS).orderBy("seq")
    path = target or fresh_dir(spark, "time_ordered_export")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("seq")


def archive_replay_publish(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                           cfg: MonitorConfig = CFG, target: str | None = None,
                           kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Archive pings as ping-topic messages in GPS-time order, to a folder or a Kafka topic.

    Lines that do not parse are left to the archive quarantine instead of stopping the job.
    """
    from fleetpulse.sinks.topics import encode_ping_messages, publish_messages

    path = target or fresh_dir(spark, "replay")
    exported = time_ordered_export(spark, data_dir, start, end, cfg, target=f"{path}/export")
    messages = encode_ping_messages(exported)
    publish_messages(messages.select(F.col("vehicle_id").alias("key"), "value", "seq", "gps_time"),
                     f"{path}/messages", kafka_options)
    return messages.select("seq", "vehicle_id", "gps_time", "value").orderBy("seq")


def archive_window_metrics(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG,
                           target: str | None = None) -> DataFrame:
    """One-minute indicator history backfilled from the archive, stored by service date."""
    m = wi.window_metrics(archive_pings(spark, data_dir, cfg), cfg, order=("gps_time", "speed"))
    stored = write_date_partitions(m.withColumn("service_date", F.to_date("window_start")),
                                   target or fresh_dir(spark, "archive_window_metrics"))
    return stored.select("window_start", "window_end", "online_count", "moving", "parking", "offline",
                         "avg_speed", "traffic_status")


def _instant(p: DataFrame, date: str | None, clock: str | None) -> str | None:
    """The local instant of a date and a clock text, whose seconds are ignored; null without a valid one."""
    first = F.date_format(F.to_date(F.min("gps_time")), "yyyy-MM-dd")
    date = date or p.agg(first).first()[0]
    at = request_instant(F.lit(date).cast("string"), F.lit(clock or "12:00"))
    return p.sparkSession.range(1).select(F.date_format(at, "yyyy-MM-dd HH:mm:ss")).first()[0]


def _span(p: DataFrame) -> tuple[str, str]:
    row = p.agg(F.min("gps_time").alias("a"), F.max("gps_time").alias("b")).select(
        F.date_format(F.date_trunc("minute", "a"), "yyyy-MM-dd HH:mm:ss"),
        F.date_format(F.date_trunc("minute", "b"), "yyyy-MM-dd HH:mm:ss")).first()
    return row[0], row[1]


def snapshot_at_instant(spark: SparkSession, data_dir: str, date: str | None = None, clock: str | None = None,
                        cfg: MonitorConfig = CFG) -> DataFrame:
    """Fleet snapshot at a past instant (default: 12:00 on the archive's first day)."""
    p = archive_pings(spark, data_dir, cfg)
    return hi.snapshot_at(p, F.lit(_instant(p, date, clock)).cast("timestamp_ntz"), cfg)


def indicators_at_instant(spark: SparkSession, data_dir: str, date: str | None = None, clock: str | None = None,
                          cfg: MonitorConfig = CFG) -> DataFrame:
    """Dashboard indicators for a past instant under the older centred-window rules."""
    p = archive_pings(spark, data_dir, cfg)
    return hi.indicators_at(spark, p, _instant(p, date, clock), cfg)


def alerts_at_instant(spark: SparkSession, data_dir: str, date: str | None = None, clock: str | None = None,
                      cfg: MonitorConfig = CFG) -> DataFrame:
    """The first 50 speed alerts within 30 seconds of a past instant, oldest first."""
    p = archive_pings(spark, data_dir, cfg)
    return hi.alerts_at(p, F.lit(_instant(p, date, clock)).cast("timestamp_ntz"), cfg)


def snapshot_series(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                    step_seconds: int = 60, cfg: MonitorConfig = CFG) -> DataFrame:
    """Snapshots at every step from ``start`` to ``end`` (default: the archive's whole span)."""
    p = archive_pings(spark, data_dir, cfg)
    if start is None or end is None:
        s, e = _span(p)
        start, end = start or s, end or e
    return hi.snapshot_series(spark, p, start, end, step_seconds, cfg)


def indicator_series(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                     step_seconds: int = 60, cfg: MonitorConfig = CFG) -> DataFrame:
    """Legacy indicators at every step from ``start`` to ``end`` (default: the archive's span)."""
    p = archive_pings(spark, data_dir, cfg)
    if start is None or end is None:
        s, e = _span(p)
        start, end = start or s, end or e
    return hi.indicator_series(spark, p, start, end, step_seconds, cfg)


def _stored_alerts(spark: SparkSession, data_dir: str, appended: str) -> DataFrame:
    """The identities of all stored alerts: the history's and those that earlier runs put in its append folder."""
    history = table(spark, data_dir, "alert_history").select(*al.IDENTITY)
    if not path_exists(spark, appended):
        return history
    return history.unionByName(spark.read.schema(history.schema).parquet(appended))


def backfill_alerts_from_archive(spark: SparkSession, data_dir: str, first_date: str | None = None,
                                 last_date: str | None = None, cfg: MonitorConfig = CFG,
                                 target: str | None = None) -> DataFrame:
    """Archive alerts missing from the history, appended to the history's append folder."""
    path = target or fresh_dir(spark, "alert_history_backfill")
    fresh = al.backfill_alerts(archive_pings(spark, data_dir, cfg), _stored_alerts(spark, data_dir, path),
                               cfg, first_date, last_date)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --- playback requests -----------------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(table(spark, data_dir, "playback_requests"))


def playback_snapshots(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every stored playback request answered with its fleet snapshot."""
    return hi.playback_snapshots(archive_pings(spark, data_dir, cfg), _requests(spark, data_dir), cfg)


def playback_indicators(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every stored playback request answered with the indicators of its instant."""
    return hi.playback_indicators(archive_pings(spark, data_dir, cfg), _requests(spark, data_dir), cfg)


def playback_alerts(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every stored playback request answered with the first 50 alerts around its instant."""
    return hi.playback_alerts(archive_pings(spark, data_dir, cfg), _requests(spark, data_dir), cfg)


def playback_feature_collections(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Every stored playback request answered with one GeoJSON collection of its snapshot."""
    return hi.playback_feature_collections(archive_pings(spark, data_dir, cfg), _requests(spark, data_dir), cfg)


def legacy_playback_query(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Per valid request: map features, indicators and alerts of its instant in one row."""
    req = _requests(spark, data_dir)
    # The archive is parsed once: the pings near a requested instant are checkpointed
    # to the shared work folder and all three answers are derived from them.
    work_root(spark)
    cands = hi.candidates_for_requests(archive_pings(spark, data_dir, cfg), req, cfg).checkpoint(eager=True)
    return hi.playback_answers(cands, req, cfg).select(
        "request_id",
        F.struct(F.lit("FeatureCollection").alias("type"), "count", "features").alias("map"),
        F.struct(*hi.INDICATOR_COLUMNS).alias("indicators"),
        "alerts",
    )


# --- alert topic and history -----------------------------------------------------------------

def decode_alert_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert messages decoded into history rows; malformed messages are skipped."""
    return decode_alert_messages(table(spark, data_dir, "alert_messages"))


def alert_history_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The alert history without duplicate inserts, written as a new version."""
    deduped = al.alert_history_dedup(table(spark, data_dir, "alert_history"))
    return write_next_version(deduped, target or fresh_dir(spark, "alert_history"))


def alerts_by_line_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert and vehicle counts per route, hour and alert type, duplicates removed."""
    return al.alerts_by_line_hour(al.alert_history_dedup(table(spark, data_dir, "alert_history")))


def dashboard_alert_feed(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """The 50 most recently stored alerts, newest first."""
    return al.recent_alerts(table(spark, data_dir, "alert_history"), cfg.feed_size)


def update_alert_feed(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG,
                      target: str | None = None) -> DataFrame:
    """The rolling feed after merging newly decoded alerts, written as a new version."""
    feed = al.recent_alerts(table(spark, data_dir, "alert_history"), cfg.feed_size)
    new = decode_alert_messages(table(spark, data_dir, "alert_messages"), keep_arrival=True)
    merged = al.update_alert_feed(feed, new, cfg.feed_size)
    return write_next_version(merged, target or fresh_dir(spark, "alert_feed")).orderBy("position")


def alert_history_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decoded alerts not yet in the history, inserted into the history's append folder."""
    decoded = decode_alert_messages(table(spark, data_dir, "alert_messages"), keep_arrival=True)
    path = target or fresh_dir(spark, "alert_history_merge")
    fresh = al.alert_history_merge(decoded, _stored_alerts(spark, data_dir, path))
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --- stored positions ------------------------------------------------------------------------

def dashboard_vehicle_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored vehicle position as one GeoJSON point collection."""
    return po.feature_collection(po.stored_features(table(spark, data_dir, "vehicle_latest")))


def geojson_features_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vehicle positions as one GeoJSON collection per route."""
    return po.feature_collections_by(po.stored_features(table(spark, data_dir, "vehicle_latest")), "line",
                                     "feature_count")


def publish_position_kv(spark: SparkSession, data_dir: str, client_factory=None) -> DataFrame:
    """Stored positions as key/value entries, delivered when a client factory is given."""
    rows = bo.position_kv(table(spark, data_dir, "vehicle_latest"))
    if client_factory is not None:
        from fleetpulse.sinks.kv import publish_kv

        publish_kv(rows, client_factory)
    return rows


def stale_vehicle_positions(spark: SparkSession, data_dir: str, as_of: str | None = None,
                            max_age_seconds: int = 1800) -> DataFrame:
    """Stored positions older than a threshold that the live map still shows."""
    stored = table(spark, data_dir, "vehicle_latest")
    t = F.lit(as_of).cast("timestamp_ntz") if as_of else stored.agg(F.max("gps_time")).scalar()
    return po.stale_positions(stored, t, max_age_seconds)


# --- dashboard key/value log -----------------------------------------------------------------

def current_indicators(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The live value of each dashboard key at an instant, honouring time to live."""
    t = F.lit(as_of).cast("timestamp") if as_of else None
    return bo.current_indicators(table(spark, data_dir, "board_writes"), t)


def dashboard_indicators(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         cfg: MonitorConfig = CFG) -> DataFrame:
    """The indicator board at an instant, with defaults for missing or unreadable values."""
    t = F.lit(as_of).cast("timestamp") if as_of else None
    return bo.dashboard_indicators(table(spark, data_dir, "board_writes"), t, cfg)


def dashboard_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data clock shown on the dashboard, from the key/value log."""
    return bo.dashboard_clock(table(spark, data_dir, "board_writes"))


def decode_board_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard key/value write decoded into typed fields, unreadable ones marked."""
    return bd.decode_board_payloads(table(spark, data_dir, "board_writes"))


def vehicle_daily_mileage(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Kilometres driven per vehicle and day, along the archived track."""
    return tr.vehicle_daily_mileage(archive_pings(spark, data_dir, cfg))


def station_headways(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """How long passengers wait: the time between successive buses of a route at each station."""
    return tr.station_headways(archive_pings(spark, data_dir, cfg))


def feed_archive_reconciliation(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Which pings only the live feed or only the archive holds, per vehicle and day."""
    return su.feed_archive_reconciliation(pings(spark, data_dir, cfg), archive_pings(spark, data_dir, cfg))


def speeding_episodes(spark: SparkSession, data_dir: str, max_gap_seconds: int = 600, cfg: MonitorConfig = CFG) -> DataFrame:
    """Over-speed pings joined into episodes with their span and top speed."""
    return tr.speeding_episodes(pings(spark, data_dir, cfg), max_gap_seconds, cfg)


def true_offline_by_window(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG) -> DataFrame:
    """Per one-minute window: vehicles in service by the roster that do not report."""
    return tr.true_offline_by_window(pings(spark, data_dir, cfg), table(spark, data_dir, "vehicle_roster"), cfg)


def daily_fleet_attendance(spark: SparkSession, data_dir: str, cfg: MonitorConfig = CFG, out: str | None = None) -> DataFrame:
    """Per day: rostered, reporting, offline and unlisted vehicles; writes who they are, partitioned by attendance."""
    path = out or fresh_dir(spark, "fleet_attendance")
    found = tr.vehicle_attendance(pings(spark, data_dir, cfg), table(spark, data_dir, "vehicle_roster"))
    found.write.partitionBy("attendance").parquet(path)
    kind = F.col("attendance")
    return spark.read.schema(found.schema).parquet(path).groupBy("service_date").agg(
        F.count_if(kind != "unlisted").alias("rostered"), F.count_if(kind == "reported").alias("reported"),
        F.count_if(kind == "offline").alias("offline"), F.count_if(kind == "unlisted").alias("unlisted"))


def playback_requests_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each instant is asked for, to prepare the popular ones."""
    return valid_requests(table(spark, data_dir, "playback_requests")).groupBy("at").agg(F.count("*").alias("request_count"))

"""Stream jobs over a data folder: each runs its stream to the end and returns the result.

The ping topic is read from ``<data_dir>/ping_messages.parquet`` (and the
alert topic from ``alert_messages.parquet``) with the topic's explicit
schema; outputs and checkpoints go to a fresh folder under the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.operators.windows import WINDOW_METRIC_COLUMNS
from fleetpulse.sinks.tables import fresh_dir, write_next_version
from fleetpulse.streaming import jobs
from fleetpulse.streaming.board_store import board_entries
from fleetpulse.streaming.views import arrival_metrics_view, bounded_metrics_view, top_lines_view, window_metrics_view

CFG = DEFAULT_CONFIG


def _source(data_dir: str, name: str = "ping_messages") -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def ping_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Decodes the ping topic continuously into a ping table and a quarantine table."""
    return jobs.run_ping_ingest(spark, _source(data_dir), root or fresh_dir(spark, "ping_ingest"), cfg)


def _metrics(spark: SparkSession, data_dir: str, root: str | None, cfg: MonitorConfig) -> DataFrame:
    out = jobs.run_windowed(spark, _source(data_dir), root or fresh_dir(spark, "window_metrics"),
                            [window_metrics_view(cfg)], cfg)
    return out["window_metrics"]


def stream_window_metrics(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Streaming online, moving, parked, offline and average speed per one-minute window."""
    return _metrics(spark, data_dir, root, cfg).select(
        "window_start", "window_end", "online_count", "moving", "parking", "offline", "avg_speed", "traffic_status")


def stream_online_count(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Streaming distinct vehicles per one-minute window; no ping is dropped as late."""
    return _metrics(spark, data_dir, root, cfg).select("window_start", "window_end", "online_count")


def stream_status_distribution(spark: SparkSession, data_dir: str, root: str | None = None,
                               cfg: MonitorConfig = CFG) -> DataFrame:
    """Streaming moving, parked and offline counts per one-minute window."""
    return _metrics(spark, data_dir, root, cfg).select("window_start", "window_end", "moving", "parking", "offline")


def stream_average_speed(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Streaming average moving speed and congestion label per one-minute window."""
    out = jobs.run_windowed(spark, _source(data_dir), root or fresh_dir(spark, "average_speed"),
                            [window_metrics_view(cfg)], cfg)["window_metrics"]
    return out.filter(F.col("avg_speed").isNotNull()).select(
        "window_start", "window_end", "avg_speed", "traffic_status", "moving_pings")


def stream_top_lines(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Streaming top five routes per six-minute window sliding every two minutes."""
    out = jobs.run_windowed(spark, _source(data_dir), root or fresh_dir(spark, "top_lines"), [top_lines_view(cfg)], cfg)
    return out["top_lines"]


def stream_arrival_time_metrics(spark: SparkSession, data_dir: str, root: str | None = None,
                                cfg: MonitorConfig = CFG) -> DataFrame:
    """The window metrics by broker arrival time, where no ping is ever late."""
    out = jobs.run_windowed(spark, _source(data_dir), root or fresh_dir(spark, "arrival_metrics"),
                            [arrival_metrics_view(cfg)], cfg)["arrival_metrics"]
    return out.select("window_start", "window_end", "online_count", "avg_speed", "traffic_status", "moving",
                      "parking", "offline")


def stream_window_metrics_bounded(spark: SparkSession, data_dir: str, root: str | None = None, max_lateness_seconds: int = 120,
                                  cfg: MonitorConfig = CFG) -> DataFrame:
    """The window metrics from pings that arrive in time, so that a job that runs for months can forget closed windows."""
    root, view = root or fresh_dir(spark, "bounded_metrics"), bounded_metrics_view(cfg, max_lateness_seconds)
    rows = jobs.run_windowed(spark, _source(data_dir), root, [view], cfg)[view.name]
    return write_next_version(rows.select(*WINDOW_METRIC_COLUMNS), f"{root}/tables/closed_windows")


def stream_speed_alerts(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Alerts raised as pings stream in, published to the alert topic, with the rolling feed."""
    return jobs.run_speed_alerts(spark, _source(data_dir), root or fresh_dir(spark, "speed_alerts"), cfg)


def stream_alert_feed(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """The rolling list of the 50 newest alerts, replaced after each micro-batch."""
    root = root or fresh_dir(spark, "alert_feed")
    jobs.run_speed_alerts(spark, _source(data_dir), root, cfg)
    return jobs.read_alert_feed(spark, root)


def stream_latest_positions(spark: SparkSession, data_dir: str, root: str | None = None,
                            cfg: MonitorConfig = CFG) -> DataFrame:
    """One current map position per vehicle, upserted from the ping stream."""
    return jobs.run_positions(spark, _source(data_dir), root or fresh_dir(spark, "positions"), cfg)


def stream_data_clock(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """The dashboard clock kept current from the ping stream."""
    return jobs.run_clock(spark, _source(data_dir), root or fresh_dir(spark, "clock"), cfg)


def stream_indicator_views(spark: SparkSession, data_dir: str, root: str | None = None,
                           cfg: MonitorConfig = CFG) -> DataFrame:
    """The current value of each dashboard indicator from the streaming windows."""
    return jobs.run_indicator_views(spark, _source(data_dir), root or fresh_dir(spark, "indicator_views"), cfg)


def monitor_stream_job(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """The whole live monitor from one read of the ping topic; returns the indicator views."""
    return jobs.run_monitor(spark, _source(data_dir), root or fresh_dir(spark, "monitor"), cfg)


def alert_history_loader(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Appends every well-formed alert message to the alert history, resuming after restarts."""
    return jobs.run_alert_history_loader(spark, _source(data_dir, "alert_messages"),
                                         root or fresh_dir(spark, "alert_history_loader"))


def alert_path_to_history(spark: SparkSession, data_dir: str, root: str | None = None, cfg: MonitorConfig = CFG) -> DataFrame:
    """Speed alerts of the live pings, published to the alert topic and appended to the history from there."""
    return jobs.run_alert_path(spark, _source(data_dir), root or fresh_dir(spark, "alert_path"), cfg)


def live_board_store(spark: SparkSession, data_dir: str, root: str | None = None, client_factory=None,
                     cfg: MonitorConfig = CFG) -> DataFrame:
    """What the dashboard's key/value store holds after the live pings; a client factory also gets every change."""
    root = root or fresh_dir(spark, "board_store")
    jobs.run_monitor(spark, _source(data_dir), root, cfg, client_factory=client_factory)
    return board_entries(spark, root, cfg)

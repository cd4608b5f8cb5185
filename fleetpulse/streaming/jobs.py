"""The live monitor's streaming jobs.

Each ``start_*`` function starts a query and returns it; each ``run_*``
function runs a query over everything available (``availableNow``), waits
for it and returns the resulting table. Outputs live under ``root``:
``root/checkpoint/<query>`` for progress, ``root/tables/<name>`` for results. Using
the same ``root`` again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.operators import alerts as al
from fleetpulse.operators.board import speed_payload
from fleetpulse.sinks.kv import KeyValueClient, publish_kv
from fleetpulse.sinks.tables import latest_version, read_latest, version_path, write_version
from fleetpulse.sinks.topics import encode_alert_messages
from fleetpulse.sources.alerts import ALERT_COLUMNS, ALERT_MESSAGE_SCHEMA, HISTORY_COLUMNS, decode_alert_messages
from fleetpulse.sources.pings import (
    MESSAGE_SCHEMA, PING_COLUMNS, REJECT_COLUMNS, classify_ping_messages, read_file_stream, read_ping_stream,
)
from fleetpulse.streaming.batchlog import read_log, write_batch
from fleetpulse.streaming.views import WindowedView, top_lines_view, window_metrics_view

BatchFn = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, fn: BatchFn, root: str, name: str, available_now: bool = True,
           processing_time: str | None = None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", f"{root}/checkpoint/{name}").foreachBatch(fn)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def ping_stream(spark: SparkSession, source: str, cfg: MonitorConfig = DEFAULT_CONFIG, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """The ping topic as raw messages with the message schema; batch functions classify them."""
    return read_ping_stream(spark, source, options, fmt)


def classified(batch: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """A micro-batch of raw messages, spread over the cores and classified once."""
    return classify_ping_messages(batch, cfg)


def _accepted(classified: DataFrame, columns: list[str] = PING_COLUMNS) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*columns)


def held(raw: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG, columns: list[str] = PING_COLUMNS) -> DataFrame:
    """A micro-batch classified once and kept in memory while several products are written from it.

    Every product reads all that is kept, so this is only the ping ``columns``, and the payload of rejected messages.
    """
    payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
    return classified(raw, cfg).select(*columns, "reason", payload).persist()


# --- ingest ----------------------------------------------------------------------------------

def no_pings(spark: SparkSession, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accepted pings of an empty topic: the schema of every product follows from it."""
    return _accepted(classified(spark.createDataFrame([], MESSAGE_SCHEMA), cfg))


def ingest_batch(root: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> BatchFn:
    def fn(raw: DataFrame, batch_id: int) -> None:
        batch = held(raw, cfg)
        try:
            write_batch(_accepted(batch), f"{root}/tables/pings", batch_id)
            write_batch(batch.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
                        f"{root}/tables/quarantine", batch_id)
        finally:
            batch.unpersist()
    return fn


def run_ping_ingest(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG,
                    **kw) -> DataFrame:
    """Decodes the ping topic into a ping table and a quarantine table; returns the ping table."""
    _run(_start(ping_stream(spark, source, cfg, **kw), ingest_batch(root, cfg), root, "ping_ingest"))
    return read_log(spark, f"{root}/tables/pings", no_pings(spark, cfg).schema)


# --- windowed indicators ---------------------------------------------------------------------

def start_windowed(spark: SparkSession, source: str, root: str, views: list[WindowedView],
                   cfg: MonitorConfig = DEFAULT_CONFIG, processing_time: str | None = None,
                   after: Callable[[WindowedView], None] | None = None, **kw) -> list[StreamingQuery]:
    """One query with its own state and checkpoint for each view; ``after`` is called once a micro-batch is written."""
    def log_changes(view: WindowedView) -> BatchFn:
        def fn(changed: DataFrame, batch_id: int) -> None:
            write_batch(changed, view.path(root), batch_id)
            if after is not None:
                after(view)
        return fn

    pings = _accepted(classified(ping_stream(spark, source, cfg, **kw), cfg))
    return [_start(v.changes(pings), log_changes(v), root, v.name, processing_time=processing_time, mode="update") for v in views]


def run_windowed(spark: SparkSession, source: str, root: str, views: list[WindowedView],
                 cfg: MonitorConfig = DEFAULT_CONFIG, **kw) -> dict[str, DataFrame]:
    """Maintains the given windowed views over the ping topic; returns each final view."""
    for query in start_windowed(spark, source, root, views, cfg, **kw):
        _run(query)
    return {v.name: v.read(spark, root, no_pings(spark, cfg)) for v in views}


# --- alerts ----------------------------------------------------------------------------------

def _feed_order():
    return [F.desc("arrival_time"), F.desc("msg_offset")]

STREAM_ALERT_COLUMNS = ["msg_offset", "alert_time", "alert_type", "plate", "speed", "line", "lng", "lat"]


def _alerts_with_arrival(pings: DataFrame, cfg: MonitorConfig) -> DataFrame:
    return al.speed_alerts(pings, cfg, keep_arrival=True)


def alert_batch_step(pings: DataFrame, batch_id: int, root: str, cfg: MonitorConfig) -> None:
    """Publishes the batch's alerts and replaces the rolling feed with a new version."""
    spark = pings.sparkSession
    alerts = _alerts_with_arrival(pings, cfg).persist()
    try:
        write_batch(alerts.select(*STREAM_ALERT_COLUMNS, "arrival_time"), f"{root}/tables/alerts", batch_id)
        messages = encode_alert_messages(alerts).select(F.col("msg_offset").alias("key"), "value")
        write_batch(messages, f"{root}/topics/bus_alerts", batch_id)
        feed_path = f"{root}/tables/alert_feed"
        prev_v = latest_version(spark, feed_path, below=batch_id)
        candidates = alerts.select(*STREAM_ALERT_COLUMNS, "arrival_time")
        if prev_v is not None:
            candidates = candidates.unionByName(spark.read.parquet(version_path(feed_path, prev_v)).drop("position"))
        top = candidates.orderBy(*_feed_order()).limit(cfg.feed_size)
        from pyspark.sql import Window

        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*_feed_order())).cast("int"))
        write_version(ranked, feed_path, batch_id)
    finally:
        alerts.unpersist()


def run_speed_alerts(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG,
                     **kw) -> DataFrame:
    """Raises alerts from the ping stream, publishes them and keeps the feed; returns all alerts."""
    def fn(raw: DataFrame, batch_id: int) -> None:
        pings = _accepted(classified(raw, cfg)).persist()
        try:
            alert_batch_step(pings, batch_id, root, cfg)
        finally:
            pings.unpersist()

    _run(_start(ping_stream(spark, source, cfg, **kw), fn, root, "speed_alerts"))
    return read_log(spark, f"{root}/tables/alerts",
                    _alerts_with_arrival(no_pings(spark, cfg), cfg).select(*STREAM_ALERT_COLUMNS).schema)


def read_alert_feed(spark: SparkSession, root: str) -> DataFrame | None:
    feed = read_latest(spark, f"{root}/tables/alert_feed")
    return None if feed is None else feed.select("position", *STREAM_ALERT_COLUMNS).orderBy("position")


# --- positions and clock ---------------------------------------------------------------------

POSITION_STATE = ["vehicle_id", "gps_time", "msg_offset", "lat", "lng", "speed", "line"]


def _latest_state(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("vehicle_id").agg(
        F.max_by(F.struct(*POSITION_STATE[1:]), F.struct("gps_time", "msg_offset")).alias("p"))
    return best.select("vehicle_id", "p.*")


def position_batch_step(pings: DataFrame, batch_id: int, root: str) -> None:
    """Upserts one row per reporting vehicle; a late ping never replaces a newer position."""
    spark = pings.sparkSession
    path = f"{root}/tables/positions"
    batch_best = _latest_state(pings.select(*POSITION_STATE))
    prev_v = latest_version(spark, path, below=batch_id)
    rows = batch_best
    if prev_v is not None:
        rows = rows.unionByName(spark.read.parquet(version_path(path, prev_v)))
    write_version(_latest_state(rows), path, batch_id)


def read_positions(spark: SparkSession, root: str) -> DataFrame | None:
    state = read_latest(spark, f"{root}/tables/positions")
    if state is None:
        return None
    from fleetpulse.functions.geo import reproject_wgs84_to_bd09
    from fleetpulse.functions.labels import motion_status

    bd = reproject_wgs84_to_bd09(state, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select("vehicle_id", "gps_time", F.col("bd_lat").alias("lat"), F.col("bd_lng").alias("lng"),
                     "speed", "line", motion_status(F.col("speed")).alias("status"))


def clock_batch_step(pings: DataFrame, batch_id: int, root: str) -> None:
    """Overwrites the single clock value with the GPS time of the last-arriving ping."""
    spark = pings.sparkSession
    path = f"{root}/tables/clock"
    rows = pings.select("arrival_time", "msg_offset", "gps_time")
    prev_v = latest_version(spark, path, below=batch_id)
    if prev_v is not None:
        rows = rows.unionByName(spark.read.parquet(version_path(path, prev_v)))
    best = rows.agg(F.max_by(F.struct("arrival_time", "msg_offset", "gps_time"),
                             F.struct("arrival_time", "msg_offset")).alias("c"), F.count("*").alias("n")) \
        .filter(F.col("n") > 0).select("c.*")
    write_version(best, path, batch_id)


def read_clock(spark: SparkSession, root: str) -> DataFrame | None:
    c = read_latest(spark, f"{root}/tables/clock")
    return None if c is None else c.select(F.col("gps_time").alias("latest_gps_time"))


def run_positions(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    def fn(batch: DataFrame, batch_id: int) -> None:
        position_batch_step(_accepted(classified(batch, cfg)), batch_id, root)

    _run(_start(ping_stream(spark, source, cfg, **kw), fn, root, "positions"))
    return read_positions(spark, root)


def run_clock(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    def fn(batch: DataFrame, batch_id: int) -> None:
        clock_batch_step(_accepted(classified(batch, cfg)), batch_id, root)

    _run(_start(ping_stream(spark, source, cfg, **kw), fn, root, "clock"))
    return read_clock(spark, root)


# --- indicator views -------------------------------------------------------------------------

def _indicator_rows(metrics: DataFrame, tops: DataFrame, cfg: MonitorConfig) -> DataFrame:
    """The payload of every indicator for the windows in ``metrics`` and ``tops``."""
    expires = (F.col("window_end") + F.expr(f"INTERVAL {cfg.indicator_ttl_seconds} SECONDS")).alias("expires_at")

    def payload(rows: DataFrame, indicator: str, value: Column) -> DataFrame:
        return rows.select(F.lit(indicator).alias("indicator"), "window_start", value.alias("value"), expires)

    ranked = tops.groupBy("window_start", "window_end").agg(F.sort_array(F.collect_list(F.struct("rank", "line", "vehicle_count"))).alias("r"))
    lines = F.transform("r", lambda e: F.struct(e["line"].alias("line"), e["vehicle_count"].alias("count")))
    return (payload(metrics, "online_count", F.col("online_count").cast("string"))
            .union(payload(metrics, "status_dist", F.to_json(F.struct("moving", "parking", "offline"))))
            .union(payload(metrics.where("avg_speed IS NOT NULL"), "avg_speed", speed_payload(F.col("avg_speed"), F.col("traffic_status"))))
            .union(payload(ranked, "top5_lines", F.to_json(lines))))


def read_indicator_views(spark: SparkSession, root: str, as_of=None, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each indicator's value in the newest window that has one; with ``as_of`` (local time), expired values are left out.

    Only the windows that can hold such a value are read from the kept rows.
    """
    metrics, tops, none = window_metrics_view(cfg), top_lines_view(cfg), no_pings(spark, cfg)

    def newest_windows(log: DataFrame) -> Column:
        last = log.agg(F.max("window_start"), F.max(F.when(F.col("moving_pings") > 0, F.col("window_start")))).first()
        return F.col("window_start").isin([t for t in last if t is not None])

    def newest_slice(log: DataFrame) -> Column:
        return F.col("_slice") == F.lit(log.agg(F.max("_slice")).first()[0]).cast("timestamp_ntz")

    rows = _indicator_rows(metrics.result(metrics.newest_rows(spark, root, none, newest_windows)),
                           tops.result(tops.newest_rows(spark, root, none, newest_slice)), cfg)
    newest = rows.groupBy("indicator").agg(F.max_by(F.struct("window_start", "value", "expires_at"), "window_start").alias("v")).select("indicator", "v.*")
    if as_of is not None:
        newest = newest.where(F.col("expires_at") > F.lit(as_of).cast("timestamp_ntz"))
    return newest.select("indicator", "window_start", "value")


def run_indicator_views(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG,
                        **kw) -> DataFrame:
    run_windowed(spark, source, root, [window_metrics_view(cfg), top_lines_view(cfg)], cfg, **kw)
    return read_indicator_views(spark, root, cfg=cfg)


# --- the whole monitor -----------------------------------------------------------------------

# What alerts, positions and the clock need of a ping.
MONITOR_COLUMNS = ["msg_offset", "arrival_time", "vehicle_id", "gps_time", "lat", "lng", "speed", "line"]


def monitor_batch(root: str, cfg: MonitorConfig, client_factory: Callable[[], KeyValueClient] | None = None) -> BatchFn:
    """One micro-batch of the products that need no windows: quarantine, alerts, positions and the clock."""
    from fleetpulse.streaming.board_store import fleet_entries

    def fn(raw: DataFrame, batch_id: int) -> None:
        batch = held(raw, cfg, MONITOR_COLUMNS)
        try:
            write_batch(batch.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), f"{root}/tables/quarantine", batch_id)
            pings = _accepted(batch, MONITOR_COLUMNS)
            alert_batch_step(pings, batch_id, root, cfg)
            position_batch_step(pings, batch_id, root)
            clock_batch_step(pings, batch_id, root)
            if client_factory is not None:
                publish_kv(fleet_entries(raw.sparkSession, root, cfg, pings), client_factory)
        finally:
            batch.unpersist()
    return fn


def start_monitor(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG,
                  processing_time: str | None = None, client_factory: Callable[[], KeyValueClient] | None = None,
                  **kw) -> list[StreamingQuery]:
    """Starts the monitor's queries (``availableNow`` unless a processing-time trigger is given).

    Each windowed product has a query with its own state; all others share one. With a ``client_factory``, every
    micro-batch also delivers the dashboard entries that it changed.
    """
    from fleetpulse.streaming.board_store import indicator_entries

    def deliver(view: WindowedView) -> None:
        if client_factory is not None:
            lines = F.col("kv_key") == "bus:indicators:top5_lines"
            publish_kv(indicator_entries(spark, root, cfg).where(lines if view.name == "top_lines" else ~lines), client_factory)

    others = _start(ping_stream(spark, source, cfg, **kw), monitor_batch(root, cfg, client_factory), root, "monitor",
                    processing_time=processing_time)
    windowed = [window_metrics_view(cfg), top_lines_view(cfg)]
    return [others, *start_windowed(spark, source, root, windowed, cfg, processing_time, deliver, **kw)]


def run_monitor(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    """Runs the monitor over everything available; returns the indicator views."""
    for query in start_monitor(spark, source, root, cfg, **kw):
        _run(query)
    return read_indicator_views(spark, root, cfg=cfg)


# --- alert topic -----------------------------------------------------------------------------

def start_alert_publisher(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG,
                          kafka: dict[str, str] | None = None, processing_time: str | None = None, **kw) -> StreamingQuery:
    """Publishes every speed alert of the ping stream to the alert topic.

    The topic is the folder ``root/topics/alerts``, written exactly once, or with ``kafka`` (``kafka.bootstrap.servers``
    and ``topic``) a Kafka topic, to which Spark writes at least once.
    """
    alerts = _alerts_with_arrival(_accepted(classified(ping_stream(spark, source, cfg, **kw), cfg)), cfg)
    messages = encode_alert_messages(alerts).select("msg_offset", F.lit(0).alias("src_partition"), "arrival_time",
                                                    F.col("value").cast("binary").alias("payload"))
    writer = messages.writeStream.format("parquet").option("path", f"{root}/topics/alerts")
    if kafka:
        writer = messages.select(F.col("payload").alias("value")).writeStream.format("kafka").options(**kafka)
    writer = writer.queryName("alert_publisher").option("checkpointLocation", f"{root}/checkpoint/alert_publisher")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def run_alert_path(spark: SparkSession, source: str, root: str, cfg: MonitorConfig = DEFAULT_CONFIG, **kw) -> DataFrame:
    """Alerts from the pings to the topic, and from the topic to the history; returns the appended rows.

    Both halves have a checkpoint of their own, so either can stop and go on without losing or repeating an alert.
    """
    _run(start_alert_publisher(spark, source, root, cfg, **kw))
    return run_alert_history_loader(spark, f"{root}/topics/alerts", root).select(*HISTORY_COLUMNS)


# --- alert history loader --------------------------------------------------------------------

def run_alert_history_loader(spark: SparkSession, source: str, root: str, fmt: str = "parquet",
                             options: dict[str, str] | None = None,
                             jdbc: dict[str, str] | None = None) -> DataFrame:
    """Appends every well-formed alert message to the history's append log; returns the appended rows.

    Kafka sources start from the earliest offset on first start; afterwards
    the checkpoint holds the committed position. With ``jdbc`` (``url``,
    ``dbtable`` and driver options) each micro-batch is also inserted into
    that table in batched inserts; a JDBC append is at-least-once across a
    failure, so the table should carry a unique key on ``msg_offset``.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        raw = spark.readStream.format("kafka").option("subscribe", source).options(**options).load().select(
            F.col("offset").alias("msg_offset"), F.col("partition").alias("src_partition"),
            F.col("timestamp").alias("arrival_time"), F.col("value").alias("payload"))
    else:
        raw = read_file_stream(spark, source, ALERT_MESSAGE_SCHEMA, fmt, options)
    decoded = decode_alert_messages(raw)

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/tables/alert_history_appended", batch_id)
        if jdbc:
            batch.write.format("jdbc").options(batchsize="1000", **jdbc).mode("append").save()

    _run(_start(decoded, fn, root, "alert_history_loader"))
    return read_log(spark, f"{root}/tables/alert_history_appended", decoded.select(*ALERT_COLUMNS).schema)

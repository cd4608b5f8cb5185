"""Point-in-time questions over archive pings: snapshots, indicators and alerts.

Every instant ``T`` looks at pings with ``T - tol <= gps_time <= T + tol``
(both ends included). Many instants are answered at once without a cross
product: each ping is expanded only to the grid instants within its
tolerance (at most ``2 * tol / step + 1`` of them) and then grouped or
equi-joined on the instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.config import CONGESTED, DEFAULT_CONFIG, FREE_FLOW, SLOW, MonitorConfig
from fleetpulse.functions.geo import reproject_wgs84_to_bd09
from fleetpulse.functions.labels import marker_color, strip_route_suffix
from fleetpulse.functions.rounding import mean_in_tenths, mean_of, round_tenths_exact
from fleetpulse.functions.times import epoch_micros_local
from fleetpulse.operators.alerts import alert_type
from fleetpulse.operators.filters import around_instant
from fleetpulse.operators.positions import geojson_feature
from fleetpulse.sources.board import TOP_LINES_TYPE

SNAPSHOT_COLUMNS = ["plate", "gps_time", "lng", "lat", "speed", "line", "color"]
ALERT_COLUMNS = ["position", "time", "alert_type", "plate", "speed", "line"]
INDICATOR_COLUMNS = ["online_count", "top5_lines", "avg_speed", "traffic_status", "moving", "parking", "offline"]


def expand_to_grid(pings: DataFrame, origin: Column, step_seconds: int, tol_seconds: int,
                   last_index: Column | None = None) -> DataFrame:
    """Adds ``at``: every grid instant ``origin + k*step`` within ``tol`` of ``gps_time``.

    ``k`` is limited to ``0..last_index`` when given. Pings near no grid
    instant are dropped.
    """
    step = step_seconds * 1000000
    tol = tol_seconds * 1000000
    d = epoch_micros_local(F.col("gps_time")) - epoch_micros_local(origin)
    lo = F.ceil((d - tol) / step).cast("long")
    hi = F.floor((d + tol) / step).cast("long")
    lo = F.greatest(lo, F.lit(0).cast("long"))
    if last_index is not None:
        hi = F.least(hi, last_index.cast("long"))
    bounded = pings.withColumns({"_lo": lo, "_hi": hi}).filter(F.col("_lo") <= F.col("_hi"))
    k = F.explode(F.sequence(F.col("_lo"), F.col("_hi")))
    return bounded.select("*", k.alias("_k")).withColumn(
        "at", F.timestamp_add("SECOND", F.col("_k") * step_seconds, origin)).drop("_lo", "_hi", "_k")


def instants_grid(spark: SparkSession, start: str, end: str, step_seconds: int = 60) -> DataFrame:
    """``at`` = start, start + step, ... up to and including end (local times)."""
    s = F.lit(start).cast("timestamp_ntz")
    e = F.lit(end).cast("timestamp_ntz")
    n = F.floor(F.timestamp_diff("SECOND", s, e) / step_seconds)
    one = spark.range(1).select(n.cast("long").alias("n"))
    return one.select(F.explode(F.sequence(F.lit(0).cast("long"), F.col("n"))).alias("_k")) \
        .select(F.timestamp_add("SECOND", F.col("_k") * step_seconds, s).alias("at"))


def _candidates_at(pings: DataFrame, at: Column, tol_seconds: int) -> DataFrame:
    return around_instant(pings, at, tol_seconds).withColumn("at", at)


def snapshots(candidates: DataFrame) -> DataFrame:
    """Per instant and vehicle, the nearest candidate (ties: earlier, slower, smaller lat, lng, line).

    The route, as it is shown, is the last tie-break, so that repeated reports
    that differ in nothing else resolve the same way on every run.
    """
    diff = F.abs(F.timestamp_diff("MICROSECOND", F.col("at"), F.col("gps_time")))
    nearest = candidates.groupBy("at", "vehicle_id").agg(F.min_by(
        F.struct("gps_time", "lat", "lng", "speed", "line"),
        F.struct(diff.alias("d"), F.col("gps_time"), F.col("speed"), F.col("lat"), F.col("lng"),
                 strip_route_suffix(F.col("line")).alias("line")),
    ).alias("p"))
    flat = nearest.select("at", "vehicle_id", "p.*")
    bd = reproject_wgs84_to_bd09(flat, "lng", "lat", "bd_lng", "bd_lat")
    return bd.select("at", F.col("vehicle_id").alias("plate"), "gps_time", F.col("bd_lng").alias("lng"),
                     F.col("bd_lat").alias("lat"), "speed", strip_route_suffix(F.col("line")).alias("line"),
                     marker_color(F.col("speed")).alias("color"))


def snapshot_at(pings: DataFrame, at: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each vehicle's ping nearest to instant ``at`` within the tolerance."""
    return snapshots(_candidates_at(pings, at, cfg.tolerance_seconds)).select(*SNAPSHOT_COLUMNS)


def snapshot_series(spark: SparkSession, pings: DataFrame, start: str, end: str, step_seconds: int = 60,
                    cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`snapshot_at` at every grid instant from ``start`` to ``end``."""
    s = F.lit(start).cast("timestamp_ntz")
    last = F.floor(F.timestamp_diff("SECOND", s, F.lit(end).cast("timestamp_ntz")) / step_seconds)
    cand = expand_to_grid(pings, s, step_seconds, cfg.tolerance_seconds, last)
    return snapshots(cand).select("at", *SNAPSHOT_COLUMNS)


def indicators_for(candidates: DataFrame, instants: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Legacy indicators for every instant of ``instants`` from candidates carrying ``at``.

    Two aggregations share the candidates: one by (instant, vehicle) for the
    counts and speeds, one by (instant, line) for the ranked lines.
    """
    moving = F.col("speed") > 0
    # Summed as decimals, so that a mean close to a half tenth doesn't depend on the order of the rows.
    written = F.when(moving, F.col("speed").try_cast("decimal(28,9)"))
    per_vehicle = candidates.groupBy("at", "vehicle_id").agg(
        F.max_by("speed", F.struct("gps_time", "speed")).alias("last_speed"),
        F.sum(F.when(moving, F.col("speed"))).alias("_sum"),
        F.sum(written).alias("_written"),
        F.count(written).alias("_fit"),
        F.count_if(moving).alias("_n"),
    )
    per_instant = per_vehicle.groupBy("at").agg(
        F.count("*").alias("online_count"),
        F.count_if(F.col("last_speed") > 0).alias("moving"),
        F.count_if(F.col("last_speed") == 0).alias("parking"),
        F.when(F.sum("_fit") == F.sum("_n"), F.sum("_written")).alias("_written"),
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"),
    )
    lines = candidates.select("at", strip_route_suffix(F.col("line")).alias("line"), "vehicle_id") \
        .groupBy("at", "line").agg(F.count_distinct("vehicle_id").alias("count"))
    w = Window.partitionBy("at").orderBy(F.desc("count"), F.asc("line"))
    top = lines.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= cfg.top_k) \
        .groupBy("at").agg(F.sort_array(F.collect_list(F.struct("_r", "line", "count"))).alias("_top"))
    joined = instants.join(per_instant, "at", "left").join(top, "at", "left")
    rounded = F.coalesce(mean_in_tenths(F.col("_written"), F.col("_n")), round_tenths_exact(mean_of(F.col("_sum"), F.col("_n"))))
    avg = F.when(F.col("online_count").isNull(), F.lit(0.0)).otherwise(F.coalesce(rounded, F.lit(0.0)))
    status = (F.when(F.col("online_count").isNull(), F.lit(FREE_FLOW))
              .when(avg > cfg.free_flow_above, F.lit(FREE_FLOW))
              .when(avg >= cfg.slow_from, F.lit(SLOW))
              .otherwise(F.lit(CONGESTED)))
    online = F.coalesce(F.col("online_count"), F.lit(0).cast("long"))
    top5 = F.coalesce(
        F.transform("_top", lambda e: F.struct(e["line"].alias("line"), e["count"].alias("count"))),
        F.array().cast(TOP_LINES_TYPE))
    return joined.select(
        *[c for c in instants.columns],
        online.alias("online_count"), top5.alias("top5_lines"), avg.alias("avg_speed"),
        status.alias("traffic_status"),
        F.coalesce(F.col("moving"), F.lit(0).cast("long")).alias("moving"),
        F.coalesce(F.col("parking"), F.lit(0).cast("long")).alias("parking"),
        (F.lit(cfg.fleet_size) - online).alias("offline"),
    )


def indicators_at(spark: SparkSession, pings: DataFrame, at: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row of legacy indicators for the local instant ``at`` (a one-point series)."""
    return indicator_series(spark, pings, at, at, 60, cfg).select(*INDICATOR_COLUMNS)


def indicator_series(spark: SparkSession, pings: DataFrame, start: str, end: str, step_seconds: int = 60,
                     cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Legacy indicators at every grid instant; instants without pings get the defaults."""
    s = F.lit(start).cast("timestamp_ntz")
    last = F.floor(F.timestamp_diff("SECOND", s, F.lit(end).cast("timestamp_ntz")) / step_seconds)
    cand = expand_to_grid(pings, s, step_seconds, cfg.tolerance_seconds, last)
    return indicators_for(cand, instants_grid(spark, start, end, step_seconds), cfg).select("at", *INDICATOR_COLUMNS)


def alerts_for(candidates: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first ``feed_size`` alerts per instant, oldest first, without coordinates."""
    typed = candidates.withColumn("alert_type", alert_type(F.col("speed"), cfg)).filter(F.col("alert_type").isNotNull())
    w = Window.partitionBy("at").orderBy("gps_time", "vehicle_id", "speed", strip_route_suffix(F.col("line")))
    ranked = typed.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= cfg.feed_size)
    return ranked.select(
        "at", "position", F.date_format("gps_time", "yyyy-MM-dd HH:mm:ss").alias("time"), "alert_type",
        F.col("vehicle_id").alias("plate"), "speed", strip_route_suffix(F.col("line")).alias("line"))


def alerts_at(pings: DataFrame, at: Column, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first 50 speed alerts around instant ``at``.

    Candidates come from a one-point grid, so the ranking keeps the instant
    as its partition key rather than a constant the optimizer would drop.
    """
    cands = expand_to_grid(pings, at, 60, cfg.tolerance_seconds, F.lit(0))
    return alerts_for(cands, cfg).select(*ALERT_COLUMNS)


def candidates_for_requests(pings: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pings tagged with every requested minute instant within the tolerance.

    Requested instants lie on whole minutes, so pings are expanded to the
    epoch minute grid and semi-joined to the distinct requested instants.
    """
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    expanded = expand_to_grid(pings, origin, 60, cfg.tolerance_seconds)
    return expanded.join(requests.select("at").distinct(), "at", "left_semi")


def playback_snapshots(pings: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                       candidates: DataFrame | None = None) -> DataFrame:
    """Every valid request with its fleet snapshot (``candidates`` may be precomputed)."""
    cands = candidates if candidates is not None else candidates_for_requests(pings, requests, cfg)
    return requests.join(snapshots(cands), "at").select("request_id", *SNAPSHOT_COLUMNS)


def playback_indicators(pings: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                        candidates: DataFrame | None = None) -> DataFrame:
    """Every valid request with the legacy indicators of its instant."""
    cands = candidates if candidates is not None else candidates_for_requests(pings, requests, cfg)
    ind = indicators_for(cands, requests.select("at").distinct(), cfg)
    return requests.join(ind, "at").select("request_id", *INDICATOR_COLUMNS)


def playback_alerts(pings: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG,
                    candidates: DataFrame | None = None) -> DataFrame:
    """Every valid request with the first 50 alerts around its instant."""
    cands = candidates if candidates is not None else candidates_for_requests(pings, requests, cfg)
    return requests.join(alerts_for(cands, cfg), "at").select("request_id", *ALERT_COLUMNS)


def feature_collections(snaps: DataFrame) -> DataFrame:
    """One GeoJSON collection per instant of ``snaps``, its features ordered by vehicle, and their count."""
    fields = ["plate", "lng", "lat", "speed", "line", "color"]
    vehicles = F.sort_array(F.collect_list(F.struct(*fields)))
    features = F.transform(vehicles, lambda v: geojson_feature(*[v[c] for c in fields]))
    return snaps.groupBy("at").agg(F.count("*").alias("count"), features.alias("features"))


def with_collections(instants: DataFrame, snaps: DataFrame) -> DataFrame:
    """Adds ``count`` and ``features`` of its instant to every row (0 and empty without vehicles).

    A collection holds the whole fleet, so it is built once per instant, however many rows ask for it. The rows
    are hashed and the collections pass by them, which needs no sorting or copying of collections.
    """
    collections = feature_collections(snaps)
    empty = F.array().cast(collections.schema["features"].dataType)
    return instants.hint("shuffle_hash").join(collections, "at", "left").select(
        *instants.columns, F.coalesce("count", F.lit(0).cast("long")).alias("count"), F.coalesce("features", empty).alias("features"))


def playback_feature_collections(pings: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """One GeoJSON collection per valid request (empty for requests without vehicles)."""
    snaps = snapshots(candidates_for_requests(pings, requests, cfg))
    return with_collections(requests, snaps).select("request_id", "count", "features")


def playback_answers(candidates: DataFrame, requests: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid request with the collection, indicators and ``alerts`` of its instant, each made once per instant."""
    columns = ["time", "alert_type", "plate", "speed", "line"]
    alerts = alerts_for(candidates, cfg).groupBy("at").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("position", *columns))), lambda e: e.dropFields("position")).alias("alerts"))
    none = F.array().cast(alerts.schema["alerts"].dataType)
    told = indicators_for(candidates, requests.select("at").distinct(), cfg).join(alerts, "at", "left") \
        .withColumn("alerts", F.coalesce("alerts", none))
    return requests.hint("shuffle_hash").join(with_collections(told, snapshots(candidates)), "at")


def day_answers(spark: SparkSession, pings: DataFrame, date: str, cfg: MonitorConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Every minute of one date answered at once: its indicators with its ``alerts``, and its fleet map.

    Minutes without a ping within the tolerance have no row.
    """
    minutes = expand_to_grid(pings, F.lit(date).cast("timestamp_ntz"), 60, cfg.tolerance_seconds, F.lit(24 * 60 - 1))
    columns = ["time", "alert_type", "plate", "speed", "line"]
    alerts = alerts_for(minutes, cfg).groupBy("at").agg(F.sort_array(F.collect_list(F.struct("position", *columns))).alias("ranked"))
    indicators = indicators_for(minutes, minutes.select("at").distinct(), cfg).join(alerts, "at", "left")
    rows = F.transform("ranked", lambda a: F.struct(*[a[c].alias(c) for c in columns]))
    none = F.array().cast("array<struct<time:string,alert_type:string,plate:string,speed:double,line:string>>")
    return indicators.select("at", *INDICATOR_COLUMNS, F.coalesce(rows, none).alias("alerts")), snapshots(minutes).select("at", *SNAPSHOT_COLUMNS)

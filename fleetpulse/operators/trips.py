"""What vehicles did over a day: the way driven, speeding episodes, station visits, attendance against the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, UNKNOWN, MonitorConfig
from fleetpulse.functions.times import floor_to_step

EARTH_RADIUS_KM = 6371.0


def _distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs with ``lat`` and ``lng``; null if either is null."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) \
        + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(b["lng"] - a["lng"]) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def vehicle_daily_mileage(pings: DataFrame) -> DataFrame:
    """Kilometres along the track of each vehicle and day, without pings that have no fix.

    Hours are measured apart and then joined from the last position of one to the
    first of the next, so a vehicle that reports very often is spread over tasks.
    """
    fix = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180) & ((F.col("lat") != 0) | (F.col("lng") != 0))
    points = pings.filter(fix).select("vehicle_id", "gps_time", "lat", "lng").distinct() \
        .select("vehicle_id", F.date_trunc("hour", "gps_time").alias("hour"), F.struct("gps_time", "lat", "lng").alias("at"))
    before = F.lag("at").over(Window.partitionBy("vehicle_id", "hour").orderBy("at"))
    hours = points.withColumn("km", _distance_km(before, F.col("at"))).groupBy("vehicle_id", "hour").agg(
        F.sum("km").alias("km"), F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    day = F.to_date("hour").alias("service_date")
    before = F.lag("last").over(Window.partitionBy("vehicle_id", "service_date").orderBy("hour"))
    return hours.select("*", day).withColumn("between", _distance_km(before, F.col("first"))) \
        .groupBy("vehicle_id", "service_date").agg(
            F.sum(F.coalesce("km", F.lit(0.0)) + F.coalesce("between", F.lit(0.0))).alias("distance_km"),
            F.sum("n").alias("position_count"))


def _join_runs(runs: DataFrame, max_gap_seconds: int, *slot: str) -> DataFrame:
    """Merges neighbouring runs of a vehicle (within ``slot``) that are alike; a gap parts speeding runs."""
    w = Window.partitionBy("vehicle_id", *slot).orderBy("started_at", "first_speed")
    gap = F.timestamp_diff("SECOND", F.lag("ended_at").over(w), F.col("started_at"))
    alike = (F.lag("over").over(w) == F.col("over")) & (~F.col("over") | (gap < max_gap_seconds))
    marked = runs.withColumn("starts", F.when(alike, 0).otherwise(1))
    return marked.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("vehicle_id", *slot, "run", "over").agg(
            F.min_by("first_speed", F.struct("started_at", "first_speed")).alias("first_speed"),
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.max("top_speed").alias("top_speed"), F.sum("ping_count").alias("ping_count")).drop("run")


def speeding_episodes(pings: DataFrame, max_gap_seconds: int = 600, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unbroken stretches of over-speed pings of each vehicle, with their span, top speed and pings.

    Pings are first merged within each hour; only the merged runs are then
    ordered over a vehicle's whole history.
    """
    t, s = F.col("gps_time"), F.col("speed")
    single = pings.select("vehicle_id", F.date_trunc("hour", t).alias("hour"), (s > cfg.high_speed).alias("over"),
                          t.alias("started_at"), t.alias("ended_at"), s.alias("first_speed"), s.alias("top_speed"),
                          F.lit(1).cast("long").alias("ping_count"))
    runs = _join_runs(single, max_gap_seconds, "hour").drop("hour")
    return _join_runs(runs, max_gap_seconds).filter("over") \
        .select("vehicle_id", "started_at", "ended_at", "top_speed", "ping_count")


def station_headways(pings: DataFrame) -> DataFrame:
    """Every visit of a bus to a station, with the seconds since the route's last one there that day (null for the first).

    A visit is an unbroken run of a vehicle's pings with the same route and station; pings without either don't part it.
    """
    known = pings.filter((F.col("line") != UNKNOWN) & (F.col("station") != UNKNOWN)) \
        .select("vehicle_id", F.to_date("gps_time").alias("service_date"), "gps_time", "line", "station").distinct()
    track = Window.partitionBy("vehicle_id", "service_date").orderBy("gps_time", "line", "station")
    stays = (F.lag("line").over(track) == F.col("line")) & (F.lag("station").over(track) == F.col("station"))
    visits = known.withColumn("starts", F.when(stays, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(track)) \
        .groupBy("vehicle_id", "service_date", "visit", "line", "station") \
        .agg(F.min("gps_time").alias("arrived_at"), F.max("gps_time").alias("left_at"))
    arrivals = Window.partitionBy("line", "station", "service_date").orderBy("arrived_at", "vehicle_id")
    return visits.select("line", "station", "vehicle_id", "arrived_at", "left_at",
                         F.timestamp_diff("SECOND", F.lag("arrived_at").over(arrivals), F.col("arrived_at")).alias("headway_s"))


def in_service(roster: DataFrame, days: DataFrame) -> DataFrame:
    """Each ``vehicle_id`` and ``service_date`` of ``days`` on which the roster has it in service, once."""
    dates = days.agg(F.collect_set("service_date")).scalar()  # one entry for each day of data
    on_duty = F.filter("dates", lambda d: (F.col("in_service_from") <= d)
                       & (F.col("in_service_to").isNull() | (F.col("in_service_to") >= d)))
    return roster.filter("vehicle_id IS NOT NULL").withColumn("dates", dates).select("vehicle_id", F.explode(on_duty).alias("service_date")).distinct()


def true_offline_by_window(pings: DataFrame, roster: DataFrame, cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per window: vehicles in service that day, how many of them report or not, and vehicles not on the roster."""
    seen = pings.select(floor_to_step(F.col("gps_time"), cfg.window_seconds).alias("window_start"), "vehicle_id").distinct() \
        .withColumn("service_date", F.to_date("window_start"))
    duty = in_service(roster, seen)
    per_day = duty.groupBy("service_date").agg(F.count("*").alias("rostered"))
    windows = seen.join(duty.withColumn("listed", F.lit(True)), ["vehicle_id", "service_date"], "left") \
        .groupBy("window_start", "service_date").agg(F.count("listed").alias("reporting"),
                                                     F.count_if(F.col("listed").isNull()).alias("unlisted"))
    rostered = F.coalesce("rostered", F.lit(0).cast("long"))
    return windows.join(per_day, "service_date", "left").select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {cfg.window_seconds} SECONDS")).alias("window_end"),
        rostered.alias("rostered"), "reporting", (rostered - F.col("reporting")).alias("offline"), "unlisted")


def vehicle_attendance(pings: DataFrame, roster: DataFrame) -> DataFrame:
    """Each vehicle of each day with pings: ``reported``, ``offline`` (in service, no ping) or ``unlisted``."""
    seen = pings.select("vehicle_id", F.to_date("gps_time").alias("service_date")).distinct()
    both = seen.withColumn("seen", F.lit(True)).join(in_service(roster, seen).withColumn("listed", F.lit(True)),
                                                     ["vehicle_id", "service_date"], "full")
    return both.select("service_date", "vehicle_id", F.when(F.col("seen").isNull(), "offline")
                       .when(F.col("listed").isNull(), "unlisted").otherwise("reported").alias("attendance"))

"""Exact tenths rounding and global sequence numbers, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetpulse.functions.numbers import integer_text
from fleetpulse.functions.rounding import mean_in_tenths, mean_of, round_tenths_exact
from fleetpulse.operators.ordering import sequence_by_time


def test_round_half_even_matches_python(spark):
    rnd = random.Random(7)
    values = [30.05, 30.15, 0.35, 2.675, 30.25, 30.75, 0.05, 0.25, 12.349999999999998, 35.0, 24.95]
    values += [rnd.randint(0, 20000) / rnd.choice([2, 4, 8, 20, 40, 3, 7]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_tenths_exact(F.col("x"), "even")).collect()]
    assert got == [round(v, 1) for v in values]


def test_round_half_up_on_exact_ties(spark):
    df = spark.createDataFrame([(0.25,), (0.75,), (0.35,), (4.444,)], "x double")
    got = [r[0] for r in df.select(round_tenths_exact(F.col("x"), "up")).collect()]
    assert got == [0.3, 0.8, 0.3, 4.4]


def test_sequence_by_time_is_a_global_order(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 9, 7)
    rows = [(str(rnd.randint(1, 9)), base + dt.timedelta(seconds=rnd.randint(0, 4000))) for _ in range(2000)]
    rows += rows[:50]  # repeated rows stay repeated
    df = spark.createDataFrame(rows, "vehicle_id string, gps_time timestamp_ntz").repartition(5)
    out = sequence_by_time(df, "gps_time", ["vehicle_id"], bucket_seconds=60).orderBy("seq").collect()
    assert [r["seq"] for r in out] == list(range(1, len(rows) + 1))
    times = [r["gps_time"] for r in out]
    assert times == sorted(times)
    assert sorted((r["vehicle_id"], r["gps_time"]) for r in out) == sorted(rows)


def test_means_keep_every_speed_and_round_their_own_value(spark):
    groups = {1: [1e13, 30.0], 2: [1e-7], 3: [9e12, 9e12], 4: [1.0, 19.7], 5: [30.0, 30.1], 6: [22.4, 22.5]}
    df = spark.createDataFrame([(g, s) for g, speeds in groups.items() for s in speeds], "g long, speed double")
    mean = mean_of(F.sum("speed"), F.count("*"))
    got = {r["g"]: (r["m"], r["t"]) for r in df.groupBy("g").agg(mean.alias("m")).select(
        "g", "m", round_tenths_exact(F.col("m")).alias("t")).collect()}
    for g, speeds in groups.items():
        assert got[g] == (sum(speeds) / len(speeds), round(sum(speeds) / len(speeds), 1))
    assert got[4][1] == 10.3



def test_means_of_decimals_round_halves_to_even(spark):
    groups = {1: [1.0, 19.7], 2: [22.4, 22.5], 3: [30.0, 30.1], 4: [0.05], 5: [1e-7], 6: [33.3, 33.3, 33.4], 7: [9e12, 9e12]}
    df = spark.createDataFrame([(g, s) for g, speeds in groups.items() for s in speeds], "g long, speed double")
    mean = mean_in_tenths(F.sum(F.col("speed").cast("decimal(28,9)")), F.count("*"))
    assert dict(df.groupBy("g").agg(mean).collect()) == {1: 10.4, 2: 22.4, 3: 30.0, 4: 0.0, 5: 0.0, 6: 33.3, 7: 9e12}


def test_integers_keep_all_their_digits(spark):
    long = "1234567890" * 4
    texts = {" 1023.0": "1023", "007": "7", "-0.9": "0", ".5": "0", "-12.5 ": "-12", "+3": "3", long + ".75": long, "1.5e3": "1500", "0": "0",
             "1e40": "1" + 40 * "0", "x": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(df.select("t", integer_text(F.col("t"))).collect()) == texts

"""Physical plans stay on the JVM and never pair rows without a key."""

from __future__ import annotations

import inspect

from fleetpulse.plans import batch as B

# Jobs that write a table before returning it are planned inside the job; their returned plan is a scan.
WRITES = {"ping_message_rejects", "archive_daily_partitions", "time_ordered_export", "archive_replay_publish",
          "archive_window_metrics", "alert_history_dedup", "update_alert_feed", "alert_history_merge",
          "backfill_alerts_from_archive", "upsert_positions", "legacy_playback_query"}
# Windows without a partition key are allowed only over a bounded top-k (the 50 newest alerts).
BOUNDED_GLOBAL_WINDOW = {"dashboard_alert_feed"}


def keyless_windows(plan: str) -> list[str]:
    """Window specs whose first item is a sort order, i.e. that have no partition key."""
    found = []
    for part in plan.split("windowspecdefinition(")[1:]:
        first = part.split(",", 1)[0]
        if " ASC" in first or " DESC" in first:
            found.append(first)
    return found


def test_keyless_window_detection(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("k", F.col("id") % 2)
    keyed = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    keyless = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert not keyless_windows(keyed._jdf.queryExecution().executedPlan().toString())
    assert keyless_windows(keyless._jdf.queryExecution().executedPlan().toString())


def test_no_python_or_keyless_joins(spark, tiny_dir):
    checked = 0
    for name, fn in inspect.getmembers(B, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != B.__name__ or name in WRITES:
            continue
        plan = fn(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
        for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin"):
            assert node not in plan, f"{name} plans {node}"
        if name not in BOUNDED_GLOBAL_WINDOW:
            assert not keyless_windows(plan), f"{name} has a window without a partition key"
        checked += 1
    assert checked > 40

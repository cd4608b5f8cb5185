"""Global sequence numbers over a time-ordered table without a single-partition window.

Rows are bucketed by a coarse time key. A per-bucket row count, prefix-summed
over the (small, bounded) set of buckets, gives each bucket its offset, and a
window partitioned by bucket numbers rows inside it. The result is
deterministic when the ordering columns decide every tie that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import floor_to_step


def sequence_by_time(df: DataFrame, time_col: str, tie_cols: list[str], bucket_seconds: int = 60,
                     name: str = "seq") -> DataFrame:
    """Adds ``name`` = 1, 2, ... in ascending ``time_col`` (then ``tie_cols``) order."""
    bucketed = df.withColumn("_bucket", floor_to_step(F.col(time_col), bucket_seconds))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    # One row per bucket: the running total is over a table whose size is the
    # number of distinct time buckets, not the number of rows.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_bucket").orderBy(F.col(time_col), *[F.col(c) for c in tie_cols])
    numbered = bucketed.withColumn("_rn", F.row_number().over(inner))
    return numbered.join(offsets, "_bucket").withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")) \
        .drop("_bucket", "_rn", "_offset")

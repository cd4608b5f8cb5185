"""Per-micro-batch result folders.

A *batch log* is a Parquet folder partitioned by ``batch_id``. Writing batch
``n`` again (after a failure) replaces that partition only, so replays are
idempotent. A keyed view over the log takes, for each key, the row of the
greatest batch that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sinks.tables import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Writes ``df`` into partition ``batch_id`` of the log at ``path`` (replacing a replay)."""
    df.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols, "batch_id").parquet(path)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from all rows of the log; none if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def latest_by_key(log: DataFrame, key: list[str]) -> DataFrame:
    """The row that the greatest batch wrote for each key; the batch column is dropped."""
    rest = [c for c in log.columns if c not in (*key, "batch_id")]
    return log.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("row")).select(*key, "row.*")

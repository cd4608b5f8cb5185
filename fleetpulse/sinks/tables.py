"""Parquet result tables that are safe to rewrite and to replay.

* A *versioned table* keeps every version in ``<path>/version=<n>``; a new
  version is written beside the one being read, and readers take the
  greatest committed version (one holding a ``_SUCCESS`` marker). Writing
  version ``n`` again replaces only that version, so a replayed step is
  idempotent.
* A *date-partitioned table* is rewritten with dynamic partition overwrite,
  so a rerun replaces only the dates it covers.

Paths go through Hadoop's FileSystem API, so they may be local, HDFS or an
object store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write committed."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, path) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def write_version(df: DataFrame, path: str, version: int) -> str:
    """Writes ``df`` as version ``version`` (replacing an earlier attempt at the same version)."""
    target = version_path(path, version)
    df.write.mode("overwrite").parquet(target)
    return target


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(path, v))


def write_next_version(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the next version and returns the committed table read back."""
    spark = df.sparkSession
    v = latest_version(spark, path)
    nxt = 0 if v is None else v + 1
    write_version(df, path, nxt)
    return spark.read.parquet(version_path(path, nxt))


def write_date_partitions(df: DataFrame, path: str, date_col: str = "service_date") -> DataFrame:
    """Writes ``df`` partitioned by ``date_col``, replacing only the dates present in ``df``."""
    df.hint("rebalance", F.col(date_col)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and result tables.

    This is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh temporary folder; a cluster session must name a
    shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)  # so that DataFrame.checkpoint() writes to the same shared folder
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/fleetpulse/{name}/{uuid.uuid4().hex}"

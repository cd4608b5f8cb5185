"""Loads archive CSV files into the daily archive table as they arrive in a folder.

The stream's checkpoint remembers which files were loaded, so each run takes only
new ones. A micro-batch writes its own partitions, and a repeated one replaces
them, so a load that was stopped midway is repeated without loss or repeats.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT_CONFIG, MonitorConfig
from fleetpulse.sources.archive import PING_COLUMNS, RAW_COLUMNS, classify_archive, read_archive_csv
from fleetpulse.streaming.batchlog import read_log, write_batch

LOADED_SCHEMA = ("vehicle_id string, gps_time timestamp_ntz, lat double, lng double, speed double, line string, "
                 "station string, service_date date")
REJECTED_SCHEMA = ", ".join(f"{c} string" for c in ["reason", *RAW_COLUMNS])
#: Bounds the file names that reach Spark's driver in one micro-batch.
MAX_FILES = 1000


def _files_by_header(lines: DataFrame) -> list[tuple[list[str], list[str]]]:
    """The column names in the first line that isn't blank, and the files that have them, of ``lines`` (``value, file, start``)."""
    placed = lines.where("trim(value) <> ''").withColumn("place", F.struct("start", F.monotonically_increasing_id()))
    headers = placed.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    # Spark gives names as in a URL, and reads the signs of patterns in a path as such unless they are escaped.
    return [(next(csv.reader([r.header])), [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(f)) for f in r.files]) for r in groups]


def load_archive_files(spark: SparkSession, folder: str, root: str, encoding: str = "GB18030",
                       cfg: MonitorConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds the new CSV files under ``folder`` to the table at ``root`` and returns the whole table.

    A file is known by its path; one that was loaded is not read again. Each file's columns are found by the names in
    its own header. Lines that do not parse are kept with a reason, see ``rejected_lines``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.javaCharsets", "true")  # for GB18030, without a change to the caller's session

    def load(lines: DataFrame, batch_id: int) -> None:
        groups = _files_by_header(lines)
        if not groups:
            return
        raw = reduce(DataFrame.union, [read_archive_csv(lines.sparkSession, files, encoding, header) for header, files in groups])
        accepted = F.col("reason").isNull()
        rows = classify_archive(raw, cfg).select(
            *[F.when(accepted, F.col(c)).alias(c) for c in PING_COLUMNS], "reason",
            *[F.when(~accepted, F.col(c)).alias(c) for c in RAW_COLUMNS],
            accepted.alias("accepted"), F.when(accepted, F.to_date("gps_time")).alias("service_date"))
        write_batch(rows.hint("rebalance", F.col("service_date")), f"{root}/lines", batch_id, ("accepted", "service_date"))

    # By default Spark passes over files a week older than the newest one; here a late delivery counts whatever its age.
    lines = (session.readStream.option("recursiveFileLookup", True).option("maxFilesPerTrigger", MAX_FILES)
             .option("maxFileAge", "36500d").text(folder)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")))
    lines.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(load).trigger(
        availableNow=True).start().awaitTermination()
    return loaded_pings(spark, root)


def _stored(spark: SparkSession, root: str, schema: str, accepted: bool) -> DataFrame:
    wanted = spark.createDataFrame([], f"{schema}, accepted boolean").schema
    return read_log(spark, f"{root}/lines", wanted).where(F.col("accepted") == accepted).drop("accepted")


def loaded_pings(spark: SparkSession, root: str) -> DataFrame:
    """The archive table at ``root``, partitioned by ``service_date``."""
    return _stored(spark, root, LOADED_SCHEMA, True)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines that did not parse, each with the first failing field."""
    return _stored(spark, root, REJECTED_SCHEMA, False)

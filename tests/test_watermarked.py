"""The watermarked append-mode metrics emit closed windows equal to the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetpulse.operators import windows as wi
from fleetpulse.sources.pings import PING_COLUMNS
from fleetpulse.streaming.watermarked import start_watermarked_metrics
from tests.compare import rows_of_spark
from tests.helpers import pings
from tests.test_edge_pings import EDGE


def test_closed_windows_match_batch(spark, tmp_path):
    src = str(tmp_path / "src")
    edge = pings(spark, EDGE)
    # In-order delivery in three files; the lateness bound covers the out-of-order row.
    for i, (lo, hi) in enumerate([(1, 6), (6, 12), (12, 16)]):
        edge.filter((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi)).coalesce(1) \
            .write.parquet(f"{src}/{i}")
    files = str(tmp_path / "flat")
    os.makedirs(files)
    for i in range(3):
        for n in os.listdir(f"{src}/{i}"):
            if n.endswith(".parquet"):
                os.link(f"{src}/{i}/{n}", f"{files}/{i}-{n}")
    stream = spark.readStream.schema(edge.schema).option("maxFilesPerTrigger", 1).parquet(files).select(*PING_COLUMNS)
    root = str(tmp_path / "out")
    q = start_watermarked_metrics(spark, stream, root, lateness="1 minute")
    q.awaitTermination()
    got = spark.read.parquet(f"{root}/tables/watermarked_metrics")
    assert got.count() >= 3
    expected = wi.window_metrics(edge).join(got.select("window_start"), "window_start", "left_semi")
    cols = expected.columns
    assert rows_of_spark(got.select(*cols), cols) == rows_of_spark(expected, cols)

"""Delivery of key/value entries to an outside store through a caller-supplied client.

The client factory is called once per partition on the executors. Every write
replaces the whole entry, so a repeated task or micro-batch leaves the store as
it was. Errors are raised so that Spark retries the task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyValueClient(Protocol):
    def set(self, key: str, value: str, ttl_seconds: int | None) -> None: ...

    def replace_list(self, key: str, values: list[str]) -> None: ...

    def close(self) -> None: ...


def publish_kv(rows: DataFrame, client_factory: Callable[[], KeyValueClient]) -> None:
    """Sends ``kv_key, kv_value, ttl_s`` rows to the store, one client per partition.

    Rows with a ``position`` above 0 are the elements of a list, which is short and replaced as a whole.
    """
    if "position" in rows.columns:
        elements = rows.where("position > 0").groupBy("kv_key").agg(F.sort_array(F.collect_list(F.struct("position", "kv_value"))).alias("e"))
        lists = elements.select("kv_key", F.lit(None).cast("string").alias("kv_value"), F.lit(None).cast("int").alias("ttl_s"),
                                F.transform("e", lambda e: e["kv_value"]).alias("items"))
        rows = rows.where("position = 0").select("kv_key", "kv_value", "ttl_s").unionByName(lists, allowMissingColumns=True)

    def send(partition):
        client = client_factory()
        try:
            for row in partition:
                if "items" in row and row["items"] is not None:
                    client.replace_list(row["kv_key"], row["items"])
                else:
                    client.set(row["kv_key"], row["kv_value"], row["ttl_s"])
        finally:
            client.close()

    rows.foreachPartition(send)

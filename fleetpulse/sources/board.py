"""Dashboard key/value writes -> typed indicator fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import FREE_FLOW, KEY_AVG_SPEED, KEY_CLOCK, KEY_ONLINE, KEY_STATUS, KEY_TOP_LINES
from fleetpulse.functions.numbers import finite_number
from fleetpulse.functions.times import parse_cut_time
from fleetpulse.sources.staging import object_keys

TOP_LINES_TYPE = T.ArrayType(T.StructType([
    T.StructField("line", T.StringType()), T.StructField("count", T.LongType()),
]))
STATUS_TYPE = T.StructType([
    T.StructField("moving", T.LongType()), T.StructField("parking", T.LongType()),
    T.StructField("offline", T.LongType()),
])
DECODED_COLUMNS = [
    "write_id", "kv_key", "parsed", "online_count", "avg_speed", "traffic_status", "moving",
    "parking", "offline", "top5_lines", "latest_time",
]
INTEGER_PATTERN = r"^-?[0-9]+$"


def board_fields(key: Column, value: Column) -> dict[str, Column]:
    """Typed fields for one key/value pair; fields of other keys are null."""
    is_online = key == KEY_ONLINE
    is_speed = key == KEY_AVG_SPEED
    is_status = key == KEY_STATUS
    is_top = key == KEY_TOP_LINES
    is_clock = key == KEY_CLOCK

    online = F.when(value.rlike(INTEGER_PATTERN), value.try_cast("long"))
    speed_text = F.substring_index(value, "|", 1)
    speed = finite_number(speed_text)
    label = F.when(F.instr(value, "|") > 0,
                   F.substring_index(F.substring(value, F.instr(value, "|") + 1, 1 << 30), "|", 1)) \
        .otherwise(F.lit(FREE_FLOW))
    status = F.from_json(value, STATUS_TYPE)
    status_ok = (object_keys(value).isNotNull() & status.moving.isNotNull()
                 & status.parking.isNotNull() & status.offline.isNotNull())
    top = F.from_json(value, TOP_LINES_TYPE)
    # Reading a number as text succeeds, so the lines' quotes are counted; nothing may follow the list.
    top_ok = (F.json_array_length(value).isNotNull() & top.isNotNull()
              & (F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2)
              & (F.regexp_count(value, F.lit(r'"line"\s*:\s*"')) >= F.size(top))
              & (F.size(top) == F.json_array_length(value))
              & F.forall(top, lambda e: e.line.isNotNull() & e["count"].isNotNull()))
    clock = parse_cut_time(value)

    parsed = (
        F.when(is_online, online.isNotNull())
        .when(is_speed, speed.isNotNull())
        .when(is_status, F.coalesce(status_ok, F.lit(False)))
        .when(is_top, F.coalesce(top_ok, F.lit(False)))
        .when(is_clock, clock.isNotNull())
        .otherwise(F.lit(False))
    )
    return {
        "parsed": parsed,
        "online_count": F.when(is_online & parsed, online),
        "avg_speed": F.when(is_speed & parsed, speed),
        "traffic_status": F.when(is_speed & parsed, label),
        "moving": F.when(is_status & parsed, status.moving),
        "parking": F.when(is_status & parsed, status.parking),
        "offline": F.when(is_status & parsed, status.offline),
        "top5_lines": F.when(is_top & parsed, top),
        "latest_time": F.when(is_clock & parsed, clock),
    }


def decode_board_payloads(writes: DataFrame) -> DataFrame:
    """One row per write with typed fields and ``parsed`` false for unreadable values."""
    fields = board_fields(F.col("kv_key"), F.col("kv_value"))
    return writes.select("write_id", "kv_key", *[c.alias(n) for n, c in fields.items()])

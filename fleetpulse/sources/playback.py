"""Point-in-time playback requests -> validated local instants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
INTEGER_PART = r"^\s*[+-]?[0-9]+\s*$"


def request_instant(service_date: Column, clock_text: Column) -> Column:
    """Local instant of a request (seconds 0), or null when the request is invalid.

    The date must read as ``yyyy-MM-dd``; the clock text, split on ':', must
    have at least two parts whose first two are integers (spaces allowed) with
    hours 0-23 and minutes 0-59. Further parts are ignored.
    """
    parts = F.split(clock_text, ":")
    hour_text = F.get(parts, 0)
    minute_text = F.get(parts, 1)
    hour = F.when(hour_text.rlike(INTEGER_PART), F.trim(hour_text).try_cast("int"))
    minute = F.when(minute_text.rlike(INTEGER_PART), F.trim(minute_text).try_cast("int"))
    year = F.regexp_extract(service_date, DATE_PATTERN, 1).try_cast("int")
    month = F.regexp_extract(service_date, DATE_PATTERN, 2).try_cast("int")
    day = F.regexp_extract(service_date, DATE_PATTERN, 3).try_cast("int")
    ok = (service_date.rlike(DATE_PATTERN) & (F.size(parts) >= 2)
          & hour.between(0, 23) & minute.between(0, 59))
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def valid_requests(requests: DataFrame) -> DataFrame:
    """``request_id`` and instant ``at`` of every valid request."""
    at = request_instant(F.col("service_date"), F.col("clock_text"))
    return requests.select("request_id", at.alias("at")).filter(F.col("at").isNotNull())

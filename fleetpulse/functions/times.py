"""Local wall-clock parsing and zone shifts that do not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_LOCAL = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
# ``yyyy-MM-dd HH:mm:ss`` with an optional fraction that is dropped.
PING_TIME_PATTERN = _ISO_LOCAL + r"(\.[0-9]*)?$"
# ``yyyy-MM-dd HH:mm:ss`` exactly, used after cutting at the first '.'.
EXACT_TIME_PATTERN = _ISO_LOCAL + r"$"
# ``y-M-d H:m:s`` with '-' or '/' between date fields and one- or two-digit fields.
ARCHIVE_TIME_PATTERN = (
    r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
)


def parse_ping_time(text: Column) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss[.fff]`` as timestamp_ntz, fraction dropped; else null.

    The shape is checked by pattern; the cast then validates the calendar
    (no 30 February, no second 60) without depending on the session zone.
    """
    return F.when(text.rlike(PING_TIME_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_cut_time(text: Column) -> Column:
    """Text cut at the first '.' and read as local ``yyyy-MM-dd HH:mm:ss``; else null."""
    cut = F.substring_index(text, ".", 1)
    return F.when(cut.rlike(EXACT_TIME_PATTERN), cut.try_cast("timestamp_ntz"))


def parse_archive_time(text: Column) -> Column:
    """Archive time ``y-M-d H:m:s`` (``-`` or ``/``), trimmed first; else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ARCHIVE_TIME_PATTERN),
                  F.regexp_replace(trimmed, "/", "-").try_cast("timestamp_ntz"))


def instant_to_local(instant: Column, zone: str) -> Column:
    """An instant (timestamp) as wall-clock time (timestamp_ntz) in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), instant.cast("timestamp_ntz"))


def local_to_instant(local: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` (timestamp_ntz) as an instant (timestamp)."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), local).cast("timestamp")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros_local(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a timestamp_ntz."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_epoch_micros_local(micros: Column) -> Column:
    """Inverse of :func:`epoch_micros_local`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def floor_to_step(ts: Column, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` bucket holding timestamp_ntz ``ts`` (grid from 1970)."""
    micros = epoch_micros_local(ts)
    return from_epoch_micros_local(micros - F.pmod(micros, F.lit(step_seconds * 1000000)))


def truncate_seconds(ts: Column) -> Column:
    """Drops the sub-second part of a timestamp_ntz."""
    return floor_to_step(ts, 1)

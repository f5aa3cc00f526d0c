"""Time arithmetic in UTC, independent of the session time zone.

A *slot* is a fixed-length time window, indexed from the Unix epoch.
"""

from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from logweir.functions.columns import ColumnOrName, as_column

Rounding = Literal["nearest", "floor"]

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Access-log timestamp, e.g. 05/Feb/2024:01:02:03 +0530. Spark's datetime patterns alone are too lenient.
_ACCESS_TIME_PATTERN = (
    r"\A[ \d]?\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d?:\d\d?:\d\d?"
    r"\p{IsWhite_Space}+(?:Z|[+-]\d\d(:?)\d\d(?:\1\d\d)?)\z"
)
_ACCESS_TIME_FORMAT = "d/MMM/yyyy:H:m:s [XXXX][XXXXX]"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def time_slot_index(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of the slot of length ``slot_seconds`` that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / slot_seconds)


def slot_start(slot_index: ColumnOrName, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot."""
    return timestamp_seconds(as_column(slot_index) * slot_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot_index(timestamp, DAY).cast("int"))


def round_to_minute(timestamp: ColumnOrName, mode: Rounding = "nearest") -> Column:
    """Round a timestamp to the minute: half up for ``"nearest"``, down for ``"floor"``."""
    offsets = {"nearest": MINUTE // 2, "floor": 0}
    if mode not in offsets:
        raise ValueError(f"mode must be one of {sorted(offsets)}, not {mode!r}")
    return slot_start(floor((unix_seconds(timestamp) + offsets[mode]) / MINUTE), MINUTE)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def is_within(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``, with microsecond precision."""
    return unix_micros(end) - unix_micros(start) <= seconds * MICROS_PER_SECOND


def parse_log_time(text: ColumnOrName) -> Column:
    """Parse an access-log timestamp, returning null if it is invalid or has no UTC offset.

    Accepts unpadded numbers, case-insensitive month names, extra whitespace and offsets like ``Z`` or ``+05:30``.
    """
    text = as_column(text)
    time_format = lit(_ACCESS_TIME_FORMAT)
    normalized = trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))
    parsed = coalesce(
        try_to_timestamp(text, time_format), try_to_timestamp(normalized, time_format)
    )
    return when(text.rlike(_ACCESS_TIME_PATTERN), parsed)

"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``lit(datetime)`` all convert through a time
zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES, check_bucket_width

# Origin for numeric time offsets. A recent epoch preserves precision in doubles.
EPOCH = datetime(2024, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SLOTS_PER_DAY = 24 * 60 // BUCKET_MINUTES

_UNIX_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight on that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal for timestamp arithmetic."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", _to_column(end) - _to_column(start), interval_literal(_MICROSECOND)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return micros_between(start, end) / (SECONDS_PER_DAY * MICROS_PER_SECOND)


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step``, preserving nulls."""
    remainder = F.pmod(
        micros_between(timestamp_ntz_literal(EPOCH), time), F.lit(step // _MICROSECOND)
    )
    return _to_column(time) - remainder * interval_literal(_MICROSECOND)


def time_bucket(time: Column | str, minutes: int = BUCKET_MINUTES) -> Column:
    """Return the start of the bucket containing ``time``, for use as a grouping key.

    Uses Spark's tumbling window, the cheapest way to floor a timestamp. It drops rows with a null
    timestamp and can appear only once per projection; use :func:`floor_time` where that matters.
    """
    return F.window(time, f"{check_bucket_width(minutes)} minutes")["start"]


def bucket_number(time: Column | str, minutes: int = BUCKET_MINUTES) -> Column:
    """Return the integer bucket index of ``time``. Adjacent buckets differ by one."""
    step = timedelta(minutes=minutes)
    return F.call_function(
        "div",
        floor_time(time, step) - timestamp_ntz_literal(EPOCH),
        interval_literal(step),
    )


def bucket_start(
    number: Column | str, minutes: int = BUCKET_MINUTES, origin: datetime = EPOCH
) -> Column:
    """Add ``number`` buckets to ``origin``. By default, the inverse of :func:`bucket_number`."""
    return timestamp_ntz_literal(origin) + _to_column(number) * interval_literal(
        timedelta(minutes=minutes)
    )


def slot_of_day(time: Column | str, minutes: int = BUCKET_MINUTES) -> Column:
    """Return the zero-based bucket index of ``time`` within its day."""
    return ((F.hour(time) * 60 + F.minute(time)) / minutes).cast("int")


def time_grid(first: datetime, last: datetime, minutes: int = BUCKET_MINUTES) -> Column:
    """Build a possibly empty array of bucket start times from ``first`` to ``last``, inclusive."""
    num_buckets = (last - first) // timedelta(minutes=minutes) + 1
    placeholders = F.array_repeat(F.lit(0), num_buckets)
    return F.transform(
        placeholders, lambda _, index: bucket_start(index, minutes, first)
    )


def format_time(time: Column | str) -> Column:
    """Format ``time`` as a ``yyyy-MM-dd HH:mm:ss`` string."""
    return F.substring_index(_to_column(time).cast("string"), ".", 1)


def to_instant(time: Column | str) -> Column:
    """Interpret ``time`` as a UTC instant, because watermarks do not accept ``TIMESTAMP_NTZ``."""
    return F.timestamp_micros(micros_between(timestamp_ntz_literal(_UNIX_EPOCH), time))


def from_instant(instant: Column | str) -> Column:
    """Convert an instant back to ``TIMESTAMP_NTZ``. The inverse of :func:`to_instant`."""
    return timestamp_ntz_literal(_UNIX_EPOCH) + F.unix_micros(
        instant
    ) * interval_literal(_MICROSECOND)


def distinct_days(time_col: str) -> Column:
    """Aggregate the distinct dates in ``time_col``, encoded for :func:`decode_distinct_days`."""
    return F.collect_set(F.coalesce(F.to_date(time_col).cast("string"), F.lit("")))


def decode_distinct_days(encoded_days: Iterable[str]) -> list[date | None]:
    """Decode :func:`distinct_days` output to sorted dates, with ``None`` for null timestamps."""
    return [date.fromisoformat(text) if text else None for text in sorted(encoded_days)]


def is_on_days(time_col: str, days: Iterable[date | None]) -> Column:
    """Return whether ``time_col`` falls on one of ``days``, where ``None`` matches null timestamps.

    Consecutive days are merged into range predicates, which can use a database index. The result is
    never null, so it is safe to negate.
    """
    unique_days = set(days)
    predicates = [f"`{time_col}` IS NULL" if None in unique_days else "FALSE"]
    indexed_days = enumerate(sorted(unique_days - {None}))
    for _, run in groupby(indexed_days, key=lambda pair: pair[1].toordinal() - pair[0]):
        consecutive_days = [day for _, day in run]
        predicates.append(
            f"`{time_col}` IS NOT NULL AND `{time_col}` >= TIMESTAMP_NTZ '{consecutive_days[0]}'"
            f" AND `{time_col}` <= TIMESTAMP_NTZ '{consecutive_days[-1]} 23:59:59.999999'"
        )
    return F.expr(" OR ".join(predicates))

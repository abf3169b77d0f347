"""Arithmetic on timezone-naive timestamps.

Every timestamp in the library is a ``timestamp_ntz``. Feeds and captures use UTC, and the stored tables use
*stored time*, a fixed UTC+2 offset. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert such
values through the session time zone, which shifts those that fall in a daylight-saving gap. The expressions
here use only interval arithmetic, so their results are independent of the session time zone.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    convert_timezone,
    date_part,
    expr,
    lit,
    rint,
)

from tickloom.functions.columns import ColumnOrName, to_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The UTC offset of stored time, and the users' local time zone.
STORED_OFFSET = timedelta(hours=2)
LOCAL_ZONE = "Europe/Kyiv"

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


class Span(NamedTuple):
    """A half-open time range ``[start, end)``. ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Build a range filter that compares the column directly with literals to allow predicate pushdown."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= to_column(timestamp) >= timestamp_ntz_literal(self.start)
        if self.end is not None:
            predicate &= to_column(timestamp) < timestamp_ntz_literal(self.end)
        return predicate

    def reaching_back(self, lookback: timedelta) -> "Span":
        """Return this span with its start moved back by ``lookback``."""
        return Span(
            self.start and self.start - min(lookback, self.start - datetime.min),
            self.end,
        )

    def overlaps(self, other: "Span") -> bool:
        """Return whether the two spans overlap."""
        start = max(self.start or datetime.min, other.start or datetime.min)
        return start < min(self.end or datetime.max, other.end or datetime.max)


ALL_TIME = Span()


def merge_adjacent_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge spans where one starts exactly as the previous one ends. The input must be in ascending order."""
    merged: list[Span] = []
    for span in spans:
        is_adjacent = merged and span.start and merged[-1].end == span.start
        merged.append(Span(merged.pop().start, span.end) if is_adjacent else span)
    return merged


def in_any_span(spans: Iterable[Span], timestamp: ColumnOrName) -> Column:
    """Check whether ``timestamp`` falls in any of the spans."""
    return array_contains(
        array(lit(False), *(span.holds(timestamp) for span in spans)), True
    )


def stored_now() -> datetime:
    """Return the current datetime in stored time."""
    return datetime.now(UTC).replace(tzinfo=None) + STORED_OFFSET


def floor_datetime(timestamp: datetime, interval: timedelta) -> datetime:
    """Round a datetime down to the start of its interval."""
    return timestamp - (timestamp - datetime.min) % interval


def last_complete_intervals(count: int, interval: timedelta, as_of: datetime) -> Span:
    """Return the span of the last ``count`` complete intervals before ``as_of``, excluding the one in progress."""
    if count < 0:
        raise ValueError(f"the length of a window cannot be negative, got {count}")
    end = floor_datetime(as_of, interval)
    return Span(end - interval * min(count, (end - datetime.min) // interval), end)


def trailing(
    lookback: timedelta, as_of: datetime, until: datetime | None = None
) -> Span:
    """Return the span from ``lookback`` before ``as_of`` up to and including ``until``.

    Without ``until``, the span has no upper bound, so it also includes rows after ``as_of``.
    """
    return Span(as_of - lookback, until and until + MICROSECOND)


def local_to_stored_datetime(local_time: datetime, zone: str) -> datetime:
    """Convert a local datetime in ``zone`` to stored time. Its ``fold`` attribute resolves an ambiguous hour."""
    return local_time - ZoneInfo(zone).utcoffset(local_time) + STORED_OFFSET


def interval_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the sequential index of the interval containing ``timestamp``. ``interval`` must be whole seconds."""
    if interval < SECOND or interval % SECOND:
        raise ValueError(
            f"a step is a positive whole number of seconds, got {interval}"
        )
    return integer_divide(
        (to_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("bigint"),
        interval // SECOND,
    )


def interval_start(index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of the interval with the given :func:`interval_index`."""
    return timestamp_ntz_literal(datetime.min) + lit(interval) * to_column(index)


def floor_timestamp(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp column down to the start of its interval."""
    return interval_start(interval_index(timestamp, interval), interval)


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to millisecond precision."""
    micros = rint(date_part(lit("SECOND"), to_column(timestamp)) * 1e6).cast("int")
    return to_column(timestamp) - lit(MICROSECOND) * (micros % 1000)


def decimal_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return decimal_seconds_between(start, end).cast("double")


def to_stored_time(utc_time: ColumnOrName) -> Column:
    """Convert a timestamp from UTC to stored time."""
    return to_column(utc_time) + lit(STORED_OFFSET)


def to_utc(stored_time: ColumnOrName) -> Column:
    """Convert a timestamp from stored time to UTC."""
    return to_column(stored_time) - lit(STORED_OFFSET)


def to_local_time(utc_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp from UTC to local time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), to_column(utc_time))

"""Date and timestamp functions in UTC, independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# Spark JSON writer options for ISO 8601 timestamps in UTC with microsecond precision.
ISO_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_WITH_OFFSET_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Integer floor division that stays exact for negative values and beyond double precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def to_micros(moment: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to microseconds since the Unix epoch."""
    return (moment if isinstance(moment, timedelta) else moment - _EPOCH) // timedelta(
        microseconds=1
    )


def instant(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(to_micros(moment)))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def timestamp_sort_key(timestamp_col: str, tie_breaker_col: str) -> Column:
    """Pack a timestamp and a bigint tie-breaker into one exact decimal sort key.

    A numeric key allows hash aggregation, whereas a struct would force Spark to use sort aggregation.
    """
    return F.unix_micros(timestamp_col).cast("decimal(19,0)") * F.lit(
        Decimal(2**64)
    ) + F.col(tie_breaker_col)


def day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return F.trunc(day(timestamp), "week")


def month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day(timestamp), "month")


def day_start(date_col: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(date_col).cast("bigint") * MICROS_PER_DAY)


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether a date is between ``start`` and ``end``, inclusive. ``None`` leaves that side unbounded."""
    start_condition = F.lit(True) if start is None else F.col(date_col) >= start
    return (
        start_condition if end is None else start_condition & (F.col(date_col) <= end)
    )


def months_in_range(start: date | None, end: date | None) -> list[date] | None:
    """Return the first day of each month from ``start`` to ``end``, or ``None`` if either side is unbounded."""
    if start is None or end is None:
        return None
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def build_day_filter(
    timestamp_col: str, epoch_days: Collection[int], max_spans: int = 16
) -> Column:
    """Build a range predicate for the given epoch days that supports Parquet data skipping.

    The days are split at the largest gaps into at most ``max_spans`` ranges, so the predicate may also
    match other days. It never matches a partial day.
    """
    days = sorted(epoch_days)
    gaps = [(before, after) for before, after in pairwise(days) if after - before > 1]
    largest_gaps = sorted(
        nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    spans = zip(
        [days[0], *(after for _, after in largest_gaps)],
        [*(before for before, _ in largest_gaps), days[-1]],
    )

    def to_midnight(epoch_day: int) -> Column:
        return F.timestamp_micros(F.lit(epoch_day * MICROS_PER_DAY))

    ts = F.col(timestamp_col)
    return reduce(
        or_,
        (
            (ts >= to_midnight(first)) & (ts < to_midnight(last + 1))
            for first, last in spans
        ),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. Return null if it is invalid, or ambiguous because it has no UTC offset."""
    normalized = F.when(
        text.rlike(_ISO_WITH_OFFSET_PATTERN), F.replace(text, F.lit(","), F.lit("."))
    )
    return F.regexp_replace(normalized, r"(?<=[T ]\d\d:\d\d)(?=[Z+-])", ":00").try_cast(
        "timestamp"
    )

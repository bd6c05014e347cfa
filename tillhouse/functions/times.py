"""UTC date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from tillhouse.functions import ColumnOrName, as_column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a timestamp literal."""
    return timestamp_micros(lit(micros(as_utc(moment) - EPOCH)))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts a bare number as a year and a time-only
    string as that time today.
    """
    text = as_column(text)
    minute_pattern = rf"^({_DATE}[T ]\d\d:\d\d)"
    normalized = (
        when(text.rlike(rf"^{_DATE}[T ]{_TIME}{_OFFSET}\z"), text)
        .when(text.rlike(rf"^{_DATE}[T ]{_TIME}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"{minute_pattern}{_OFFSET}\z"),
            regexp_replace(text, minute_pattern, "$1:00"),
        )
        .when(text.rlike(rf"{minute_pattern}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def utc_text(moment: ColumnOrName) -> Column:
    """Format a timestamp in UTC, such as ``2025-03-04 10:01:02.25``, without trailing zeros in fractional seconds."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(moment), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return utc_ntz.cast("string")


def parse_utc_text(text: ColumnOrName) -> Column:
    """Parse the output of :func:`utc_text`. Return null for any other format, such as a truncated time."""
    text = as_column(text)
    return when(text.rlike(rf"^{_DATE} {_TIME}\z"), concat(text, lit("Z"))).try_cast(
        "timestamp_ltz"
    )


def add_duration(moment: ColumnOrName, duration: timedelta) -> Column:
    """Add elapsed time to ``moment``. Adding an interval instead would depend on DST in the session time zone."""
    return timestamp_micros(unix_micros(moment) + micros(duration))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_bucket(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``moment``."""
    if width.microseconds or width <= timedelta(0):
        raise ValueError(
            f"a slot must be a positive whole number of seconds long, not {width}"
        )
    return floor(unix_seconds(moment) / width.total_seconds())


def time_bucket_start(moment: ColumnOrName, width: timedelta) -> Column:
    """Floor ``moment`` to a multiple of ``width``."""
    return timestamp_micros(time_bucket(moment, width) * micros(width))


def utc_date(moment: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def day_range_predicate(
    moment: ColumnOrName, days: Collection[date | None], max_ranges: int = 32
) -> Column:
    """Build a predicate that matches all timestamps on the given UTC ``days``, and nulls if ``None`` is included.

    Simple range filters allow data skipping based on file statistics. Ranges separated by the smallest gaps are
    merged to stay within ``max_ranges``, so the predicate may also match other days.
    """
    moment, epoch_days = as_column(moment), sorted(
        (day - EPOCH.date()).days for day in days if day
    )
    gaps = [
        (prev_day + 1, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    boundary_days = (
        sorted([epoch_days[0], epoch_days[-1] + 1, *chain(*largest_gaps)])
        if epoch_days
        else []
    )
    bounds = [
        timestamp_micros(lit(boundary_day * micros(DAY)))
        for boundary_day in boundary_days
    ]
    range_filters = (
        (moment >= start) & (moment < end)
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_filters, moment.isNull() if None in days else lit(False))

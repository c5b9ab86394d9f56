"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

``date_trunc``, ``date_format``, ``timestamp_millis`` and ``unix_timestamp`` all depend on the
session time zone and shift times that fall in a daylight-saving gap. These helpers do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    dayofweek,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    rpad,
    split,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

EPOCH = "1970-01-01"

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

MAX_PUSHDOWN_RANGES = 16


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return when(
        in_range, timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))
    )


def to_epoch_micros(ts: Column | str) -> Column:
    return (
        (_to_column(ts) - timestamp_literal(EPOCH)).cast("decimal(18,6)") * 1_000_000
    ).cast("bigint")


def timestamp_literal(value: dt.date | str) -> Column:
    """Build a timestamp literal from a date, a naive datetime or an ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def to_event_date(ts: Column | str) -> Column:
    return _to_column(ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing ``ts``."""
    return trunc(to_event_date(ts), "week")


def floor_to_interval(ts: Column | str, minutes: int) -> Column:
    """Round ``ts`` down to a multiple of ``minutes``, counted from midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    offset = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return to_event_date(ts).cast("timestamp_ntz") + offset


def hour_start(ts: Column | str) -> Column:
    return to_event_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def day_of_week_string(ts: Column | str) -> Column:
    """Return the day of the week, from ``'0'`` for Sunday to ``'6'`` for Saturday."""
    return (dayofweek(to_event_date(ts)) - 1).cast("string")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Return the time dimension columns, using the ISO week but the calendar year."""
    event_date = to_event_date(ts)
    return {
        "hour": hour(ts),
        "day": dayofmonth(event_date),
        "week": weekofyear(event_date),
        "month": month(event_date),
        "year": year(event_date),
        "weekday": day_of_week_string(ts),
    }


def format_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` like ``2024-11-09 07:05:00.120000``, always with six fractional digits."""
    parts = split(_to_column(ts).cast("string"), r"\.")
    fraction = rpad(coalesce(get(parts, 1), lit("")), 6, "0")
    return concat(get(parts, 0), lit("."), fraction)


def is_on_dates(ts: str, dates: Collection[dt.date | None]) -> Column:
    """Check whether ``ts`` falls on one of ``dates``, where ``None`` matches a null timestamp.

    The filter also includes a few timestamp ranges, because Parquet predicate pushdown works on
    those but not on a derived date.
    """
    sorted_dates = sorted(day for day in dates if day is not None)
    range_filters = [
        col(ts).between(
            timestamp_literal(start),
            timestamp_literal(dt.datetime.combine(end, dt.time.max)),
        )
        for start, end in get_covering_date_ranges(sorted_dates)
    ]
    date_filter = reduce(or_, range_filters, lit(False)) & to_event_date(ts).isin(
        sorted_dates
    )
    return date_filter | col(ts).isNull() if None in dates else date_filter


def get_covering_date_ranges(
    dates: list[dt.date], limit: int = MAX_PUSHDOWN_RANGES
) -> list[tuple[dt.date, dt.date]]:
    """Cover the sorted ``dates`` with up to ``limit`` inclusive ranges, split at the widest gaps."""
    if not dates:
        return []
    gaps = [
        (before, after)
        for before, after in pairwise(dates)
        if (after - before).days > 1
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: limit - 1])
    start_dates = [dates[0], *(after for _, after in widest_gaps)]
    end_dates = [*(before for before, _ in widest_gaps), dates[-1]]
    return list(zip(start_dates, end_dates))

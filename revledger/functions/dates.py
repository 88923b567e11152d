"""Date, snapshot calendar and TIMESTAMP_NTZ helpers. No expression here depends on the session time zone."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)

# The daily job starts at this hour and loads the previous day.
RUN_HOUR = 6

_MAX_LOOKUP_SPAN = timedelta(days=20_000)


def snapshot_date_for(run_time: datetime) -> date:
    """Return the snapshot date that a run loads."""
    return run_time.date() - ONE_DAY


def run_time_for(snapshot_date: date) -> datetime:
    """Return the scheduled start time of the run that loads ``snapshot_date``."""
    return datetime.combine(snapshot_date + ONE_DAY, time(RUN_HOUR))


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + offset * ONE_DAY for offset in range((end - start).days + 1)]


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from ``start`` to ``end``, inclusive."""
    return [day for day in date_range(start, end) if (day + ONE_DAY).day == 1]


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def date_array(days: Sequence[date]) -> Column:
    """Build a constant date array, passed to Spark as a single string regardless of its length."""
    if not days:
        return F.array().cast("array<date>")
    return F.split(F.lit(",".join(day.isoformat() for day in days)), ",").cast(
        "array<date>"
    )


def first_on_or_after(day: Column, calendar: Sequence[date]) -> Column:
    """Return the first date on or after ``day`` in a sorted calendar, or null if there is none.

    A lookup array is precomputed for every date in the calendar's span, so each row costs one array access.
    Calendars that span many decades fall back to a linear search.
    """
    if not calendar or calendar[-1] - calendar[0] > _MAX_LOOKUP_SPAN:
        return F.get(
            F.filter(date_array(calendar), lambda candidate: candidate >= day), 0
        )
    lookup = [
        calendar[bisect_left(calendar, lookup_date)]
        for lookup_date in date_range(calendar[0], calendar[-1])
    ]
    offset = F.datediff(day, F.lit(calendar[0]))
    return F.get(date_array(lookup), F.when(offset < 0, 0).otherwise(offset))


def first_after(day: Column, calendar: Sequence[date]) -> Column:
    """Return the first date after ``day`` in a sorted calendar, or null if there is none."""
    return first_on_or_after(F.date_add(day, 1), calendar)


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def at_hour(day: Column, hour: Column) -> Column:
    """Combine a date and an hour into a TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def scheduled_run_time(snapshot_date: Column) -> Column:
    """Return the scheduled run time for a snapshot date; the column equivalent of ``run_time_for``."""
    return at_hour(F.date_add(snapshot_date, 1), F.lit(RUN_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``. Dates are treated as midnight."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("long")

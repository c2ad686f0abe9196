"""Time expressions computed in UTC whatever the session time zone.

Days, hours and months are derived from epoch seconds, so results do not change with
``spark.sql.session.timeZone``. Range parameters are turned into UTC instants so that a
filter on the raw timestamp column is pushed down to the parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = _dt.timezone.utc
SECONDS_PER_DAY = 86400


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def day_start(day: _dt.date | str) -> _dt.datetime:
    """UTC midnight at the start of ``day`` (a date or ``YYYY-MM-DD`` text)."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return _dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_utc_days(ts: Column | str, first_day, last_day) -> Column:
    """``ts`` lies on a UTC day from ``first_day`` to ``last_day`` inclusive."""
    col = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(first_day)
    end = day_start(last_day) + _dt.timedelta(days=1)
    return (col >= F.lit(start)) & (col < F.lit(end))


def as_date(day) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_iso_instant(text: Column | str) -> Column:
    """Read ``YYYY-MM-DDTHH:MM:SSZ`` as a UTC timestamp; NULL for anything else.

    The text must have exactly that shape and name a real calendar date and time.
    """
    col = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(col, "Z$", "+00:00")
    parsed = F.try_to_timestamp(body, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(col.rlike(ISO_INSTANT), parsed)

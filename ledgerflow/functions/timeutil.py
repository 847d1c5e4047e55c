"""UTC time helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch(ts: str) -> int:
    """Epoch seconds of an ISO text such as ``2013-10-25T00:00:00`` read as UTC."""
    d = _dt.datetime.fromisoformat(ts)
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    return int(d.timestamp())


def ts_lit(ts: str) -> Column:
    """A timestamp literal for a UTC ISO text, independent of the session zone."""
    return F.timestamp_seconds(F.lit(epoch(ts)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (floor of epoch seconds / 86400)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC, whatever the session time zone."""
    secs = F.unix_seconds(ts)
    days = F.floor(secs / F.lit(86400)).cast("long")
    sod = secs - days * F.lit(86400)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_from_unix_date(days.cast("int")).cast("string"),
            F.lit("T"),
            two(F.floor(sod / 3600)),
            F.lit(":"),
            two(F.floor((sod % 3600) / 60)),
            F.lit(":"),
            two(sod % 60),
        ),
    )


def parse_utc_text(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` as UTC; NULL unless it names a real time."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )
    return F.when(shaped, parsed)

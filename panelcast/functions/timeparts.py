"""Column helpers for the time texts of both dialects and for calendar terms.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never raises on bad text: an unparsable value becomes null,
which the ingest step routes to the quarantine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: one- or two-digit day and month, four-digit year.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# A whole number from 0 to 24, with any number of leading zeros.
HOUR_NUMBER = r"^0*(1?[0-9]|2[0-4])\z"
# Full timestamp text of the second dialect: space or 'T' between date and time.
FULL_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def parse_day(text: Column | str) -> Column:
    """The ``date`` named by a day-first ``d/M/yyyy`` text, or null.

    Null unless the text has the exact shape (one- or two-digit day and month,
    four-digit year) and names a real calendar date, so ``31/2/2024``,
    ``2024-03-05`` and the empty text give null while both ``1/2/2024`` and
    ``01/02/2024`` give 2024-02-01. The shape test keeps the year at four digits;
    the strict date parser rejects days a month does not have.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy"))


def day_start(text: Column | str) -> Column:
    """Midnight (timestamp without zone) of the day named by a day-first text, or null."""
    return parse_day(text).cast("timestamp_ntz")


def hour_from_text(text: Column | str) -> Column:
    """Hour of day from an hour text: remove every ``:00``, trim spaces, read 0-24.

    ``7:00``, ``07:00``, ``07:00:00`` and `` 7 `` give 7 and ``24:00`` gives 24;
    ``7:30``, ``NA`` and ``7.0`` give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.trim(F.replace(text, F.lit(":00"), F.lit("")))
    return F.when(stripped.rlike(HOUR_NUMBER), stripped.try_cast("int"))


def compose_timestamp(day_ts: Column, hour: Column) -> Column:
    """Day midnight plus a whole number of hours; hour 24 rolls into the next day."""
    return day_ts + F.make_dt_interval(F.lit(0), hour)


def timestamp_from_text(text: Column | str) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` (or with ``T``), null unless a real date and time."""
    text = F.col(text) if isinstance(text, str) else text
    parts = [_group(text, FULL_TIMESTAMP, i) for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    in_range = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(
        text.rlike(FULL_TIMESTAMP),
        F.when(in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s)),
    )


def day_of_week(ts: Column | str) -> Column:
    """Monday 0 through Sunday 6."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(F.to_date(ts)).cast("int")


def is_weekend(dow: Column | str) -> Column:
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.when(dow.isin(5, 6), F.lit(1)).otherwise(F.lit(0)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts).cast("int")


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    """(sin, cos) of ``2*pi*value/period`` with full double-precision pi."""
    value = F.col(value) if isinstance(value, str) else value
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: str = "ts") -> dict[str, Column]:
    dow = day_of_week(ts)
    return {"day_of_week": dow, "is_weekend": is_weekend(dow), "hour": hour_of_day(ts)}


def cyclical_columns(hour: str = "hour", dow: str = "day_of_week") -> dict[str, Column]:
    hs, hc = cyclical(hour, 24)
    ds, dc = cyclical(dow, 7)
    return {"hour_sin": hs, "hour_cos": hc, "day_of_week_sin": ds, "day_of_week_cos": dc}


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds between two times without a zone, whatever clock changes the session's zone has."""

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    return F.date_diff(end, start).cast("long") * 86400 + of_day(end) - of_day(start)


def hours_between(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end) / 3600)

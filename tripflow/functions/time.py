"""Time columns.

All jobs work in UTC whatever the session time zone: parsing passes an explicit
zone and the day of an instant is computed from its epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp pattern of trip CSV files: month/day/year hour:minute, digits unpadded or
# padded, the year as written ('21' is year 21). Seconds or impossible dates do not match.
CSV_TIMESTAMP_FORMAT = "M/d/y H:m"

# Strict form used by the raw line path: month/day/four-digit-year hour:minute with one
# or two digits for month, day, hour and minute and nothing after the minute.
LINE_DATETIME_REGEX = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"
LINE_DATETIME_PATTERN = f"^{LINE_DATETIME_REGEX}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(micros: Column) -> Column:
    """Days since 1970-01-01 of epoch microseconds, rounded down, in whole numbers."""
    day = F.lit(MICROS_PER_DAY)
    return F.call_function("div", micros - F.pmod(micros, day), day)


def day_of(ts: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(day_number(F.unix_micros(_col(ts))).cast("int"))


def parse_time(text: Column | str, fmt: str = CSV_TIMESTAMP_FORMAT, strict: bool = False) -> Column:
    """Parse text to a TIMESTAMP in the session time zone.

    Lenient (the default) gives NULL for text that does not match; strict fails
    the query on such text when ANSI mode is on. File scans pass ``timeZone``
    explicitly instead.
    """
    if strict:
        return F.to_timestamp(_col(text), fmt)
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def line_datetime_from_parts(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from text already known to match the line datetime shape;
    NULL for impossible dates or times (30 February, hour 24)."""
    t = _col(text)
    day_part, time_part = F.substring_index(t, " ", 1), F.substring_index(t, " ", -1)
    month = F.substring_index(day_part, "/", 1)
    day = F.substring_index(F.substring_index(day_part, "/", 2), "/", -1)
    year = F.substring_index(day_part, "/", -1)
    hour, minute = F.substring_index(time_part, ":", 1), F.substring_index(time_part, ":", -1)
    return F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"), F.lit(0)
    )


def parse_line_datetime(text: Column | str) -> Column:
    """Naive datetime (TIMESTAMP_NTZ) from 'M/d/yyyy H:m' text, NULL when invalid.

    Mirrors a strptime('%m/%d/%Y %H:%M') parse: four-digit year, one or two digits
    elsewhere, real calendar dates only, nothing after the minute.
    """
    t = _col(text)
    return F.when(t.rlike(LINE_DATETIME_PATTERN), line_datetime_from_parts(t))

"""Timestamp text parsing, independent of the session time zone.

Each parser checks the whole text against one strict pattern, then reads the
fields by position (or a single split) and builds a zone-less timestamp with
``try_cast(... AS timestamp_ntz)`` or ``try_make_timestamp_ntz``. Impossible
dates (31 February) give null, and no daylight-saving rule of the session zone
can shift a value. Everything runs on the JVM inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order (January is 1).
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
_YMD_HMS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_ISO_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"
_ISO_LOCAL = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
_DAY_MON_12H = r"^(\d{2})-([A-Za-z]{3})-(\d{4}) (\d{2}):(\d{2}) ([AaPp][Mm])\z"


def _make(year, month, day, hour, minute, second) -> Column:
    return F.call_function("try_make_timestamp_ntz", year, month, day, hour, minute, second)


def _int(col: Column) -> Column:
    return col.try_cast("int")


def _iso_prefix(text: Column) -> Column:
    """The first 19 characters (date and time, ``T`` or space) as a zone-less timestamp."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """``d/M/yyyy H:mm`` (day, month and hour with one or two digits)."""
    p = F.split(text, "[/ :]")
    return F.when(text.rlike(_DAY_FIRST),
                  _make(_int(p[2]), _int(p[1]), _int(p[0]), _int(p[3]), _int(p[4]), F.lit(0)))


def parse_ymd_hms(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    return F.when(text.rlike(_YMD_HMS), _iso_prefix(text))


def parse_iso_utc_keep_clock(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ``; the clock time is kept and the zone dropped."""
    return F.when(text.rlike(_ISO_UTC), _iso_prefix(text))


def parse_iso_local(text: Column) -> Column:
    """ISO local date-time with ``T`` or a space; a trailing offset is dropped unshifted."""
    return F.when(text.rlike(_ISO_LOCAL), _iso_prefix(text))


def parse_day_mon_12h(text: Column) -> Column:
    """``dd-MMM-yyyy hh:mm AM`` with English month abbreviations; 12 AM is midnight."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.substring(text, 4, 3))).cast("int")
    hour12 = _int(F.substring(text, 13, 2))
    pm = F.upper(F.substring(text, 19, 2)) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid = text.rlike(_DAY_MON_12H) & (month > 0) & hour12.between(1, 12)
    return F.when(valid, _make(_int(F.substring(text, 8, 4)), month, _int(F.substring(text, 1, 2)),
                               hour24, _int(F.substring(text, 16, 2)), F.lit(0)))


def utc_text_to_local(text: Column, tz: str) -> Column:
    """UTC ISO text (trailing ``Z``) converted to wall-clock time in ``tz``, zone-less."""
    utc = parse_iso_utc_keep_clock(text)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)

"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz_literal(value: dt.datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock datetime (an aware one is taken in UTC).

    Built from text, so neither the driver's local zone nor the session zone shifts it.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text → TIMESTAMP_NTZ, or null unless exact and a real calendar time.

    Spark's formatter is strict (two-digit fields, hours 00-23, seconds 00-59,
    no 30 February, no blanks or fractions); the zone-free parse runs only on
    text it accepted, so no zone shift can occur.
    """
    return F.when(is_wall_clock(text), wall_clock_of_valid(text))


def is_wall_clock(text: Column) -> Column:
    """True when ``text`` is exactly a real `yyyy-MM-dd HH:mm:ss` time (null text gives false)."""
    return (F.length(text) == 19) & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull()


def wall_clock_of_valid(text: Column) -> Column:
    """TIMESTAMP_NTZ of text already accepted by ``is_wall_clock``."""
    return F.to_timestamp_ntz(text, F.lit(TIME_FORMAT))


def hour_start(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to its hour, staying without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_clock_in_zone(instant: Column, zone: str) -> Column:
    """An instant (TIMESTAMP) as the TIMESTAMP_NTZ wall clock of ``zone``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                         F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


# Keys are composed from the wall clock's fields, which are read without any zone;
# date_format would pass through the session zone and shift times inside a DST gap.
def day_key(local: Column) -> Column:
    return F.format_string("%04d%02d%02d", F.year(local), F.month(local), F.dayofmonth(local))


def hour_key(local: Column) -> Column:
    return F.format_string("%04d%02d%02d%02d", F.year(local), F.month(local), F.dayofmonth(local), F.hour(local))


def minute_key(local: Column) -> Column:
    return F.format_string("%02d", F.minute(local))

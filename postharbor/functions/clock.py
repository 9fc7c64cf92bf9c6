"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Formats of landed file names and post creation timestamps.
FILE_NAME_PATTERN = r"\Aposts_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{4})\.log\z"
MINUTE_FORMAT = "yyyy-MM-dd-HHmm"
FEED_TIME_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.*)\z"
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to floating point."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period that contains ``timestamp``."""
    return F.timestamp_seconds(epoch_period_index(timestamp, seconds) * seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole milliseconds, rounded down."""
    return floor_div(micros_between(start, end), 1000)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(epoch_period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(epoch_period_index(timestamp, HOUR), F.lit(24)).cast("int")


def format_minute(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as a UTC minute label such as ``2024-03-09-2100``."""
    hhmm = utc_hour(timestamp) * 100 + F.pmod(
        epoch_period_index(timestamp, MINUTE), F.lit(60)
    )
    return F.concat(
        utc_day(timestamp).cast("string"),
        F.lit("-"),
        F.lpad(hhmm.cast("string"), 4, "0"),
    )


def parse_file_minute(file_name: Column | str) -> Column:
    """The minute in a name like ``posts_2024-03-09-2100.log``; null for any other name."""
    minute_label = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    return F.try_to_timestamp(
        F.concat(minute_label, F.lit("Z")), F.lit(MINUTE_FORMAT + "X")
    )


def build_minute_file_name(minute_label: Column) -> Column:
    """Build the landed file name for a minute label such as ``2024-03-09-2100``."""
    return F.concat(F.lit("posts_"), minute_label, F.lit(".log"))


def parse_feed_time(text: Column | str) -> Column:
    """Read a time written like ``Sat Mar 09 21:00:01 +0000 2024``; null if it is not one."""
    without_weekday = F.regexp_extract(text, FEED_TIME_PATTERN, 1)
    return F.try_to_timestamp(without_weekday, F.lit(FEED_TIME_FORMAT))

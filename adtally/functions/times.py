"""Timestamp helpers for ISO-8601 strings, epoch values and UTC dates."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract,
    substr,
    substring,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

# Accepted formats: a date with an optional time, which may have a UTC offset of up to 18 hours.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_ZONE_PATTERN = r"Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_ZONE_PATTERN})?)?\z"
)

# Epoch values above this magnitude are interpreted as milliseconds rather than seconds.
_EPOCH_MILLIS_THRESHOLD = 2e10
# Epoch seconds at the start of year 1 and of year 10000.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_800)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string to a timestamp, or null if invalid. The zone defaults to UTC and the time to midnight.

    Spark's cast is both more lenient (``2026-6-1``) and stricter (``10:00Z``) than the wire format, so
    the format is validated first and any missing seconds and zone are filled in.
    """
    after_minutes = substr(text, lit(17))
    normalized = when(length(text) == 10, concat(text, lit("T00:00:00Z"))).otherwise(
        concat(
            substring(text, 1, 16),
            when(after_minutes.startswith(":"), "").otherwise(":00"),
            after_minutes,
            when(after_minutes.rlike("[Z+-]"), "").otherwise("Z"),
        )
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))


def written_date(text: Column) -> Column:
    """Return the local date of a valid ISO-8601 string, in the sender's UTC offset."""
    return substring(text, 1, 10).try_cast("date")


def canonical_text(text: Column) -> Column:
    """Normalize a valid ISO-8601 string to ``YYYY-MM-DDTHH:MM:SS.ffffff+HH:MM``, preserving its offset."""
    after_date = substr(text, lit(12))
    time_part = substring(regexp_extract(after_date, r"\A[0-9:.]*", 0), 1, 15)
    offset = translate(regexp_extract(after_date, r"[+-].*", 0), ":", "")
    padded_offset = overlay(lit("+0000"), offset, 1)
    return concat(
        substring(text, 1, 10),
        lit("T"),
        overlay(lit("00:00:00.000000"), time_part, 1),
        overlay(padded_offset, lit(":"), 4, 0),
    )


def epoch_instant(number: Column) -> Column:
    """Convert decimal epoch seconds or milliseconds to a timestamp, or null outside the years 1 to 9999."""
    micros_per_unit = when(F.abs(number) > _EPOCH_MILLIS_THRESHOLD, 1_000).otherwise(
        1_000_000
    )
    micros = floor(number * micros_per_unit).try_cast("long")
    start_micros, end_micros = (seconds * 1_000_000 for seconds in _EPOCH_RANGE)
    return when(micros.between(start_micros, end_micros - 1), timestamp_micros(micros))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(instant), _SECONDS_PER_DAY) / 3600).cast("int")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, with microsecond precision."""
    seconds = unix_seconds(instant)
    time_part = format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        utc_hour(instant),
        (pmod(seconds, 3600) / 60).cast("int"),
        pmod(seconds, 60),
        pmod(unix_micros(instant), 1_000_000),
    )
    return concat(utc_date(instant).cast("string"), time_part)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6

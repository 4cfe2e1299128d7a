"""Tests comparing the event timestamp functions with Python's ``datetime``."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DecimalType

from adtally.functions import times
from adtally.schemas import TEXT, TIMESTAMP
from tests.support import NOON, evaluate_column_function

VALID_TIMESTAMPS = [
    "2026-06-01",
    "2024-02-29",
    "0001-01-01",
    "9999-12-31T23:59:59.999999",
    "1582-10-10T00:00",
] + [
    f"2026-03-08{separator}{time_of_day}{offset}"
    for separator in "T "
    for time_of_day in ("02:30", "23:59:59", "00:00:00.5", "10:00:00.123456789")
    for offset in ("", "Z", "+00:00", "-05", "+0530", "-03:30", "+18:00", "-18")
]
INVALID_TIMESTAMPS = [
    *(
        "",
        "soon",
        "2026",
        "2026-06",
        "2026-6-1",
        "20260601T100000",
        "2026-W23-1",
        "0000-01-01",
        "２０２６-06-01",
    ),
    *(
        "2026-02-30",
        "2025-02-29",
        "2026-13-01",
        "2026-06-01T24:00",
        "2026-06-01T10:60",
        "2026-06-01T10:00:60",
    ),
    *(
        "2026-06-01T10",
        "2026-06-01t10:00",
        "2026-06-01T10:00z",
        "2026-06-01Z",
        "2026-06-01T10:00:00.",
    ),
    *(
        "2026-06-01T10:00.5",
        "2026-06-01T10:00+18:01",
        "2026-06-01T10:00 UTC",
        " 2026-06-01",
        "2026-06-01\n",
    ),
]
INSTANTS = [
    NOON,
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2026, 3, 1, 0, 0, 0, 1, UTC),
]


def parse_expected_timestamp(text):
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def test_parse_instant_parses_valid_timestamps(spark):
    assert evaluate_column_function(
        spark, times.parse_instant, VALID_TIMESTAMPS, TEXT
    ) == [parse_expected_timestamp(text) for text in VALID_TIMESTAMPS]


def test_parse_instant_returns_null_for_invalid_timestamps(spark):
    assert dict(
        zip(
            INVALID_TIMESTAMPS,
            evaluate_column_function(
                spark, times.parse_instant, INVALID_TIMESTAMPS, TEXT
            ),
        )
    ) == dict.fromkeys(INVALID_TIMESTAMPS)


def test_written_date_returns_sender_local_date(spark):
    timestamps = ["2026-06-01T23:30:00-05:00", "2026-06-01T00:30+09"]
    assert (
        evaluate_column_function(spark, times.written_date, timestamps, TEXT)
        == [date(2026, 6, 1)] * 2
    )


def test_canonical_text_preserves_offset_and_microseconds(spark):
    expected = [
        parse_expected_timestamp(text).isoformat(timespec="microseconds")
        for text in VALID_TIMESTAMPS
    ]
    assert (
        evaluate_column_function(spark, times.canonical_text, VALID_TIMESTAMPS, TEXT)
        == expected
    )


def test_large_epoch_values_are_parsed_as_milliseconds(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    expected = {
        "1773144000.25": NOON + timedelta(seconds=0.25),
        "1773144000123": NOON + timedelta(milliseconds=123),
        "-1": epoch - timedelta(seconds=1),
        "20000000000": epoch + timedelta(seconds=2e10),
        "20000000001": epoch + timedelta(milliseconds=2e10 + 1),
        "253402300800000": None,
    }
    epoch_values = [Decimal(value) for value in expected]
    assert evaluate_column_function(
        spark, times.epoch_instant, epoch_values, DecimalType(27, 10)
    ) == list(expected.values())


def test_utc_functions_ignore_session_time_zone(spark):
    assert evaluate_column_function(spark, times.utc_date, INSTANTS, TIMESTAMP) == [
        instant.date() for instant in INSTANTS
    ]
    assert evaluate_column_function(spark, times.utc_hour, INSTANTS, TIMESTAMP) == [
        instant.hour for instant in INSTANTS
    ]
    iso_strings = [instant.isoformat(timespec="microseconds") for instant in INSTANTS]
    assert (
        evaluate_column_function(spark, times.utc_text, INSTANTS, TIMESTAMP)
        == iso_strings
    )

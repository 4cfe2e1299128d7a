"""Tests for converting payloads to fact rows. The invalid payloads are synthetic."""

import json
from datetime import UTC, date, datetime

from adtally import schemas
from adtally.operators.facts import flatten, to_facts
from adtally.operators.wire import decode, encode, validate_records
from tests.support import (
    NOON,
    collect_column,
    event,
    records,
    collect_dicts,
    typed_events,
)


def collect_fact_rows(spark, *payloads):
    return collect_dicts(to_facts(validate_records(records(spark, payloads))))


def collect_rejection_reasons(spark, *payloads):
    return collect_column(validate_records(records(spark, payloads)), "reason")


def test_minimal_event_gets_default_values_in_schema_order(spark):
    (row,) = collect_fact_rows(spark, event(creative_id=None, unknown_key=1))
    assert list(row) == schemas.FACTS.names
    assert list(row.values()) == [
        "",
        "impression",
        NOON,
        NOON.date(),
        "c",
        *[""] * 8,
        *[0.0] * 4,
        1,
        0,
        0,
        0,
    ]


def test_each_event_type_sets_its_own_flag_and_video_sets_none(spark):
    for row in collect_fact_rows(spark, *map(event, schemas.EVENT_TYPES)):
        flagged_types = [
            event_type for event_type, flag in schemas.FLAG_BY_TYPE.items() if row[flag]
        ]
        assert flagged_types == (
            [] if row["event_type"].startswith("video") else [row["event_type"]]
        )


def test_only_win_events_record_revenue(spark):
    wins = [
        event("win", clearing_price_cpm=price)
        for price in (4.0, "4.0", -4, None, "", True, 1.2345678)
    ]
    rows = collect_fact_rows(spark, *wins, event("click", clearing_price_cpm=4.0))
    assert [row["revenue_usd"] for row in rows] == [
        0.004,
        0.004,
        -0.004,
        0.0,
        0.0,
        0.001,
        0.001235,
        0.0,
    ]
    assert rows[-1]["clearing_price_cpm"] == 4.0


def test_event_date_uses_sender_local_date(spark):
    offset_row, naive_row, numeric_row = collect_fact_rows(
        spark,
        *(
            event(timestamp=timestamp)
            for timestamp in (
                "2026-06-01T23:30:00-05:00",
                "2026-06-01T10:00:00",
                1780000000,
            )
        ),
    )
    assert offset_row["event_time"] == datetime(2026, 6, 2, 4, 30, tzinfo=UTC)
    assert offset_row["event_date"] == date(2026, 6, 1)
    assert naive_row["event_time"] == datetime(2026, 6, 1, 10, tzinfo=UTC)
    assert numeric_row["event_time"] == NOON


def test_non_string_values_in_string_field_are_serialized_as_compact_json(spark):
    rows = collect_fact_rows(
        spark,
        *(event(user_id=value) for value in (7, True, ["a", 1], {"z": None, "a": "é"})),
    )
    assert [row["user_id"] for row in rows] == [
        "7",
        "true",
        '["a",1]',
        '{"z":null,"a":"é"}',
    ]


def test_payload_must_be_single_strict_json_object(spark):
    valid_json = json.dumps(event())
    malformed = [
        None,
        "",
        "{oops",
        "null",
        "[1]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "x",
        valid_json * 2,
        valid_json + ",1",
    ]
    non_strict = [
        valid_json.replace('"', "'"),
        valid_json[:-1] + ', "x": NaN}',
        valid_json[:-1] + ', "campaign_id": "d"}',
    ]
    assert set(collect_rejection_reasons(spark, *malformed, *non_strict)) == {
        "malformed_json"
    }
    assert collect_rejection_reasons(spark, f" \n{valid_json}\t") == [None]


def test_rejection_reason_is_first_failed_validation(spark):
    invalid_fields = {
        "event_type": "Click",
        "campaign_id": 7,
        "timestamp": "2026",
        "bid_price_cpm": "abc",
    }
    payloads = [
        event() | dict(list(invalid_fields.items())[start:]) for start in range(5)
    ]
    assert collect_rejection_reasons(spark, *payloads) == [
        "unknown_event_type",
        "missing_campaign",
        "bad_timestamp",
        "bad_number",
        None,
    ]


def test_whitespace_campaign_id_is_accepted_but_empty_is_rejected(spark):
    assert collect_rejection_reasons(
        spark, event(campaign_id=" "), event(campaign_id="")
    ) == [None, "missing_campaign"]


def test_out_of_range_clearing_price_is_rejected_only_for_wins(spark):
    payloads = [
        event(event_type, clearing_price_cpm=-1e15) for event_type in ("win", "click")
    ]
    assert collect_rejection_reasons(spark, *payloads) == ["bad_number", None]


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        event(
            "win",
            time_text="2026-06-01 23:30:00.123456789-05",
            clearing_price_cpm=0.1 + 0.2,
            event_id="e",
        ),
        event(
            time_text="2026-06-01",
            creative_id='line\nbreak "quoted" \\ \U0001f388\x00',
            bid_price_cpm=-1e-300,
        ),
        event(
            time_text="2026-06-01", campaign_id="123", user_id="null", geo_country=""
        ),
    ]
    events_df = typed_events(spark, rows)
    encoded_df = encode(events_df).select("payload", "appended_at", "received_at")
    assert collect_dicts(decode(encoded_df).select(events_df.columns)) == collect_dicts(
        events_df
    )
    assert collect_dicts(to_facts(validate_records(encoded_df))) == collect_dicts(
        flatten(events_df)
    )


def test_encoded_payload_includes_all_fields_and_timestamp(spark):
    (payload,) = collect_column(encode(typed_events(spark, [event()])), "payload")
    timestamped_event = event(timestamp="2026-03-10T12:00:00.000000+00:00")
    assert json.loads(payload) == dict.fromkeys(schemas.WIRE_FIELDS) | timestamped_event

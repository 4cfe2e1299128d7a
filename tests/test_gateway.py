"""Tests for ingesting requests into the topic. Malformed request bodies are synthetic test data."""

import json
import re
from datetime import datetime

import pytest

from adtally import schemas
from adtally.jobs import end_to_end, gateway
from adtally.operators import intake
from adtally.operators.rollup import report_from_facts
from adtally.plans import index, ingestion, steps
from adtally.sources.commits import Load
from tests.support import (
    collect_column,
    event,
    create_requests_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def test_explode_requests_returns_all_json_array_elements(spark):
    arrays = [
        [event(user_id='"é\n'), None, [1.5, {"z": 1, "a": {}}], "x"],
        [],
        [event()] * 2,
    ]
    elements = collect_sorted_tuples(
        intake.explode_requests(
            create_requests_df(spark, [*arrays, None, "[1,", event(), "[NaN]"])
        )
    )
    assert [
        (request_id, pos, json.loads(element_json))
        for request_id, pos, element_json in elements
    ] == [
        (f"r{i}", pos, element)
        for i, array in enumerate(arrays)
        for pos, element in enumerate(array)
    ]


def test_validation_reports_first_rejection_reason_per_element(spark):
    cases = [
        (7, "not_object"),
        (event("banana"), "unknown_event_type"),
        ({"event_type": "click"}, "missing_campaign"),
        (event(timestamp=True), "bad_timestamp"),
        (event(bid_price_cpm=""), "bad_number"),
        (event(user_id=None), "bad_text"),
        (
            event(
                campaign_id="", timestamp=1773144000, bid_price_cpm="1e2", event_id=5
            ),
            None,
        ),
    ]
    result_df = intake.explode_validation_results(
        intake.validate_requests(
            create_requests_df(spark, [[element for element, _ in cases]])
        )
    )
    assert collect_sorted_tuples(result_df) == [
        ("r0", pos, reason, False) for pos, (_, reason) in enumerate(cases)
    ]


def test_request_with_any_invalid_event_is_rejected(spark, topic, warehouse):
    bodies = [[event("win"), event()], [event(), event("banana")], "[{", None, []]
    assert gateway.ingest(create_requests_df(spark, bodies), topic, warehouse) == (
        5,
        3,
        2,
    )
    assert collect_sorted_tuples(topic.read(), "request_id", "pos") == [
        ("r0", 0),
        ("r0", 1),
    ]
    assert collect_sorted_tuples(warehouse.receipts.read().drop("arrival_date")) == [
        ("r0", True, 2, 2, "ad-events"),
        ("r1", False, 2, 0, None),
        ("r2", False, None, 0, None),
        ("r3", False, None, 0, None),
        ("r4", True, 0, 0, "ad-events"),
    ]
    assert collect_sorted_tuples(
        warehouse.rejected_requests.read(),
        "request_id",
        "pos",
        "reason",
        "request_body",
    ) == [
        ("r1", 1, "unknown_event_type", json.dumps(bodies[1])),
        ("r2", -1, "malformed_json", "[{"),
        ("r3", -1, "malformed_json", None),
    ]


def test_generated_event_ids_are_unique_and_deterministic(spark):
    requests_df = create_requests_df(spark, [[event(event_id="mine")] * 12] * 12)
    first_run, second_run = (
        collect_sorted_tuples(
            intake.extract_accepted_events(
                intake.validate_requests(requests_df.repartition(num_partitions))
            ),
            "event_id",
            "request_id",
            "pos",
        )
        for num_partitions in (1, 5)
    )
    assert first_run == second_run
    assert (
        len(
            {
                event_id
                for event_id, *_ in first_run
                if re.fullmatch("evt_[0-9a-f]{16}", event_id)
            }
        )
        == 144
    )


def test_no_receipt_is_written_if_publishing_fails(spark, topic, warehouse, fail_once):
    requests_df = create_requests_df(spark, [[event()], "oops"])
    load_id = Load("first")
    fail_once(topic, "publish")
    with pytest.raises(OSError):
        gateway.ingest(requests_df, topic, warehouse, load_id)
    assert warehouse.receipts.row_count() == 0
    assert gateway.ingest(requests_df, topic, warehouse, load_id) == (2, 1, 1)


def test_retry_after_publishing_does_not_republish(spark, topic, warehouse, fail_once):
    requests_df = create_requests_df(spark, [[event()], "oops"])
    load_id = Load("first")
    fail_once(warehouse.receipts, "commit")
    with pytest.raises(OSError):
        gateway.ingest(requests_df, topic, warehouse, load_id)
    gateway.ingest(requests_df, topic, warehouse, load_id)
    assert (
        topic.read().count(),
        warehouse.receipts.row_count(),
        warehouse.rejected_requests.row_count(),
    ) == (1, 2, 1)


def test_end_to_end_run_reconciles_and_is_idempotent(spark, topic, warehouse):
    requests_df = create_requests_df(
        spark,
        [
            [event("win", clearing_price_cpm=4), event(), event(campaign_id="")],
            [event("banana")],
        ],
    )
    for _ in range(2):
        report_df, produced_count, landed_count, dropped_count = end_to_end.run(
            requests_df, topic, warehouse, Load("first")
        )
        assert (produced_count, landed_count, dropped_count) == (3, 2, 1)
        assert collect_sorted_tuples(report_df) == [
            ("c", 1, 0, 1, 0, 0.004, 0.0, 0.0, 0.0, 0.0, 1.0)
        ]
    assert collect_sorted_tuples(report_df) == collect_sorted_tuples(
        report_from_facts(warehouse.facts.read()).drop("sort_position")
    )
    assert collect_column(warehouse.quarantine.read(), "reason") == ["missing_campaign"]


def test_published_payloads_match_source_requests(spark, any_tables):
    published_df = ingestion.ingest_to_topic(spark, any_tables)
    expected_sql = f"""
        SELECT request_id, pos, campaign_id, event_time, request_body
        FROM ({index.sql("checked_elements")}) JOIN ingest_requests USING (request_id)
        WHERE request_accepted ORDER BY ALL"""
    expected = run_sql(expected_sql, any_tables).to_pylist()
    for record, source in zip(
        collect_dicts(published_df.orderBy("request_id", "pos")), expected, strict=True
    ):
        payload, source_event = (
            json.loads(record["payload"]),
            json.loads(source["request_body"])[source["pos"]],
        )
        assert (
            datetime.fromisoformat(payload.pop("timestamp"))
            == record["event_time"]
            == source["event_time"]
        )
        assert record["record_key"] == source["campaign_id"]
        assert payload == {
            "event_id": record["event_id"],
            **{
                name: source_event.get(name, "")
                for name in ("event_type", "campaign_id", *schemas.OPTIONAL_TEXT_FIELDS)
            },
            **{
                name: (
                    None
                    if source_event.get(name) is None
                    else float(source_event[name])
                )
                for name in schemas.AMOUNTS
            },
        }


def test_publish_keyed_preserves_all_events_and_per_key_order(spark, any_tables):
    published_df = ingestion.publish_keyed(spark, any_tables)
    published_pdf = published_df.toArrow().to_pandas().sort_values("record_offset")
    assert (
        len(published_pdf) == run_sql(index.sql("flatten_events"), any_tables).num_rows
    )
    assert not published_pdf.duplicated(["partition_id", "record_offset"]).any()
    assert (published_pdf.groupby("record_key")["partition_id"].nunique() == 1).all()
    assert published_pdf.groupby("record_key")[
        "received_at"
    ].is_monotonic_increasing.all()
    assert collect_sorted_tuples(
        published_df, "record_key", "payload"
    ) == collect_sorted_tuples(steps.encode_events(spark, any_tables))

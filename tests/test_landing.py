"""Tests for batch and streaming landing of topic records. Malformed payloads are synthetic test data."""

import threading
import time
from dataclasses import replace

import pytest
from adtally.jobs.landing import land
from adtally.operators.offsets import compute_consumer_lag
from adtally.operators.rollup import daily_rollup
from adtally.plans import streams
from tests.support import collect_column, event, records, run_sql, collect_sorted_tuples

WIN = event("win", clearing_price_cpm=5.0)
LATE_EVENT = event(timestamp="2001-01-01")


def append_to_topic(topic, payloads, first_offset=0):
    records(topic.spark, payloads, first_offset).coalesce(1).write.parquet(
        topic.path, mode="append"
    )


def get_row_counts(warehouse):
    return {
        name: table.read().count()
        for name, table in warehouse.tables().items()
        if table.exists()
    }


def test_quarantines_poison_messages_and_lands_valid_records(spark, warehouse):
    result = land(
        records(spark, [WIN, "{oops", event("bogus"), WIN, LATE_EVENT]), warehouse
    )
    assert (result.records_read, result.written) == (5, 3)
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "record_offset", "reason", "payload"
    ) == [
        (1, "malformed_json", "{oops"),
        (2, "unknown_event_type", '{"event_type": "bogus", "campaign_id": "c"}'),
    ]
    assert [piece.partition for piece in warehouse.facts.pieces()] == [
        "2001-01-01",
        "2026-03-10",
    ]
    assert collect_sorted_tuples(warehouse.rollup.read()) == collect_sorted_tuples(
        daily_rollup(warehouse.facts.read())
    )


def test_date_partition_is_sorted_by_campaign_and_event_type(spark, warehouse):
    sort_keys = [
        (campaign, event_type)
        for event_type in ("win", "click", "impression")
        for campaign in "bca"
    ]
    land(
        records(
            spark,
            [
                event(event_type, campaign_id=campaign)
                for campaign, event_type in sort_keys
            ],
        ),
        warehouse,
    )
    assert [
        tuple(row)
        for row in warehouse.facts.read().select("campaign_id", "event_type").collect()
    ] == sorted(sort_keys)


def test_calendar_boundary_dates_round_trip(spark, warehouse):
    days = ["0001-01-01", "1582-10-10", "9999-12-31"]
    land(records(spark, [event(timestamp=day) for day in days]), warehouse)
    assert (
        sorted(map(str, collect_column(warehouse.facts.read(), "event_date"))) == days
    )


def test_empty_load_writes_nothing(spark, warehouse, tmp_path):
    assert land(records(spark, []), warehouse).records_read == 0
    assert not list(tmp_path.iterdir())


def test_bounded_batches_consume_records_exactly_once_in_offset_order(
    spark, any_tables
):
    consumed_pdf = (
        streams.stream_bounded_batches(spark, any_tables).toArrow().to_pandas()
    )
    consumed_pdf = consumed_pdf.sort_values(
        ["partition_id", "record_offset"], ignore_index=True
    )
    expected_sql = "SELECT partition_id, record_offset FROM topic_records WHERE topic = 'ad-events' ORDER BY ALL"
    assert consumed_pdf[["partition_id", "record_offset"]].equals(
        run_sql(expected_sql, any_tables).to_pandas()
    )
    assert (
        consumed_pdf["batch_no"].value_counts().max()
        <= consumed_pdf["batch_limit"].min()
        < len(consumed_pdf)
    )
    assert consumed_pdf.groupby("partition_id")[
        "batch_no"
    ].is_monotonic_increasing.all()

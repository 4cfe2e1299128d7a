"""Tests for repairing and redriving quarantined records. The invalid payloads are synthetic."""

import json
import re

import pytest

from adtally.jobs.landing import land
from adtally.jobs.redrive import redrive
from adtally.operators.repairs import REPAIRS
from adtally.operators.rollup import collapse, daily_rollup
from adtally.plans import index, ingestion
from adtally.schemas import AMOUNTS, FACTS
from tests.awkward_tables import write_tables
from tests.support import (
    NOON,
    as_json,
    assert_same_rows,
    event,
    records,
    run_sql,
    collect_sorted_tuples,
)

ALL_REPAIRS = list(REPAIRS.values())


def test_redrive_loads_repaired_records_and_leaves_others_unchanged(spark, warehouse):
    repairable = [
        event(" Click ", user_id={"z": 1, "a": 2}),
        event(timestamp=" 2026-03-10 12:00:00 UTC "),
        {"event_type": "WIN", "campaignId": "d", "clearing_price_cpm": "2,5"},
    ]
    unrepairable = {
        "{oops": "malformed_json",
        as_json(event("CLİCK")): "unknown_event_type",
        as_json(event("\tclick")): "unknown_event_type",
        as_json(event("WIN", bid_price_cpm="1,234")): "unknown_event_type",
        as_json(event(campaign_id=None, campaignId="d")): "missing_campaign",
        as_json({"event_type": "win", "campaignId": 7}): "missing_campaign",
    }
    land(records(spark, [*unrepairable, *repairable, repairable[-1]]), warehouse)
    assert [
        redrive(warehouse, repairs) for repairs in ([], ALL_REPAIRS, ALL_REPAIRS)
    ] == [(0, 10), (4, 6), (0, 6)]
    assert collect_sorted_tuples(
        warehouse.facts.read(),
        "event_type",
        "campaign_id",
        "event_time",
        "user_id",
        "revenue_usd",
    ) == [
        ("click", "c", NOON, '{"z":1,"a":2}', 0),
        ("impression", "c", NOON, "", 0),
        *[("win", "d", NOON, "", 0.0025)] * 2,
    ]
    assert (
        dict(collect_sorted_tuples(warehouse.quarantine.read(), "payload", "reason"))
        == unrepairable
    )


@pytest.mark.parametrize("failing", ["rollup", "quarantine"])
def test_redrive_retry_loads_records_exactly_once_despite_new_rejects(
    spark, warehouse, fail_once, failing
):
    land(records(spark, [event("CLICK")]), warehouse)
    fail_once(warehouse.tables()[failing], "commit")
    with pytest.raises(OSError):
        redrive(warehouse, ALL_REPAIRS)
    land(records(spark, [event("WIN")], first_offset=1), warehouse)
    assert redrive(warehouse, ALL_REPAIRS).left == 0
    assert collect_sorted_tuples(warehouse.facts.read(), "event_type") == [
        ("click",),
        ("win",),
    ]
    assert collect_sorted_tuples(
        collapse(warehouse.rollup.read())
    ) == collect_sorted_tuples(daily_rollup(warehouse.facts.read()))


def repair_with_reference_impl(payload):
    fields = json.loads(payload)
    string_fields = {
        key: value for key, value in fields.items() if isinstance(value, str)
    }
    if "event_type" in string_fields:
        fields["event_type"] = (
            string_fields["event_type"].strip(" ").encode().lower().decode()
        )
    if "timestamp" in string_fields:
        fields["timestamp"] = re.sub(
            r" UTC\Z", "Z", string_fields["timestamp"].strip(" ")
        )
    if "campaignId" in fields:
        fields.setdefault("campaign_id", fields["campaignId"])
    for name in AMOUNTS:
        if re.fullmatch("[0-9]+,[0-9][0-9]?", string_fields.get(name, "")):
            fields[name] = string_fields[name].replace(",", ".")
    return json.dumps(fields)


def test_redrive_matches_ingesting_repaired_topic(spark, sample, tmp_path):
    def get_rejects(dataset_dir):
        rows = run_sql(index.sql("drop_invalid"), dataset_dir).to_pylist()
        return {
            (row["partition_id"], row["record_offset"]): (row["payload"], row["reason"])
            for row in rows
        }

    rejects = get_rejects(sample)
    topic_records = run_sql(index.sql("read_topic"), sample).to_pylist()
    for record in topic_records:
        _, reason = rejects.get(
            (record["partition_id"], record["record_offset"]), (None, None)
        )
        if reason not in (None, "malformed_json"):
            record["payload"] = repair_with_reference_impl(record["payload"])
    repaired_dir = write_tables(tmp_path, {"topic_records": topic_records})

    stored_df = ingestion.redrive_quarantine(spark, sample)
    remaining = collect_sorted_tuples(
        stored_df.filter("stored_in = 'quarantine'"),
        "partition_id",
        "record_offset",
        "payload",
        "reason",
    )
    assert remaining == [
        (*position, *rejects[position])
        for position in sorted(get_rejects(repaired_dir))
    ] and len(remaining) < len(rejects)
    landed_facts = (
        stored_df.filter("stored_in = 'facts'").select(*FACTS.names).toArrow()
    )
    assert_same_rows(landed_facts, run_sql(index.sql("land_events"), repaired_dir))
